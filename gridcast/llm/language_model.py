"""Log probabilities of documents under an n-gram model of the training documents among them.

The model is spread over shards by hashes of the n-grams, as it grows with the corpus. Documents are read
in blocks. A block asks each shard once for every distinct n-gram that it holds there, and sends along how
often its training documents have it. A shard adds up these counts, builds its part of the trie, and
looks up what each block asked for. So a frequent n-gram crosses the network once for each block, not for each
time it occurs, and no task holds more than a shard or a block. Single words and pairs come first: most longer
n-grams hold a pair that no other document has, which settles their count, and are not asked for.

Probabilities are smoothed towards the next shorter context: p(w | c) = (count(c w) + m p(w | c')) /
(count(c) + m). Single words are counted exactly; every word starts with a count of one, and so does
one unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.ngram_trie import SUCCESSOR_BITS, SuccessorLevel, restore
from gridcast.session import checkpointed

#: Words of a block, unless a single document has more, and bytes of text for each shard.
BLOCK_WORDS = 1_000_000
SHARD_BYTES = 16_000_000
#: Words whose hash a task remembers at most.
REMEMBERED = 1_000_000
#: Weight of the shorter context, by the length of the n-gram.
SMOOTHING = {2: 500.0, 3: 50.0, 4: 10.0, 5: 5.0}

_END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text, which also comes before its first word
_ODD = np.uint64(0xD6E8FEB86659FD93)
_MASK = np.uint64((1 << 24) - 1)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _ODD
    return (values ^ values >> np.uint64(29)) * _ODD


def _packed(values: np.ndarray) -> bytes:
    """Compressed, with all first bytes before all second ones: small numbers then take little more than one."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: str, size: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind)[:, 0]


_BLOCK = "block long, ids array<long>, training array<boolean>, lengths array<long>, size int, types binary, tokens binary"
_ASKED = "part int, shard int, block long, size int, low binary, high binary, counts binary, wanted binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather documents in blocks: their distinct words (hashes), and which of these each token is."""
    lists = {"ids": pa.list_(pa.int64()), "training": pa.list_(pa.bool_()), "lengths": pa.list_(pa.int64())}
    schema = pa.schema({"block": pa.int64(), **lists, "size": pa.int32(), "types": pa.binary(), "tokens": pa.binary()})

    def block() -> pa.RecordBatch:
        types, tokens, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # frequent words get small numbers
        number_of = np.empty(len(types), np.uint32)
        number_of[order] = np.arange(len(types), dtype=np.uint32)
        words = {"size": len(types), "types": types[order].tobytes(), "tokens": _packed(number_of[tokens])}
        return pa.RecordBatch.from_pylist([words | {"block": number, "ids": ids, "training": training, "lengths": [len(h) for h in hashes]}], schema)

    known, number = _Hashes(), TaskContext.get().partitionId() << 32
    ids, training, hashes, size = [], [], [], 0
    for batch in batches:
        for i, trained, text in zip(batch.column("id").to_pylist(), batch.column("training").to_pylist(), batch.column("text")):
            words = (text.as_py() or b"").lower().split()
            hashes.append(np.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), _END))
            ids.append(i)
            training.append(trained)
            size += len(words) + 1
            if size >= BLOCK_WORDS:
                yield block()
                number, ids, training, hashes, size = number + 1, [], [], [], 0
    if ids:
        yield block()


class _Block:
    """The words of a block as hashes, document by document, and the n-grams that end with them."""

    def __init__(self, row: dict, shard_bits: int):
        self.number, self.shard_bits = row["block"], shard_bits
        self.lengths = np.array(row["lengths"])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.places = np.arange(self.lengths.sum()) - np.repeat(self.starts, self.lengths)
        self.trained = np.repeat(np.array(row["training"], float), self.lengths)
        self.types, self.tokens = np.frombuffer(row["types"], np.uint64), _unpacked(row["tokens"], "u4", len(self.places))
        self.words = self.types[self.tokens]

    def ngrams(self, order: int, chosen: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-grams as numbers whose first bits name the shard, and which of them ends with each ``chosen`` word.

        An n-gram of two words and more is a context and a successor of 24 bits each; the successor is
        shifted by its context, so that a frequent word or context spreads over all shards.
        """
        if order == 1:
            in_order = np.argsort(self.types)
            rank = np.empty(len(in_order), np.int64)
            rank[in_order] = np.arange(len(in_order))
            return self.types[in_order], rank[self.tokens]
        context, before = np.full(len(self.words), order, np.uint64), self.words
        for _ in range(order - 1):
            before = np.r_[_END, before[:-1]]
            before[self.starts] = _END
            context = _mixed(context ^ before)
        context = context[chosen] & _MASK
        successor = (_mixed(self.words[chosen]) + context * _ODD) & _MASK
        rest_bits = np.uint64(SUCCESSOR_BITS - self.shard_bits)
        rest = successor & ((np.uint64(1) << rest_bits) - np.uint64(1))
        key = (successor >> rest_bits) << np.uint64(64 - self.shard_bits) if self.shard_bits else np.zeros(len(context), np.uint64)
        return np.unique(key | context << rest_bits | rest, return_inverse=True)

    def open_pairs(self, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Whether longer n-grams with a word's pair may occur elsewhere, by the pair's count and whether others than training documents have it."""
        return np.where(self.trained > 0, (counts > 1) | (wanted > 0), counts > 0)

    def in_doubt(self, order: int, open_pairs: np.ndarray) -> np.ndarray:
        """The words whose n-gram has a count that doesn't follow from those of the pairs in it.

        An n-gram with a pair that no training document has is unknown. One with a pair that occurs nowhere
        else is the only one of its kind, and no other document asks for it. So its count is ``trained``.
        """
        found = open_pairs & (self.places >= order - 2)  # the first words have no such context
        for back in range(1, order - 1):
            found[back:] &= open_pairs[:-back]
        return np.flatnonzero(found)

    def questions(self, order: int, chosen: np.ndarray | slice = slice(None)) -> list[dict]:
        """For each shard, its n-grams and how often the block's training documents have them; of pairs, also whether others do."""
        keys, which = self.ngrams(order, chosen)
        counts = np.bincount(which, self.trained[chosen], len(keys)).astype(np.uint32)
        wanted = (np.bincount(which, minlength=len(keys)) > counts).astype(np.uint8)
        shards = keys >> np.uint64(64 - self.shard_bits) if self.shard_bits else np.zeros(len(keys), np.uint64)
        cuts, rows = np.searchsorted(shards, np.arange((1 << self.shard_bits) + 1)), []
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            i, j = cuts[shard : shard + 2].tolist()
            own = keys[i:j]  # the lower half of a key can't be compressed, the upper half is in order
            halves = {"low": own.astype(np.uint32).tobytes(), "high": _packed((own >> np.uint64(32)).astype(np.uint32))}
            rows.append(halves | {"part": order, "shard": shard, "block": self.number, "size": j - i, "counts": _packed(counts[i:j]), "wanted": _packed(wanted[i:j]) if order == 2 else b""})
        return rows


_QUESTIONS = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("block", pa.int64()), ("size", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("counts", pa.binary()), ("wanted", pa.binary())])


def _first_questions(order: int, shard_bits: int):
    """What each block asks each shard about single words and pairs, and what it knows about them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (_Block(row, shard_bits) for batch in batches for row in batch.to_pylist()):
            for part in range(1, min(order, 2) + 1):
                yield pa.RecordBatch.from_pylist(block.questions(part), _QUESTIONS)

    return run


def _more_questions(parts: list[int], shard_bits: int):
    """What each block asks about longer n-grams, as far as the answers about pairs leave it open."""

    def run(row: pa.Table, answers: pa.Table) -> pa.Table:
        block, rows = _Block(row.to_pylist()[0], shard_bits), []
        which, (counts, wanted) = block.ngrams(2)[1], _replies(answers)[2]
        open_pairs = block.open_pairs(restore(counts)[which], wanted[which])
        for part in parts:
            rows += block.questions(part, block.in_doubt(part, open_pairs))
        return pa.Table.from_pylist(rows, _QUESTIONS)

    return run


def _answers(shard_bits: int):
    """Add up what all blocks know about a shard's n-grams, and answer each block. Block -1 gets the number of words."""

    def run(table: pa.Table) -> pa.Table:
        part, rows = table.column("part")[0].as_py(), table.select(["block", "shard", "size", "low", "high", "counts", "wanted"]).to_pylist()
        keys = [np.frombuffer(r["low"], np.uint32) | _unpacked(r["high"], "u4", r["size"]).astype(np.uint64) << np.uint64(32) for r in rows]
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        found = np.bincount(which, np.concatenate([_unpacked(r["counts"], "u4", r["size"]) for r in rows]), len(distinct)).astype(np.int64)
        wanted = np.bincount(which, np.concatenate([_unpacked(r["wanted"], "u1", r["size"]) for r in rows]), len(distinct)) > 0 if part == 2 else None
        replies = []
        if part == 1:
            replies.append({"block": -1, "part": part, "shard": rows[0]["shard"], "size": np.count_nonzero(found), "counts": b"", "wanted": b""})
        else:
            rest_bits = SUCCESSOR_BITS - shard_bits
            places = (distinct >> np.uint64(rest_bits) & _MASK) << np.uint64(SUCCESSOR_BITS) | distinct & np.uint64((1 << rest_bits) - 1)
            found = SuccessorLevel(places[found > 0], found[found > 0]).find(places)
        for row, own in zip(rows, np.split(which, np.cumsum([r["size"] for r in rows])[:-1])):
            replies.append({k: row[k] for k in ("block", "shard", "size")} | {"part": part, "counts": _packed(found[own]), "wanted": _packed(wanted[own]) if part == 2 else b""})
        return pa.Table.from_pylist(replies, pa.schema([("block", pa.int64()), ("part", pa.int32()), ("shard", pa.int32()), ("size", pa.int32()), ("counts", pa.binary()), ("wanted", pa.binary())]))

    return run


def _replies(answers: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The answers to a block by length of the n-grams, in the order in which it asked: counts, and of pairs whether they are wanted."""
    replies: dict[int, list] = {}
    for reply in sorted(answers.to_pylist(), key=lambda r: (r["part"], r["shard"])):
        part, size = reply["part"], reply["size"]
        wanted = _unpacked(reply["wanted"], "u1", size) if part == 2 else np.zeros(0, np.uint8)
        replies.setdefault(part, []).append((_unpacked(reply["counts"], "i8" if part == 1 else "u2", size), wanted))
    return {part: tuple(map(np.concatenate, zip(*found))) for part, found in replies.items()}


def _scored(order: int, shard_bits: int, n_words: int, n_types: int):
    def run(row: pa.Table, answers: pa.Table) -> pa.Table:
        own, replies = row.to_pylist()[0], _replies(answers)
        block = _Block(own, shard_bits)
        starts, lengths = block.starts, block.lengths
        counts = replies[1][0][block.ngrams(1)[1]].astype(float)
        base = (counts + 1) / (n_words + n_types + 1)
        chance, before, known = base, np.r_[0, counts[:-1]], counts > 0
        before[starts] = counts[starts + lengths - 1]  # the end of a text is what comes before the first word
        for part in range(2, order + 1):
            if part == 2:
                which, (codes, wanted) = block.ngrams(2)[1], replies[2]
                counts = restore(codes)[which]
                open_pairs = block.open_pairs(counts, wanted[which])
            else:
                chosen, counts = block.in_doubt(part, open_pairs), block.trained.copy()
                if len(chosen):
                    counts[chosen] = restore(replies[part][0])[block.ngrams(part, chosen)[1]]
            longer = (counts + SMOOTHING[part] * chance) / (np.maximum(before, counts) + SMOOTHING[part])
            early = block.places < part - 2  # no context of this length yet
            chance, before = np.where(early, chance, longer), np.r_[0, counts[:-1]]
        sums = [np.add.reduceat(np.log10(x), starts) for x in (base, chance)]
        columns = [pa.array(own["ids"], pa.int64()), pa.array(own["training"], pa.bool_()), pa.array(lengths), pa.array(np.add.reduceat(known.astype(np.int64), starts)), *map(pa.array, sums)]
        return pa.table(columns, ["id", "training", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 5) -> DataFrame:
    """Score all documents with a model of those where ``training`` holds (null: not).

    A text is its words, ASCII letters in lower case, and an end. Returns one row per document: ``id``,
    ``training``, ``n_tokens`` with the end, ``n_known`` (those that the training documents have),
    ``base_score`` and ``score``, the log10 probabilities of the text by single words and by n-grams of
    up to ``order`` words (1 to 5), and ``train_tokens``. Null texts are empty and have only an end.
    Words are told apart by 64 bits of a hash, longer n-grams by 24 of their context and
    24 of their last word. Repeated rows stay.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shard_bits = min(SUCCESSOR_BITS, max(0, int(np.ceil(np.log2(max(1, size / SHARD_BYTES))))))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).cast("binary").alias("text"))
    blocks = checkpointed(rows.mapInArrow(_blocks, _BLOCK))
    answered = lambda asked: checkpointed(asked.groupBy("part", "shard").applyInArrow(_answers(shard_bits), "block long, part int, shard int, size int, counts binary, wanted binary"), drop_shuffles=True)
    answers = answered(blocks.mapInArrow(_first_questions(order, shard_bits), _ASKED))
    pairs = answers.where("block >= 0 and part = 2").groupBy("block")
    for parts in ([3], [4, 5]):  # one after the other, as all questions at once would take the most disk of all steps
        if parts := [part for part in parts if part <= order]:
            answers = answers.unionByName(answered(blocks.groupBy("block").cogroup(pairs).applyInArrow(_more_questions(parts, shard_bits), _ASKED)))
    n_types = answers.where("block = -1").agg(F.sum("size")).first()[0] or 0
    trained = F.aggregate(F.arrays_zip("training", "lengths"), F.lit(0).cast("long"), lambda n, d: n + F.when(d["training"], d["lengths"]).otherwise(0))
    n_words = blocks.agg(F.sum(trained)).first()[0] or 0
    grouped = answers.where("block >= 0").groupBy("block")
    columns = "id long, training boolean, n_tokens long, n_known long, base_score double, score double"
    scored = blocks.groupBy("block").cogroup(grouped).applyInArrow(_scored(order, shard_bits, n_words, n_types), columns)
    return scored.withColumn("train_tokens", F.lit(n_words).cast("long"))
