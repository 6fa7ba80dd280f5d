"""Group the spellings of a word: every word with the much more frequent one that it differs from by a letter.

Each word's possible edits are generated and looked up in Bloom filters of the vocabulary, one region for
each length of word, that all tasks hold. Only edits that a filter lets through are joined with the
vocabulary itself, which removes those that it let through by chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import checkpointed

#: Words in the filters that are sent at one time at most. Larger vocabularies take several passes.
MOST_WORDS = 10_000_000
#: Bits for each word. With them about one edit in 1,000 is let through by chance.
BITS_PER_WORD = 20
#: Letters of words, after A-Z became a-z. Each is one byte in Latin-1.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
#: Distinct words that a task counts before it hands them on, and characters of a text that it reads at a time.
COUNTED_WORDS, READ_CHARS = 200_000, 1_000_000
#: Edits that a task looks up at a time.
EDITS = 400_000

_WORD = re.compile("[a-zÀ-ÿ]+")
_NO_LETTER = re.compile("[^a-zÀ-ÿ]")


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_times: int = 3) -> DataFrame:
    """Each ``word`` of the texts, A-Z in lower case, and how often it occurs (``n``), rare and short ones left out."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = (text.as_py() or b"").lower().decode("utf-8", "replace")
                at = 0
                while at < len(text):
                    end = _NO_LETTER.search(text, at + READ_CHARS)
                    end = end.end() if end else len(text)
                    counts.update(_WORD.findall(text, at, end))
                    at = end
                if len(counts) > COUNTED_WORDS:
                    yield handed_on(counts)
                    counts.clear()
        yield handed_on(counts)

    def handed_on(counts: Counter[str]) -> pa.RecordBatch:
        words = [word for word in counts if len(word) >= min_letters]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[word] for word in words], pa.int64())], ["word", "n"])

    words = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_times)


def group_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_times: int = 3, times_as_frequent: int = 2, most_words: int = MOST_WORDS) -> DataFrame:
    """One row per word of the texts: ``word``, its count ``n``, and the word it may be a misspelling of.

    Words are runs of the letters a-z and À-ÿ, with at least ``min_letters`` of them, that occur at least
    ``min_times`` times. ``n_near`` other words differ from a word by one inserted, deleted or replaced
    letter. The most frequent of them (of equals the smallest) is its ``form``, with the count ``form_n``,
    if it is at least ``times_as_frequent`` times as frequent; else both are null. ``root`` is the last
    word on the way from form to form. Null and empty texts have no words. Repeated rows count again.
    """
    words = checkpointed(count_words(docs, text_col, min_letters, min_times))
    pairs = checkpointed(near_words(words, most_words))
    both = pairs.select("word", "near", "near_n").unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("most"))
    rows = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "most.near", (-F.col("most.n")).alias("near_n"))
    is_form = F.col("near_n") >= times_as_frequent * F.col("n")
    rows = checkpointed(rows.select("word", F.when(is_form, F.col("near")).alias("form"), "n", "n_near", F.when(is_form, F.col("near_n")).alias("form_n")))
    roots = _roots(rows.where("form is not null").select("word", F.col("form").alias("root")))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """Follow links to their end, twice as far with every pass. Counts grow along them, so there is no ring."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = checkpointed(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def near_words(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """Each pair of words that differ by one letter, once: ``word``, ``n``, ``near`` and ``near_n``."""
    context = words.sparkSession.sparkContext
    lengths = words.groupBy(F.length("word").alias("length")).count().orderBy("length").collect()
    found = None
    for regions in _passes([(row["length"], row["count"]) for row in lengths], most_words):
        cells = words.mapInArrow(_set_bits(regions), "cell long, word long").groupBy("cell").agg(F.bit_or("word").alias("word")).toArrow()
        bits = np.zeros(regions.cells, np.uint64)
        bits[cells["cell"].to_numpy()] = cells["word"].to_numpy().view(np.uint64)
        sent = context.broadcast(bits)
        edits = checkpointed(words.mapInArrow(_likely_edits(regions, sent), "word string, n long, near string"))
        sent.destroy()
        found = edits if found is None else found.unionByName(edits)
    if found is None:  # there are no words
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


@dataclass(frozen=True)
class Regions:
    """Blocks of four cells for the words of each length, or for one of several parts of them."""

    length: np.ndarray
    first: np.ndarray
    blocks: np.ndarray
    part: int = 0
    parts: int = 1

    @property
    def cells(self) -> int:
        return int(4 * self.blocks.sum())

    def places(self, length: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that have a place here, and the first cell of each."""
        region = np.minimum(np.searchsorted(self.length, length), len(self.length) - 1)
        here = np.flatnonzero((self.length[region] == length) & (hashes % np.uint64(self.parts) == self.part))
        region = region[here]
        block = (hashes[here] >> np.uint64(32)) * self.blocks[region].astype(np.uint64) >> np.uint64(32)
        return here, 4 * (self.first[region] + block.astype(np.int64))


def _passes(lengths: list[tuple[int, int]], most_words: int) -> Iterator[Regions]:
    """Share out lengths and their numbers of words so that no pass has more than ``most_words``."""

    def regions(group: list[tuple[int, int]], part: int = 0, parts: int = 1) -> Regions:
        blocks = np.array([1 + count * BITS_PER_WORD // (256 * parts) for _, count in group])
        return Regions(np.array([length for length, _ in group]), np.cumsum(blocks) - blocks, blocks, part, parts)

    group: list[tuple[int, int]] = []
    for length, count in lengths:
        if group and sum(n for _, n in group) + count > most_words:
            yield regions(group)
            group = []
        if count > most_words:
            parts = -(-count // most_words)
            yield from (regions([(length, count)], part, parts) for part in range(parts))
        else:
            group.append((length, count))
    if group:
        yield regions(group)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _factors(places: np.ndarray) -> np.ndarray:
    """A fixed factor for each place in a word. A word's hash starts as the sum of its letters times these."""
    return _mixed((places.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


class _Letters:
    """The letters of a batch of words, one after the other."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.start = np.cumsum(self.lengths) - self.lengths
        self.place = np.arange(len(self.word)) - self.start[self.word]
        self.codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(self.codes * _factors(self.place))])

    def of_words(self) -> np.ndarray:
        return self.sums[self.start + self.lengths] - self.sums[self.start]


def _set_bits(regions: Regions):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = _Letters(batch.column("word").to_pylist())
            hashes = _mixed(letters.of_words())
            here, cells = regions.places(letters.lengths, hashes)
            lanes = [np.uint64(1) << (_mixed(hashes[here]) >> np.uint64(6 * lane) & np.uint64(63)) for lane in range(4)]
            cells = np.concatenate([cells + lane for lane in range(4)])
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.concatenate(lanes).view(np.int64))], ["cell", "word"])

    return run


def _likely_edits(regions: Regions, sent):
    """Edits of each word that the filters hold: one letter left out, or replaced by a greater one.

    The other edits lead to the same pairs from the other word.
    """
    alphabet = np.frombuffer(LETTERS.encode("latin-1"), np.uint8).astype(np.uint64)

    def held(lengths: np.ndarray, sums: np.ndarray) -> np.ndarray:
        hashes, bits = _mixed(sums), sent.value
        here, cells = regions.places(lengths, hashes)
        lanes = _mixed(hashes[here])
        for lane in range(4):
            found = np.flatnonzero(bits[cells + lane] >> (lanes >> np.uint64(6 * lane) & np.uint64(63)) & np.uint64(1))
            here, cells, lanes = here[found], cells[found], lanes[found]
        return here

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, times = batch.column("word").to_pylist(), batch.column("n").to_pylist()
            letters = _Letters(words)
            shifted = np.concatenate([[np.uint64(0)], np.cumsum(letters.codes * _factors(letters.place - 1))])
            whole, ends = letters.of_words(), letters.start + letters.lengths
            last_of_run = np.append(letters.codes[1:] != letters.codes[:-1], True) | (letters.place == letters.lengths[letters.word] - 1)
            for at in range(0, len(letters.word), EDITS // len(alphabet)):
                some = np.arange(at, min(at + EDITS // len(alphabet), len(letters.word)))
                word, place, code = letters.word[some], letters.place[some], letters.codes[some]
                without = letters.sums[some] - letters.sums[letters.start[word]] + shifted[ends[word]] - shifted[some + 1]
                cut = np.flatnonzero(last_of_run[some])
                cut = cut[held(letters.lengths[word[cut]] - 1, without[cut])]
                edits = [(w, words[w][:i] + words[w][i + 1 :]) for w, i in zip(word[cut].tolist(), place[cut].tolist())]
                letter, new = np.nonzero(alphabet[None, :] > code[:, None])
                replaced = whole[word[letter]] + (alphabet[new] - code[letter]) * _factors(place)[letter]
                likely = held(letters.lengths[word[letter]], replaced)
                letter, new = letter[likely], new[likely]
                edits += [(w, words[w][:i] + LETTERS[c] + words[w][i + 1 :]) for w, i, c in zip(word[letter].tolist(), place[letter].tolist(), new.tolist())]
                columns = [pa.array([words[w] for w, _ in edits], pa.string()), pa.array([times[w] for w, _ in edits], pa.int64()), pa.array([near for _, near in edits], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "near"])

    return run
