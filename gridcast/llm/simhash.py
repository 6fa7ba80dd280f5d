"""Near-duplicate documents: SimHash fingerprints, linked when they differ in a few bits.

Two fingerprints of 64 bits that differ in at most ``max_bits`` bits, cut into ``max_bits // 2 + 1``
segments, have a segment that differs in one bit at most. So each distinct fingerprint is filed under
every segment with every one of its bits struck out in turn; fingerprints that share such a key are
compared, all others need not be. Copies share one fingerprint and are filed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.session import checkpointed

SEED = 42
#: Up to so many fingerprints under one key are compared with each other in the task that holds them.
GROUP_LIMIT = 1024


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in more than half of the shingles' hashes.

    ASCII letters are lower-cased and words are separated by ASCII white space. A text of fewer words
    than a shingle is one shingle; a text without words has the fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle_words, len(words))
    stops = (ends[width - 1 :] - 1).tolist()
    starts = [0, *ends[: len(stops) - 1].tolist()]
    line, digest, counts = b" ".join(words), xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(line[i:j], SEED) for i, j in zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: ``id``, ``text_hash`` (64 bits of the whole text) and ``fingerprint``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints, pa.int64())], ["id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(of_batches, "id long, text_hash long, fingerprint long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``id``, ``text_hash``, ``fingerprint``, ``group`` (the smallest
    linked fingerprint) and ``component_id`` (the group's smallest id). Null and empty texts have
    the fingerprint zero and are linked like any other; null ids stay, and a group that has only
    null ids has a null ``component_id``. Repeated rows are kept. Other columns of ``docs`` are not
    read, whatever their names.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be between 1 and 3")
    prints = checkpointed(with_fingerprints(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("group"))
    rooted = checkpointed(rooted)
    least = rooted.groupBy("group").agg(F.min("least_id").alias("component_id"))
    groups = rooted.join(least, "group").select("fingerprint", "group", "component_id")
    return prints.join(groups, "fingerprint").select("id", "text_hash", "fingerprint", "group", "component_id")


def link_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` bits of each other.

    Under one key, members that are connected are linked to the smallest of them, so a group of n
    fingerprints gives no more than n links per key, not all pairs. Keys with over ``GROUP_LIMIT``
    members are worked out by Spark instead of in one task: members are filed again under every set
    of ``max_bits`` bits in which they may differ, and equal ones are chained.
    """
    segments = max_bits // 2 + 1
    width = 64 // segments
    keyed = distinct.select("fingerprint", F.explode(F.expr("sequence(0, 63)")).alias("bit"))
    struck = F.expr(f"fingerprint & ~shiftleft(1L, bit) & shiftleft({(1 << width) - 1 if width < 64 else -1}L, bit div {width} * {width})")
    keyed = keyed.select("bit", struck.alias("rest"), "fingerprint").repartition("bit", "rest").sortWithinPartitions("bit", "rest", "fingerprint")
    found = checkpointed(keyed.mapInArrow(_within_keys(max_bits), "a long, b long, bit int"))
    links = found.where("bit is null").select("a", "b")
    crowded = found.where("bit is not null").select("bit", F.col("a").alias("fingerprint"))
    if crowded.isEmpty():
        return links
    masks = [[_signed(m) for m in _masks(bit, width, max_bits)] for bit in range(64)]
    table = distinct.sparkSession.createDataFrame([(bit, m) for bit, m in enumerate(masks)], "bit int, masks array<long>")
    refiled = crowded.join(F.broadcast(table), "bit").select(F.explode("masks").alias("mask"), "fingerprint").select("mask", F.expr("fingerprint & ~mask").alias("rest"), "fingerprint")
    refiled = refiled.distinct().repartition("mask", "rest").sortWithinPartitions("mask", "rest")
    return links.unionByName(refiled.mapInArrow(_chained, "a long, b long"))


def _masks(bit: int, width: int, max_bits: int) -> list[int]:
    """Sets of ``max_bits`` bits of which at most ``bit`` lies in that bit's own segment."""
    own = range(bit // width * width, (bit // width + 1) * width)
    others = [i for i in range(64) if i not in own]
    if not others:
        return [1 << bit]
    with_bit = [(bit, *rest) for rest in combinations(others, max_bits - 1)]
    return [sum(1 << i for i in bits) for bits in [*with_bit, *combinations(others, max_bits)]]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _within_keys(max_bits: int):
    """Link the members of each key; rows come sorted by key and may run across batches."""

    def linked(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        starts, stops = np.r_[0, cuts], np.r_[cuts, len(keys)]
        pairs = starts[stops - starts == 2]
        near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        a, b = [prints[near + 1]], [prints[near]]
        for i, j in zip(starts[stops - starts > 2], stops[stops - starts > 2]):
            own = prints[i:j]
            close = np.bitwise_count(own[:, None] ^ own[None, :]) <= max_bits
            label = np.arange(len(own))
            while True:
                lower = np.where(close, label[None, :], len(own)).min(axis=1)
                if np.array_equal(lower, label):
                    break
                label = lower
            moved = label != np.arange(len(own))
            a.append(own[moved])
            b.append(own[label[moved]])
        a, b = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int32())], ["a", "b", "bit"])

    def crowded(bit: int, prints: np.ndarray) -> pa.RecordBatch:
        prints = prints.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(prints), pa.array(prints), pa.array(np.full(len(prints), bit, np.int32))], ["a", "b", "bit"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints, over = np.empty((0, 2), np.int64), np.empty(0, np.uint64), None
        for batch in batches:
            bit, rest, value = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            keys = np.concatenate([keys, np.stack([bit.astype(np.int64), rest], axis=1)])
            prints = np.concatenate([prints, value.view(np.uint64)])
            if over is not None:  # the rest of a key that was too large
                same = int(np.argmin(np.r_[np.all(keys == over, axis=1), False]))
                if same:
                    yield crowded(int(over[0]), prints[:same])
                keys, prints = keys[same:], prints[same:]
                if not len(keys):
                    continue
                over = None
            cuts = np.r_[0, np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1, len(keys)]
            large = np.flatnonzero(np.diff(cuts) > GROUP_LIMIT)
            keep = np.ones(len(keys), bool)
            for g in large:
                yield crowded(int(keys[cuts[g], 0]), prints[cuts[g] : cuts[g + 1]])
                keep[cuts[g] : cuts[g + 1]] = False
            last = cuts[-2]
            if len(large) and large[-1] == len(cuts) - 2:
                over = keys[last].copy()
            whole, open_ = keep.copy(), keep.copy()
            whole[last:], open_[:last] = False, False
            if whole.any():
                yield from linked(keys[whole], prints[whole])
            keys, prints = keys[open_], prints[open_]
        if len(keys):
            yield from linked(keys, prints)

    return run


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each row to the one before it if both have the same key; rows come sorted by key."""
    last = None
    for batch in batches:
        rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1)
        rows = rows if last is None else np.concatenate([last, rows])
        same = np.flatnonzero(np.all(rows[1:, :2] == rows[:-1, :2], axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows[same + 1, 2]), pa.array(rows[same, 2])], ["a", "b"])
        last = rows[-1:]
