"""Passages of evaluation items in training documents, found with an FM-index for each shard of documents.

An item's phrases are all its runs of ``window`` words; an item with fewer words is one phrase. Each
task indexes its documents shard by shard and searches all phrases in every shard. Words that no item
holds cannot be part of a phrase, so they only separate the passages that are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.fm_index import FmIndex
from gridcast.llm.words import words_of

#: Words of documents in one shard, unless a single document has more.
SHARD_WORDS = 2_000_000
#: Words of evaluation items that are held in memory and searched at once; more items take more passes.
PHRASE_WORDS = 500_000
_FOUND = "struct<n_words: long, spans: array<struct<start: long, stop: long>>, items: array<string>>"


@dataclass
class Phrases:
    """Distinct phrases of a block of items, by length, and the items that hold each."""

    numbers: dict[bytes, int]
    items: list[str]
    by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # phrases; sorted phrase numbers and their items


def phrases_of(items: list[tuple[str, list[bytes]]], window: int) -> Phrases:
    numbers: dict[bytes, int] = {}
    names = sorted({name for name, _ in items})
    place = {name: i for i, name in enumerate(names)}
    runs: dict[int, list[np.ndarray]] = {}
    owners: dict[int, list[np.ndarray]] = {}
    for name, words in items:
        row = np.array([numbers.setdefault(word, len(numbers) + 1) for word in words], np.int64)
        length = min(window, len(words))
        found = np.lib.stride_tricks.sliding_window_view(row, length)
        runs.setdefault(length, []).append(found)
        owners.setdefault(length, []).append(np.full(len(found), place[name]))
    by_length = []
    for length, found in sorted(runs.items()):
        distinct, which = np.unique(np.concatenate(found), axis=0, return_inverse=True)
        held = np.unique(np.stack([which.ravel(), np.concatenate(owners[length])], axis=1), axis=0)
        by_length.append((distinct, held[:, 0], held[:, 1]))
    return Phrases(numbers, names, by_length)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Phrases]:
    items, words, last = [], 0, None
    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("binary"))
    for name, text in rows.toLocalIterator():
        if found := words_of(None if text is None else bytes(text)):
            items.append((name, found))
            words += len(found)
        if words >= PHRASE_WORDS:
            yield (last := phrases_of(items, window))
            items, words = [], 0
    if items or last is None:
        yield phrases_of(items, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13) -> DataFrame:
    """Where documents hold phrases of evaluation items.

    Returns one row per document: ``doc``, a struct of the columns named in ``keep``, and ``found``,
    a struct of ``n_words``, ``spans`` (word positions from ``start`` up to ``stop`` that lie in a
    phrase, merged, in order) and ``items`` (ids as text, sorted, each once). Null and empty texts
    have no words and hold nothing; an item without an id is called by the empty text. Repeated rows
    stay, and other columns of ``docs`` may have any name.
    """
    rows = docs.select(F.struct(*keep).alias("doc"), F.col(text_col).cast("binary").alias("text"), F.lit(None).cast(_FOUND).alias("found"))
    blocks = _blocks(benchmark, item_id_col, item_text_col, window)
    phrases = next(blocks)
    while phrases:
        following = next(blocks, None)
        shared = docs.sparkSession.sparkContext.broadcast(phrases)
        rows = rows.mapInArrow(_searched(shared, keep_text=following is not None), rows.schema)
        phrases = following
    return rows.select("doc", "found")


def hit_words(found: Column) -> Column:
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])


def is_contaminated(found: Column) -> Column:
    """Whether phrases of items cover at least a twentieth of a document's words."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= found["n_words"])


def _searched(shared, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, held, numbers, size = shared.value, [], [], 0
        number = phrases.numbers.get
        for batch in batches:
            for text in batch.column("text"):
                words = words_of(text.as_py())
                numbers.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
                size += len(words)
            held.append(batch)
            if size >= SHARD_WORDS:
                yield from _shard(phrases, held, numbers, keep_text)
                held, numbers, size = [], [], 0
        if held:
            yield from _shard(phrases, held, numbers, keep_text)

    return run


def _shard(phrases: Phrases, held: list[pa.RecordBatch], numbers: list[np.ndarray], keep_text: bool) -> Iterator[pa.RecordBatch]:
    """Index the documents of ``held``, search all phrases, and return the batches with what was found."""
    lengths = np.array([len(n) for n in numbers], np.int64)
    starts = np.cumsum(lengths + 1) - lengths  # a 0 stands before each document and at the end
    words = np.zeros(int(lengths.sum()) + len(numbers) + 1, np.int32)
    for at, own in zip(starts, numbers):
        words[at : at + len(own)] = own
    hits, owned = _search(phrases, words)
    batches = pa.Table.from_batches(held).combine_chunks()
    earlier = batches.column("found").combine_chunks()
    before = np.flatnonzero(earlier.is_valid().to_numpy(zero_copy_only=False))
    items = [set() for _ in numbers]
    for doc in before:
        found = earlier[int(doc)].as_py()
        items[doc].update(found["items"])
        for span in found["spans"]:
            hits[starts[doc] + span["start"] : starts[doc] + span["stop"]] = True
    for doc, item in np.unique(np.stack([np.searchsorted(starts, owned[:, 0], "right") - 1, owned[:, 1]], axis=1), axis=0).tolist():
        items[doc].add(phrases.items[item])
    edges = np.diff(hits.astype(np.int8), prepend=0)
    first, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    doc = np.searchsorted(starts, first, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(first - starts[doc]), pa.array(stop - starts[doc])], ["start", "stop"])
    offsets = np.r_[0, np.cumsum(np.bincount(doc, minlength=len(numbers)))].astype(np.int32)
    names = pa.array([sorted(own, key=str.encode) for own in items], pa.list_(pa.string()))
    found = pa.StructArray.from_arrays([pa.array(lengths), pa.ListArray.from_arrays(pa.array(offsets), spans), names], ["n_words", "spans", "items"])
    text = batches.column("text") if keep_text else pa.nulls(len(numbers), pa.binary())
    yield from pa.table([batches.column("doc"), text, found], ["doc", "text", "found"]).to_batches()


def _search(phrases: Phrases, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``words`` lie in a phrase, and pairs of a phrase's place and an item that holds it."""
    hits, owned = np.zeros(len(words), bool), [np.empty((0, 2), np.int64)]
    if not phrases.by_length:
        return hits, owned[0]
    edges = np.diff((words > 0).astype(np.int8), prepend=0)
    first, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long_enough = stop - first >= phrases.by_length[0][0].shape[1]
    if not long_enough.any():
        return hits, owned[0]
    first, sizes = first[long_enough], (stop - first)[long_enough] + 1  # with the 0 that ends a passage
    places = np.repeat(first - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
    index = FmIndex(words[places], len(phrases.numbers))
    for distinct, numbers, items in phrases.by_length:
        which, at = index.search(distinct)
        at = places[at]
        change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + distinct.shape[1], minlength=len(words) + 1)
        hits |= np.cumsum(change)[:-1] > 0
        low, high = np.searchsorted(numbers, which), np.searchsorted(numbers, which, "right")
        each = high - low
        rows = np.repeat(low - np.r_[0, np.cumsum(each)[:-1]], each) + np.arange(each.sum())
        owned.append(np.stack([np.repeat(at, each), items[rows]], axis=1))
    return hits, np.concatenate(owned)
