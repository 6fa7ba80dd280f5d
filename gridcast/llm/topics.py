"""Topics of documents: clusters of word use within each language."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import words_of
from gridcast.session import checkpointed

#: Words are counted in so many buckets.
BUCKETS = 2048
#: Words whose bucket a task remembers at most.
REMEMBERED = 1_000_000
#: Documents whose counts are unpacked at once.
SLICE = 1000
#: Texts of each language that the first centres are chosen from.
CANDIDATES = 256
#: Centres are good when another pass brings the documents no closer to them than by this part.
LEAST_GAIN = 1e-4
#: Sums are whole numbers of this part, so they don't depend on the order of the documents.
UNIT = 1 << 20


class _Bucket(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = crc32(word) % BUCKETS
        return found


def _counts(bucket: _Bucket, text: bytes | None) -> tuple[bytes, int]:
    """The used buckets and their counts, and the number of words."""
    words = words_of(text)
    counts = np.bincount(np.fromiter(map(bucket.__getitem__, words), np.int64, len(words)), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    values = used + BUCKETS * counts[used]
    if values.max(initial=0) < 1 << 32:
        return values.astype(np.uint32).tobytes(), len(words)
    return values.tobytes() + b"\0", len(words)  # an odd length tells long numbers


def _entries(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document, bucket and log-scaled count of each used bucket."""
    parts = [np.frombuffer(x, np.uint64, len(x) // 8) if len(x) % 2 else np.frombuffer(x, np.uint32) for x in packed]
    values = np.concatenate([np.empty(0, np.uint32), *parts]).astype(np.int64)
    return np.repeat(np.arange(len(parts)), [len(x) for x in parts]), values % BUCKETS, np.log1p(values // BUCKETS)


def _nearest(entries: tuple[np.ndarray, np.ndarray, np.ndarray], langs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each document's topic by the weights (language, bucket, topic); 0 for one without words."""
    doc, buckets, logs = entries
    near = weights[langs[doc], buckets] * logs[:, None]
    return np.argmax([np.bincount(doc, column, len(langs)) for column in near.T], axis=0)


def _language(languages: list[str], lang: Column) -> Column:
    """The place of a language in the list; the first place is for all that aren't listed."""
    places = [F.when(lang == name, i) for i, name in enumerate(languages) if i]
    return F.coalesce(*places, F.lit(0)).alias("lang")


def count_words(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Store the word counts of every document, with the columns in ``keep`` as ``doc``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = _Bucket()
        for batch in batches:
            counts, sizes = zip(*[_counts(bucket, x.as_py()) for x in batch.column("text")]) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("hash"), pa.array(counts, pa.binary()), pa.array(sizes, pa.int64())], ["doc", "hash", "counts", "n_words"])

    rows = docs.select(F.struct(*keep).alias("doc"), F.xxhash64(text_col).alias("hash"), F.col(text_col).cast("binary").alias("text"))
    return checkpointed(rows.mapInArrow(run, rows.select("doc", "hash", F.col("text").alias("counts"), F.lit(0).cast("long").alias("n_words")).schema))


def _totals(rows: DataFrame, size: int, add: Callable[[np.ndarray, tuple], np.ndarray]) -> np.ndarray:
    """Sums over all documents: each task adds up its own, and Spark adds those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                total += add(part.column("lang").to_numpy(), _entries(part.column("counts").to_pylist()))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells].astype(np.int64))], ["cell", "total"])

    found = rows.select("lang", "counts").mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(size)
    totals[found.column("cell").to_numpy()] = found.column("total").to_numpy()
    return totals


def fit_topics(counted: DataFrame, languages: list[str], topics: int = 4, passes: int = 15) -> dict[str, np.ndarray]:
    """Weights of word buckets for each topic, by language; "" is for all other languages.

    Spherical k-means over all documents with words of ``counted``, the result of ``count_words`` with the
    column ``lang``. Only the first centres come from a few texts of each language.
    """
    names = ["", *languages]
    rows = counted.where("n_words > 0").select(_language(names, F.col("doc.lang")), "hash", "counts")

    def documents(langs: np.ndarray, entries: tuple) -> np.ndarray:
        doc, buckets, _ = entries
        return np.r_[np.bincount(langs[doc] * BUCKETS + buckets, minlength=len(names) * BUCKETS), np.bincount(langs, minlength=len(names))]

    found = _totals(rows, len(names) * (BUCKETS + 1), documents)
    having, sizes = found[: -len(names)].reshape(-1, BUCKETS), found[-len(names) :]
    rarity = np.log((1 + sizes[:, None]) / (1 + having))
    centres = _first_centres(rows, rarity, topics)
    before = 0.0
    for _ in range(passes):
        weights = (centres * rarity[:, None]).transpose(0, 2, 1)

        def members(langs: np.ndarray, entries: tuple, weights: np.ndarray = weights) -> np.ndarray:
            doc, buckets, logs = entries
            values = logs * rarity[langs[doc], buckets]
            values /= np.sqrt(np.bincount(doc, values**2, len(langs)))[doc] + 1e-9
            place = langs * topics + _nearest(entries, langs, weights)
            return np.bincount(place[doc] * BUCKETS + buckets, np.rint(values * UNIT), centres.size)

        sums = _totals(rows, centres.size, members)
        centres = _unit(sums.reshape(centres.shape))
        likeness = float((sums.reshape(centres.shape) * centres).sum())  # of all documents to their centres
        if likeness < before * (1 + LEAST_GAIN):
            break
        before = likeness
    return dict(zip(names, (centres * rarity[:, None]).transpose(0, 2, 1)))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / (np.linalg.norm(rows, axis=-1, keepdims=True) + 1e-9)


def _first_centres(rows: DataFrame, rarity: np.ndarray, topics: int, starts: int = 8) -> np.ndarray:
    """Centres of a few different texts of each language, the best of several starts."""
    chosen = rows.groupBy("lang", F.pmod("hash", F.lit(CANDIDATES)).alias("slot")).agg(F.min("hash").alias("hash")).select("lang", "hash")
    texts = rows.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("counts").alias("counts"), F.count("*").alias("copies")).orderBy("lang", "hash").toArrow()
    langs, (doc, buckets, logs) = texts.column("lang").to_numpy(), _entries(texts.column("counts").to_pylist())
    vectors = np.zeros((len(langs), BUCKETS))
    vectors[doc, buckets] = logs
    vectors, rng = _unit(vectors * rarity[langs]), np.random.default_rng(0)
    found = np.zeros((len(rarity), topics, BUCKETS))
    for lang in np.unique(langs):
        own, copies, best = vectors[langs == lang], texts.column("copies").to_numpy()[langs == lang], -1.0
        for _ in range(starts):
            centres = np.zeros((topics, BUCKETS))
            for k in range(topics):  # texts far from the centres so far are likelier
                far = copies * np.maximum(1e-9, 1 - (own @ centres.T).max(axis=1))
                centres[k] = own[rng.choice(len(own), p=far / far.sum())]
            for _ in range(10):
                nearest = np.argmax(own @ centres.T, axis=1)
                centres = _unit(np.stack([copies[nearest == k] @ own[nearest == k] for k in range(topics)]))
            if (fit := copies @ (own @ centres.T).max(axis=1)) > best:
                best, found[lang] = fit, centres
    return found


def place_counted(counted: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc``, ``topic`` and ``n_words`` of documents whose words are counted already."""
    names, weights = list(model), np.stack(list(model.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                topic = _nearest(_entries(part.column("counts").to_pylist()), part.column("lang").to_numpy(), weights)
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(topic, pa.int32()), part.column("n_words")], ["doc", "topic", "n_words"])

    rows = counted.select("doc", _language(names, F.col("doc.lang")), "counts", "n_words")
    return rows.mapInArrow(run, rows.select("doc", F.lit(0).alias("topic"), "n_words").schema)


def with_topics(docs: DataFrame, model: dict[str, np.ndarray], keep: list[str], lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc``, a struct of the columns in ``keep``, ``topic`` and ``n_words``.

    The whole text is read. A null or empty text has no words and topic 0.
    """
    names, weights = list(model), np.stack(list(model.values()))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = _Bucket()
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                counts, sizes = zip(*[_counts(bucket, x.as_py()) for x in part.column("text")])
                topic = _nearest(_entries(counts), part.column("lang").to_numpy(), weights)
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(topic, pa.int32()), pa.array(sizes, pa.int64())], ["doc", "topic", "n_words"])

    rows = docs.select(F.struct(*keep).alias("doc"), _language(names, F.col(lang_col).cast("string")), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(of_batches, rows.select("doc", F.lit(0).alias("topic"), F.lit(0).cast("long").alias("n_words")).schema)
