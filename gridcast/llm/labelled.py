"""Classifiers of documents: a bounded sample to fit on, and scores for all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of a text from which classifiers still learn. All texts are scored, however long.
MOST_BYTES = 1 << 17


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, id_col: str = "doc_id", text_col: str = "text", most_bytes: int = MOST_BYTES) -> DataFrame:
    """Texts (``text``, UTF-8) and labels (``label``, 0 or 1) of about ``per_class`` documents of each label.

    Texts of more than ``most_bytes`` are not learned from, and of rows that share an id one is, so neither
    long texts nor repeated rows make the sample larger.

    ``labels`` holds ids and a label column; rows with a null id or label are left out, and an id
    with both labels counts for both. Documents are drawn by a hash of their id, so the same ones
    are drawn again. As no more than about twice ``per_class`` ids are drawn, they are broadcast, and
    the documents stay where they are.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    limits = {label: per_class / n for label, n in known.groupBy("label").count().collect()}
    drawn = known.where(share < F.when(F.col("label") == 1, limits.get(1, 0.0)).otherwise(limits.get(0, 0.0)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where(F.coalesce(F.octet_length("text"), F.lit(0)) <= most_bytes)
    one_each = texts.join(F.broadcast(drawn), "id").groupBy("id", "label").agg(F.max_by("text", F.xxhash64("text")).alias("text"))
    return one_each.select("text", "label")


def with_scores(docs: DataFrame, model, keep: list[str], text_col: str = "text") -> DataFrame:
    """Score whole texts with a fitted model (any object with ``score``, a few megabytes at most).

    Returns one row per document: ``doc``, a struct of the columns named in ``keep``, and ``score``,
    from 0 to 1. Null texts count as empty, and an empty text gets the score of no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*keep).alias("doc"), F.col(text_col).cast("binary").alias("text"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score([text.as_py() for text in batch.column("text")])
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(np.asarray(score, float))], ["doc", "score"])

    schema = rows.select("doc", F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(of_batches, schema)
