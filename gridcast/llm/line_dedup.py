"""Passages that documents share, removed from all but the first: content-defined chunks of lines.

Only lines that stand in more than one document can be part of a shared passage. Runs of such lines are
cut into chunks where the hash of two neighbouring lines says so, where one of the two also stands without
the other, and around long lines. So a passage begins and ends alike whatever stands around it, and text
inserted before it doesn't shift its chunks. Chunks are joined again where an earlier document has both
lines together. Lines are compared byte by byte before their hashes stand for them, and chunks are compared
line by line. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import checkpointed

#: One in so many neighbouring lines is cut apart by its hash, which keeps chunks short.
CUT_ONE_IN = 4
#: A line of so many words is a chunk by itself.
LONG_LINE = 12

_LAST_ID = (1 << 63) - 1


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The values of ``keys`` that more than one document has, and how often they occur."""
    return rows.groupBy(*keys).agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"), F.count("*").alias("times")).where("first_doc < last_doc")


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def drop_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 30) -> DataFrame:
    """Remove passages of at least ``min_words`` words that a document with a smaller id has too.

    A passage is a run of whole lines; a single line counts if it is long enough. Returns all rows and
    columns of ``docs`` with a shorter text where passages went; a text that is nothing but shared
    passages becomes empty. The first document keeps its passages, also those that it repeats itself.
    Null texts stay null. Rows with one id are one document, and so are all rows without an id, which
    count as the last document.
    """
    doc, text = F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)), F.col(text_col)
    texts = docs.select(doc.alias("doc"), _text_key(text).alias("key"), text.alias("text"))
    rows = texts.select("doc", "key", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    words = F.when(F.trim("line") == "", 0).otherwise(F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    rows = rows.select("doc", "key", "pos", "line", F.xxhash64("line").alias("hash"), words.alias("words"))
    # Shared lines and chunks are stored before they are joined, as Spark splits a key that most rows have
    # only where both sides are dealt out for the join alone.
    chunks = _chunks(rows.select("doc", "key", "pos", "hash", "words").join(checkpointed(_shared_lines(rows)), "hash"))
    again = chunks.join(checkpointed(_shared(chunks, "lines").select("lines", "first_doc")), "lines")
    spans = _passages(again.where("doc > first_doc"), min_words)
    return _without(docs, doc, text, text_col, spans)


def _shared_lines(rows: DataFrame) -> DataFrame:
    """Hashes of lines that more than one document has and their ``times``, unless a different line has the same hash."""
    distinct = rows.groupBy("hash", "line").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"), F.count("*").alias("times"))
    ends = F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc")
    hashes = distinct.groupBy("hash").agg(F.count("*").alias("lines"), *ends, F.sum("times").alias("times"))
    return hashes.where("lines = 1 and first_doc < last_doc").select("hash", "times")


def _chunks(rows: DataFrame) -> DataFrame:
    """Chunks of neighbouring lines: ``doc``, ``key``, ``first`` and ``last`` line, ``words``, ``lines`` (hashes).

    ``joins`` tells whether an earlier document has the first line after the same line too.
    """
    order = Window.partitionBy("doc", "key").orderBy("pos")
    rows = rows.withColumn("before", F.lag(F.struct("pos", "hash", "words", "times")).over(order))
    rows = rows.where("before is null or before.pos < pos")  # a repeated row has each line twice
    long_line = (F.greatest("words", "before.words") >= LONG_LINE).alias("long")
    most = F.greatest("times", "before.times").alias("most")
    rows = checkpointed(rows.select("doc", "key", "pos", "hash", "words", long_line, most, F.expr("if(before.pos = pos - 1, before.hash, null)").alias("before")))
    together = checkpointed(_shared(rows.where("before is not null"), "before", "hash").select("before", "hash", "times", "first_doc"))
    rows = rows.join(together, ["before", "hash"], "left")
    cut = F.col("times").isNull() | (F.col("times") < F.col("most")) | F.col("long") | (F.pmod(F.xxhash64("before", "hash"), F.lit(CUT_ONE_IN)) == 0)
    rows = rows.withColumn("chunk", F.sum(cut.cast("int")).over(order))
    joins = F.coalesce(F.col("first_doc") < F.col("doc"), F.lit(False)).alias("joins")
    lines = F.sort_array(F.collect_list(F.struct("pos", "hash", joins)))
    grouped = rows.groupBy("doc", "key", "chunk").agg(F.min("pos").alias("first"), F.max("pos").alias("last"), F.sum("words").alias("words"), lines.alias("lines"))
    return checkpointed(grouped.select("doc", "key", "first", "last", "words", F.col("lines.hash").alias("lines"), F.col("lines")[0]["joins"].alias("joins")))


def _passages(chunks: DataFrame, min_words: int) -> DataFrame:
    """Join neighbouring chunks and keep those passages that are long enough, as ``spans`` of each document."""
    order = Window.partitionBy("doc", "key").orderBy("first")
    starts = F.coalesce(~F.col("joins") | (F.col("first") > F.lag("last").over(order) + 1), F.lit(True))
    runs = chunks.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order))
    runs = runs.groupBy("doc", "key", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("words").alias("words"))
    return runs.where(F.col("words") >= min_words).groupBy("doc", "key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _without(docs: DataFrame, doc: Column, text: Column, text_col: str, spans: DataFrame) -> DataFrame:
    rows = docs.select(F.struct(*docs.columns).alias("row"), doc.alias("doc"), _text_key(text).alias("key"), text.alias("text"))
    rows = rows.join(spans, ["doc", "key"], "left")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.exists("spans", lambda span: i.between(span["first"], span["last"])))
    shorter = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return rows.select(*[shorter.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
