"""From raw documents to a training mix: five stages, each over all documents that the one before kept.

``run`` reads the documents, applies the stages in order and returns the mix. What a stage returns is
written as Parquet to the shared folder and read again, so a stage is never computed twice and a lost
executor costs no more than one stage's tasks. A stage never fails on null texts, repeated rows or empty
tables; each says what it does with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.llm import jobs
from gridcast.session import new_workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labels in ``sf_dir``."""
    return jobs.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; every document stays, if need be with an empty text."""
    return jobs.without_shared_passages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    return jobs.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats the evaluation items in ``sf_dir``."""
    return jobs.clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target shares of the words."""
    return jobs.drawn_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents in ``sf_dir`` after all stages."""
    folder = new_workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
