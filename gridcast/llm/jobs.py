"""Jobs that apply the corpus operators to the tables of a folder, with production settings.

Each takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm import decontamination, language_model, line_dedup, main_text, mixing, quality, simhash, token_counts, topics, toxicity, url_filter, vector_search
from gridcast.llm.labelled import with_scores


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and the smallest document id it is linked to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats evaluation items, and which items."""
    found = decontamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), ["doc_id"])
    items = F.col("found.items")
    return found.select(
        "doc.doc_id",
        "found.n_words",
        decontamination.hit_words(F.col("found")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("found")).alias("contaminated"),
    )


#: Production settings of the classifiers: documents of each label that a model is fitted on at most.
TRAINING_DOCUMENTS = 6000


def _held_out() -> Column:
    """Documents whose labels are never learned from: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    rows = scored.select("doc.*", "score")
    return rows.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, by a model of the labelled documents that aren't held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.fit(docs, labels.where(~_held_out()), per_class=TRAINING_DOCUMENTS)
    return _predictions(with_scores(docs, model, ["doc_id"]), 0.5)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is worth keeping, by a model of the labelled documents that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit(docs, _table(spark, tables_dir, "labels").where(~_held_out()), per_class=TRAINING_DOCUMENTS)
    return _predictions(with_scores(docs, model, ["doc_id"]), quality.THRESHOLD)


def documents_without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents; passages of 30 words or more that an earlier document has too are gone."""
    return line_dedup.drop_shared_passages(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, by the vocabulary in the folder that TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), ranks).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = main_text.extract_main_text(_table(spark, tables_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


#: Target shares of words. Topics come half-way closer to equal shares.
MIX = {"lang": {"en": 0.5, "de": 0.15, "fr": 0.15, "es": 0.15}, "topic": 0.5}
#: Sources come half-way closer to equal shares too, and none should have a larger share of the mix.
MOST_OF_A_SOURCE = 0.2
#: Rare combinations gain no more than this factor, so that a fifth of all words stay in the mix at least.
MOST_GAIN = 5.0


def _mixture(placed: DataFrame, counted: DataFrame, model: dict, text_hash: Column) -> DataFrame:
    """Documents with a ``topic`` and ``n_words`` (``doc``), their ``probability`` and whether they are ``drawn`` for the mix."""
    margins = {"topic": F.col("topic"), "lang": F.col("doc.lang")}
    sources = mixing.Sources(F.col("doc.source"), power=0.5, cap=MOST_OF_A_SOURCE)
    mixed = mixing.with_probabilities(placed, margins, MIX, F.col("n_words"), MOST_GAIN, topics.place_counted(counted, model), sources)
    drawn = mixing.is_drawn(F.col("probability"), F.col("doc.doc.doc_id"), text_hash)
    return mixed.select("doc.*", "probability", drawn.alias("drawn"))


def mixture(docs: DataFrame) -> DataFrame:
    """Each whole document (``doc``) with its ``topic``, ``n_words``, ``probability`` and whether it is ``drawn``."""
    counted = topics.count_words(docs, ["lang", "source"])
    model = topics.fit_topics(counted, sorted(MIX["lang"]))
    return _mixture(topics.with_topics(docs, model, docs.columns), counted, model, F.xxhash64("doc.doc.text"))


def mixing_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability in a mix of set shares of sources, languages and topics, and whether it is drawn."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source", F.xxhash64("text").alias("text_hash"))
    counted = topics.count_words(docs, ["doc_id", "lang", "source", "text_hash"])
    model = topics.fit_topics(counted, sorted(MIX["lang"]))
    found = _mixture(topics.place_counted(counted, model), counted, model, F.col("doc.doc.text_hash"))
    return found.select("doc.doc_id", "doc.source", "doc.lang", "topic", "n_words", "probability", "drawn")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of up to five words in a row, of six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = language_model.score_documents(_table(spark, tables_dir, "documents"), F.coalesce(~held_out, F.lit(True)))
    return found.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: Hosts (with their subdomains) and beginnings of paths, and whether pages there are blocked.
URL_RULES = [("net", "/", True), ("example.net", "/en/", False), ("example.com", "/de/", True), ("org", "/fr/", False)]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule. URLs that no rule fits are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, block boolean")
    found = url_filter.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return found.select("row.page_id", "host", "path", "rule", F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict"))


URL_VERDICTS_SQL = r"""
WITH urls AS (
  SELECT page_id,
    translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages
)
SELECT page_id, host, path,
  CASE
    WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
    WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
    WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
    WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/'
  END AS rule,
  CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM urls
"""


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality classifier, fitted on labels that aren't held out, doesn't reject."""
    scored = with_scores(docs, quality.fit(docs, labels.where(~_held_out()), per_class=TRAINING_DOCUMENTS), docs.columns)
    return scored.where(F.col("score") >= quality.THRESHOLD).select("doc.*")


def without_shared_passages(docs: DataFrame) -> DataFrame:
    """All documents, each shared passage in its first document only; ``n_chars`` follows the text."""
    length = F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    return line_dedup.drop_shared_passages(docs).withColumn("n_chars", length)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id (null: last); a row for each."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    first = F.min(F.struct(F.col("id").isNull().alias("lacking"), "id", "text_hash"))
    kept = groups.groupBy("group").agg(first.alias("first")).select("first.id", "first.text_hash")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").cast("long").alias("own"), F.xxhash64("text").alias("text_hash"))
    rows = rows.join(kept, F.col("own").eqNullSafe(F.col("id")) & (rows["text_hash"] == kept["text_hash"])).select("doc", "id", kept["text_hash"])
    again = F.row_number().over(Window.partitionBy("id", "text_hash").orderBy("id"))
    return rows.withColumn("again", again).where("again = 1").select("doc.*")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated by evaluation items."""
    found = decontamination.find_passages(docs, benchmark, docs.columns)
    return found.where(~decontamination.is_contaminated(F.col("found"))).select("doc.*")


def drawn_documents(docs: DataFrame) -> DataFrame:
    """The documents drawn for the mix, with the ``topic`` and ``probability`` that they were drawn by."""
    found = mixture(docs).where("drawn")
    own = [c for c in ("topic", "n_words", "probability") if c not in docs.columns]
    return found.select("doc.*", *own)
