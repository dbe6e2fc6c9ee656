"""Clean and mix a corpus: toxicity, quality, near-duplicates, benchmark passages, source mixture.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what its predecessor kept and ``sf_dir``
the folder of tables with labels and benchmark, and returns a DataFrame. ``run`` applies them in
order, keeping each result as Parquet on shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.llm import decontamination, mixing, quality, queries, simhash, toxicity
from runwatch.llm.storage import broadcast_if_small, stored
from runwatch.sources.tables import read_table


def row_key(docs: DataFrame) -> Column:
    """What tells a row from others, also where ids are missing or shared; only equal rows have one key.

    Keys are in order of doc_id, those of rows without one last.
    """
    content = [part for c in ("text", "lang", "source") if c in docs.columns for part in (F.isnull(c), F.col(c))]
    return F.struct(F.isnull("doc_id").alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64(*content).alias("content"))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the key of each row as its doc_id."""
    return docs.withColumn("doc_id", row_key(docs))


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` whose key is not among the doc_id of ``keys``."""
    keys = stored(keys.select(F.col("doc_id").alias("row_key")).distinct(), "rejected")
    return docs.withColumn("row_key", row_key(docs)).join(broadcast_if_small(keys), "row_key", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic under a lexicon learned from the labels."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    return without(docs, toxicity.toxicity(keyed(docs), toxicity.learn(docs, labels)).filter("predicted = 1"))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike the texts labelled good in their language."""
    good = docs.join(queries.trusted(spark, sf_dir), "doc_id", "left_semi")
    return without(docs, quality.quality_scores(keyed(docs), keyed(good)).filter("not accepted"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest doc_id of each near-duplicate group, once if its row is repeated."""
    groups = stored(simhash.near_duplicates(keyed(docs), words=4, distance=4), "groups")
    kept = without(docs, groups.filter("doc_id != component_id")).withColumn("row_key", row_key(docs))
    repeated = groups.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("row_key"))
    repeated = broadcast_if_small(stored(repeated, "repeated"))
    once = kept.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return kept.join(repeated, "row_key", "left_anti").unionByName(once).select(docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, word for word or slightly edited."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    found = decontamination.find_passages(keyed(docs), benchmark, queries.PHRASE_WORDS, queries.NEAR_WORDS)
    return without(docs, found)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks, one row a copy, numbered by the added ``copy``.

    Equal rows are taken equally often.
    """
    taken = mixing.mix(keyed(docs), queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_MOST)
    taken = taken.groupBy(F.col("doc_id").alias("row_key")).agg(F.max("copies").cast("int").alias("mix_copies"))
    taken = broadcast_if_small(stored(taken, "copies"))
    mixed = docs.withColumn("row_key", row_key(docs)).join(taken, "row_key").filter("mix_copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("mix_copies"))).alias("copy"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
