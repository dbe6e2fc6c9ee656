"""Each operator applied with production parameters to the tables below a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.llm import (
    clustering, decontamination, language, license_texts, licenses, mixing, neighbours, quality, simhash, tokens, toxicity, warc,
    whitening,
)
from runwatch.session import scratch_path
from runwatch.sources.tables import read_table

MIX_WEIGHTS, MIX_SHARE, MIX_MOST = [5, 2, 1], 1.5, 2.0
PHRASE_WORDS, NEAR_WORDS = 10, 2


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector, to judge an embedding by its neighbourhoods."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled good, and whether it passes."""
    return quality.quality_scores(read_table(spark, root, "documents"), trusted(spark, root))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC files and list what reading them back gives for each page."""
    return warc.archive_pages(read_table(spark, root, "pages"), scratch_path(spark, "llm-archives"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), words=4, distance=4)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training to measure accuracy."""
    docs = read_table(spark, root, "documents")
    held_out = id_checksum(F.col("doc_id")) % 4 == 2
    model = language.train(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return language.identify(docs, model).withColumn("held_out", held_out)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2048 tokens and where they would be cut.

    ``tokenizer_dir`` holds word_bpe_49k.json; by default the environment variable TOKENIZER_DIR names it.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    return tokens.within_budget(tokens.prefix_counts(read_table(spark, root, "documents"), tokenizer), limit=2048)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often a training mix takes each document so that its sources reach their target sizes."""
    return mixing.mix(read_table(spark, root, "documents"), MIX_WEIGHTS, MIX_SHARE, MIX_MOST)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning to measure accuracy."""
    docs = read_table(spark, root, "documents")
    held_out = id_checksum(F.col("doc_id")) % 5 == 0
    labels = read_table(spark, root, "labels").filter(~held_out).select("doc_id", "toxic")
    return toxicity.toxicity(docs, toxicity.learn(docs, labels)).withColumn("held_out", held_out)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is text of the benchmark, and of which items."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), PHRASE_WORDS, NEAR_WORDS)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "near_items",
    )


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 16 directions of largest variance, scaled to unit variance."""
    return whitening.whiten(read_table(spark, root, "embeddings"), components=16)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which licenses every document names or quotes, to keep or drop it by its terms."""
    known = license_texts.PHRASES + license_texts.templates()
    found = licenses.find_licenses(read_table(spark, root, "documents"), [text for _, text in known])
    label = F.array(*(F.lit(label) for label, _ in known))
    named = F.filter("found", lambda place: place["template"] < len(license_texts.PHRASES))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: label[p["template"]]))), ",")

    starts = F.transform(named, lambda place: place["start"])
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda place: place["similarity"])), F.lit(0.0)).alias("score"),
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with how tight each cluster and the whole clustering is."""
    assigned, centroids = clustering.cluster(read_table(spark, root, "embeddings"), clusters=16, rounds=3, components=64)
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("n")).collect()
    total = fitting(sum(int(row["n"]) for row in sums))
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centroids]
    rows = [(row["cluster"], fitting(int(row["n"])), total, digests[row["cluster"]]) for row in sums]
    kind = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return assigned.join(F.broadcast(spark.createDataFrame(rows, kind)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def fitting(n: int) -> int | None:
    """``n`` if it fits into 64 bits."""
    return n if n < 1 << 63 else None


def trusted(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents labelled good."""
    return read_table(spark, root, "labels").filter("quality = 1").select("doc_id")


def id_checksum(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary"))
