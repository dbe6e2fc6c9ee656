"""Benchmark passages in training documents, found through a positional inverted index.

Only built-in DataFrame functions are used. A passage is a window of consecutive words of a
benchmark item. The index is a stored table of postings (word, document, position) of the rarest word
of each window, each with the words around it. Where a window's next rarest word stands at its
distance in those words, the two words' lists intersect, and the window's words are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.llm.storage import broadcast_if_small, stored

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Of a window's different words this share must stand near a proximity match.
NEAR_SHARE = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and all other characters beyond ASCII; A-Z in lower case."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NO_WORD)
    return F.filter(split, lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """(item_id, phrase): every distinct run of ``length`` words of each item (item_id, text).

    A shorter item is one phrase; one without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).filter("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    return items.select("item_id", "w", F.explode(starts).alias("start")).select(
        "item_id", F.slice("w", F.col("start"), F.lit(length)).alias("phrase")
    ).distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10, near: int = 0) -> DataFrame:
    """Where benchmark phrases occur in documents: doc_id, item_id, start (from 0), n (words), exact.

    With ``near`` above 0, proximity matches of whole windows count too: places where two of the phrase's
    three rarest words stand at most ``near`` words from their distance in the phrase, and four fifths of its
    words stand there, up to ``near`` words further on either side. ``exact`` tells which places hold
    the phrase itself. An item without an id takes part, with a null item_id.
    """
    phrases = benchmark_windows(benchmark, length)
    distinct = phrases.select("phrase").distinct().withColumn("phrase_id", F.xxhash64("phrase"))
    parsed = docs.select("doc_id", words(F.col("text")).alias("w"))

    # The number of occurrences of every benchmark word in all documents.
    vocabulary = stored(distinct.select(F.explode("phrase").alias("word")).distinct(), "benchmark-words")
    uses = parsed.select(F.explode("w").alias("word")).join(broadcast_if_small(vocabulary), "word", "left_semi")
    uses = vocabulary.join(uses.groupBy("word").agg(F.count("*").alias("uses")), "word", "left").fillna(0)

    # Pairs of each phrase's rarest words: the first two, and for proximity all pairs of the first three,
    # so that one of them may be missing.
    most = 3 if near else 2
    order = Window.partitionBy("phrase_id").orderBy("uses", "word", "offset")
    ranked = distinct.select("phrase_id", "phrase", F.posexplode("phrase").alias("offset", "word")).join(uses, "word")
    ranked = stored(ranked.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most).drop("uses"), "rarest-words")
    first = ranked.filter(F.col("place") < most)
    second = ranked.select(
        F.col("phrase_id").alias("of_phrase"), F.col("place").alias("place_2"), F.col("offset").alias("offset_2"), F.col("word").alias("word_2")
    )
    pairs = first.join(second, (F.col("phrase_id") == F.col("of_phrase")) & (F.col("place_2") > F.col("place")), "left")

    # The index: postings of the rarest words, each with the words around it that a phrase can cover.
    reach = length - 1 + near
    postings = parsed.select("doc_id", "w", F.posexplode("w").alias("position", "word"))
    postings = postings.join(broadcast_if_small(first.select("word").distinct()), "word", "left_semi").select(
        "word", "doc_id", "position", F.least("position", F.lit(reach)).alias("lead"),
        F.slice("w", F.greatest(F.col("position") - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("around"),
    )
    postings = stored(postings, "postings")
    # Shifted by the offsets in the phrase, the rarest word's postings meet the next word's.
    start = F.col("lead") - F.col("offset")
    other = start + F.col("offset_2")
    low = F.greatest(other - near, F.lit(0))
    meets = F.array_contains(F.slice("around", low + 1, F.greatest(other + near + 1 - low, F.lit(0))), F.col("word_2"))
    exact = (start >= 0) & (F.slice("around", F.greatest(start, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    first_word = F.greatest(start - near, F.lit(0))
    region = F.slice("around", first_word + 1, F.greatest(start + length + near - first_word, F.lit(0)))
    shared = F.size(F.array_intersect("phrase", region)) >= NEAR_SHARE * F.size(F.array_distinct("phrase"))
    close = F.lit(False) if near == 0 else (F.size("phrase") == length) & F.col("word_2").isNotNull() & shared
    found = postings.join(pairs, "word")
    found = found.filter((F.col("word_2").isNull() | meets) & (exact | close)).select(
        "doc_id", "phrase", (F.col("position") - F.col("offset")).alias("start"), F.size("phrase").alias("n"), exact.alias("exact")
    )
    return found.join(phrases, "phrase").select("doc_id", "item_id", "start", "n", "exact")


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, near: int = 2) -> DataFrame:
    """How much of each document is benchmark text.

    Returns doc_id, n_words, n_hit (words inside an occurrence of a phrase of ``length`` words),
    items (ids of the items they come from, sorted), contaminated, and near_items (ids of items with a
    proximity match, see ``find_passages``, and no exact one). A null text has no words. Documents are
    told apart by id and text, so those without an id or with a shared one are judged each by itself.
    An item without an id contaminates without being listed.
    """
    own = F.struct(F.isnull("doc_id").alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    docs = docs.select(own.alias("doc_id"), "text")
    places = stored(find_passages(docs, benchmark, length, near).distinct(), "passages")
    found, close = places.filter("exact"), places.filter("not exact")
    # Starts of one document in order: each adds the words that earlier phrases did not reach.
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("doc_id", "start").agg(F.max("n").alias("n"))
    end = F.col("start") + F.col("n")
    reached = F.greatest(F.col("start"), F.coalesce(F.max(end).over(before), F.lit(0)))
    hits = starts.select("doc_id", F.greatest(end - reached, F.lit(0)).alias("new"))
    hits = hits.groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    items = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    rows = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    rows = rows.join(hits.join(items, "doc_id"), "doc_id", "left")
    rows = rows.join(close.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("close")), "doc_id", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    none = F.array().cast("array<string>")
    exact_items = F.coalesce("items", none)
    return rows.select(
        F.col("doc_id.id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), exact_items.alias("items"), (n_hit > 0).alias("contaminated"),
        F.array_except(F.coalesce("close", none), exact_items).alias("near_items"),
    )
