"""Mixing sources to target sizes by systematic sampling.

Within a source every document expects the same number of copies. Its documents are laid out in
order of size, their expected copies are summed from the first on, a random offset is added, and a
document is emitted once for each whole number that its share crosses. The prefix sums are taken
over buckets first and inside each bucket then, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Buckets of size, each a sixteenth of a doubling wide, are cut into this many by a hash of the id.
SLICES = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Add to ``sources`` (source, source_size) the words that the mix should take of each.

    Sources in order of code points, null last, weigh as listed in ``weights``, over and over, and
    share ``share`` times all sizes. A target stops at ``most`` times its source's size, and what
    is above goes to the others by weight until none is above.
    """
    # One row a source: small beside the documents.
    order = Window.orderBy(F.col("source").isNull(), "source")
    listed = F.array(*(F.lit(float(w)) for w in weights))
    df = sources.withColumn("weight", listed[F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).cast("int")])
    # Sources reach their limit in the order of limit by weight. The first whose fair share of what
    # is left stays below its limit sets the level for itself and all after it; theirs are lower.
    df = df.withColumn("cap", F.col("source_size") * most)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    df = df.withColumn("level", level)
    fair = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(Window.partitionBy())
    return df.select(
        "source", "source_size", F.least("cap", F.coalesce(fair * F.col("weight"), F.col("cap"))).alias("target")
    )


def mix(docs: DataFrame, weights: list[int], share: float, most: float, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target (of the source, see
    ``source_targets``), copies and taken (words, repeats counted). Copies of one document differ
    by less than one from what it expects, so none is taken more than ``most`` times if that is a
    whole number. Null texts have no words. Sources without words have target 0 and take nothing.
    The offsets are hashes of ``seed`` and the source, so reruns agree; repeated rows are separate
    documents.
    """
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
    return placed(sized, weights, share, most, seed)


def placed(sized: DataFrame, weights: list[int], share: float, most: float, seed: int) -> DataFrame:
    """``mix`` for documents (doc_id, source, size) whose words are counted."""
    slot = F.struct(
        F.floor(F.log2(F.col("size") + 1) * 16).alias("width"), F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice")
    )
    sized = sized.withColumn("slot", slot)
    slots = sized.groupBy("source", "slot").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    sources = slots.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, most)
    # At most a few hundred thousand buckets a source, however many documents it has.
    in_source = Window.partitionBy("source").orderBy("slot")
    before = slots.select(
        F.col("source").alias("own_source"), F.col("slot").alias("own_slot"), (F.sum("n").over(in_source) - F.col("n")).alias("before")
    )
    targets = targets.withColumnRenamed("source", "target_source")
    before = before.join(targets, F.col("own_source").eqNullSafe(F.col("target_source"))).drop("target_source")
    same = F.col("source").eqNullSafe(F.col("own_source")) & (F.col("slot") == F.col("own_slot"))
    df = sized.join(before, same).drop("own_source", "own_slot")
    place = F.col("before") + F.row_number().over(Window.partitionBy("source", "slot").orderBy("size", "doc_id"))
    # Multiples of 2**-20 keep every product exact, so rounding never adds a copy.
    step = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0) * (1 << 20))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 20))
    df = df.withColumn("place", place).withColumn("step", step).withColumn("offset", offset)
    reached, left = (F.shiftright(n * F.col("step") + F.col("offset"), 20) for n in (F.col("place"), F.col("place") - 1))
    copies = reached - left
    return df.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
