"""Counting along time without comparing every pair: marks before a point, and how many intervals hold an instant.

Both are running sums over sorted times. A running sum over all rows would need one task for all of
them, so times are cut into buckets: a window sums inside each bucket, a second one over the small
table of bucket totals gives what came before it, and the two are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .sequence import shuffled_once

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def bucket_of(at: Column | str, width: int) -> Column:
    """The start of the bucket that holds a time in microseconds."""
    at = F.col(at) if isinstance(at, str) else at
    return at - F.pmod(at, F.lit(width))


def running_sum(events: DataFrame, keys: Sequence[str], value: str, order: Sequence, width: int) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the key's rows up to and including this one, by ``at`` and ``order``."""
    events = shuffled_once(events.withColumn("_bucket", bucket_of("at", width)), [*keys, "_bucket"])
    inside = Window.partitionBy(*keys, "_bucket").orderBy("at", *order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = events.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_sum"))
    buckets = buckets.select(*keys, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    summed = events.withColumn("_inside", F.sum(value).over(inside)).join(buckets, [*keys, "_bucket"])
    return summed.withColumn("total", F.col("_inside") + F.col("_before")).drop("_bucket", "_inside", "_before")


def marks_below(points: DataFrame, marks: DataFrame, keys: Sequence[str], width: int = HOUR_US) -> DataFrame:
    """Add ``below`` to each of ``points``: how many ``marks`` of its keys have a smaller ``at``.

    ``at`` is a whole number on both sides. Keys must not be null.
    """
    point = F.struct(*points.columns)
    rows = points.select(*keys, "at", F.lit(0).cast("long").alias("n"), point.alias("point"))
    counted = marks.groupBy(*keys, "at").agg(F.count(F.lit(1)).alias("n")).withColumn("point", F.lit(None).cast(rows.schema["point"].dataType))
    # At equal times points come first, so marks at the point itself do not count.
    summed = running_sum(rows.unionByName(counted), keys, "n", [F.col("point").isNull()], width)
    return summed.where(F.col("point").isNotNull()).select("point.*", F.col("total").alias("below"))


def hourly_load(intervals: DataFrame, who: str, start: str, end: str) -> DataFrame:
    """How many of ``who`` are inside one of their intervals in each UTC hour.

    Intervals hold both their ends, and those without times are left out. Returns hour,
    vehicles (distinct in the hour), peak (most at one instant), peak_at (the first such instant)
    and driving_us (time inside intervals). A long interval counts in every hour that it reaches.
    """
    first, last = F.unix_micros(start), F.unix_micros(end)
    hours = F.explode(F.sequence(bucket_of(first, HOUR_US), bucket_of(last, HOUR_US), F.lit(HOUR_US)))
    parts = intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    parts = parts.select(F.col(who).alias("who"), first.alias("a"), last.alias("b"), hours.alias("hour")).select(
        "who", "hour", F.greatest("a", "hour").alias("a"), F.least("b", F.col("hour") + HOUR_US).alias("b")
    )
    # Intervals that share an instant are one, or the instant would count twice.
    own = Window.partitionBy("who", "hour").orderBy("a", "b")
    reached = F.max("b").over(own.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("new", F.coalesce(F.col("a") > reached, F.lit(True)).cast("long"))
    parts = parts.withColumn("part", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    parts = parts.groupBy("who", "hour", "part").agg(F.min("a").alias("a"), F.max("b").alias("b"))

    sizes = parts.groupBy("hour").agg(
        F.count(F.when(F.col("part") == 1, 1)).alias("vehicles"), F.sum(F.col("b") - F.col("a")).alias("driving_us")
    )
    ends = F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("step")), F.struct((F.col("b") + 1).alias("at"), F.lit(-1).alias("step")))
    steps = parts.select("hour", F.inline(ends)).groupBy("hour", "at").agg(F.sum("step").alias("step"))
    levels = running_sum(steps, ["hour"], "step", [], MINUTE_US)
    peaks = levels.where(F.col("at") < F.col("hour") + HOUR_US).groupBy("hour").agg(
        F.max(F.struct(F.col("total"), (-F.col("at")).alias("at"))).alias("top")
    )
    return sizes.join(peaks, "hour").select(
        F.timestamp_micros("hour").alias("hour"), "vehicles", F.col("top.total").alias("peak"),
        F.timestamp_micros(-F.col("top.at")).alias("peak_at"), "driving_us",
    )
