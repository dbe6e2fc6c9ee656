"""The running pattern summary and per-batch run metrics.

The summary has one row per pattern type. Adding a batch is a full outer join of the stored rows
with the batch's counts on the exact type text: new types are inserted with both timestamps at
``as_of``, matched types add the batch count (a stored null stays null) and take ``as_of``, and
types absent from the batch keep every value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import readings as usable_readings
from ..operators.patterns import driving_pattern_counts
from ..operators.runs import state_runs
from .landing import ts_literal

SUMMARY_COLUMNS = ("pattern_type", "occurrence_count", "last_detected_at", "updated_at")


def add_to_summary(summary: DataFrame, added: DataFrame) -> DataFrame:
    """The summary after adding ``added`` (``pattern_type, added_count, detected_at``).

    Types only in ``added`` are inserted with both timestamps at ``detected_at``; types in both
    add the count (a stored null stays null) and take ``detected_at``; other stored rows keep
    every value. Both sides hold one row per pattern type, so the join is bounded by the types.
    """
    stored = summary.select(*SUMMARY_COLUMNS).withColumn("_stored", F.lit(True))
    joined = stored.join(added, on="pattern_type", how="full")
    produced = F.col("added_count").isNotNull()
    count = (
        F.when(produced & F.col("_stored").isNull(), F.col("added_count"))
        .when(produced, F.col("occurrence_count") + F.col("added_count"))
        .otherwise(F.col("occurrence_count"))
    )
    return joined.select(
        "pattern_type",
        count.cast("bigint").alias("occurrence_count"),
        F.when(produced, F.col("detected_at")).otherwise(F.col("last_detected_at")).alias("last_detected_at"),
        F.when(produced, F.col("detected_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def upsert(summary: DataFrame, counts: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The new summary after adding one batch's ``counts`` (``pattern_type, occurrence_count``)."""
    added = counts.groupBy("pattern_type").agg(F.sum("occurrence_count").alias("added_count"))
    return add_to_summary(summary, added.withColumn("detected_at", ts_literal(as_of)))


def run_metrics(decoded: DataFrame) -> DataFrame:
    """Per batch (``batch_start`` column): records, quarantined, readings and counted pattern runs.

    Readings are the records that pass every check; their vehicle, mode or time may still be null.
    ``started_at`` and ``ended_at`` are the processing time of this run.
    """
    batched = decoded.where(F.col("batch_start").isNotNull())
    sizes = batched.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("error_code").isNotNull(), 1)).alias("quarantined"),
        F.count(F.when(F.col("error_code").isNull(), 1)).alias("readings"),
    )
    readings = usable_readings(batched).select("id", "vin", "update_time", "usage_mode", "batch_start")
    runs = driving_pattern_counts(state_runs(readings, keys=("batch_start", "vin")), by=("batch_start",))
    pattern_runs = runs.groupBy("batch_start").agg(F.sum("occurrence_count").alias("pattern_runs"))
    now = F.current_timestamp()
    return sizes.join(pattern_runs, on="batch_start", how="left").select(
        "batch_start",
        "records",
        "quarantined",
        "readings",
        F.coalesce(F.col("pattern_runs"), F.lit(0)).cast("bigint").alias("pattern_runs"),
        now.alias("started_at"),
        now.alias("ended_at"),
    )
