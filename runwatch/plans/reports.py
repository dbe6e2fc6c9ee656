"""Operational reports over readings, runs and the state tables.

All of them are grouped aggregations; Spark combines partial aggregates on each executor before
shuffling, so a very frequent group costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_text import variant_kind
from ..functions.payloads import BODY
from ..functions.times import utc_day
from ..operators.patterns import DRIVING, driving_label, is_critical, is_warning

LATE_AFTER_US = 3_600_000_000
QUANTILES = (0.5, 0.9, 0.99)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined records per source table and UTC day, with distinct keys and multi-line errors."""
    return quarantine.groupBy("source_table", utc_day("occurred_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("record_id").alias("distinct_records"),
        F.count(F.when(F.col("error_message").rlike("[\\r\\n]"), 1)).alias("multi_line"),
    )


def late_reading_counts(readings: DataFrame, late_after_us: int = LATE_AFTER_US) -> DataFrame:
    """Per UTC day of reading time: readings, those landed over an hour late, and the worst lag."""
    timed = readings.where(F.col("update_time").isNotNull() & F.col("ingested_at").isNotNull())
    lag = F.unix_micros("ingested_at") - F.unix_micros("update_time")
    return (
        timed.withColumn("lag_us", lag)
        .groupBy(utc_day("update_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("lag_us") > F.lit(late_after_us), 1)).alias("late"),
            F.max("lag_us").alias("max_lag_us"),
        )
    )


def approx_distinct_vehicles(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles per UTC day (HyperLogLog++), never above the day's readings.

    A relative standard deviation of 1% keeps each day within 5% of the exact count with
    overwhelming probability, while each group carries a sketch of a few kilobytes.
    """
    timed = readings.where(F.col("update_time").isNotNull())
    return timed.groupBy(utc_day("update_time").alias("day")).agg(
        F.least(F.approx_count_distinct("vin", rsd), F.count(F.lit(1))).alias("vehicles")
    )


def run_duration_quantiles(runs: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate duration quantiles per usage mode (relative rank error ``1/accuracy``)."""
    timed = runs.where(F.col("duration_us").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_mode = timed.groupBy("usage_mode").agg(
        F.percentile_approx("duration_us", qs, accuracy).alias("_values")
    )
    return per_mode.select(
        "usage_mode",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("duration_us"))),
    ).select("usage_mode", "q", F.col("duration_us").cast("bigint"))


def vehicle_run_stats(runs: DataFrame) -> DataFrame:
    """Per vehicle: runs, driving runs, total and longest driving time, critical and warning runs."""
    driving = F.col("usage_mode") == F.lit(DRIVING)
    return runs.groupBy("vin").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(driving, 1)).alias("driving_runs"),
        F.coalesce(F.sum(F.when(driving, F.col("duration_us"))), F.lit(0)).cast("bigint").alias("driving_us"),
        F.max(F.when(driving, F.col("duration_us"))).alias("longest_driving_us"),
        F.count(F.when(is_critical(), 1)).alias("critical"),
        F.count(F.when(is_warning(), 1)).alias("warning"),
    )


def daily_pattern_timeline(runs: DataFrame) -> DataFrame:
    """Critical and warning runs per UTC day of their end."""
    labelled = runs.withColumn("pattern_type", driving_label()).where(F.col("pattern_type").isNotNull())
    return labelled.groupBy(utc_day("end_time").alias("day"), "pattern_type").agg(
        F.count(F.lit(1)).alias("occurrence_count")
    )


def rows_to_json(df: DataFrame, key: str = "id") -> DataFrame:
    """``key, doc``: every row packed into one JSON object with all columns, nulls written as null.

    Timestamps are written as ISO-8601 text with zone and full microseconds.
    """
    doc = F.to_json(
        F.struct(*[F.col(c) for c in df.columns]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    return df.select(F.col(key), doc.alias("doc"))


def payload_key_profile(docs: DataFrame) -> DataFrame:
    """Key paths of well-shaped documents (``_doc`` Variant column): presence, nulls and JSON types.

    Paths are the document's top-level keys and the keys of ``contentJson.requestBody``.
    """
    top = F.try_variant_get(F.col("_doc"), "$", "map<string,variant>")
    body = F.try_variant_get(F.col("_doc"), BODY, "map<string,variant>")
    empty = F.array().cast("array<struct<key:string,value:variant>>")
    body_entries = F.transform(
        F.map_entries(body),
        lambda e: F.struct(
            F.concat(F.lit("contentJson.requestBody."), e["key"]).alias("key"), e["value"].alias("value")
        ),
    )
    entries = docs.select(
        F.inline(F.concat(F.coalesce(F.map_entries(top), empty), F.coalesce(body_entries, empty)))
    ).select(F.col("key").alias("key_path"), "value")
    typed = entries.select("key_path", variant_kind(F.col("value")).alias("kind"))
    return typed.groupBy("key_path").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("kind") == F.lit("null"), 1)).alias("nulls"),
        F.array_sort(F.collect_set("kind")).alias("value_types"),
    )


def detection_state_size(commits: DataFrame) -> DataFrame:
    """Committed batches and landing keys per detection and source table, to decide when to compact
    the landing table. Retried commits and keys shared by batches count once."""
    return commits.groupBy("detection", "source_table").agg(
        F.countDistinct("batch_id").alias("batches"), F.countDistinct("record_id").alias("keys")
    )
