"""Dashboard panels over the stored summary and the quarantine log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.patterns import CRITICAL_TYPE


def critical_total(summary: DataFrame) -> DataFrame:
    """Stat panel: the stored critical driving total; no row if the type never occurred."""
    return summary.where(F.col("pattern_type") == F.lit(CRITICAL_TYPE)).select("occurrence_count")


def distribution(summary: DataFrame) -> DataFrame:
    """Pie panel: every stored type with its count, nulls and zeros kept."""
    return summary.select(F.col("pattern_type").alias("metric"), F.col("occurrence_count").alias("value"))


def timeline(summary: DataFrame) -> DataFrame:
    """Time-series panel: one point per type at its last detection time, oldest first.

    The summary holds one row per type, so ranking it in one window partition is bounded by the
    number of pattern types.
    """
    order = Window.orderBy(F.col("last_detected_at").asc_nulls_last(), F.col("pattern_type"))
    return summary.select(
        F.col("last_detected_at").alias("time"),
        F.col("pattern_type").alias("metric"),
        F.col("occurrence_count").alias("value"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def recent_quarantine(quarantine: DataFrame, n: int = 10) -> DataFrame:
    """Table panel: the ``n`` newest quarantined records (a top-k, planned as one ordered take)."""
    return (
        quarantine.orderBy(
            F.col("occurred_at").desc_nulls_first(),
            F.col("record_id").desc_nulls_last(),
            F.col("id").desc(),
        )
        .limit(n)
        .select(F.col("occurred_at").alias("time"), "error_message", "record_id")
    )


def all_panels(summary: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Every entry of the four panels as ``panel, time, metric, value, record_id``."""
    panels = {
        "critical_total": critical_total(summary).withColumnRenamed("occurrence_count", "value"),
        "distribution": distribution(summary),
        "timeline": timeline(summary),
        "recent_quarantine": recent_quarantine(quarantine),
    }
    types = {"time": "timestamp", "metric": "string", "value": "bigint", "record_id": "bigint"}
    out = None
    for name, panel in panels.items():
        shown = [(F.col(c) if c in panel.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
        entries = panel.select(F.lit(name).alias("panel"), *shown)
        out = entries if out is None else out.unionByName(entries)
    return out
