"""Vehicles over both landing tables: current state, clean reading history and reading gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import utc_day
from ..operators.runs import MULTI_SOURCE_ORDER
from ..operators.sequence import chunked
from .landing import ts_literal

# Width of the cells in which gaps are ranked; one mode has at most (time span / width) cells.
GAP_CELL_US = 60_000_000
DEFAULT_MAX_GAP_US = 300_000_000


def fleet_status(readings: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """One row per vehicle heard from by ``as_of``: last reading, its mode and since when.

    ``readings`` needs ``vin, update_time, usage_mode, source_rank, id``. A vehicle has been in its
    mode since the last reading that differs from the one before it (two missing modes are the
    same). Readings are compared inside chunks of a vehicle's time, each of which is summed up in one
    row; comparing these rows finds the changes between chunks, so the readings are sorted only once.
    """
    at = ts_literal(as_of)
    rows, chunk, order = chunked(readings.where(F.col("update_time") <= at), ["vin"], "update_time", MULTI_SOURCE_ORDER)
    differs = (F.row_number().over(order) > 1) & ~F.col("usage_mode").eqNullSafe(F.lag("usage_mode").over(order))
    place = F.struct("update_time", *MULTI_SOURCE_ORDER)
    reading = F.struct("update_time", "usage_mode")
    chunks = rows.withColumn("_differs", differs).groupBy("vin", *chunk).agg(
        F.min_by(reading, place).alias("_first"),
        F.max_by(reading, place).alias("_last"),
        F.max(F.when(F.col("_differs"), F.col("update_time"))).alias("_changed"),
    )
    before = F.lag("_last").over(Window.partitionBy("vin").orderBy(*chunk))
    goes_on = before.isNotNull() & F.col("_first.usage_mode").eqNullSafe(before["usage_mode"])
    chunks = chunks.withColumn("_since", F.coalesce("_changed", F.when(~goes_on, F.col("_first.update_time"))))
    per_vehicle = chunks.groupBy("vin").agg(
        F.max_by("_last", F.struct(*chunk)).alias("_last"), F.max("_since").alias("mode_since")
    )
    return per_vehicle.select(
        "vin",
        F.col("_last.update_time").alias("last_seen"),
        F.col("_last.usage_mode").alias("usage_mode"),
        "mode_since",
        (F.unix_micros(at) - F.unix_micros("_last.update_time")).alias("silent_us"),
    )


def telemetry_history(readings: DataFrame) -> DataFrame:
    """One row per distinct reading, named by its first landing, with its number of landings.

    ``readings`` needs ``source_table, source_rank, id, ingested_at, payload`` and the decoded
    fields. Copies share their whole payload, so they meet by its SHA-256 digest and the text itself
    is never shuffled; copies landed on one executor merge before the shuffle.
    """
    landed = F.struct(
        F.col("ingested_at").isNull().alias("no_time"),
        "ingested_at",
        "source_rank",
        "id",
        "source_table",
        "vin",
        "update_time",
        "usage_mode",
        "speed",
        "voltage",
        "odometer",
    )
    first = (
        readings.select(F.sha2("payload", 256).alias("digest"), landed.alias("landed"))
        .groupBy("digest")
        .agg(F.min("landed").alias("first"), F.count(F.lit(1)).alias("landings"))
    )
    return first.select(
        "first.source_table",
        "first.id",
        utc_day("first.update_time").alias("day"),
        "first.vin",
        "first.update_time",
        "first.usage_mode",
        F.col("first.speed").alias("speed_kph"),
        F.col("first.voltage").alias("battery_voltage"),
        F.col("first.odometer").alias("odometer_km"),
        "landings",
    )


def write_history(history: DataFrame, path: str) -> None:
    """Write the history partitioned by ``day``, so that a read of one day opens only its files.

    The history is rebuilt whole from the landing tables, so a rerun replaces every reading; a
    rerun names a new ``path`` and readers switch to it once it is complete.
    """
    history.repartition("day", F.pmod(F.xxhash64("vin", "id"), F.lit(64))).write.mode("errorifexists").partitionBy(
        "day"
    ).parquet(path)


def reading_gap_profile(scanned: DataFrame, max_gap_us: int = DEFAULT_MAX_GAP_US) -> DataFrame:
    """Exact gap quantiles per usage mode between consecutive readings in the same mode.

    Equal gaps are counted first. They are then ranked inside one-minute cells whose totals are
    summed over the mode, so no task holds all gaps of a frequent mode.
    """
    gap = F.unix_micros("update_time") - F.unix_micros("prev_update_time")
    counted = (
        scanned.where(F.col("usage_mode") == F.col("prev_usage_mode"))
        .select("usage_mode", gap.alias("gap"))
        .where(F.col("gap").isNotNull())
        .groupBy("usage_mode", "gap")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("cell", F.expr(f"gap div {GAP_CELL_US}"))
    )
    by_mode = Window.partitionBy("usage_mode")
    earlier = by_mode.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        counted.groupBy("usage_mode", "cell")
        .agg(F.sum("n").alias("cell_n"))
        .select(
            "usage_mode",
            "cell",
            F.coalesce(F.sum("cell_n").over(earlier), F.lit(0)).alias("before"),
            F.sum("cell_n").over(by_mode).alias("total"),
        )
    )
    inside = Window.partitionBy("usage_mode", "cell").orderBy("gap").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("inside", F.sum("n").over(inside)).join(cells, on=["usage_mode", "cell"])
    share = (F.col("before") + F.col("inside")) * 100

    def quantile(percent: int):
        return F.min(F.when(share >= F.col("total") * percent, F.col("gap"))).alias(f"p{percent}_us")

    return ranked.groupBy("usage_mode").agg(
        F.sum("n").alias("gaps"),
        quantile(50),
        quantile(90),
        quantile(99),
        F.max("gap").alias("longest_us"),
        F.coalesce(F.sum(F.when(F.col("gap") > max_gap_us, F.col("n"))), F.lit(0)).alias("over_5min"),
    )
