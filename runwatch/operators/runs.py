"""State runs: maximal sequences of one vehicle's consecutive readings in one usage mode.

Readings of a vehicle are ordered by ``update_time`` ascending with nulls last, then by the
landing key (and, across landing tables, by source table first). A reading starts a new run when
it is the vehicle's first, when either it or the previous reading has a null mode, or when the
modes differ (exact text). With ``max_gap_us`` a reading also starts a run when both it and the
previous reading have times and it is strictly more than ``max_gap_us`` later. Runs whose mode
is null are dropped after numbering, so a null mode splits a run.

Readings with no time still take part in ordering and numbering, but do not move a run's start
or end. Gaps never split a run unless ``max_gap_us`` is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .sequence import DEFAULT_CHUNK_US, chunked, sequence_scan

VEHICLE = ("vin",)
LANDING_ORDER = ("id",)
MULTI_SOURCE_ORDER = ("source_rank", "id")


def state_change(max_gap_us: int | None = None):
    """The change test between a reading and its predecessor, as a scan ``change`` function."""

    def change(cur, prev) -> Column:
        same_mode = cur("usage_mode").isNotNull() & prev("usage_mode").isNotNull() & (
            cur("usage_mode") == prev("usage_mode")
        )
        changed = ~same_mode
        if max_gap_us is not None:
            gap = F.unix_micros(cur("update_time")) - F.unix_micros(prev("update_time"))
            changed = changed | F.coalesce(gap > F.lit(int(max_gap_us)), F.lit(False))
        return changed

    return change


def scan_readings(
    readings: DataFrame,
    keys: Sequence[str] = VEHICLE,
    tiebreak: Sequence[str] = LANDING_ORDER,
    max_gap_us: int | None = None,
    extra_carry: Sequence[str] = (),
    chunk_us: int = DEFAULT_CHUNK_US,
) -> DataFrame:
    """Add ``seq``, ``prev_usage_mode``, ``prev_update_time``, ``changed`` and ``run_no``.

    ``keys`` name one independent sequence (the vehicle, plus a batch column when runs must not
    cross batches). Extra carried columns get a ``prev_`` column too.
    """
    return sequence_scan(
        readings,
        keys=keys,
        time_col="update_time",
        tiebreak=tiebreak,
        carry=["usage_mode", "update_time", *extra_carry],
        change=state_change(max_gap_us),
        chunk_us=chunk_us,
    )


def with_durations(runs: DataFrame) -> DataFrame:
    """``duration_us`` (end minus start in microseconds, null without times) and
    ``duration_min`` (fractional minutes)."""
    duration = F.unix_micros("end_time") - F.unix_micros("start_time")
    return runs.withColumn("duration_us", duration).withColumn(
        "duration_min", F.col("duration_us") / F.lit(60_000_000.0)
    )


def state_runs(
    readings: DataFrame,
    keys: Sequence[str] = VEHICLE,
    tiebreak: Sequence[str] = LANDING_ORDER,
    max_gap_us: int | None = None,
    chunk_us: int = DEFAULT_CHUNK_US,
) -> DataFrame:
    """Runs with durations, from readings (``vin, id, update_time, usage_mode`` at least).

    Gives ``keys..., run_no, usage_mode, start_time, end_time, reading_count`` and durations for
    each run with a mode. Each chunk of a vehicle's readings is collapsed to runs first, and only
    those are joined with what came before.
    """
    keys, change = list(keys), state_change(max_gap_us)
    rows, chunk_cols, local = chunked(readings, keys, "update_time", tiebreak, chunk_us)
    starts = change(F.col, lambda c: F.lag(c).over(local))
    rows = rows.withColumn("_part", F.sum(starts.cast("long")).over(local.rowsBetween(Window.unboundedPreceding, 0)))
    # A run of readings without a mode has no reading that counts.
    parts = rows.groupBy(*keys, *chunk_cols, "_part").agg(
        F.max("usage_mode").alias("usage_mode"),
        F.min("update_time").alias("start_time"),
        F.max("update_time").alias("end_time"),
        F.count("usage_mode").alias("reading_count"),
    )
    # A shuffle of their own lets the summary and the join below read the parts without sorting the
    # readings twice. In the order of the readings' shuffle it would be dropped as superfluous.
    parts = parts.repartition(*chunk_cols, *keys)

    part = F.struct("usage_mode", "start_time", "end_time", "reading_count")
    chunks = parts.groupBy(*keys, *chunk_cols).agg(
        F.max("_part").alias("_parts"), F.min_by(part, "_part").alias("_first"), F.max_by(part, "_part").alias("_last")
    )
    by_key = Window.partitionBy(*keys).orderBy(*chunk_cols)
    last = F.lag("_last").over(by_key)
    first_value = {"usage_mode": F.col("_first.usage_mode"), "update_time": F.col("_first.start_time")}
    last_value = {"usage_mode": last["usage_mode"], "update_time": last["end_time"]}
    chunks = chunks.withColumn("_continues", (~change(first_value.get, last_value.get)).cast("long"))
    so_far = F.sum(F.col("_parts") - F.col("_continues")).over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    chunks = chunks.select(*keys, *chunk_cols, (so_far - F.col("_parts")).alias("_before"))

    runs = parts.join(chunks, on=[*keys, *chunk_cols]).groupBy(*keys, (F.col("_before") + F.col("_part")).alias("run_no"))
    runs = runs.agg(
        F.max("usage_mode").alias("usage_mode"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("reading_count").alias("reading_count"),
    )
    return with_durations(runs.where(F.col("reading_count") > 0))
