"""The shipped duration rule and the pattern counts built on runs.

A driving run is *critical* when it lasts strictly more than 10 minutes and a *warning* when it
lasts more than 3 and at most 10 minutes; exactly 3 minutes is nothing and the two never overlap.
Durations are compared as integer microseconds. Counts are of runs, not vehicles, and a zero
count gives no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pattern types and thresholds of the shipped driving rule.
DRIVING = "DRIVING"
CRITICAL_TYPE = "DRIVING_CRITICAL_10MIN"
WARNING_TYPE = "DRIVING_WARNING_3MIN"
CRITICAL_OVER_US = 600_000_000
WARNING_OVER_US = 180_000_000

INACTIVE = "INACTIVE"
INACTIVE_TYPE = "INACTIVE_WARNING_48H"
INACTIVE_OVER_US = 172_800_000_000

SPEED_TYPE = "SPEED_VIOLATION"
VOLTAGE_TYPE = "VOLTAGE_DROP"


def is_critical(mode: str = "usage_mode", duration: str = "duration_us") -> Column:
    """A driving run lasting strictly more than 10 minutes."""
    runs_mode, duration = F.col(mode), F.col(duration)
    return (runs_mode == F.lit(DRIVING)) & (duration > F.lit(CRITICAL_OVER_US))


def is_warning(mode: str = "usage_mode", duration: str = "duration_us") -> Column:
    """A driving run lasting more than 3 and at most 10 minutes."""
    runs_mode, duration = F.col(mode), F.col(duration)
    return (runs_mode == F.lit(DRIVING)) & (duration > F.lit(WARNING_OVER_US)) & (duration <= F.lit(CRITICAL_OVER_US))


def driving_label() -> Column:
    """The shipped rule's pattern type for a run, or null when the run is neither."""
    return F.when(is_critical(), F.lit(CRITICAL_TYPE)).when(is_warning(), F.lit(WARNING_TYPE))


def critical_runs(runs: DataFrame) -> DataFrame:
    """Runs the shipped rule counts as critical."""
    return runs.where(is_critical())


def warning_runs(runs: DataFrame) -> DataFrame:
    """Runs the shipped rule counts as warnings."""
    return runs.where(is_warning())


def driving_pattern_counts(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., pattern_type, occurrence_count`` for labelled runs; zero counts give no row."""
    labelled = runs.where(F.col("usage_mode") == F.lit(DRIVING)).withColumn("pattern_type", driving_label())
    return (
        labelled.where(F.col("pattern_type").isNotNull())
        .groupBy(*by, "pattern_type")
        .agg(F.count(F.lit(1)).alias("occurrence_count"))
    )


def single_count(rows: DataFrame, pattern_type: str, by: Sequence[str] = ()) -> DataFrame:
    """One ``by..., pattern_type, occurrence_count`` row counting ``rows``, or none if there are none."""
    return (
        rows.groupBy(*by).agg(F.count(F.lit(1)).alias("occurrence_count"))
        .where(F.col("occurrence_count") > 0)
        .select(*by, F.lit(pattern_type).alias("pattern_type"), "occurrence_count")
    )


def inactive_48h(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Inactive runs longer than 48 hours, counted as ``INACTIVE_WARNING_48H``."""
    rows = runs.where((F.col("usage_mode") == F.lit(INACTIVE)) & (F.col("duration_us") > F.lit(INACTIVE_OVER_US)))
    return single_count(rows, INACTIVE_TYPE, by)


def speed_violation(readings: DataFrame, limit_kph: float = 130.0, by: Sequence[str] = ()) -> DataFrame:
    """Readings whose numeric ``speed`` is strictly above ``limit_kph``, counted once each."""
    rows = readings.where(F.col("speed") > F.lit(float(limit_kph)))
    return single_count(rows, SPEED_TYPE, by)


def voltage_drop(scanned: DataFrame, limit_volts: float = 0.5, by: Sequence[str] = ()) -> DataFrame:
    """Pairs of consecutive readings whose voltage falls by strictly more than ``limit_volts``.

    ``scanned`` must carry ``voltage`` and ``prev_voltage`` (a scan with ``voltage`` carried).
    The drop is computed on exact decimals, so 12.6 to 12.1 is a drop of exactly 0.5; values too
    large for them, such as a sensor's fault value, are compared as doubles.
    """
    before, now = F.col("prev_voltage"), F.col("voltage")
    exact = before.try_cast("decimal(38,18)") - now.try_cast("decimal(38,18)")
    over = F.coalesce(exact > F.lit(str(limit_volts)).cast("decimal(38,18)"), before - now > F.lit(float(limit_volts)))
    rows = scanned.where(over)
    return single_count(rows, VOLTAGE_TYPE, by)
