"""Hosting user-written pandas rules next to the native ones.

A user rule is a plain function ``rule(readings: pandas.DataFrame) -> list[dict]`` returning rows
with ``pattern_type`` and ``occurrence_count``, written against the columns ``id`` (landing
key), ``vin``, ``updateTime`` (a pandas timestamp), ``usageModeName`` and ``raw_id``.

Rules run inside ``groupBy(...).applyInPandas``. A group holds every reading of a set of
vehicles (vehicles hashed into ``buckets``) for one UTC ``period`` (a day by default, or an
hour), so no group grows with a vehicle's whole history: rules see whole periods of whole
vehicles, and their counts must add up across groups. Each rule runs in its own ``try`` per
group; a rule that fails anywhere is reported as an error row and contributes no counts at all,
while the other rules still count. A result without the two count columns is a failure too.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc_start

HOST_SCHEMA = "rule string, pattern_type string, occurrence_count long, error string"
DEFAULT_BUCKETS = 64
# Lengths, in seconds, of the periods whose readings a rule sees together.
PERIODS = {"day": 86_400, "hour": 3_600}

UserRule = Callable[[pd.DataFrame], list]


def host_rules(
    readings: DataFrame, rules: dict[str, UserRule], buckets: int = DEFAULT_BUCKETS, period: str = "day"
) -> DataFrame:
    """``rule, pattern_type, occurrence_count, error`` for every user rule over ``readings``.

    ``readings`` needs ``id, vin, update_time, usage_mode`` (and optionally ``raw_id``).
    Successful rules give summed counts with a null error; a failed rule gives one row with its
    first error message and no counts.
    """
    named = dict(rules)

    def run_group(pdf: pd.DataFrame) -> pd.DataFrame:
        frame = pd.DataFrame(
            {
                "id": pdf["id"],
                "vin": pdf["vin"],
                "updateTime": pd.to_datetime(pdf["update_time"]),
                "usageModeName": pdf["usage_mode"],
                "raw_id": pdf["raw_id"] if "raw_id" in pdf else None,
            }
        )
        out = []
        for name, rule in named.items():
            try:
                rows = rule(frame.copy())
                for row in rows or []:
                    if "pattern_type" not in row or "occurrence_count" not in row:
                        raise ValueError("rule output lacks pattern_type or occurrence_count")
                rows = [(name, str(r["pattern_type"]), int(r["occurrence_count"]), None) for r in rows or []]
                out.extend(rows)
            except Exception as err:
                out.append((name, None, None, f"{type(err).__name__}: {err}"))
        return pd.DataFrame(out, columns=["rule", "pattern_type", "occurrence_count", "error"])

    cols = ["id", "vin", "update_time", "usage_mode"] + (["raw_id"] if "raw_id" in readings.columns else [])
    grouped = readings.select(
        *cols,
        (F.abs(F.xxhash64("vin")) % F.lit(int(buckets))).alias("_bucket"),
        utc_start("update_time", PERIODS[period]).alias("_period"),
    )
    raw = grouped.groupBy("_bucket", "_period").applyInPandas(run_group, HOST_SCHEMA)
    failed = raw.where(F.col("error").isNotNull()).groupBy("rule").agg(F.min("error").alias("error"))
    counts = (
        raw.where(F.col("error").isNull())
        .join(failed.select("rule"), on="rule", how="left_anti")
        .groupBy("rule", "pattern_type")
        .agg(F.sum("occurrence_count").cast("long").alias("occurrence_count"))
        .where(F.col("occurrence_count") > 0)
        .withColumn("error", F.lit(None).cast("string"))
    )
    errors = failed.select(
        "rule", F.lit(None).cast("string").alias("pattern_type"), F.lit(None).cast("long").alias("occurrence_count"), "error"
    )
    return counts.unionByName(errors)


def missing_fields_rule(df: pd.DataFrame) -> list:
    """Readings without a usage mode and without a usable time, to watch what other rules cannot see."""
    missing = {"MISSING_USAGE_MODE": df["usageModeName"].isna().sum(), "MISSING_TIME": df["updateTime"].isna().sum()}
    return [{"pattern_type": kind, "occurrence_count": int(n)} for kind, n in missing.items() if n]
