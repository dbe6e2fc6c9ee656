"""A landing table stored by ingest day, of which single days can be replaced.

New rows of a day go to a new folder, ``files/run=R/day=D``, and a small version file then names the
folder that holds each day now. So a change rewrites only the days it touches, the files of all other
days stay as they are, and a run that fails before its version is written has changed nothing.
Folders that no version needs any more are left to whoever owns the storage. Change a table by one
run at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..functions.times import utc_day
from .landing import retention_flags

COLUMNS = "id bigint, payload string, processed boolean, ingested_at timestamp, source_table string"
VERSION = "day date, run string"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _versions(spark: SparkSession, base: str) -> list[tuple[str, str]]:
    """(version, run) of every written version, oldest first."""
    return sorted((name, runs[0]) for name, runs in storage.complete_runs(spark, f"{base}/versions").items())


def stored_days(spark: SparkSession, base: str) -> dict[dt.date | None, str]:
    """The run whose folder holds each day now; empty if the table does not exist."""
    versions = _versions(spark, base)
    if not versions:
        return {}
    rows = spark.read.schema(VERSION).parquet(storage.part_path(f"{base}/versions", *versions[-1])).collect()
    return {row["day"]: row["run"] for row in rows}


def read_days(spark: SparkSession, base: str, days: Iterable[dt.date | None] | None = None) -> DataFrame:
    """The landing rows of the given days (all by default), with a column ``day``."""
    stored = stored_days(spark, base)
    days = stored if days is None else [day for day in days if day in stored]
    paths = [f"{base}/files/run={stored[day]}/day={day or NO_DAY}" for day in days]
    if not paths:
        return spark.createDataFrame([], f"{COLUMNS}, day date")
    return spark.read.schema(f"{COLUMNS}, day date").option("basePath", f"{base}/files").parquet(*paths)


def _write(rows: DataFrame, path: str) -> set[dt.date | None]:
    """Write rows by day, spread evenly whatever a day's size; returns the days written."""
    names = [field.split()[0] for field in COLUMNS.split(", ")]
    rows.select(*names, "day").repartitionByRange("day", "id").write.mode("errorifexists").partitionBy("day").parquet(path)
    found = [name.split("=", 1)[1] for name in storage.children(rows.sparkSession, path) if name.startswith("day=")]
    return {None if day == NO_DAY else dt.date.fromisoformat(day) for day in found}


def replace_days(spark: SparkSession, base: str, rows: DataFrame, days: Iterable[dt.date | None], run: str) -> None:
    """Make ``rows`` (with ``day``) the content of ``days``; days without rows leave the table."""
    stored = {day: own for day, own in stored_days(spark, base).items() if day not in set(days)}
    stored |= dict.fromkeys(_write(rows, f"{base}/files/run={run}"), run)
    version = f"version={len(_versions(spark, base)):08d}"
    storage.write_part(spark.createDataFrame(list(stored.items()), VERSION).coalesce(1), f"{base}/versions", version, run)


def import_landing(landing: DataFrame, base: str) -> None:
    """Store a landing table by day, unless that was done before."""
    if not _versions(landing.sparkSession, base):
        replace_days(landing.sparkSession, base, landing.withColumn("day", utc_day("ingested_at")), (), storage.new_run_id())


def maintain(spark: SparkSession, base: str, processed_ids: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Fold committed progress (column id) into the flags and move expired rows to the archive.

    Returns day, landed, marked, expired, kept and rewritten. Only days with marked or expired rows
    are written again.
    """
    done = processed_ids.where("id is not null").select("id").distinct().withColumn("_done", F.lit(True))

    def judged(rows: DataFrame) -> DataFrame:
        rows = rows.join(done, "id", "left").withColumn("_marked", F.coalesce("_done", F.lit(False)) & ~F.coalesce("processed", F.lit(False)))
        return retention_flags(rows.withColumn("processed", F.when(F.col("_marked"), F.lit(True)).otherwise(F.col("processed"))), as_of)

    run = storage.new_run_id()
    marked, expired = F.count(F.when(F.col("_marked"), 1)), F.count(F.when(F.col("expired"), 1))
    days = judged(read_days(spark, base)).groupBy("day").agg(
        F.count(F.lit(1)).alias("landed"), marked.alias("marked"), expired.alias("expired"),
        (F.count(F.lit(1)) - expired).alias("kept"), (marked + expired > 0).alias("rewritten"),
    )
    report = spark.read.schema(days.schema).parquet(storage.write_part(days, f"{base}/reports", "upkeep", run))
    touched = [row["day"] for row in report.where("rewritten").select("day").collect()]
    if touched:
        rows = judged(read_days(spark, base, touched))
        _write(rows.where("expired"), f"{base}/archive/run={run}")
        replace_days(spark, base, rows.where("not expired"), touched, run)
    return report


def archived(spark: SparkSession, base: str) -> DataFrame:
    """Every row that upkeep has moved out of the table; those of failed runs do not count."""
    paths = [f"{base}/archive/run={run}" for _, run in _versions(spark, base)]
    parts = [spark.read.schema(f"{COLUMNS}, day date").parquet(path) for path in paths if storage.exists(spark, path)]
    empty = spark.createDataFrame([], f"{COLUMNS}, day date")
    for part in parts:
        empty = empty.unionByName(part)
    return empty


def update_rows(spark: SparkSession, base: str, ids: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
    """Apply ``change`` to the rows with the given ids (column id), rewriting only their days."""
    ids = ids.select("id").distinct().withColumn("_found", F.lit(True))
    touched = [row["day"] for row in read_days(spark, base).join(ids, "id", "left_semi").select("day").distinct().collect()]
    if touched:
        rows = read_days(spark, base, touched).join(ids, "id", "left")
        changed = change(rows.where("_found")).unionByName(rows.where("_found is null"))
        replace_days(spark, base, changed.drop("_found"), touched, storage.new_run_id())
