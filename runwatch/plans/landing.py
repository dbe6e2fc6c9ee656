"""Landing-table upkeep: batches, processed flags, high-water marks, retention and backlog.

Parquet tables cannot be updated in place, so every change is expressed as a DataFrame holding
the new table (or the rows to add); writers replace or append whole files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc_day

RETENTION_DAYS = 30


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal from ISO text (``Z`` or offset allowed) or a datetime; without a zone it is UTC."""
    if isinstance(value, dt.datetime):
        value = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)))
    return F.to_timestamp(F.lit(value))


def batch_ids(landing: DataFrame) -> DataFrame:
    """Distinct non-null keys of the unprocessed rows (a null flag is not unprocessed)."""
    batch = landing.where(F.col("processed") == F.lit(False))
    return batch.select("id").where(F.col("id").isNotNull()).distinct()


def mark_processed(landing: DataFrame, batch_keys: DataFrame | None = None) -> DataFrame:
    """The new landing table with the batch's rows flagged processed; other rows unchanged.

    Without ``batch_keys`` the batch is every row whose flag is false, and the update is a plain
    projection. With ``batch_keys`` (an ``id`` column, e.g. a batch snapshot taken before
    detection) rows landed since the snapshot keep their flag; that form is a left join on the
    uniformly distributed landing key.
    """
    if batch_keys is None:
        flag = F.when(F.col("processed") == F.lit(False), F.lit(True)).otherwise(F.col("processed"))
        return landing.withColumn("processed", flag)
    keys = batch_keys.select("id").distinct().withColumn("_in_batch", F.lit(True))
    joined = landing.join(keys, on="id", how="left")
    flag = F.when(F.col("_in_batch"), F.lit(True)).otherwise(F.col("processed"))
    return joined.withColumn("processed", flag).drop("_in_batch")


def high_water_scan(landing: DataFrame, mark: str | dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Rows ingested strictly after ``mark`` and a one-row DataFrame with the new mark.

    The new mark is the greatest ``ingested_at`` read, or the old mark when nothing qualifies.
    Callers store it only after the batch has been handled.
    """
    old = ts_literal(mark)
    batch = landing.where(F.col("ingested_at") > old)
    new_mark = batch.agg(F.coalesce(F.max("ingested_at"), old).alias("mark"))
    return batch, new_mark


def retention_flags(landing: DataFrame, as_of: str | dt.datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """Adds ``expired``: processed rows ingested strictly before ``as_of`` minus ``days``.

    Unprocessed rows, rows with an unknown flag and rows without an ingest time never expire.
    """
    cutoff = ts_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    expired = (F.col("processed") == F.lit(True)) & (F.col("ingested_at") < cutoff)
    return landing.withColumn("expired", F.coalesce(expired, F.lit(False)))


def retention_split(
    landing: DataFrame, as_of: str | dt.datetime, days: int = RETENTION_DAYS
) -> tuple[DataFrame, DataFrame]:
    """``(kept, expired)``: together they hold every input row exactly once."""
    flagged = retention_flags(landing, as_of, days)
    return flagged.where(~F.col("expired")).drop("expired"), flagged.where(F.col("expired")).drop("expired")


def unprocessed_backlog(landing: DataFrame) -> DataFrame:
    """Per UTC ingest day (null is its own day): rows waiting for detection and unknown flags."""
    waiting = landing.where(F.col("processed").isNull() | (F.col("processed") == F.lit(False)))
    return waiting.groupBy(utc_day("ingested_at").alias("day")).agg(
        F.count(F.when(F.col("processed") == F.lit(False), 1)).alias("pending"),
        F.count(F.when(F.col("processed").isNull(), 1)).alias("unknown"),
        F.min("ingested_at").alias("oldest"),
    )


def duplicate_landings(landing: DataFrame) -> DataFrame:
    """Payload texts landed more than once, byte for byte.

    Rows are grouped by the SHA-256 digest and length of the payload rather than the text, so
    the shuffle carries 40 bytes per row instead of documents of up to tens of kilobytes. Partial
    aggregation collapses even a very frequent payload before the shuffle.
    """
    digest = F.sha2(F.col("payload"), 256)
    return (
        landing.groupBy(digest.alias("_digest"), F.length("payload").alias("_len"))
        .agg(
            F.min("id").alias("first_id"),
            F.count(F.lit(1)).alias("copies"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") >= 2)
        .select("first_id", "copies", "first_ingested_at", "last_ingested_at")
    )


def write_table_version(df: DataFrame, base_path: str, version: str) -> str:
    """Write ``df`` as a new version folder of a table and return its path.

    A new landing table (after marking or retention) is never written over the files it is read
    from; readers switch to the new version once the write has succeeded.
    """
    path = f"{base_path.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def apply_retention(
    landing: DataFrame, as_of: str | dt.datetime, table_path: str, archive_path: str, version: str,
    days: int = RETENTION_DAYS,
) -> str:
    """Archive expired rows (a new version folder under ``archive_path``) and write the kept rows
    as a new version of the table; returns the new version's path. The archive is written first,
    so a failure never drops rows; existing folders are never replaced."""
    kept, expired = retention_split(landing, as_of, days)
    expired.write.mode("errorifexists").parquet(f"{archive_path.rstrip('/')}/version={version}")
    return write_table_version(kept, table_path, version)


MARK_SCHEMA = "mark timestamp"


def stored_mark(spark, mark_root: str, default: str | dt.datetime) -> Column:
    """The latest stored high-water mark, or ``default`` before the first stored one."""
    from .. import storage

    marks = storage.read_parts(spark, mark_root, MARK_SCHEMA)
    latest = marks.agg(F.max("mark")).scalar()
    return F.coalesce(latest, ts_literal(default))


def high_water_run(spark, landing: DataFrame, mark_root: str, handle, default: str | dt.datetime) -> DataFrame:
    """Read the rows ingested after the stored mark, hand them to ``handle``, then store the new
    mark (a write-once folder per run). A failure in ``handle`` stores nothing, so the next run
    reads the same rows again. Returns the one-row new mark."""
    from .. import storage

    old = stored_mark(spark, mark_root, default)
    batch = landing.where(F.col("ingested_at") > old)
    new_mark = batch.agg(F.coalesce(F.max("ingested_at"), old).alias("mark"))
    handle(batch)
    run = storage.new_run_id()
    storage.write_part(new_mark, mark_root, f"mark-{run}", run)
    return storage.read_parts(spark, mark_root, MARK_SCHEMA, {f"mark-{run}": run})
