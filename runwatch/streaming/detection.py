"""Continuous detection over a landing table read as a stream, in hourly ingest batches.

Rows are grouped by the UTC hour of ``ingested_at`` (rows without one belong to no batch) and
each hour is detected on its own, so runs never cross an hour. The stream's checkpoint replaces
the ``processed`` flag: every row is read once.

An hour's rows may arrive over several micro-batches, so each micro-batch first writes its slim
readings and rejects to write-once folders named by the micro-batch id (:mod:`runwatch.storage`),
then recounts every hour it touched from all readings of that hour and writes those counts, with
its id, to its own folder. An index of where each hour's readings lie is carried from one micro-batch
to the next, so that only the folders of touched hours are looked at. An hour's counts are taken from the latest micro-batch that recounted
it. Counts are therefore exact however the input is split; a replayed micro-batch writes an
identical copy, of which readers take one, so restarting at any point gives the same summary and
nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..functions import payloads as P
from ..functions.times import utc_start
from ..operators.patterns import driving_pattern_counts
from ..operators.runs import state_runs
from ..plans.summary import add_to_summary

READINGS_SCHEMA = "id bigint, vin string, update_time timestamp, usage_mode string, batch_start timestamp, hour long"
HOURS_SCHEMA = "hour long, epoch string, run string"
COUNTS_SCHEMA = "pattern_type string, occurrence_count bigint, batch_start timestamp, epoch long"


def start_detection_stream(stream: DataFrame, state_root: str, checkpoint: str, available_now: bool = True):
    """Start hourly detection over a streaming landing DataFrame (``id, payload, ingested_at``)."""
    spark = stream.sparkSession
    run = storage.new_run_id()

    def process(batch: DataFrame, batch_id: int) -> None:
        epoch = f"epoch={batch_id}"
        decoded = P.decode_payloads(batch.withColumn("source_table", F.lit("stream"))).withColumn(
            "batch_start", utc_start("ingested_at", 3600)
        ).where(F.col("batch_start").isNotNull())
        decoded = decoded.persist()
        try:
            rejected = P.rejected(decoded).select(
                F.col("id").alias("record_id"), "error_code", F.col("payload").alias("failed_payload"), "batch_start"
            )
            storage.write_part(rejected, f"{state_root}/quarantine", epoch, run)
            hour = F.expr("unix_seconds(batch_start) div 3600").alias("hour")
            readings = P.readings(decoded).select("id", "vin", "update_time", "usage_mode", "batch_start", hour)
            storage.write_part(readings, f"{state_root}/readings", epoch, run, ("hour",))
            touched = decoded.select("batch_start", hour).distinct().collect()
        finally:
            decoded.unpersist()
        stored = []
        if batch_id > 0:
            stored = storage.read_part(spark, f"{state_root}/hours", f"epoch={batch_id - 1}", HOURS_SCHEMA).collect()
        stored = [tuple(row) for row in stored] + [(row["hour"], epoch, run) for row in touched]
        storage.write_part(spark.createDataFrame(stored, HOURS_SCHEMA).coalesce(1), f"{state_root}/hours", epoch, run)
        if not touched:
            return
        hours = {row["hour"] for row in touched}
        parts = [part for part in stored if part[0] in hours]
        readings = storage.read_hours(spark, f"{state_root}/readings", parts, READINGS_SCHEMA)
        counts = driving_pattern_counts(state_runs(readings, keys=("batch_start", "vin")), by=("batch_start",))
        # One marker row per touched hour, so an hour whose recount is now empty still supersedes
        # the counts an earlier epoch wrote for it.
        markers = spark.createDataFrame([(None, 0, r["batch_start"], batch_id) for r in touched], COUNTS_SCHEMA)
        recount = counts.select(
            "pattern_type", "occurrence_count", "batch_start", F.lit(batch_id).cast("long").alias("epoch")
        ).unionByName(markers)
        storage.write_part(recount, f"{state_root}/counts", epoch, run)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def hour_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Each hour's counts from the latest micro-batch that recounted it."""
    counts = storage.read_parts(spark, f"{state_root}/counts", COUNTS_SCHEMA)
    latest = counts.groupBy("batch_start").agg(F.max("epoch").alias("epoch"))
    return counts.join(latest, on=["batch_start", "epoch"], how="left_semi").where(
        F.col("pattern_type").isNotNull()
    )


def stream_summary(spark: SparkSession, base_summary: DataFrame, state_root: str) -> DataFrame:
    """The base summary plus every hour's counts; a produced type's timestamps are the end of
    the last hour that produced it."""
    added = hour_counts(spark, state_root).groupBy("pattern_type").agg(
        F.sum("occurrence_count").alias("added_count"),
        (F.max("batch_start") + F.expr("INTERVAL 1 HOUR")).alias("detected_at"),
    )
    return add_to_summary(base_summary, added)
