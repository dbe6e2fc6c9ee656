"""State runs carried across stream batches, so runs are not cut at batch boundaries.

Readings (with a time) arrive in landing order: ``ingested_at``, then key. A reading is *late*
when its time is more than ``delay`` before the greatest time among the same vehicle's readings
that arrived before it; late readings are dropped and counted. All other readings form runs
exactly as a single batch over everything would, however the stream is split.

A later reading that is not late can never sort before ``greatest time - delay``, so older
readings are *settled*. What a vehicle carries from one micro-batch to the next is a few readings:
those not settled yet, and the first and last of the run still open before them. They are
written to a folder per micro-batch, from which the next one starts, also after a restart.
Each micro-batch writes, for the vehicles it has readings of:

- *final* runs, once, when a settled reading closes them;
- the vehicle's *tentative* runs (the open run continued over the readings not settled), tagged with
  a version that grows per micro-batch, so a sink keeps only the latest; a warning may so become critical;
- the number of late readings dropped.

Readings are compared within chunks of a vehicle's time, and only one row per chunk is combined
per vehicle, so a vehicle that sends most of a micro-batch is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import storage
from ..operators.patterns import CRITICAL_TYPE, WARNING_TYPE, is_critical, is_warning
from ..operators.runs import LANDING_ORDER, VEHICLE, state_runs
from ..operators.sequence import chunked, shuffled_once

LATE_TYPE = "LATE_READINGS"
DEFAULT_DELAY_US = 10 * 60 * 1_000_000

UPDATE_SCHEMA = (
    "vin string, kind string, usage_mode string, start_us long, end_us long, final boolean, version long, late long"
)
HELD_SCHEMA = "vin string, id long, update_time timestamp, usage_mode string"


def _older(time: str, newest: Column, delay_us: int) -> Column:
    return F.coalesce(F.unix_micros(time) < F.unix_micros(newest) - F.lit(int(delay_us)), F.lit(False))


def judge_arrivals(arrived: DataFrame, held: DataFrame, delay_us: int) -> DataFrame:
    """``arrived`` with ``late``; ``held`` has the newest reading of each vehicle before them."""
    rows, chunk, order = chunked(arrived, VEHICLE, "ingested_at", LANDING_ORDER)
    rows = shuffled_once(rows, ["vin", *chunk])
    rows = rows.withColumn("_seen", F.max("update_time").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    chunks = rows.groupBy("vin", *chunk).agg(F.max("update_time").alias("_newest"))
    earlier = Window.partitionBy("vin").orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_earlier", F.max("_newest").over(earlier))
    chunks = chunks.join(held.groupBy("vin").agg(F.max("update_time").alias("_held")), "vin", "left")
    chunks = chunks.select("vin", *chunk, F.greatest("_earlier", "_held").alias("_before"))
    late = _older("update_time", F.greatest("_seen", "_before"), delay_us)
    return rows.join(chunks, ["vin", *chunk]).select(*arrived.columns, late.alias("late"))


def mark_settled(readings: DataFrame, delay_us: int) -> DataFrame:
    """``readings`` with ``settled``: no later reading that counts can sort before them."""
    rows, chunk, _ = chunked(readings, VEHICLE, "update_time", LANDING_ORDER)
    chunks = rows.groupBy("vin", *chunk).agg(F.max("update_time").alias("_newest"))
    chunks = chunks.withColumn("_newest", F.max("_newest").over(Window.partitionBy("vin")))
    settled = _older("update_time", F.col("_newest"), delay_us)
    return rows.join(chunks, ["vin", *chunk]).select(*readings.columns, settled.alias("settled"))


def with_final(runs: DataFrame, settled: DataFrame) -> DataFrame:
    """``runs`` of the ``settled`` readings with ``final``: false for the one that may still go on.

    Reads ``runs`` twice, so they should be persisted.
    """
    # A last reading without a mode has closed the run before it.
    last = settled.groupBy("vin").agg(F.max_by("usage_mode", F.struct("update_time", "id")).alias("_mode"))
    going_on = runs.groupBy("vin").agg(F.max("run_no").alias("run_no"))
    going_on = going_on.join(last.where("_mode IS NOT NULL"), "vin", "left_semi").withColumn("_open", F.lit(True))
    return runs.join(going_on, ["vin", "run_no"], "left").withColumn("final", F.col("_open").isNull()).drop("_open")


def held_readings(marked: DataFrame, runs: DataFrame) -> DataFrame:
    """What the next micro-batch needs: readings not settled, and both ends of each open run."""
    ends = F.explode(F.array_distinct(F.array("start_time", "end_time"))).alias("update_time")
    ends = runs.where("NOT final").select("vin", F.lit(0).cast("long").alias("id"), ends, "usage_mode")
    return marked.where("NOT settled").select("vin", "id", "update_time", "usage_mode").unionByName(ends)


def _updates(runs: DataFrame, final: bool, version: int) -> DataFrame:
    return runs.select(
        "vin",
        F.lit("run").alias("kind"),
        "usage_mode",
        F.unix_micros("start_time").alias("start_us"),
        F.unix_micros("end_time").alias("end_us"),
        F.lit(final).alias("final"),
        F.lit(version).cast("long").alias("version"),
        F.lit(0).cast("long").alias("late"),
    )


def start_stateful_runs(readings: DataFrame, out_root: str, checkpoint: str, delay_us: int = DEFAULT_DELAY_US,
                        available_now: bool = True):
    """Carry runs over a stream of readings (``id, vin, update_time, usage_mode, ingested_at``).

    Each micro-batch writes its updates to a write-once folder ``{out_root}/updates/batch=N/run=R`` and the
    readings it carries on to ``{out_root}/held/batch=N/run=R``; readers take one copy per batch. Readings
    without a vehicle or time are ignored. Held readings that this stream wrote are removed
    once two later micro-batches no longer need them.
    """
    spark, run = readings.sparkSession, storage.new_run_id()
    held_root, written = f"{out_root}/held", []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        held = spark.createDataFrame([], HELD_SCHEMA)
        if batch_id > 0:
            held = storage.read_part(spark, held_root, f"batch={batch_id - 1}", HELD_SCHEMA)
        judged = judge_arrivals(batch.where("update_time IS NOT NULL"), held, delay_us).persist()
        on_time = judged.where("NOT late").select(held.columns)
        marked = mark_settled(held.unionByName(on_time), delay_us).persist()
        found = state_runs(marked.where("settled")).persist()
        runs = with_final(found, marked.where("settled")).persist()
        try:
            path = storage.write_part(held_readings(marked, runs), held_root, f"batch={batch_id}", run)
            vehicles = judged.groupBy("vin").agg(F.sum(F.col("late").cast("long")).alias("late"))
            tentative = state_runs(spark.read.schema(HELD_SCHEMA).parquet(path)).join(vehicles, "vin", "left_semi")
            counted = vehicles.selectExpr("vin", "'vehicle' AS kind", f"{batch_id}L AS version", "late")
            updates = _updates(runs.where("final"), True, batch_id).unionByName(_updates(tentative, False, batch_id))
            updates = updates.unionByName(counted, allowMissingColumns=True)
            storage.write_part(updates, f"{out_root}/updates", f"batch={batch_id}", run)
        finally:
            for frame in (runs, found, marked, judged):
                frame.unpersist()
        written.append(path)
        if len(written) > 2:
            storage.remove_own_part(spark, written.pop(0), run)

    writer = readings.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_runs(spark: SparkSession, out_root: str) -> DataFrame:
    """Critical and warning runs after every update: final ones, and each vehicle's latest
    tentative ones (``vin, start_time, end_time, pattern_type, final``)."""
    updates = storage.read_parts(spark, f"{out_root}/updates", UPDATE_SCHEMA)
    latest = updates.where(F.col("kind") == F.lit("vehicle")).groupBy("vin").agg(F.max("version").alias("_latest"))
    runs = updates.where(F.col("kind") == F.lit("run")).join(latest, on="vin", how="left")
    current = runs.where(F.col("final") | (F.col("version") == F.col("_latest")))
    current = current.withColumn("duration_us", F.col("end_us") - F.col("start_us"))
    label = F.when(is_critical(), F.lit(CRITICAL_TYPE)).when(is_warning(), F.lit(WARNING_TYPE))
    return current.select(
        "vin",
        F.timestamp_micros("start_us").alias("start_time"),
        F.timestamp_micros("end_us").alias("end_time"),
        label.alias("pattern_type"),
        "final",
    ).where(F.col("pattern_type").isNotNull())


def current_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Pattern counts over the final runs, each vehicle's latest tentative runs, and late readings."""
    updates = storage.read_parts(spark, f"{out_root}/updates", UPDATE_SCHEMA)
    run_counts = current_runs(spark, out_root).groupBy("pattern_type").agg(F.count(F.lit(1)).alias("occurrence_count"))
    late = updates.where(F.col("kind") == F.lit("vehicle")).agg(F.sum("late").cast("bigint").alias("occurrence_count"))
    late = late.select(F.lit(LATE_TYPE).alias("pattern_type"), "occurrence_count")
    return run_counts.unionByName(late).where(F.col("occurrence_count") > 0)
