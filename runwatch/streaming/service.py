"""The whole monitoring service as one stream: polls in, landed records, pattern totals and alerts out.

The input is a stream of poll attempts, live (``sources.polling``) or recorded. Each micro-batch
lands the records of the polls that succeeded, and every rule counts the readings of each UTC hour
in which polls were answered; nothing spans hours.

An hour's polls can arrive over several micro-batches. Records and readings are stored by hour, and
every hour that a micro-batch touches is counted again from all its readings. A micro-batch writes
to new folders and a commit last. The commit's counts and the index of stored hours are complete, so
the next micro-batch reads one commit, not the history; they have a few rows an hour. A replayed
micro-batch starts from the commit before and writes an equal copy, of which readers take one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import storage
from ..functions import payloads as P
from ..operators import patterns
from ..operators.runs import scan_readings, state_runs
from ..plans.alerts import ALERT_TYPE, THROTTLE_US
from ..sources import api

# A rule takes readings with a column batch_start and returns batch_start, pattern_type and occurrence_count.
Rule = Callable[[DataFrame], DataFrame]
BATCH = ("batch_start",)

LANDED = "id bigint, raw_payload string, processed boolean, ingested_at timestamp, request_id bigint, position int, hour long"
READINGS = "id bigint, vin string, update_time timestamp, usage_mode string, speed double, voltage double, batch_start timestamp, hour long"
COUNTS = "batch_start timestamp, rule string, pattern_type string, occurrence_count bigint, error string"
STORED_HOURS = "hour long, epoch long, run string"
COMMIT = "last_id bigint, last_alert timestamp"
ERRORS = "request_id bigint, attempts int, error string"
QUARANTINE = "record_id bigint, error_code string, failed_payload string"


def _runs(readings: DataFrame) -> DataFrame:
    return state_runs(readings, keys=(*BATCH, "vin"))


def driving_rule(readings: DataFrame) -> DataFrame:
    """Critical and warning driving runs."""
    return patterns.driving_pattern_counts(_runs(readings), by=BATCH)


def inactive_rule(readings: DataFrame) -> DataFrame:
    """Inactive runs over 48 hours."""
    return patterns.inactive_48h(_runs(readings), by=BATCH)


def voltage_rule(readings: DataFrame) -> DataFrame:
    """Falls in battery voltage between consecutive readings."""
    return patterns.voltage_drop(scan_readings(readings, keys=(*BATCH, "vin"), extra_carry=("voltage",)), by=BATCH)


DEFAULT_RULES: Mapping[str, Rule] = {
    "driving": driving_rule,
    "inactive_48h": inactive_rule,
    "speed_violation": partial(patterns.speed_violation, by=BATCH),
    "voltage_drop": voltage_rule,
}


def _epoch(number: int) -> str:
    return f"epoch={number}"


def _committed(spark: SparkSession, state_root: str, epoch: int) -> str | None:
    """The run that committed a micro-batch; looks at its own folder only."""
    base = f"{state_root}/commits/{_epoch(epoch)}"
    runs = [name for name in storage.children(spark, base) if storage.exists(spark, f"{base}/{name}/_SUCCESS")]
    return runs[0].split("=", 1)[1] if runs else None


def _part(spark: SparkSession, state_root: str, kind: str, epoch: int, run: str | None, schema: str) -> DataFrame:
    if run is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(storage.part_path(f"{state_root}/{kind}", _epoch(epoch), run))


def _of_hours(spark: SparkSession, state_root: str, kind: str, stored: list, schema: str) -> DataFrame:
    """The rows of some stored hours, given as (hour, epoch, run)."""
    return storage.read_hours(spark, f"{state_root}/{kind}", [(hour, _epoch(epoch), of) for hour, epoch, of in stored], schema)


def start_service(
    attempts: DataFrame,
    state_root: str,
    existing_ids: DataFrame,
    last_alert: dt.datetime | None = None,
    rules: Mapping[str, Rule] = DEFAULT_RULES,
    deliver: Callable[[list], bool] | None = None,
    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
    available_now: bool = True,
):
    """Start the service over a stream of poll attempts; its state and checkpoint go below ``state_root``.

    Records land under keys above those of ``existing_ids`` (id). ``deliver`` receives the rows of
    an alert (batch_start, pattern_type, occurrence_count) and tells whether it was delivered;
    alerts go out at most once in 300 seconds, counted from ``last_alert`` at first. A rule that
    fails adds nothing and is stored with its message, and so is a poll whose attempts all failed.
    """
    spark = attempts.sparkSession
    run = storage.new_run_id()

    def process(batch: DataFrame, epoch: int) -> None:
        def put(df: DataFrame, kind: str, by: tuple[str, ...] = ()) -> str:
            return storage.write_part(df, f"{state_root}/{kind}", _epoch(epoch), run, by)

        before = _committed(spark, state_root, epoch - 1)
        commit = _part(spark, state_root, "commits", epoch - 1, before, COMMIT).first()
        last_id = commit["last_id"] if commit else existing_ids.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        alerted = commit["last_alert"] if commit else last_alert
        stored = [tuple(row) for row in _part(spark, state_root, "hours", epoch - 1, before, STORED_HOURS).collect()]

        hour = F.expr("unix_seconds(answered_at) div 3600").alias("hour")
        polls = spark.read.parquet(put(api.judged_polls(batch).withColumn("hour", hour), "polls"))
        failed = polls.where(~F.col("succeeded")).select("request_id", "attempts", F.lit("ConnectionError: no attempt succeeded").alias("error"))
        put(failed, "errors")
        touched = {row["hour"] for row in polls.where("succeeded").select("hour").distinct().collect()}
        earlier = [part for part in stored if part[0] in touched]
        if earlier:  # a poll that was delivered again lands no second time
            done = _of_hours(spark, state_root, "landed", earlier, LANDED).select("request_id").distinct()
            polls = polls.join(done, "request_id", "left_anti")

        records = api.response_records(polls)
        keys = spark.range(1).select(F.lit(last_id).cast("long").alias("id"))
        landed = api.landing_rows(records, keys, clock()).join(polls.select("request_id", "hour"), "request_id")
        landed = spark.read.parquet(put(landed, "landed", ("hour",)))
        batch_start = F.timestamp_seconds(F.col("hour") * 3600)
        decoded = P.decode_payloads(
            landed.select("id", F.col("raw_payload").alias("payload"), batch_start.alias("batch_start"), F.col("hour").cast("long").alias("hour")),
            ("speed", "voltage"),
        )
        put(P.rejected(decoded).select(F.col("id").alias("record_id"), "error_code", F.col("payload").alias("failed_payload")), "quarantine")
        own = ("id", "vin", "update_time", "usage_mode", "speed", "voltage", "batch_start", "hour")
        put(P.readings(decoded).select(*own), "readings", ("hour",))

        now = [(h, epoch, run) for h in sorted(touched)]
        readings = _of_hours(spark, state_root, "readings", earlier + now, READINGS).drop("hour")
        found = [row for name, rule in rules.items() for row in _counted(name, rule, readings)]
        again = spark.createDataFrame([(dt.datetime.fromtimestamp(h * 3600, dt.timezone.utc),) for h in touched], "batch_start timestamp")
        counts = _part(spark, state_root, "counts", epoch - 1, before, COUNTS).join(F.broadcast(again), "batch_start", "left_anti")
        counts = counts.unionByName(spark.createDataFrame(found, COUNTS))
        put(counts.coalesce(1), "counts")
        put(spark.createDataFrame(stored + now, STORED_HOURS).coalesce(1), "hours")

        critical = [(row[0], row[2], row[3]) for row in found if row[2] and "CRITICAL" in row[2]]
        at = clock()
        waited = alerted is None or (at - _utc(alerted)).total_seconds() * 1e6 >= THROTTLE_US
        if critical and waited and (deliver is None or deliver(critical)):
            alerted = at
            put(spark.createDataFrame([(ALERT_TYPE, at)], "alert_type string, sent_at timestamp"), "alerts")
        newest = landed.agg(F.coalesce(F.max("id"), F.lit(last_id))).first()[0]
        put(spark.createDataFrame([(newest, alerted)], COMMIT), "commits")

    writer = attempts.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def _utc(time: dt.datetime) -> dt.datetime:
    """A time as an instant; Spark hands out local times without a zone."""
    return time.astimezone(dt.timezone.utc)


def _counted(name: str, rule: Rule, readings: DataFrame) -> list[tuple]:
    """A rule's counts, one row an hour and type, or one row with its error."""
    try:
        rows = rule(readings).where("occurrence_count > 0").select(*BATCH, "pattern_type", "occurrence_count").collect()
        return [(_utc(row[0]), name, row[1], row[2], None) for row in rows]
    except Exception as err:
        return [(None, name, None, None, f"{type(err).__name__}: {err}")]


def _latest(spark: SparkSession, state_root: str) -> tuple[int, str | None]:
    epochs = sorted((int(name.split("=", 1)[1]) for name in storage.children(spark, f"{state_root}/commits")), reverse=True)
    return next(((epoch, run) for epoch in epochs if (run := _committed(spark, state_root, epoch))), (0, None))


def rule_errors(spark: SparkSession, state_root: str) -> DataFrame:
    """(rule, error) of every rule that failed in a micro-batch."""
    epoch, run = _latest(spark, state_root)
    return _part(spark, state_root, "counts", epoch, run, COUNTS).where("error is not null").select("rule", "error").distinct()


def landed_records(spark: SparkSession, state_root: str) -> DataFrame:
    """The landing rows of all polls so far."""
    epoch, run = _latest(spark, state_root)
    stored = [tuple(row) for row in _part(spark, state_root, "hours", epoch, run, STORED_HOURS).collect()]
    return _of_hours(spark, state_root, "landed", stored, LANDED).drop("hour")


def running_totals(spark: SparkSession, state_root: str, base_summary: DataFrame) -> DataFrame:
    """Each hour's count of every pattern type, and the type's total up to that hour.

    A total starts from the type's count in ``base_summary``; a stored null stays null.
    """
    epoch, run = _latest(spark, state_root)
    counts = _part(spark, state_root, "counts", epoch, run, COUNTS).where("error is null")
    counts = counts.groupBy("batch_start", "pattern_type").agg(F.sum("occurrence_count").cast("bigint").alias("occurrence_count"))
    so_far = F.sum("occurrence_count").over(Window.partitionBy("pattern_type").orderBy("batch_start"))
    base = base_summary.select("pattern_type", F.col("occurrence_count").alias("_base"), F.lit(True).alias("_stored"))
    start = F.when(F.col("_stored"), F.col("_base")).otherwise(F.lit(0))
    return counts.withColumn("_so_far", so_far).join(base, "pattern_type", "left").select(
        "batch_start", "pattern_type", "occurrence_count", (start + F.col("_so_far")).cast("bigint").alias("total_count")
    )
