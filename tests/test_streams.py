"""Streams: runs carried across micro-batches, late readings, and exactly-once topic landing."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F
from runwatch.functions import payloads as P
from runwatch.operators.patterns import driving_pattern_counts
from runwatch.operators.runs import state_runs
from runwatch.streaming import detection as stream_detection
from runwatch.streaming import landing as topic
from runwatch.streaming import runs as stream_runs

from .helpers import counts_dict, payload, readings

T0 = dt.datetime(2026, 5, 11, 3, 0)
SCHEMA = "id bigint, payload string, processed boolean, ingested_at timestamp"


def _write_parts(spark, folder, parts):
    """Each part becomes its own file, so the stream reads them in separate micro-batches."""
    next_id = 1
    for i, part in enumerate(parts):
        rows = []
        for vin, minute, mode in part:
            text = payload(vin=vin, update_time=(T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ"), mode=mode)
            rows.append((next_id, text, False, T0 + dt.timedelta(hours=i, seconds=next_id)))
            next_id += 1
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part={i}")


def _stream_counts(spark, folder, out):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)
    decoded = P.decode_payloads(stream.withColumn("source_table", F.lit("raw_api_data")))
    readings = P.readings(decoded).select("id", "vin", "update_time", "usage_mode", "ingested_at")
    query = stream_runs.start_stateful_runs(readings, out, f"{out}/checkpoint")
    query.awaitTermination()
    return counts_dict(stream_runs.current_counts(spark, out))


def test_runs_cross_batches_like_one_batch(spark, scratch):
    parts = [
        [("V1", 0, "DRIVING"), ("V2", 0, "DRIVING")],
        [("V1", 4, "DRIVING"), ("V2", 2, "DRIVING")],
        [("V1", 12, "DRIVING"), ("V2", 5, "INACTIVE"), ("V3", 0, "DRIVING")],
    ]
    _write_parts(spark, f"{scratch}/in", parts)
    got = _stream_counts(spark, f"{scratch}/in", f"{scratch}/out")
    batch = spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
    decoded = P.decode_payloads(batch.withColumn("source_table", F.lit("raw_api_data")))
    want = counts_dict(driving_pattern_counts(state_runs(P.readings(decoded))))
    assert got == want == {"DRIVING_CRITICAL_10MIN": 1}


def test_late_readings_are_dropped_and_counted(spark, scratch):
    parts = [[("V1", 0, "DRIVING"), ("V1", 30, "DRIVING")], [("V1", 5, "INACTIVE")]]
    _write_parts(spark, f"{scratch}/in", parts)
    got = _stream_counts(spark, f"{scratch}/in", f"{scratch}/out")
    assert got == {"DRIVING_CRITICAL_10MIN": 1, "LATE_READINGS": 1}


def test_topic_landing_once_per_message(spark, scratch):
    schema = topic.TOPIC_SCHEMA
    rows = [
        ("t", 0, 1, T0, "V1", '{"id":"a"}'),
        ("t", 0, 1, T0, "V1", '{"id":"a"}'),
        ("t", 0, 2, T0, None, "PING"),
        ("t", 1, 1, T0, "V2", "null"),
    ]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in")
    out = f"{scratch}/out"
    for _ in range(2):
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        topic.start_topic_landing(spark, stream, out, f"{out}/checkpoint").awaitTermination()
    outcomes = topic.read_outputs(spark, out, "outcomes", "topic string, kafka_partition int, kafka_offset bigint, outcome string")
    got = sorted((r["kafka_partition"], r["kafka_offset"], r["outcome"]) for r in outcomes.collect())
    assert got == [(0, 1, "landed"), (0, 2, "dead_letter"), (1, 1, "landed")]


def test_detection_stream_restart_counts_split_hour_once(spark, scratch):
    summary = spark.createDataFrame(
        [("DRIVING_CRITICAL_10MIN", 5, None, None)],
        "pattern_type string, occurrence_count bigint, last_detected_at timestamp, updated_at timestamp",
    )
    state, folder = f"{scratch}/state", f"{scratch}/in"
    hour = dt.datetime(2026, 5, 11, 3, 0)

    def land(part, rows):
        data = [
            (rid, payload(vin="V1", update_time=ts, mode="DRIVING"), False, hour + dt.timedelta(minutes=m))
            for rid, ts, m in rows
        ]
        spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(f"{folder}/part={part}")

    def run_stream():
        stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
        stream = stream.withColumn("source_table", F.lit("raw_api_data"))
        stream_detection.start_detection_stream(stream, state, f"{state}/checkpoint").awaitTermination()

    land(0, [(1, "2026-05-11T03:00:00Z", 1)])
    run_stream()
    land(1, [(2, "2026-05-11T03:15:00Z", 20)])
    run_stream()
    run_stream()
    rows = {r["pattern_type"]: r for r in stream_detection.stream_summary(spark, summary, state).collect()}
    assert rows["DRIVING_CRITICAL_10MIN"]["occurrence_count"] == 6
    assert rows["DRIVING_CRITICAL_10MIN"]["updated_at"] == hour + dt.timedelta(hours=1)


def test_old_and_repeated_messages_land_exactly_once(spark, scratch):
    schema = topic.TOPIC_SCHEMA
    newest, oldest, older = (dt.datetime(2026, 5, day) for day in (20, 1, 2))
    deliveries = [
        ("new", 0, 5, newest, None, "{}"),
        ("new", 0, 3, oldest, None, "{}"),
        ("old", 0, 3, older, None, "[]"),
        ("new", 0, 5, newest, None, "{}"),
    ]
    for i, row in enumerate(deliveries):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{scratch}/in/part={i}")
    out = f"{scratch}/out"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    topic.start_topic_landing(spark, stream.parquet(f"{scratch}/in"), out, f"{out}/checkpoint").awaitTermination()
    landed = topic.read_outputs(spark, out, "landed", "id bigint, topic string, kafka_offset bigint").collect()
    assert sorted((r["topic"], r["kafka_offset"]) for r in landed) == [("new", 3), ("new", 5), ("old", 3)]
    assert len({r["id"] for r in landed}) == 3


def _runs_by_scan(readings, delay):
    """Label counts of (vin, minute, mode) in order of arrival, one vehicle after the other."""
    counts = {"DRIVING_CRITICAL_10MIN": 0, "DRIVING_WARNING_3MIN": 0, "LATE_READINGS": 0}
    for vin in {r[0] for r in readings}:
        newest, on_time = None, []
        for arrival, (_, minute, mode) in enumerate(r for r in readings if r[0] == vin):
            if newest is not None and minute < newest - delay:
                counts["LATE_READINGS"] += 1
                continue
            newest = minute if newest is None else max(newest, minute)
            on_time.append((minute, arrival, mode))
        runs = []
        for minute, _, mode in sorted(on_time, key=lambda r: r[:2]):
            if runs and mode is not None and runs[-1][0] == mode:
                runs[-1][2] = minute
            else:
                runs.append([mode, minute, minute])
        for mode, start, end in runs:
            if mode == "DRIVING" and end - start > 3:
                counts["DRIVING_CRITICAL_10MIN" if end - start > 10 else "DRIVING_WARNING_3MIN"] += 1
    return {name: n for name, n in counts.items() if n}


def test_hot_vehicle_gives_the_same_runs_however_the_stream_is_split(spark, scratch):
    rng = random.Random(11)
    readings = []
    for i in range(400):
        vin = "HOT" if rng.random() < 0.8 else f"V{rng.randrange(3)}"
        mode = rng.choice(["DRIVING"] * 8 + ["INACTIVE", None])
        readings.append((vin, i // 2 + rng.choice([0, 0, 0, -3, -8, -10, -11, -25]) + 30, mode))
    want = _runs_by_scan(readings, 10)
    assert len(want) == 3
    for name, cuts in (("one", [0, 400]), ("many", [0, 1, 90, 91, 250, 400])):
        _write_parts(spark, f"{scratch}/{name}", [readings[a:b] for a, b in zip(cuts, cuts[1:])])
        assert _stream_counts(spark, f"{scratch}/{name}", f"{scratch}/{name}-out") == want
    held = [part for part in os.listdir(f"{scratch}/many-out/held") if os.listdir(f"{scratch}/many-out/held/{part}")]
    assert len(held) == 2


def test_runs_of_settled_readings_are_found_once(spark):
    """Telling which runs may go on reads the stored runs and does not find them again."""
    settled = readings(spark, [("A", 0, "X"), ("A", 10, "Y"), ("B", 0, "X"), ("B", 5, None)])
    runs = state_runs(settled).persist()
    found = stream_runs.with_final(runs, settled)
    assert {(r["vin"], r["usage_mode"], r["final"]) for r in found.collect()} == {("A", "X", True), ("A", "Y", False), ("B", "X", True)}
    leaves = found._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert sorted(leaves.apply(i).nodeName() for i in range(leaves.size())) == ["InMemoryRelation", "InMemoryRelation", "LogicalRDD"]
    runs.unpersist()
