"""Fleet reports, alert delays and the all-rules run, on cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from runwatch import jobs
from runwatch.functions import payloads as P
from runwatch.functions.times import utc_day, utc_minute_text, utc_start
from runwatch.operators.patterns import speed_violation, voltage_drop
from runwatch.operators.runs import scan_readings
from runwatch.plans import alerts, fleet

from .helpers import BASE, at, counts_dict, landing, payload, readings


def test_gap_quantiles_count_only_gaps_within_a_mode(spark):
    rows = [("V", s, "DRIVING") for s in (0, 10, 20, 30, 430)] + [("V", 440, None), ("V", 450, "DRIVING"), ("V", None, "DRIVING")]
    got = fleet.reading_gap_profile(scan_readings(readings(spark, rows))).collect()
    second = 1_000_000
    assert [tuple(r) for r in got] == [("DRIVING", 4, 10 * second, 400 * second, 400 * second, 400 * second, 1)]


def test_fleet_status_treats_missing_modes_as_one_mode(spark):
    rows = [("A", 0, "DRIVING"), ("A", 10, None), ("A", 20, None), ("A", 900, "INACTIVE"), ("B", 5, "DRIVING"), ("C", 900, "X")]
    got = fleet.fleet_status(readings(spark, rows).withColumn("source_rank", F.lit(0)), at(100)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("A", at(20), None, at(10), 80_000_000),
        ("B", at(5), "DRIVING", at(5), 95_000_000),
    ]


def test_fleet_status_over_several_chunks_sorts_readings_once(spark):
    """Chunks are 15 minutes wide; a mode can begin inside a chunk, at its start or some chunks earlier."""
    rows = [("A", 0, "X"), ("A", 1000, "Y"), ("A", 1001, "X"), ("A", 2000, "X"), ("A", 4000, "X")]
    rows += [("B", 0, "X"), ("B", 1000, "Y"), ("B", 2000, "Y"), ("C", 0, None), ("C", 3000, None), ("C", 3000, "X"), ("C", 3000, None)]
    status = fleet.fleet_status(readings(spark, rows).withColumn("source_rank", F.lit(0)), at(5000))
    got = sorted((r["vin"], r["last_seen"], r["usage_mode"], r["mode_since"]) for r in status.collect())
    assert got == [("A", at(4000), "X", at(1001)), ("B", at(2000), "Y", at(1000)), ("C", at(3000), None, at(3000))]
    plan = status._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1 and "Join" not in plan


def test_delay_to_next_alert_crosses_hours(spark):
    runs = spark.createDataFrame(
        [("A", 1, at(0)), ("B", 1, at(61)), ("C", 1, at(20_000))], "vin string, run_no bigint, end_time timestamp"
    )
    sent = [(1, "CRITICAL_SUMMARY", at(0)), (2, "CRITICAL_SUMMARY", at(9_000)), (3, "ALL_CLEAR", at(70)), (4, "CRITICAL_SUMMARY", None)]
    history = spark.createDataFrame(sent, "id bigint, alert_type string, sent_at timestamp")
    got = {r["vin"]: r["delay_us"] for r in alerts.alert_delay(runs, history).collect()}
    assert got == {"A": 0, "B": 8_939_000_000, "C": None}


def test_message_stays_pending_until_delivered(spark):
    counts = spark.createDataFrame(
        [(at(0), "DRIVING_CRITICAL_10MIN", 2), (at(3600), "DRIVING_CRITICAL_10MIN", 1), (at(7200), "DRIVING_WARNING_3MIN", 1)],
        "batch_start timestamp, pattern_type string, occurrence_count bigint",
    )
    log = [(1, at(0), at(9), "failed"), (2, at(0), at(20), "delivered"), (3, at(0), at(30), "delivered"), (4, at(3600), at(3601), None)]
    deliveries = spark.createDataFrame(log, "id bigint, batch_start timestamp, attempted_at timestamp, outcome string")
    got = sorted(tuple(r) for r in alerts.delivery_status(counts, deliveries).collect())
    assert got == [(at(0), 2, "delivered", 3, at(20), 1), (at(3600), 1, "pending", 1, None, 0)]


def test_history_can_be_written_and_read_by_day(spark, small_root, scratch):
    history = jobs.telemetry_history(spark, small_root, out_path=f"{scratch}/history")
    again = jobs.telemetry_history(spark, small_root)
    assert history.exceptAll(again).isEmpty() and again.exceptAll(history).isEmpty()


def test_numbers_keep_their_text_and_size(spark):
    texts = [
        '{"id": 1.50, "contentJson": {"requestBody": {"vin": 1e3, "speedKph": 3.4028235e38, "batteryVoltage": 12.6}}}',
        '{"id": "1.5", "contentJson": {"requestBody": {"vin": 1e3, "speedKph": 130, "batteryVoltage": 12.1}}}',
        '{"id": 7, "contentJson": {"requestBody": {"vin": 1e3, "speedKph": "200", "batteryVoltage": -3.4028235e38}}}',
    ]
    decoded = P.decode_payloads(landing(spark, texts), ("speed", "voltage")).cache()
    got = [(r["raw_id"], r["vin"]) for r in decoded.orderBy("id").collect()]
    assert got == [("1.50", "1e3"), ("1.5", "1e3"), ("7", "1e3")]
    assert counts_dict(speed_violation(P.readings(decoded))) == {"SPEED_VIOLATION": 1}
    scanned = scan_readings(P.readings(decoded), extra_carry=("voltage",))
    assert counts_dict(voltage_drop(scanned)) == {"VOLTAGE_DROP": 1}


@pytest.fixture()
def tokyo_session(spark):
    """A session in another zone and with Spark's own setting for repeated keys."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys")}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    yield spark
    for key, value in saved.items():
        spark.conf.set(key, value)


def test_days_and_repeated_keys_do_not_depend_on_the_session(tokyo_session, scratch):
    spark = tokyo_session
    late = spark.range(1).select(F.timestamp_micros(F.lit(1_778_457_599_000_000)).alias("t"))  # 2026-05-10 23:59:59 UTC
    row = late.select(utc_day("t"), F.unix_micros(utc_start("t", 86_400)), utc_minute_text("t")).first()
    assert tuple(row) == (dt.date(2026, 5, 10), 1_778_371_200_000_000, "2026-05-10 23:59")
    data = [(1, '{"id":"a","id":"b"}', False)]
    rows = spark.createDataFrame(data, "id bigint, raw_payload string, processed boolean")
    rows.withColumn("ingested_at", F.timestamp_micros(F.lit(0))).write.parquet(f"{scratch}/raw_api_data.parquet")
    assert [r["raw_id"] for r in jobs.extract_telemetry(spark, scratch).collect()] == ["b"]


def test_rules_run_from_raw_documents_to_the_dashboards(spark, scratch):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    drive = [payload(vin="V", update_time=f"2026-05-11T03:{m:02d}:00Z", mode="DRIVING") for m in (0, 5, 11)]
    api = [(i + 1, text, False, BASE) for i, text in enumerate([*drive, "battery \"fault\""])]
    write("raw_api_data", api, "id bigint, raw_payload string, processed boolean, ingested_at timestamp")
    write("raw_kafka_events", [], "id bigint, event_payload string, processed boolean, ingested_at timestamp")
    write(
        "rule_catalog",
        [(1, "DRIVING_CRITICAL_10MIN", "DRIVING", 600_000_000, None, None, True), (2, "NO_MODE", None, 0, None, None, True)],
        "rule_id bigint, pattern_type string, usage_mode string, min_duration_us bigint, max_duration_us bigint, "
        "max_gap_us bigint, enabled boolean",
    )
    write(
        "text_rules",
        [(1, 1, "BROKEN", ["(unclosed"], True), (2, 2, "BATTERY", ["battery", "fault"], True)],
        "rule_id bigint, priority int, pattern_type string, steps array<string>, enabled boolean",
    )
    write("pattern_summary", [("DRIVING_CRITICAL_10MIN", 4, BASE, BASE)],
          "pattern_type string, occurrence_count bigint, last_detected_at timestamp, updated_at timestamp")
    write("alert_history", [], "id bigint, alert_type string, sent_at timestamp")
    write("quarantine_logs", [], "id bigint, source_table string, record_id bigint, error_message string, "
          "failed_payload string, occurred_at timestamp")

    state = f"{scratch}/state"
    results = jobs.all_rules_detection(spark, scratch, state_root=state).collect()
    assert sorted(tuple(r) for r in results if r["status"] == "ok") == [
        ("duration", 1, "DRIVING_CRITICAL_10MIN", "ok", 1), ("text", 2, "BATTERY", "ok", 1)
    ]
    assert sorted((r["rule_source"], r["rule_id"], r["occurrence_count"]) for r in results if r["status"] == "failed") == [
        ("duration", 2, None), ("text", 1, None)
    ]
    again = jobs.all_rules_detection(spark, scratch, state_root=state).collect()
    assert {r["occurrence_count"] for r in again} == {0, None}

    panels = {}
    for r in jobs.dashboard_refresh(spark, scratch).collect():
        panels.setdefault(r["panel"], []).append((r["metric"], r["value"], r["record_id"]))
    assert panels["critical_total"] == [(None, 5, None)]
    assert sorted(panels["distribution"]) == [("BATTERY", 1, None), ("DRIVING_CRITICAL_10MIN", 5, None)]
    assert sorted(panels["timeline"]) == sorted(panels["distribution"])
    assert panels["recent_quarantine"] == [(None, None, 4)]
    view = jobs.detection.quarantine_view(
        spark, spark.read.parquet(f"{scratch}/quarantine_logs.parquet"), jobs.detection.DetectionState(state)
    )
    assert json.loads(view.first()["failed_payload"]) == "battery \"fault\""
