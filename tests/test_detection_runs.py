"""The scheduled detection run: reruns and failures leave the same state as one clean run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from runwatch.plans import detection

from .helpers import counts_dict, landing, payload

BASE_TIME = "2026-05-11T03:%02d:00Z"


def _inputs(spark):
    docs = [payload(vin="V1", update_time=BASE_TIME % m, mode="DRIVING") for m in (0, 5, 15)]
    docs += [payload(vin="V2", update_time=BASE_TIME % m, mode="DRIVING") for m in (0, 4)]
    docs += ["invalid-json"]
    land = landing(spark, docs)
    summary = spark.createDataFrame(
        [("DRIVING_CRITICAL_10MIN", 10, None, None)],
        "pattern_type string, occurrence_count bigint, last_detected_at timestamp, updated_at timestamp",
    )
    history = spark.createDataFrame([], "id bigint, alert_type string, sent_at timestamp")
    return land, summary, history


def test_rerun_changes_nothing(spark, scratch):
    land, summary, history = _inputs(spark)
    as_of = dt.datetime(2026, 5, 12)
    first = counts_dict(detection.run_detection(spark, land, summary, history, scratch, as_of))
    assert first == {"DRIVING_CRITICAL_10MIN": 1, "DRIVING_WARNING_3MIN": 1}
    again = detection.run_detection(spark, land, summary, history, scratch, as_of)
    assert again.count() == 0
    state = detection.DetectionState(scratch)
    totals = counts_dict(detection.summary_view(spark, summary, state))
    assert totals == {"DRIVING_CRITICAL_10MIN": 11, "DRIVING_WARNING_3MIN": 1}
    assert detection.history_view(spark, history, state).count() == 1
    assert detection.processed_view(spark, land, state).where("processed").count() == land.count()
    quarantined = detection._committed_parts(spark, state, "quarantine", "record_id bigint")
    assert quarantined.count() == 1


def test_retention_archives_before_replacing(spark, scratch):
    from runwatch.plans.landing import apply_retention

    old = dt.datetime(2026, 1, 1)
    rows = [(1, "a", True, old), (2, "b", False, old), (3, "c", None, old), (4, "d", True, dt.datetime(2026, 4, 10))]
    land = spark.createDataFrame(rows, "id bigint, payload string, processed boolean, ingested_at timestamp")
    path = apply_retention(land, "2026-04-15T00:00:00Z", f"{scratch}/table", f"{scratch}/archive", "1")
    kept = sorted(r["id"] for r in spark.read.parquet(path).collect())
    archived = sorted(r["id"] for r in spark.read.parquet(f"{scratch}/archive/version=1").collect())
    assert kept == [2, 3, 4] and archived == [1]


def test_run_metrics_recorded(spark, scratch):
    land, summary, history = _inputs(spark)
    detection.run_detection(spark, land, summary, history, scratch, dt.datetime(2026, 5, 12))
    rows = detection.run_metrics_view(spark, detection.DetectionState(scratch)).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row["records"], row["quarantined"], row["readings"], row["pattern_runs"]) == (6, 1, 5, 2)
    assert row["error"] is None and row["started_at"] <= row["ended_at"]


def test_high_water_mark_stored_after_handling(spark, scratch):
    import pytest

    from runwatch.plans.landing import high_water_run

    t = dt.datetime(2026, 3, 20)
    rows = [(1, "a", False, t + dt.timedelta(hours=1)), (2, "b", True, t + dt.timedelta(hours=2)), (3, "c", False, None)]
    land = spark.createDataFrame(rows, "id bigint, payload string, processed boolean, ingested_at timestamp")
    marks = f"{scratch}/marks"

    def fail(batch):
        raise RuntimeError("made-up failure for the test")

    with pytest.raises(RuntimeError):
        high_water_run(spark, land, marks, fail, t)
    seen = []
    first = high_water_run(spark, land, marks, lambda b: seen.append(sorted(r["id"] for r in b.collect())), t)
    assert seen == [[1, 2]] and first.first()["mark"] == t + dt.timedelta(hours=2)
    high_water_run(spark, land, marks, lambda b: seen.append(b.count()), t)
    assert seen[-1] == 0


def test_two_sources_share_one_summary(spark, scratch):
    land, summary, history = _inputs(spark)
    topic_land = land.withColumn("source_table", F.lit("raw_kafka_events"))
    as_of = dt.datetime(2026, 5, 12)
    detection.run_detection(spark, land, summary, history, scratch, as_of, source="raw_api_data")
    second = counts_dict(
        detection.run_detection(spark, topic_land, summary, history, scratch, as_of, source="raw_kafka_events")
    )
    assert second == {"DRIVING_CRITICAL_10MIN": 1, "DRIVING_WARNING_3MIN": 1}
    state = detection.DetectionState(scratch)
    assert counts_dict(detection.summary_view(spark, summary, state)) == {
        "DRIVING_CRITICAL_10MIN": 12,
        "DRIVING_WARNING_3MIN": 2,
    }
    # The global throttle saw the first source's alert at the same as_of, so only one was sent.
    assert detection.history_view(spark, history, state).count() == 1


def test_multi_source_run_shares_state(spark, scratch):
    land, summary, history = _inputs(spark)
    topic_docs = [payload(vin="V1", update_time=BASE_TIME % m, mode="DRIVING") for m in (20,)] + ["{'bad'}"]
    topic = landing(spark, topic_docs).withColumn("source_table", F.lit("raw_kafka_events"))
    as_of = dt.datetime(2026, 5, 12)
    counts = counts_dict(
        detection.run_multi_source_detection(
            spark, {"raw_api_data": land, "raw_kafka_events": topic}, summary, history, scratch, as_of
        )
    )
    # V1 drives from minute 0 on the API to minute 20 on the topic: one run of 20 minutes.
    assert counts == {"DRIVING_CRITICAL_10MIN": 1, "DRIVING_WARNING_3MIN": 1}
    state = detection.DetectionState(scratch)
    quarantine = detection._committed_everywhere(spark, state, "quarantine", "record_id bigint, source_table string")
    assert sorted(r["source_table"] for r in quarantine.collect()) == ["raw_api_data", "raw_kafka_events"]
    # The API table alone now has nothing left to detect.
    again = detection.run_detection(spark, land, summary, history, scratch, as_of)
    assert again.count() == 0


def test_compacted_landing_skips_old_commits(spark, scratch):
    land, summary, history = _inputs(spark)
    as_of = dt.datetime(2026, 5, 12)
    detection.run_detection(spark, land, summary, history, scratch, as_of)
    path, through = detection.compact_landing(spark, land, scratch, f"{scratch}/landing", "1")
    assert through == {"raw_api_data": 0}
    compacted = spark.read.parquet(path)
    assert compacted.where("processed").count() == land.count()
    again = detection.run_detection(spark, compacted, summary, history, scratch, as_of, compacted=through)
    assert again.count() == 0
    state = detection.DetectionState(scratch)
    assert counts_dict(detection.summary_view(spark, summary, state)) == {
        "DRIVING_CRITICAL_10MIN": 11,
        "DRIVING_WARNING_3MIN": 1,
    }
