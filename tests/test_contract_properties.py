"""Properties of the queries whose results are not fixed exactly: bounds, identities, round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from runwatch import jobs
from runwatch.operators import rules as rules_ops
from runwatch.operators.patterns import driving_pattern_counts
from runwatch.operators.runs import state_runs

from .helpers import counts_dict


@pytest.fixture(scope="module")
def mid_root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_duration_quantiles_rank_bound(spark, mid_root):
    runs = jobs.run_durations(spark, mid_root).join(
        jobs.state_runs(spark, mid_root).select("vin", "run_no", "usage_mode"), on=["vin", "run_no"]
    ).where(F.col("duration_us").isNotNull()).toPandas()
    got = jobs.run_duration_quantiles(spark, mid_root).toPandas()
    assert set(got["usage_mode"]) == set(runs["usage_mode"])
    for row in got.itertuples():
        values = sorted(runs.loc[runs["usage_mode"] == row.usage_mode, "duration_us"])
        n = len(values)
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.duration_us]
        assert ranks, row
        assert min(abs(r - target) for r in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, mid_root):
    readings = jobs.landing_readings(spark, mid_root).where(F.col("update_time").isNotNull())
    exact = readings.groupBy(F.to_date("update_time").alias("day")).agg(
        F.countDistinct("vin").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    got = jobs.approx_distinct_vehicles(spark, mid_root).join(exact, on="day", how="full").toPandas()
    assert got["vehicles"].notna().all() and got["exact"].notna().all()
    assert ((got["vehicles"] - got["exact"]).abs() <= 0.05 * got["exact"]).all()
    assert (got["vehicles"] <= got["n"]).all()


def test_digest_and_all_clear_split_the_batches(spark, mid_root):
    digest = jobs.alert_digest(spark, mid_root).toPandas()
    clear = jobs.all_clear_status(spark, mid_root).toPandas()
    batches = (
        jobs.read_landing(spark, mid_root).select(F.date_trunc("hour", "ingested_at").alias("b")).where("b is not null").distinct()
    ).toPandas()
    assert set(digest["batch_start"]).isdisjoint(set(clear["batch_start"]))
    assert set(digest["batch_start"]) | set(clear["batch_start"]) == set(batches["b"])
    for row in digest.itertuples():
        end = (row.batch_start + pd.Timedelta(hours=1)).strftime("%Y-%m-%d %H:%M")
        assert row.subject == f"CRITICAL: Text Pattern Alert - {end}"
        assert row.recipient == "alerts@fleet-monitor.test"
        assert "DRIVING_CRITICAL_10MIN: " in row.body


def test_run_metrics_identities(spark, mid_root):
    m = jobs.run_metrics(spark, mid_root).toPandas()
    assert (m["records"] == m["quarantined"] + m["readings"]).all()
    assert (m["started_at"] <= m["ended_at"]).all()
    landing = jobs.read_landing(spark, mid_root).where(F.col("ingested_at").isNotNull())
    assert m["records"].sum() == landing.count()
    hourly = counts_dict(jobs.rules_ops.sum_counts(jobs.batched_counts(jobs.landing_readings(spark, mid_root), jobs.hourly())))
    assert m["pattern_runs"].sum() == sum(hourly.values())


def test_rows_to_json_round_trip(spark, mid_root):
    history = {r["id"]: r for r in jobs.read_table(spark, mid_root, "alert_history").collect()}
    for row in jobs.rows_to_json(spark, mid_root).collect():
        doc = json.loads(row["doc"])
        assert set(doc) == {"id", "alert_type", "sent_at"}
        src = history[row["id"]]
        assert doc["id"] == src["id"] and doc["alert_type"] == src["alert_type"]
        if src["sent_at"] is None:
            assert doc["sent_at"] is None
        else:
            parsed = dt.datetime.fromisoformat(doc["sent_at"].replace("Z", "+00:00"))
            assert parsed.astimezone(dt.timezone.utc).replace(tzinfo=None) == src["sent_at"]


def test_records_round_trip_and_new_keys(spark, mid_root):
    polls = jobs.rest_fetch(spark, mid_root).where("succeeded").collect()
    expected = {}
    for p in polls:
        body = json.loads(p["body"])
        items = [body] if isinstance(body, dict) else body if isinstance(body, list) else []
        for i, rec in enumerate(items):
            expected[(p["request_id"], i)] = rec
    records = {(r["request_id"], r["position"]): json.loads(r["record"]) for r in jobs.response_records(spark, mid_root).collect()}
    assert records == expected
    appended = jobs.raw_append(spark, mid_root).collect()
    max_id = jobs.read_table(spark, mid_root, "raw_api_data").agg(F.max("id")).first()[0]
    ids = [r["id"] for r in appended]
    assert len(set(ids)) == len(ids) == len(expected) and min(ids) > max_id
    assert all(json.loads(r["raw_payload"]) == expected[(r["request_id"], r["position"])] for r in appended)
    table = jobs.records_to_table(spark, mid_root).collect()
    for r in table:
        rec = expected[(r["request_id"], r["position"])]
        for key in ("id", "source", "schemaVersion"):
            value = rec.get(key)
            assert r[key] == (None if value is None else value if isinstance(value, str) else json.dumps(value))


def test_timeline_ranks_follow_time(spark, mid_root):
    rows = jobs.dashboard_timeline(spark, mid_root).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    times = [r["time"] for r in rows]
    timed = [t for t in times if t is not None]
    assert timed == sorted(timed) and times[: len(timed)] == timed


def test_catalog_check(spark, mid_root):
    shipped = {(r["catalog"], r["rule_id"], r["error"]) for r in jobs.rule_catalog_check(spark, mid_root).collect()}
    assert shipped == {("duration", 10, "no_mode"), ("text", 108, "no_steps")}
    catalog = spark.createDataFrame(
        [(1, "A", "DRIVING", -1, None, None, True), (2, "B", "DRIVING", 5, 5, None, True), (3, "C", "DRIVING", 5, None, 0, True)],
        "rule_id bigint, pattern_type string, usage_mode string, min_duration_us bigint, max_duration_us bigint, max_gap_us bigint, enabled boolean",
    )
    texts = spark.createDataFrame([(9, 1, "T", ["ok", "(unclosed"], True)], "rule_id bigint, priority int, pattern_type string, steps array<string>, enabled boolean")
    got = {(r["rule_id"], r["error"]) for r in rules_ops.catalog_check(catalog, texts).collect()}
    assert got == {(1, "negative_min"), (2, "empty_range"), (3, "bad_gap"), (9, "bad_regex")}


def test_user_rule_host_counts_every_reading_once(spark, mid_root):
    hosted = {r["pattern_type"]: r["occurrence_count"] for r in jobs.user_rule_host(spark, mid_root).collect()}
    readings = jobs.landing_readings(spark, mid_root)
    assert hosted["MISSING_USAGE_MODE"] == readings.filter("usage_mode is null").count() > 0
    assert hosted["MISSING_TIME"] == readings.filter("update_time is null").count() > 0


def test_failing_user_rule_is_isolated(spark, mid_root):
    def broken(df):
        raise RuntimeError("made-up failure for the test")

    rows = jobs.user_rule_host(spark, mid_root, rules={"ok": jobs.user_rules.missing_fields_rule, "broken": broken}).collect()
    errors = [r for r in rows if r["error"]]
    assert [r["rule"] for r in errors] == ["broken"]
    assert {r["rule"] for r in rows if not r["error"]} == {"ok"}


def test_runs_cover_each_reading_once(spark, mid_root):
    readings = jobs.landing_readings(spark, mid_root)
    runs = jobs.state_runs(spark, mid_root)
    covered = runs.agg(F.sum("reading_count")).first()[0]
    null_mode = readings.where(F.col("usage_mode").isNull()).count()
    assert covered + null_mode == readings.count()
    per_vehicle = runs.groupBy("vin").agg(F.max("run_no").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r["n"] <= r["m"] for r in per_vehicle)
