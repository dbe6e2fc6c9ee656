"""The monitoring service over live and recorded polls. Endpoints, tokens and records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from runwatch import jobs
from runwatch.sources import api, polling
from runwatch.streaming import service

from .helpers import payload

T0 = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)


def _fake_api(log_dir: str):
    """Answers the n-th URL with one driving run of 11 minutes; every call leaves a file."""

    def transport(url, token, timeout_s):
        number = len(os.listdir(log_dir))
        with open(f"{log_dir}/{number}", "w") as file:
            file.write(url)
        if url.endswith("down"):
            return 503, None
        records = [payload(f"V{number}", f"2026-03-01T10:{minute:02}:00Z", "DRIVING", speedKph=150) for minute in (0, 11)]
        return 200, f"[{','.join(records)}]"

    return transport


def broken_rule(readings):
    raise ValueError("made-up failure")


def test_polls_land_once_each_across_a_restart(spark, scratch):
    calls, sent = f"{scratch}/calls", []
    os.mkdir(calls)
    existing = spark.createDataFrame([(500,)], "id long")
    summary = spark.createDataFrame([("DRIVING_CRITICAL_10MIN", 7), ("SPEED_VIOLATION", None)], "pattern_type string, occurrence_count long")
    rules = {"broken": broken_rule, **service.DEFAULT_RULES}
    for now in (0, 700, 700):  # three polls of each endpoint are due by then; the last start finds none
        source = polling.poll_source(["http://x/up", "http://x/down"], 0, 300, "made-up-token", _fake_api(calls), lambda s: None, lambda: now)
        spark.dataSource.register(source)
        attempts = spark.readStream.format("api_polls").load()
        query = service.start_service(attempts, f"{scratch}/state", existing, rules=rules, deliver=lambda rows: sent.append(rows) or True)
        query.awaitTermination()
        assert query.exception() is None
    assert sum(open(f"{calls}/{name}").read().endswith("up") for name in os.listdir(calls)) == 3
    landed = service.landed_records(spark, f"{scratch}/state").collect()
    assert len(landed) == 6 == len({r["id"] for r in landed}) and min(r["id"] for r in landed) > 500
    totals = service.running_totals(spark, f"{scratch}/state", summary).collect()
    by_type = lambda name: [(r["occurrence_count"], r["total_count"]) for r in totals if r["pattern_type"] == name]
    counted, total = zip(*sorted(by_type("DRIVING_CRITICAL_10MIN")))
    assert sum(counted) == 3 and max(total) == 10
    assert all(total is None for _, total in by_type("SPEED_VIOLATION"))
    assert service.rule_errors(spark, f"{scratch}/state").first()["error"] == "ValueError: made-up failure"
    assert len(sent) == 1  # the second alert would follow within 300 seconds
    errors = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/state/errors")
    assert errors.count() == 3 and {r["attempts"] for r in errors.collect()} == {3}


def test_retries_wait_longer_each_time():
    waits = []
    tried = list(api.attempts("u", None, lambda *_: (200, "cut off {"), waits.append))
    assert waits == [60, 120] and [t["ok"] for t in tried] == [False] * 3


def _write_attempts(spark, root: str, parts: list[list[tuple]]) -> None:
    for rows in parts:
        spark.createDataFrame(rows, polling.ATTEMPT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/api_responses.parquet")


def test_totals_do_not_depend_on_micro_batches(spark, scratch):
    """An hour's polls in one file or in three give the same totals, also when one is delivered twice."""
    def attempt(n, minute, vin):
        records = [payload(vin, f"2026-03-01T10:{m:02}:00Z", "DRIVING") for m in (minute, minute + 6)]
        return (n, 1, "http://x", T0 + dt.timedelta(minutes=25 * n), 200, f"[{','.join(records)}]", 5)

    rows = [attempt(1, 0, "A"), attempt(2, 6, "A"), attempt(3, 30, "A")]
    results = []
    for name, parts in (("one", [rows]), ("many", [[rows[0]], [rows[1], rows[0]], [rows[2]]])):
        root = f"{scratch}/{name}"
        _write_attempts(spark, root, parts)
        spark.createDataFrame([(1, "{}")], "id long, raw_payload string").write.parquet(f"{root}/raw_api_data.parquet")
        spark.createDataFrame([("X", 1)], "pattern_type string, occurrence_count long").write.parquet(f"{root}/pattern_summary.parquet")
        stream = spark.readStream.schema(polling.ATTEMPT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/api_responses.parquet")
        existing = spark.read.parquet(f"{root}/raw_api_data.parquet").select("id")
        service.start_service(stream, f"{root}/state", existing).awaitTermination()
        totals = service.running_totals(spark, f"{root}/state", spark.read.parquet(f"{root}/pattern_summary.parquet"))
        results.append(sorted(map(tuple, totals.collect())))
        assert results[-1] == sorted(map(tuple, jobs.monitoring_service(spark, root).collect()))
    assert results[0] == results[1]
    # Polls 1 and 2 are answered in the same hour: together they are one run of 12 minutes.
    assert [(r[1], r[2]) for r in results[0]] == [("DRIVING_CRITICAL_10MIN", 1), ("DRIVING_WARNING_3MIN", 1)]
