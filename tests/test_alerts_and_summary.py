"""Throttle decisions and replay, alert history, and the summary upsert."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from runwatch.plans import alerts
from runwatch.plans.summary import upsert

BASE = dt.datetime(2026, 5, 11, 3, 0, 0)


def test_replay_sends_at_fixed_spacing(spark):
    cands = [(BASE + dt.timedelta(seconds=s),) for s in (0, 60, 299, 300, 500, 600)]
    df = spark.createDataFrame(cands, "sent_at timestamp")
    got = sorted(r[0] for r in alerts.throttle_replay(df).collect())
    assert got == [BASE, BASE + dt.timedelta(seconds=300), BASE + dt.timedelta(seconds=600)]


def test_replay_never_under_interval(spark):
    secs = [0, 10, 250, 290, 310, 600, 601, 899, 900, 901, 5000, 5100, 5299, 5400]
    df = spark.createDataFrame([(BASE + dt.timedelta(seconds=s),) for s in secs], "sent_at timestamp")
    got = sorted(r[0] for r in alerts.throttle_replay(df).collect())
    gaps = [(b - a).total_seconds() for a, b in zip(got, got[1:])]
    assert all(g >= 300 for g in gaps)
    assert got == [BASE + dt.timedelta(seconds=s) for s in (0, 310, 899, 5000, 5400)]


def _decide(spark, last_sent_offset_s, critical=True):
    counts = spark.createDataFrame(
        [("DRIVING_CRITICAL_10MIN" if critical else "DRIVING_WARNING_3MIN", 1)],
        "pattern_type string, occurrence_count bigint",
    )
    hist_rows = [] if last_sent_offset_s is None else [(1, "ALL_CLEAR", BASE - dt.timedelta(seconds=last_sent_offset_s))]
    history = spark.createDataFrame(hist_rows, "id bigint, alert_type string, sent_at timestamp")
    return alerts.throttle_decision(counts, history, BASE), history


def test_throttle_boundaries(spark):
    assert _decide(spark, 60)[0].first()["send"] is False
    assert _decide(spark, 600)[0].first()["send"] is True
    assert _decide(spark, 300)[0].first()["send"] is True
    assert _decide(spark, -10)[0].first()["send"] is False
    assert _decide(spark, None)[0].first()["send"] is True
    assert _decide(spark, None, critical=False)[0].first()["send"] is False


def test_history_appends_only_delivered(spark):
    decision, history = _decide(spark, 600)
    sent = alerts.append_alert(history, decision, delivered=True).collect()
    assert len(sent) == 2 and sent[-1]["alert_type"] == "CRITICAL_SUMMARY" and sent[-1]["sent_at"] == BASE
    failed = alerts.append_alert(history, decision, delivered=False).collect()
    assert len(failed) == 1


def test_upsert_adds_and_keeps(spark):
    old = dt.datetime(2026, 1, 1)
    summary = spark.createDataFrame(
        [("X", 2, old, old), ("Y", 1, old, old), ("N", None, None, old)],
        "pattern_type string, occurrence_count bigint, last_detected_at timestamp, updated_at timestamp",
    )
    batch = spark.createDataFrame([("X", 3), ("Z", 4), ("N", 1)], "pattern_type string, occurrence_count bigint")
    rows = {r["pattern_type"]: r for r in upsert(summary, batch, BASE).collect()}
    assert rows["X"]["occurrence_count"] == 5 and rows["X"]["updated_at"] == BASE
    assert rows["Y"]["occurrence_count"] == 1 and rows["Y"]["last_detected_at"] == old
    assert rows["Z"]["occurrence_count"] == 4 and rows["Z"]["last_detected_at"] == BASE
    assert rows["N"]["occurrence_count"] is None and rows["N"]["updated_at"] == BASE


@pytest.mark.parametrize("pauses", [(1, 5, 40, 120), (1, 250, 299, 301, 900), (200, 40_000, 90_000, 9_000_000)])
def test_replay_equals_going_through_all_candidates(spark, pauses):
    """Days without a five-minute pause, days with some, and days without any candidate."""
    rnd = random.Random(3)
    times = [BASE]
    while len(times) < 4000:
        times.append(times[-1] + dt.timedelta(seconds=rnd.choice(pauses), microseconds=rnd.randrange(3)))
    want = []
    for time in times:
        if not want or time - want[-1] >= dt.timedelta(seconds=300):
            want.append(time)
    rows = [(time,) for time in [*times, times[5], None]]
    df = spark.createDataFrame(rows, "sent_at timestamp")
    assert sorted(r[0] for r in alerts.throttle_replay(df).collect()) == want


def test_replay_of_nothing(spark):
    assert alerts.throttle_replay(spark.createDataFrame([], "sent_at timestamp")).count() == 0
