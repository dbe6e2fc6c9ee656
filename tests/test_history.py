"""Reports over the history against plain searches, on the small tables and on random rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from runwatch import jobs
from runwatch.operators.sequences import complete_sequences
from runwatch.operators.timelines import hourly_load, marks_below

from .helpers import at


def _sent(times):
    sent = []
    for t in sorted(set(times)):
        if not sent or t - sent[-1] >= dt.timedelta(seconds=300):
            sent.append(t)
    return sent


@pytest.mark.parametrize("thresholds", [range(1, 61), [10, 3, 3, 700]])
def test_thresholds_equal_a_direct_count(spark, small_root, thresholds):
    runs = jobs.state_runs(spark, small_root).where("usage_mode = 'DRIVING' and end_time is not null").collect()
    expected = {}
    for minutes in set(thresholds):
        hits = [r for r in runs if r["end_time"] - r["start_time"] > dt.timedelta(minutes=minutes)]
        alerts = _sent(r["end_time"] for r in hits)
        for day in {r["end_time"].date() for r in hits}:
            own = [r for r in hits if r["end_time"].date() == day]
            expected[minutes, day] = (len(own), len({r["vin"] for r in own}), sum(t.date() == day for t in alerts))
    found = jobs.threshold_backtest(spark, small_root, thresholds).collect()
    assert {(r["threshold_min"], r["day"]): (r["runs"], r["vehicles"], r["alerts"]) for r in found} == expected
    assert len(found) == len(expected)


def test_load_equals_a_search_of_every_instant(spark):
    rng = np.random.default_rng(3)
    rows = [(f"V{rng.integers(12)}", *sorted(rng.integers(0, 4 * 3600, 2).tolist())) for _ in range(60)]
    rows += [("V1", 3600, 3600), ("V2", 7200, 7200), ("V2", 7200, 7300), ("W", 7199, 7200), ("V3", 0, 10_800)]
    frame = spark.createDataFrame([(v, at(a), at(b)) for v, a, b in rows] + [("V1", None, None)], "vin string, a timestamp, b timestamp")
    found = {r["hour"]: r for r in hourly_load(frame, "vin", "a", "b").collect()}
    for hour in range(5):
        inside = {t: {v for v, a, b in rows if a <= t <= b} for t in range(hour * 3600, hour * 3600 + 3600)}
        most = max(map(len, inside.values()))
        if not most:
            assert at(hour * 3600) not in found
            continue
        row = found[at(hour * 3600)]
        assert (row["vehicles"], row["peak"]) == (len(set.union(*inside.values())), most)
        assert row["peak_at"] == at(next(t for t, own in inside.items() if len(own) == most))
        driven = defaultdict(set)
        for v, a, b in rows:
            driven[v] |= set(range(max(a, hour * 3600), min(b, hour * 3600 + 3600)))
        assert row["driving_us"] == sum(map(len, driven.values())) * 1_000_000


@pytest.mark.parametrize("width", [7, 1000, 10**9])
def test_marks_below_equals_a_nested_loop(spark, width):
    rng = np.random.default_rng(5)
    points = [(i, "ab"[i % 2], int(t)) for i, t in enumerate(rng.integers(-50, 300, 80))]
    marks = [("ab"[int(k)], int(t)) for k, t in zip(rng.integers(0, 2, 200), rng.integers(-50, 300, 200))] + [("c", 1)]
    result = marks_below(
        spark.createDataFrame(points, "i int, k string, at long"), spark.createDataFrame(marks, "k string, at long"), ["k"], width
    )
    assert "NestedLoop" not in result._jdf.queryExecution().toString()
    assert {r["i"]: r["below"] for r in result.collect()} == {i: sum(k2 == k and u < t for k2, u in marks) for i, k, t in points}


@pytest.mark.parametrize("hours", [1, 7, 24, 10_000])
def test_sequences_equal_a_scan(spark, hours):
    rng = np.random.default_rng(7)
    sizes = {1: 2, 2: 3, 3: 4}
    rows = []
    for i in range(600):
        rule = int(rng.integers(1, 4))
        steps = (rng.random(sizes[rule]) < 0.35).tolist()
        rows.append((rule, f"V{rng.integers(3)}", i, at(int(rng.integers(0, 300)) * 1800), steps))
    expected = set()
    for rule, size in sizes.items():
        for vin in ("V0", "V1", "V2"):
            awaited, first = 0, None
            for _, _, i, time, steps in sorted((r for r in rows if r[:2] == (rule, vin)), key=lambda r: (r[3], r[2])):
                if steps[awaited]:
                    first = (i, time) if awaited == 0 else first
                    awaited += 1
                    if awaited == size:
                        expected.add((rule, vin, *first, i, time))
                        awaited = 0
    records = spark.createDataFrame(rows, "rule_id bigint, vin string, id bigint, at timestamp, steps array<boolean>")
    found = complete_sequences(records, hours * 3_600_000_000).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vehicles_of_any_range_are_close_to_exact(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    days = defaultdict(set)
    readings = jobs._all_readings(spark, root).where("update_time is not null")
    for row in readings.select("vin", F.to_date("update_time").alias("day")).distinct().collect():
        days[row["day"]].add(row["vin"])
    found = {(r["from_day"], r["to_day"]): r["vehicles"] for r in jobs.active_vehicles_by_range(spark, root, f"{scratch}/sketches").collect()}
    assert set(found) == {(a, b) for a in days for b in days if a <= b}
    for (a, b), vehicles in found.items():
        exact = len(set.union(*(own for day, own in days.items() if a <= day <= b)))
        assert abs(vehicles - exact) <= 0.05 * exact
