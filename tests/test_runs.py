"""Run detection: the shipped rule's cases, boundary and null cases, and the chunked scan."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from runwatch.operators.patterns import CRITICAL_TYPE, WARNING_TYPE, driving_pattern_counts
from runwatch.operators.runs import scan_readings, state_runs

from .helpers import counts_dict, readings

D, I, C = "DRIVING", "INACTIVE", "CONVENIENCE"


def rule_counts(spark, rows, **kw):
    return counts_dict(driving_pattern_counts(state_runs(readings(spark, rows), **kw)))


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], {}),
        ([("V1", 0, I), ("V1", 300, C)], {}),
        ([("V1", 0, D), ("V1", 120, D)], {}),
        ([("V1", 0, D), ("V1", 300, D)], {WARNING_TYPE: 1}),
        ([("V1", 0, D), ("V1", 900, D)], {CRITICAL_TYPE: 1}),
        (
            [("V1", 0, D), ("V1", 900, D), ("V2", 0, D), ("V2", 300, D), ("V3", 0, D), ("V3", 60, I), ("V3", 120, D)],
            {CRITICAL_TYPE: 1, WARNING_TYPE: 1},
        ),
    ],
)
def test_shipped_rule_cases(spark, rows, expected):
    assert rule_counts(spark, rows) == expected


@pytest.mark.parametrize(
    "rows, critical, warning",
    [
        ([("V", 0, D), ("V", 180, D)], 0, 0),
        ([("V", 0, D), ("V", 180.000001, D)], 0, 1),
        ([("V", 0, D), ("V", 600, D)], 0, 1),
        ([("V", 0, D), ("V", 600.000001, D)], 1, 0),
        ([("V", 0, D), ("V", 1200, I)], 0, 0),
        ([("V", 900, D), ("V", 0, D)], 1, 0),
        ([("V", 0, D), ("V", 660, D), ("V", 720, I), ("V", 780, D), ("V", 1500, D)], 2, 0),
        ([("V", 0, D), ("V", 3600, D)], 1, 0),
        ([("V", 0, D), ("V", 60, None), ("V", 900, D)], 0, 0),
        ([("V", 0, D), ("V", None, I), ("V", 900, D)], 1, 0),
        ([("V", 0, D), ("V", 900, D), ("V", 900, I)], 1, 0),
        ([("V", 0, D), ("V", 900, I), ("V", 900, D)], 0, 0),
        ([("V", 0, "driving"), ("V", 900, "driving")], 0, 0),
    ],
)
def test_edge_cases(spark, rows, critical, warning):
    got = rule_counts(spark, rows)
    assert got.get(CRITICAL_TYPE, 0) == critical and got.get(WARNING_TYPE, 0) == warning


def test_gap_split_is_strict(spark):
    rows = [("V", 0, D), ("V", 300, D), ("V", 600.000001, D), ("V", 1300, D)]
    runs = state_runs(readings(spark, rows), max_gap_us=300_000_000).orderBy("run_no").collect()
    assert [r["reading_count"] for r in runs] == [2, 1, 1]


def brute_force(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sequential brute force: sort each vehicle, compare with the previous reading, count."""
    pdf = pdf.copy()
    pdf["_null"] = pdf["update_time"].isna()
    pdf = pdf.sort_values(["vin", "_null", "update_time", "id"], kind="mergesort")
    out = []
    for _, g in pdf.groupby("vin", sort=False):
        run, prev, seq = 0, None, 0
        for row in g.itertuples():
            seq += 1
            mode = row.usage_mode if isinstance(row.usage_mode, str) else None
            changed = seq == 1 or mode is None or prev is None or mode != prev
            run += int(changed)
            out.append((row.id, seq, changed, run))
            prev = mode
    return pd.DataFrame(out, columns=["id", "seq", "changed", "run_no"]).set_index("id").sort_index()


@pytest.mark.parametrize("chunk_us", [1_000_000, 60_000_000, 3_600_000_000, 10**15])
def test_chunked_scan_matches_sequential(spark, chunk_us):
    rnd = random.Random(7)
    rows = []
    for _ in range(600):
        vin = rnd.choice(["A", "B", "C", "hot", "hot", "hot"])
        t = None if rnd.random() < 0.05 else rnd.randrange(0, 20_000) / 2
        mode = rnd.choice([D, D, I, C, None])
        rows.append((vin, t, mode))
    df = readings(spark, rows)
    got = (
        scan_readings(df, chunk_us=chunk_us)
        .select("id", "seq", "changed", "run_no")
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    want = brute_force(df.toPandas())
    assert got["seq"].tolist() == want["seq"].tolist()
    assert got["changed"].tolist() == want["changed"].tolist()
    assert got["run_no"].tolist() == want["run_no"].tolist()

    numbered = df.toPandas().set_index("id").join(want).dropna(subset=["usage_mode"])
    grouped = numbered.groupby(["vin", "run_no", "usage_mode"])["update_time"].agg(["min", "max", "size"])
    runs = state_runs(df, chunk_us=chunk_us).select(
        "vin", "run_no", "usage_mode", "start_time", "end_time", "reading_count"
    ).toPandas().set_index(["vin", "run_no", "usage_mode"]).sort_index()
    assert runs.index.tolist() == grouped.index.tolist()
    assert runs["reading_count"].tolist() == grouped["size"].tolist()
    for ours, theirs in (("start_time", "min"), ("end_time", "max")):
        assert runs[ours].fillna(pd.Timestamp(0)).tolist() == grouped[theirs].fillna(pd.Timestamp(0)).tolist()


def test_result_independent_of_partitioning(spark):
    rows = [("V%d" % (i % 5), float(i * 37 % 5000), [D, I][i % 3 == 0]) for i in range(400)]
    df = readings(spark, rows)
    a = counts_dict(driving_pattern_counts(state_runs(df.repartition(1))))
    b = counts_dict(driving_pattern_counts(state_runs(df.repartition(13, "id"))))
    assert a == b
