"""Plan shape: work stays distributed, native and pruned."""

from __future__ import annotations

import re

import pytest

from runwatch import jobs
from runwatch.streaming import runs as stream_runs


def executed(df) -> str:
    """The final adaptive plan, after running the DataFrame's own query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_parents(plan: str) -> list[str]:
    """Operators fed by a single-partition exchange. A global aggregate's final step is the only
    acceptable one: it receives one partial row per task."""
    lines = plan.split("\n")
    wrappers = {"ShuffleQueryStage", "AQEShuffleRead", "ReusedExchange"}

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    def name(line: str) -> str:
        return re.sub(r"^\*\(\d+\) ", "", line.strip(" :+-")).split(" ")[0].split("(")[0]

    parents = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            j, d = i, depth(line)
            while True:
                j = next(k for k in range(j - 1, -1, -1) if depth(lines[k]) < d)
                d = depth(lines[j])
                if name(lines[j]) not in wrappers:
                    break
            parents.append(name(lines[j]))
    return [p for p in parents if p != "HashAggregate"]


@pytest.mark.parametrize("name", ["driving_pattern_counts", "state_runs", "max_gap_runs", "voltage_drop", "windowed_batch_counts"])
def test_run_detection_never_uses_one_partition(spark, small_root, name):
    plan = executed(getattr(jobs, name)(spark, small_root))
    assert single_partition_parents(plan) == []
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_readings_are_sorted_once(spark, small_root):
    final = executed(jobs.driving_pattern_counts(spark, small_root)).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert len(re.findall(r"Sort \[vin#.*update_time#", final)) == 1


def test_scan_prunes_columns_and_pushes_filters(spark, small_root):
    plan = jobs.scan_unprocessed(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "processed" in pushed
    counts_plan = jobs.driving_pattern_counts(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,raw_payload:string>" in counts_plan


def test_reading_times_need_no_formatter(spark, small_root):
    """A date-time formatter takes many times as long as a cast, for every record."""
    plan = jobs.driving_pattern_counts(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan.lower() and "try_to_timestamp" not in plan.lower()


def test_each_reading_time_is_parsed_once(spark, small_root):
    """Filters and columns read the parsed time instead of parsing it again, and no text is scanned bracket by bracket."""
    plan = jobs.landing_readings(spark, small_root).select("vin", "update_time")._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"as timestamp\)", plan)) == 1
    assert r"[\[{][^\[\]{}]*[\]}]" not in plan


def test_each_payload_is_checked_once(spark, small_root):
    """Whether a payload is one JSON value is judged once, and a field's kind is named once, so only where it is needed."""
    plan = jobs.extract_telemetry(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("= ~~~~)") == 1
    assert plan.count("schemaOfVariant(") == 4


def decodings(df) -> int:
    """How many steps of the plan that ran parse payloads."""
    return executed(df).split("== Initial Plan ==")[0].count("Generate inline(array(struct(_listed,")


@pytest.mark.parametrize("name, sources", [("ordered_readings", 1), ("fleet_status", 2), ("driving_gap_causes", 1), ("fault_sequences", 1)])
def test_payloads_are_decoded_once(spark, small_root, name, sources):
    """Rows and the summaries of their stretches come from one shuffle, so each source's payloads are decoded once."""
    assert decodings(getattr(jobs, name)(spark, small_root)) == sources


def test_arrivals_are_decoded_once(spark, small_root):
    held = spark.createDataFrame([], stream_runs.HELD_SCHEMA)
    assert decodings(stream_runs.judge_arrivals(jobs.landing_readings(spark, small_root), held, stream_runs.DEFAULT_DELAY_US)) == 1
