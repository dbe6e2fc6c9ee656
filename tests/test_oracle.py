"""Each query with a DuckDB statement agrees with it on the small and the odd tables."""

from __future__ import annotations

import pytest

from runwatch import duckdb_sql, jobs
from runwatch.compare import diff

NAMES = [
    "parse_payloads",
    "extract_telemetry",
    "quarantine_records",
    "ordered_readings",
    "state_changes",
    "run_numbers",
    "state_runs",
    "run_durations",
    "critical_runs",
    "warning_runs",
    "driving_pattern_counts",
    "max_gap_runs",
    "inactive_48h",
    "speed_violation",
    "voltage_drop",
] + duckdb_sql.MORE_QUERIES


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    result = diff(getattr(jobs, name)(spark, root), getattr(duckdb_sql, name.upper()), root)
    assert result["columns"][0] == result["columns"][1]
    assert result["only_spark"] == [] and result["only_duckdb"] == [], result
