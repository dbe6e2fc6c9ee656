"""Landing tables by day: which files change, reruns after a failure, and retried quarantine records."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from runwatch import jobs
from runwatch.plans import day_table


def _files(base: str) -> set[str]:
    return set(glob.glob(f"{base}/files/**/*.parquet", recursive=True))


def _content(df) -> set:
    return {(r["id"], r["processed"], r["payload"]) for r in df.collect()}


def test_upkeep_rewrites_only_the_days_it_touches(spark, small_root, scratch, monkeypatch):
    landing = jobs.read_landing(spark, small_root)
    base = f"{scratch}/table"
    day_table.import_landing(landing, base)
    assert _content(day_table.read_days(spark, base)) == _content(landing)
    one = landing.where("processed = false and ingested_at is not null").select("id", "ingested_at").first()
    ids = spark.createDataFrame([(one["id"],), (one["id"],), (-5,), (None,)], "id bigint")
    before = day_table.stored_days(spark, base), _files(base)

    # Made-up failure: the run stops after its rows are written and before its version is.
    with monkeypatch.context() as patch:
        patch.setattr(day_table, "_versions", _fail_late(day_table._versions))
        with pytest.raises(RuntimeError):
            day_table.maintain(spark, base, ids, "2026-03-02T00:00:00Z")
    assert day_table.stored_days(spark, base) == before[0]

    report = {r["day"]: r for r in day_table.maintain(spark, base, ids, "2026-03-02T00:00:00Z").collect()}
    touched = {day for day, row in report.items() if row["rewritten"]}
    after = day_table.stored_days(spark, base)
    assert touched == {one["ingested_at"].date()} == {day for day in after if after[day] != before[0][day]}
    assert before[1] <= _files(base)
    changed = _content(day_table.read_days(spark, base)) - _content(landing)
    assert {(i, flag) for i, flag, _ in changed} == {(one["id"], True)}
    again = day_table.maintain(spark, base, ids, "2026-03-02T00:00:00Z")
    assert again.where("rewritten").count() == 0 and day_table.stored_days(spark, base) == after


def _fail_late(versions):
    calls = []

    def listed(spark, base):
        calls.append(base)
        if len(calls) > 3:
            raise RuntimeError("made-up failure")
        return versions(spark, base)

    return listed


def test_expired_rows_move_to_the_archive(spark, small_root, scratch):
    report = jobs.landing_maintenance(spark, small_root, table_root=scratch).collect()
    for table in ("raw_api_data", "raw_kafka_events"):
        kept, gone = day_table.read_days(spark, f"{scratch}/{table}").count(), day_table.archived(spark, f"{scratch}/{table}").count()
        own = [r for r in report if r["source_table"] == table]
        assert (kept, gone) == (sum(r["kept"] for r in own), sum(r["expired"] for r in own)) and gone > 0
    again = jobs.landing_maintenance(spark, small_root, table_root=scratch)
    assert again.where("marked > 0 or expired > 0").count() == 0


def test_recovered_records_go_back_to_detection(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    first = jobs.quarantine_retry(spark, root, scratch)
    recovered = first.where("outcome = 'recovered'")
    logs = jobs.read_table(spark, root, "quarantine_logs").join(recovered, "id").select("source_table", "record_id").distinct().collect()
    assert logs
    for table in ("raw_api_data", "raw_kafka_events"):
        ids = [r["record_id"] for r in logs if r["source_table"] == table]
        rows = day_table.read_days(spark, f"{scratch}/{table}").where(F.col("id").isin(ids))
        assert rows.count() == len(ids) == rows.where("processed = false").count()
    second = jobs.quarantine_retry(spark, root, scratch)
    assert second.where("outcome = 'recovered'").count() == 0 and second.count() == first.count() - recovered.count()
    assert os.path.isdir(f"{scratch}/quarantine_logs")
