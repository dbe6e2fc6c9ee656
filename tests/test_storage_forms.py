"""Inputs in forms that once went wrong: folder tables, awkward keys, trailing text, several marks."""

from __future__ import annotations

import datetime as dt

import pytest

from runwatch import jobs
from runwatch.functions.json_text import strict_parse_json
from runwatch.plans.landing import high_water_run
from runwatch.sources import api

from .helpers import landing


@pytest.mark.parametrize("job", [jobs.stream_landing, jobs.stateful_runs, jobs.detection_stream])
def test_streams_read_folder_tables(spark, small_root, scratch, job):
    for name in ("raw_api_data", "topic_messages", "pattern_summary"):
        spark.read.parquet(f"{small_root}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    columns = [c for c in job(spark, small_root).columns if not c.endswith("_at")]
    one, parts = (sorted(map(str, job(spark, root).select(columns).collect())) for root in (small_root, scratch))
    assert one == parts and one


def test_text_after_a_document_is_not_json(spark):
    texts = {'{"a":1}': True, '{"a":1}.5': False, '{"a":1}e5': False, '{"a":1}\u2028': False, '{"a":1}\x85': False, "[1] \n": True, "1.5": True}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select("t", strict_parse_json(df["t"]).isNotNull().alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in found} == texts


def test_any_key_becomes_a_column(spark):
    df = spark.createDataFrame([(1, 1, '{"it\'s": "x", "a.b": 2, "": null}')], "request_id long, position int, record string")
    row = api.records_to_table(df).first().asDict()
    assert (row["it's"], row["a.b"]) == ("x", "2")


def test_each_run_handles_only_new_rows(spark, scratch):
    start, seen = dt.datetime(2026, 5, 11), []
    for run in range(1, 5):
        rows = [(i, "{}", False, start + dt.timedelta(hours=i)) for i in range(1, run + 1)]
        df = spark.createDataFrame(rows, landing(spark, []).drop("source_table").schema)
        high_water_run(spark, df, f"{scratch}/marks", lambda b: seen.append(b.count()), start)
    assert seen == [1, 1, 1, 1]
