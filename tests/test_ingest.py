"""API polls: the retry rule on recorded attempts and with a fake transport, records and keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runwatch import jobs
from runwatch.sources import api

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "request_id bigint, attempt int, endpoint string, requested_at timestamp, status_code int, body string, elapsed_ms int"


def test_replay_retry_rule(spark):
    rows = [
        (1, 1, "https://h/x?page=1", T0, 500, None, 10),
        (1, 2, "https://h/x?page=1", T0, 200, '[{"id":"a"}', 10),  # made-up body cut off under 200
        (1, 3, "https://h/x?page=1", T0, 200, '[{"id":"a"},{"id":"b"}]', 10),
        (2, 1, "https://h/x?page=2", T0, 200, '{"id":"c"}', 10),
        (2, 2, "https://h/x?page=2", T0, 200, '{"id":"ignored"}', 10),
        (3, 1, "https://h/x?page=3", T0, None, None, 30000),
        (3, 2, "https://h/x?page=3", T0, 503, "<html>", 10),
        (3, 3, "https://h/x?page=3", T0, 200, "[]", 10),
        (4, 1, "https://h/x?page=4", T0, 500, None, 10),
    ]
    polls = {r["request_id"]: r for r in api.replay_polls(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (polls[1]["attempts"], polls[1]["succeeded"]) == (3, True)
    assert (polls[2]["attempts"], polls[2]["body"]) == (1, '{"id":"c"}')
    assert (polls[3]["attempts"], polls[3]["succeeded"]) == (3, True)
    assert (polls[4]["attempts"], polls[4]["succeeded"]) == (1, False)
    records = api.response_records(api.replay_polls(spark.createDataFrame(rows, SCHEMA)))
    got = sorted((r[0], r[1]) for r in records.collect())
    assert got == [(1, 0), (1, 1), (2, 0)]
    existing = spark.createDataFrame([(41,), (7,)], "id long")
    keys = [r["id"] for r in api.landing_rows(records, existing, T0).collect()]
    assert len(set(keys)) == 3 and min(keys) > 41


def _fake(responses):
    """A transport that replays made-up responses per URL, in order."""
    calls = {}

    def transport(url, token, timeout_s):
        i = calls.get(url, 0)
        calls[url] = i + 1
        return responses[url][min(i, len(responses[url]) - 1)]

    return transport


def test_live_fetch_retries_then_succeeds(spark):
    transport = _fake({"u1": [(500, None), (None, None), (200, '[{"id":"1"}]')]})
    requests = spark.createDataFrame([(1, "u1")], "request_id long, endpoint string").coalesce(1)
    waits = []
    fetched = api.fetch_polls(requests, token="made-up-token", transport=transport, sleep=waits.append)
    out = fetched.collect()
    assert (out[0]["attempts"], out[0]["succeeded"]) == (3, True)
    assert "made-up-token" not in str(out)
    assert "made-up-token" not in fetched._jdf.queryExecution().toString()


def test_live_fetch_fails_after_three(spark):
    transport = _fake({"u2": [(500, None)]})
    requests = spark.createDataFrame([(2, "u2")], "request_id long, endpoint string").coalesce(1)
    with pytest.raises(Exception, match="failed after 3 attempts"):
        api.fetch_polls(requests, transport=transport, sleep=lambda s: None).collect()
    reported = api.fetch_polls(requests, transport=transport, sleep=lambda s: None, fail_on_exhausted=False)
    assert reported.where(~F.col("succeeded")).count() == 1


def test_keys_that_clash_get_numbers(spark, scratch):
    rows = [(1, 0, '{"id": "a", "ID": 1.5, "position": "front", "id_2": true}'), (1, 1, '{"Id": null}')]
    table = api.records_to_table(spark.createDataFrame(rows, "request_id long, position int, record string"))
    table.write.parquet(f"{scratch}/records")
    row = spark.read.parquet(f"{scratch}/records").where("position = 0").first().asDict()
    assert len(row) == 7 and (row["id"], row["position"], row["position_2"]) == ("a", 0, "front")
    assert sorted(v for k, v in row.items() if k.lower().startswith("id_") and v) == ["1.5", "true"]


def test_landings_share_no_key(spark, small_root, scratch):
    first, second = (jobs.raw_append(spark, small_root, landing_out=f"{scratch}/landed").collect() for _ in range(2))
    ids = [r["id"] for r in first + second]
    assert len(ids) == len(set(ids)) == 2 * len(first) > 0
    polls = jobs.api_ingest_run(spark, small_root, landing_out=f"{scratch}/landed")
    assert polls.agg(F.sum("records_landed")).first()[0] == len(first)
