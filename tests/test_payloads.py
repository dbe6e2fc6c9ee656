"""Payload decoding: strict JSON, document shape, reading times and field extraction."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from runwatch.functions.json_text import strict_parse_json
from runwatch.functions.payloads import decode_payloads
from runwatch.functions.times import parse_reading_time
from runwatch.plans.landing import ts_literal

from .helpers import landing, payload


@pytest.mark.parametrize(
    "text, valid",
    [
        ('{"a":1}', True),
        (' {"a":1} \n', True),
        ('{"a":[1,{"b":[2,[3,[4,[5,[6,[7,[8]]]]]]]}]}', True),
        ("[1]", True),
        ("null", True),
        ('"s"', True),
        ("12", True),
        ('{"a":"x \\" } y"}', True),
        ('{"a":1} x', False),
        ('{"a":1}}', False),
        ('{"a":1} {"b":2}', False),
        ('{"a":1}],[[1]],{}', False),
        ('{"a":[1,{"b":[2,[3,[4,[5,[6,[7,[8]]]]]]]}]} 1', False),
        ("{'a':1}", False),
        ("", False),
        ('{"a":1', False),
        ("NaN", False),
        ("invalid-json", False),
        ('"s" "t"', False),
        ('{"a":1,"a":2}', True),
        ('{"a":"~~~~"}', True),
        # Made up for the test: texts that try to pass for a single value.
        ('{"a":1},"~~~~"],[1', False),
        ('{"a":1},"\\u007e~~~"],[1', False),
        ('{"a":1},"~~~~":{"b":2', False),
    ],
)
def test_strict_json(spark, text, valid):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(strict_parse_json(F.col("t")).isNotNull()).first()[0]
    assert got is valid


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-05-11T03:00:00Z", dt.datetime(2026, 5, 11, 3, 0)),
        ("2026-05-11 03:00:00", dt.datetime(2026, 5, 11, 3, 0)),
        ("2026-05-11T11:00:00+08:00", dt.datetime(2026, 5, 11, 3, 0)),
        ("2026-05-11T03:00:00.1234567Z", dt.datetime(2026, 5, 11, 3, 0, 0, 123456)),
        ("2026-05-11T03:00:00.5-01:00", dt.datetime(2026, 5, 11, 4, 0, 0, 500000)),
        ("03:00:00", None),
        ("nope", None),
        ("", None),
        ("2026-13-01T00:00:00Z", None),
        ("2026-02-30T00:00:00Z", None),
        ("1715396400", None),
        (" 2026-05-11T03:00:00Z", None),
        ("2026-05-11T03:00:00.1234567890Z", None),
    ],
)
def test_reading_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_reading_time(F.col("t"))).first()[0] == expected


def test_reading_times_are_strict(spark):
    bad = ["2026-05-11T24:00:00Z", "2026-05-11T23:59:60Z", "2026-05-11T03:00:00\n", "2026-05-11T03:00:00Z\n", "2026-05-11T03:00:00+19:00"]
    df = spark.createDataFrame([(t,) for t in bad], "t string")
    assert df.where(parse_reading_time(F.col("t")).isNotNull()).collect() == []


@pytest.mark.parametrize(
    "doc, code",
    [
        ("{}", None),
        ('{"contentJson":{}}', None),
        ('{"contentJson":null}', "bad_content"),
        ('{"contentJson":"x"}', "bad_content"),
        ('{"contentJson":{"requestBody":null}}', "bad_body"),
        ('{"contentJson":{"requestBody":[1]}}', "bad_body"),
        ('[{"id":"1"}]', "not_object"),
        ("null", "not_object"),
        ("{'id':'1'}", "not_json"),
        ("", "not_json"),
        ('{"contentJson":{"requestBody":{"updateTime":"nope"}}}', "bad_time"),
        ('{"contentJson":{"requestBody":{"updateTime":"03:00:00"}}}', "bad_time"),
        ('{"contentJson":{"requestBody":{"updateTime":1715396400}}}', "bad_time"),
        ('{"contentJson":{"requestBody":{"updateTime":null}}}', None),
    ],
)
def test_error_codes(spark, doc, code):
    decoded = decode_payloads(landing(spark, [doc]))
    assert decoded.select("error_code").first()[0] == code


def test_fields_keep_exact_text(spark):
    docs = [
        payload(vin="V1 ", update_time="2026-05-11T11:00:00+08:00", mode="driving"),
        '{"id":12345,"contentJson":{"requestBody":{"vin":"V2"}}}',
        '{"id":"x"}',
    ]
    rows = decode_payloads(landing(spark, docs)).orderBy("id").collect()
    assert (rows[0]["vin"], rows[0]["usage_mode"]) == ("V1 ", "driving")
    assert rows[0]["update_time"] == dt.datetime(2026, 5, 11, 3, 0)
    assert rows[1]["raw_id"] == "12345"
    assert rows[2]["vin"] is None and rows[2]["error_code"] is None


def test_numeric_fields_only_from_numbers(spark):
    docs = [payload(vin="V", speedKph=140.5), payload(vin="V", speedKph="150"), payload(vin="V")]
    rows = decode_payloads(landing(spark, docs), numeric_fields=("speed",)).orderBy("id").collect()
    assert float(rows[0]["speed"]) == 140.5
    assert rows[1]["speed"] is None and rows[2]["speed"] is None


def _random_value(rnd, depth=0):
    kind = rnd.choice(["int", "float", "str", "bool", "null"] + (["obj", "arr"] * 2 if depth < 9 else []))
    if kind == "int":
        return rnd.randint(-10**6, 10**6)
    if kind == "float":
        return rnd.uniform(-1e3, 1e3)
    if kind == "str":
        return "".join(rnd.choice('ab{}[],:"\\\n é中 ') for _ in range(rnd.randint(0, 12)))
    if kind == "bool":
        return rnd.random() < 0.5
    if kind == "null":
        return None
    if kind == "obj":
        return {f"k{i}{rnd.choice('xyz')}": _random_value(rnd, depth + 1) for i in range(rnd.randint(0, 4))}
    return [_random_value(rnd, depth + 1) for _ in range(rnd.randint(0, 4))]


def _python_strict(text):
    import json

    def reject(value):
        raise ValueError(value)

    try:
        json.loads(text, parse_constant=reject)
        return True
    except ValueError:
        return False


def test_strict_json_agrees_with_python_parser(spark):
    import json
    import random

    rnd = random.Random(11)
    junk = ["", "", "", " ", "\n\t", " x", "}", "]", ",1", " {}", '"', "null", "]]", "}{", ", 5]", "1"]
    texts = []
    for _ in range(400):
        value = _random_value(rnd)
        text = json.dumps(value, ensure_ascii=rnd.random() < 0.5, indent=rnd.choice([None, 1]))
        texts.append(rnd.choice(["", " ", "\n"]) + text + rnd.choice(junk))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["ok"] for r in df.select("i", strict_parse_json(F.col("t")).isNotNull().alias("ok")).collect()}
    mismatches = [(texts[i], got[i]) for i in range(len(texts)) if got[i] != _python_strict(texts[i])]
    assert mismatches == []


def test_numbers_keep_their_digits(spark):
    cases = {
        '{"id": 1.0}': "1.0", '{"id": 12345.0}': "12345.0", '{"id": -0}': "-0", '{"id": 7}': "7", '{"id": 1.50, "contentJson": {"id": 1.5}}': "1.50",
        '{"contentJson": {"id": 1.5}, "id": 1.50}': "1.50", '{"x": "{[\\"id\\": 2.0", "id": 2.00}': "2.00", '{"id": "3.10"}': "3.10", '{"id": 1E2}': "1E2",
    }
    found = decode_payloads(landing(spark, list(cases)))
    assert {r["payload"]: r["raw_id"] for r in found.collect()} == cases


def test_times_without_a_session_zone(spark, monkeypatch):
    """A datetime means the same instant whatever the machine's zone."""
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        noon = dt.datetime(2026, 3, 1, 12)
        for value in (noon, noon.replace(tzinfo=dt.timezone.utc), "2026-03-01T12:00:00Z"):
            assert spark.range(1).select(F.unix_seconds(ts_literal(value))).first()[0] == 1772366400
    finally:
        monkeypatch.undo()
        time.tzset()
