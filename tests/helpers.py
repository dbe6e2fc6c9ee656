"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE = dt.datetime(2026, 5, 11, 3, 0, 0)
READINGS_SCHEMA = "id bigint, vin string, update_time timestamp, usage_mode string"


def at(seconds: float | None) -> dt.datetime | None:
    if seconds is None:
        return None
    return BASE + dt.timedelta(microseconds=round(seconds * 1_000_000))


def readings(spark: SparkSession, rows) -> DataFrame:
    """Rows of (vin, seconds-after-base or None, mode); ids follow the listed order."""
    data = [(i + 1, vin, at(sec), mode) for i, (vin, sec, mode) in enumerate(rows)]
    return spark.createDataFrame(data, READINGS_SCHEMA)


def payload(vin=None, update_time=None, mode=None, **extra) -> str:
    body = {}
    if vin is not None:
        body["vin"] = vin
    if update_time is not None:
        body["updateTime"] = update_time
    if mode is not None:
        body["usageModeName"] = mode
    body.update(extra)
    return json.dumps({"id": "r", "contentJson": {"requestBody": body}})


def landing(spark: SparkSession, payloads, processed=False) -> DataFrame:
    data = [(i + 1, p, processed, BASE) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(data, "id bigint, payload string, processed boolean, ingested_at timestamp")
    return df.withColumn("source_table", F.lit("raw_api_data"))


def counts_dict(df: DataFrame) -> dict:
    return {r["pattern_type"]: r["occurrence_count"] for r in df.collect()}
