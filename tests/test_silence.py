"""Silent vehicles against a plain scan, in one or several micro-batches. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from runwatch import jobs


def plain_silences(rows, limit):
    clock, found = max(t for _, t in rows), set()
    for vin in {v for v, _ in rows if v is not None}:
        heard = sorted(t for v, t in rows if v == vin)
        found |= {(vin, a, b) for a, b in zip(heard, heard[1:]) if b - a > limit}
        if clock - heard[-1] > limit:
            found.add((vin, heard[-1], None))
    return found


def test_both_sources_are_watched_together(spark, small_root):
    readings = jobs._all_readings(spark, small_root).where("ingested_at is not null").select("vin", "ingested_at").collect()
    clock = [jobs.read_landing(spark, small_root, spec).agg(F.max("ingested_at")).first()[0] for spec in (jobs.API_LANDING, jobs.TOPIC_LANDING)]
    expected = plain_silences([tuple(r) for r in readings] + [(None, max(clock))], dt.timedelta(hours=48))
    assert {tuple(r) for r in jobs.silent_vehicles(spark, small_root).collect()} == expected
