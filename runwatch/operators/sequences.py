"""Sequences of events that develop over several records of one vehicle.

A rule is a list of steps. It awaits its first step; a record that matches the awaited step moves it
on, and after the last step it starts again. What a stretch of records does depends on the step
awaited before it, so each stretch is turned into a table with an entry for every such step. Tables
are combined in order, which gives the step that each stretch really starts with, and the sequences
completed inside it are then read from its table. So no task reads a vehicle's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequence import shuffled_once
from .timelines import bucket_of

DAY_US = 86_400_000_000
PLACE = "struct<id: bigint, at: timestamp>"
FOUND = "array<struct<start: struct<id: bigint, at: timestamp>, end: struct<id: bigint, at: timestamp>>>"


def _state(awaited: Column, first: Column, found: Column) -> Column:
    return F.struct(awaited.cast("int").alias("awaited"), first.cast(PLACE).alias("first"), found.cast(FOUND).alias("found"))


def _after(state: Column, record: Column) -> Column:
    """The state after one record: the step awaited, the record of the first step, and complete sequences."""
    hit = F.coalesce(F.get(record["steps"], state["awaited"]), F.lit(False))
    done = hit & (state["awaited"] == F.size(record["steps"]) - 1)
    place = F.struct(record["id"].alias("id"), record["at"].alias("at"))
    first = F.when(hit & (state["awaited"] == 0), place).otherwise(state["first"])
    complete = F.array(F.struct(first.alias("start"), place.alias("end")))
    return _state(
        F.when(done, F.lit(0)).when(hit, state["awaited"] + 1).otherwise(state["awaited"]),
        first,
        F.when(done, F.concat(state["found"], complete)).otherwise(state["found"]),
    )


def complete_sequences(records: DataFrame, chunk_us: int = DAY_US) -> DataFrame:
    """Every complete sequence in ``records`` (rule_id, vin, id, at, steps).

    ``steps`` tells for each step of the rule whether the record matches it; a record fulfils at
    most one. Records are taken in order of ``at``, then ``id``; those that match no step may be left
    out. Returns rule_id, vin, start_id, started_at, end_id and ended_at.
    """
    keys = ["rule_id", "vin"]
    dealt = records.select(*keys, bucket_of(F.unix_micros("at"), chunk_us).alias("chunk"), "at", "id", "steps")
    chunks = shuffled_once(dealt, [*keys, "chunk"]).groupBy(*keys, "chunk").agg(
        F.sort_array(F.collect_list(F.struct("at", "id", "steps"))).alias("own")
    )

    def from_step(awaited: Column) -> Column:
        return F.aggregate("own", _state(awaited, F.lit(None), F.array()), _after)

    last_step = F.size(F.get("own", F.lit(0))["steps"]) - 1
    tables = chunks.select(*keys, "chunk", F.transform(F.sequence(F.lit(0), last_step), from_step).alias("table"))

    # Combining needs only where each entry leads: one short row a stretch that has matches.
    ends = F.transform("table", lambda entry: F.struct(entry["awaited"].alias("awaited"), entry["first"].alias("first")))
    ordered = tables.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("chunk", ends.alias("ends")))).alias("all"))
    entry = "array<struct<chunk: bigint, awaited: int, first: struct<id: bigint, at: timestamp>>>"

    def follow(state: Column, stretch: Column) -> Column:
        end = F.get(stretch["ends"], state["awaited"])
        here = F.array(F.struct(stretch["chunk"].alias("chunk"), state["awaited"].alias("awaited"), state["first"].alias("first")))
        return F.struct(
            end["awaited"].alias("awaited"),
            F.coalesce(end["first"], state["first"]).alias("first"),
            F.concat(state["entries"], here.cast(entry)).alias("entries"),
        )

    start = F.struct(F.lit(0).alias("awaited"), F.lit(None).cast(PLACE).alias("first"), F.array().cast(entry).alias("entries"))
    entered = ordered.select(*keys, F.inline(F.aggregate("all", start, follow)["entries"]))
    found = tables.join(entered, [*keys, "chunk"]).select(*keys, "first", F.explode(F.get("table", F.col("awaited"))["found"]).alias("f"))
    begun = F.coalesce(F.col("f.start"), F.col("first"))  # a sequence may have begun in an earlier stretch
    return found.select(
        *keys, begun["id"].alias("start_id"), begun["at"].alias("started_at"), F.col("f.end.id").alias("end_id"),
        F.col("f.end.at").alias("ended_at"),
    )
