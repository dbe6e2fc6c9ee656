"""Critical alerts: the global five-minute throttle, its replay over history, and the outbox.

The throttle is global: a critical batch's alert goes out only if no alert of any type was sent in
the previous 300 seconds (exactly 300 s passes; a send time after ``as_of`` blocks). Suppressed or
failed sends do not restart the interval. Message delivery itself is outside Spark: jobs emit
outbox rows keyed by batch so a sender can drop repeats, and the sender reports back which rows
were delivered.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import utc_minute_text
from ..operators.patterns import CRITICAL_TYPE
from ..session import cut_lineage
from .landing import ts_literal

ALERT_TYPE = "CRITICAL_SUMMARY"
ALL_CLEAR = "ALL_CLEAR"
THROTTLE_US = 300_000_000
DEFAULT_SENDER = "alerts@fleet-monitor.test"
SUBJECT_PREFIX = "CRITICAL: Text Pattern Alert - "


def last_alert(history: DataFrame) -> DataFrame:
    """Zero or one row: the latest non-null ``sent_at`` over every alert type."""
    return history.agg(F.max("sent_at").alias("sent_at")).where(F.col("sent_at").isNotNull())


def has_critical(counts: DataFrame) -> DataFrame:
    """One row: whether any count's pattern type contains ``CRITICAL`` (case-sensitive)."""
    return counts.agg(
        F.coalesce(F.max(F.col("pattern_type").contains("CRITICAL")), F.lit(False)).alias("has_critical")
    )


def throttle_decision(counts: DataFrame, history: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """One row ``as_of, has_critical, last_sent_at, send`` for the current batch's counts."""
    at = ts_literal(as_of)
    last_sent = history.agg(F.max("sent_at").alias("m")).scalar()
    decision = has_critical(counts).select(at.alias("as_of"), "has_critical", last_sent.alias("last_sent_at"))
    elapsed = F.unix_micros("as_of") - F.unix_micros("last_sent_at")
    send = F.col("has_critical") & (F.col("last_sent_at").isNull() | (elapsed >= F.lit(THROTTLE_US)))
    return decision.withColumn("send", send)


def append_alert(history: DataFrame, decision: DataFrame, delivered: bool = True) -> DataFrame:
    """The new alert history: every row unchanged plus one ``CRITICAL_SUMMARY`` row at ``as_of``
    when the decision sent and the sender delivered. The new key is one above the largest key."""
    next_id = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar() + F.lit(1)
    new_row = decision.where(F.col("send") & F.lit(bool(delivered))).select(
        next_id.cast("bigint").alias("id"), F.lit(ALERT_TYPE).alias("alert_type"), F.col("as_of").alias("sent_at")
    )
    return history.select("id", "alert_type", "sent_at").unionByName(new_row)


DAY_US = 86_400_000_000
# The history is cut into days and these into spans of 128 days.
REPLAY_BLOCKS_US = (DAY_US, 128 * DAY_US)


def _chain(t: np.ndarray, free: np.ndarray) -> np.ndarray:
    """For each time the place of the next one that may be sent after it; the length if none is left."""
    return np.searchsorted(t, free)


def _ways_through(width: int):
    """For each time that may be a block's first send: when, after the block's last, sending is free again.

    The send before the block leaves sending free at most one interval into it. So the first send
    is one of the times in that interval or the first after it.
    """

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("t", ignore_index=True)
        t, free = block["t"].to_numpy(), block["free"].to_numpy()
        follower = _chain(t, free)
        last = np.where(follower == len(t), np.arange(len(t)), follower)
        while (last != last[last]).any():
            last = last[last]
        first_sends = np.searchsorted(t, t[0] - t[0] % width + THROTTLE_US) + 1
        return pd.DataFrame({"series": block["series"], "t": t, "free": free[last]})[:first_sends]

    return run


def _walk(nodes: pd.DataFrame, start: int) -> pd.DataFrame:
    """The times of ``nodes`` that the chain of sends from ``start`` on visits."""
    nodes = nodes.sort_values("t", ignore_index=True)
    t, follower = nodes["t"].to_numpy(), _chain(nodes["t"].to_numpy(), nodes["free"].to_numpy())
    at, sent = int(np.searchsorted(t, start)), []
    while at < len(t):
        sent.append(t[at])
        at = int(follower[at])
    return pd.DataFrame({"series": np.full(len(sent), nodes["series"].iloc[0]), "t": np.array(sent, np.int64)})


def _sends(nodes: DataFrame, widths: tuple[int, ...]) -> DataFrame:
    """The sends among ``nodes`` (series, t, free): from a series' first on, always the next at or after ``free``."""
    if not widths:
        return nodes.groupBy("series").applyInPandas(lambda rows: _walk(rows, rows["t"].min()), "series long, t long")
    width, *wider = widths

    def by_block(df: DataFrame):
        return df.groupBy("series", (F.col("t") - F.pmod("t", F.lit(width))).alias("block"))

    ways = cut_lineage(by_block(nodes).applyInPandas(_ways_through(width), "series long, t long, free long"))
    entered = _sends(ways, tuple(wider))

    def visit(block: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
        return _walk(block, entry["t"].min()) if len(entry) else entry[["series", "t"]]

    return by_block(nodes).cogroup(by_block(entered)).applyInPandas(visit, "series long, t long")


def throttle_replay(candidates: DataFrame, time_col: str = "sent_at", series_col: str | None = None) -> DataFrame:
    """Replay the throttle over candidate alert times; returns the sent times.

    With ``series_col``, a column of whole numbers, each of its values has a throttle of its own.

    What a day sends depends only on its first send. So each day is first reduced to a table from
    every possible first send to the end of the interval after the day's last one. Chaining these
    tables, in the same way over wider spans, gives the true first send of each day, and from it
    each day's sends follow. No task holds more than one day's candidates or, of a wider span, the
    few that can come first in a day.
    """
    series = F.lit(0) if series_col is None else F.col(series_col)
    times = candidates.select(series.cast("long").alias("series"), F.unix_micros(F.col(time_col)).alias("t")).where(F.col("t").isNotNull()).distinct()
    nodes = cut_lineage(times.withColumn("free", F.col("t") + F.lit(THROTTLE_US)))
    named = [] if series_col is None else [F.col("series").alias(series_col)]
    return _sends(nodes, REPLAY_BLOCKS_US).select(*named, F.timestamp_micros("t").alias(time_col))


def digest(batch_counts: DataFrame, sender: str = DEFAULT_SENDER, recipient: str | None = None) -> DataFrame:
    """One outbox message per batch with critical counts.

    ``batch_counts`` has ``batch_start, as_of, pattern_type, occurrence_count``. The body lists
    each critical type and its count on its own line, in type order.
    """
    critical = batch_counts.where(F.col("pattern_type").contains("CRITICAL"))
    lines = F.format_string("%s: %d", F.col("pattern_type"), F.col("occurrence_count"))
    return critical.groupBy("batch_start", "as_of").agg(
        F.array_join(F.array_sort(F.collect_list(lines)), "\n").alias("_lines")
    ).select(
        "batch_start",
        F.lit(recipient or sender).alias("recipient"),
        F.concat(F.lit(SUBJECT_PREFIX), utc_minute_text("as_of")).alias("subject"),
        F.concat(F.lit("Critical patterns detected in this batch:\n"), F.col("_lines")).alias("body"),
    )


def all_clear(batches: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """``batch_start, alert_type`` for each batch with no critical driving count."""
    critical = batch_counts.where(F.col("pattern_type") == F.lit(CRITICAL_TYPE)).select("batch_start")
    return (
        batches.select("batch_start")
        .distinct()
        .join(critical, on="batch_start", how="left_anti")
        .select("batch_start", F.lit(ALL_CLEAR).alias("alert_type"))
    )


def outbox(critical_runs: DataFrame, history: DataFrame) -> DataFrame:
    """Critical runs not yet covered by a delivered critical alert.

    Delivered means ``CRITICAL_SUMMARY`` rows with a send time; runs ending at or before the
    latest such time are covered. With no delivery every run is pending.
    """
    delivered = history.where((F.col("alert_type") == F.lit(ALERT_TYPE)) & F.col("sent_at").isNotNull())
    last = delivered.agg(F.max("sent_at")).scalar()
    pending = last.isNull() | (F.col("end_time") > last)
    return critical_runs.where(pending).select("vin", "run_no", "end_time", "duration_us")


def alert_delay(critical_runs: DataFrame, history: DataFrame) -> DataFrame:
    """How long each critical run waited for the next delivered critical alert.

    Runs and alerts meet in hours: a running minimum from the end of the hour finds the next alert
    inside it, and a small table with one row per hour names the first alert of any later hour. No
    run is compared with more than those two.
    """
    hour = "unix_micros({}) div 3600000000"
    alerts = history.where((F.col("alert_type") == F.lit(ALERT_TYPE)) & F.col("sent_at").isNotNull())
    sent = alerts.select("sent_at").distinct()
    runs = critical_runs.select("vin", "run_no", "end_time", F.lit(None).cast("timestamp").alias("sent_at"))
    marks = sent.select(
        F.lit(None).cast("string").alias("vin"), F.lit(None).cast("bigint").alias("run_no"),
        F.col("sent_at").alias("end_time"), "sent_at",
    )
    both = runs.unionByName(marks).withColumn("hour", F.expr(hour.format("end_time")))
    backwards = Window.partitionBy("hour").orderBy(F.col("end_time").desc(), F.col("sent_at").desc_nulls_last())
    met = both.withColumn("_inside", F.min("sent_at").over(backwards.rowsBetween(Window.unboundedPreceding, 0)))

    firsts = both.groupBy("hour").agg(F.min("sent_at").alias("_first"))
    later = Window.orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = firsts.select("hour", F.min("_first").over(later).alias("_later"))
    alerted = met.where(F.col("vin").isNotNull()).join(following, on="hour", how="left")
    alerted = alerted.withColumn("alerted_at", F.coalesce("_inside", "_later"))
    delay = F.unix_micros("alerted_at") - F.unix_micros("end_time")
    return alerted.select("vin", "run_no", "end_time", "alerted_at", delay.alias("delay_us"))


def delivery_status(batch_counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per batch with critical runs: whether its message was delivered, and how often.

    ``batch_counts`` has ``batch_start, pattern_type, occurrence_count``; ``deliveries`` is the
    sender's log. A message without a delivered attempt stays pending and is offered again.
    """
    messages = batch_counts.where(F.col("pattern_type") == F.lit(CRITICAL_TYPE)).select(
        "batch_start", F.col("occurrence_count").alias("critical_count")
    )
    delivered = F.col("outcome") == F.lit("delivered")
    tried = deliveries.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(delivered, 1)).alias("_delivered"),
        F.min(F.when(delivered, F.col("attempted_at"))).alias("first_delivered_at"),
    )
    times = F.coalesce(F.col("_delivered"), F.lit(0))
    return messages.join(tried, on="batch_start", how="left").select(
        "batch_start",
        "critical_count",
        F.when(times > 0, F.lit("delivered")).otherwise(F.lit("pending")).alias("status"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("first_delivered_at").cast("timestamp").alias("first_delivered_at"),
        F.greatest(times - 1, F.lit(0)).cast("bigint").alias("repeats"),
    )
