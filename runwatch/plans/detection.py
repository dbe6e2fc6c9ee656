"""The scheduled detection run, with progress committed last and safe to rerun.

One run reads the unprocessed rows of a landing table, quarantines unusable records, counts
driving patterns over the batch, adds the counts to the running summary, decides on a throttled
critical alert, and finally marks the batch processed.

Parquet files cannot be updated in place, so the run keeps its own state under ``state_root`` (a
shared folder, such as one below ``spark.checkpoint.dir``), in write-once folders
``{tables}/{kind}/batch_id=N/run=R`` (see :mod:`runwatch.storage`), where ``tables`` names the
landing table, or the tables detected together::

    manifests   keys (and source table) of the batch's rows, written first
    decoded     the batch decoded once (fields, reason; payload of rejected rows)
    quarantine  rejected records with reason and payload
    rules       each rule's count or failure, when a rule set was run
    counts      the batch's pattern counts, with its as_of
    alerts      the alert row, when one was sent
    metrics     one row per run (counts, times, the error of a failed run)
    commits     keys marked processed; written last, it commits run R of batch N

A rerun after a failure finishes the same batch from its manifest and writes its own run folder;
only the committed run's outputs are ever read back, and nothing is deleted. The stored tables
are views: the summary is the base summary with every committed batch's counts added, from every
source table sharing the state root, the alert history likewise (the throttle is global), and a
landing row is processed when its flag says so or a commit of its own source lists its key
(keys of different landing tables overlap).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..functions import payloads as P
from ..operators.patterns import driving_pattern_counts
from ..operators.rules import PATTERN_ERROR, RuleSet, flag_text, rule_results, sum_counts
from ..operators.runs import LANDING_ORDER, MULTI_SOURCE_ORDER, state_runs
from . import alerts
from .landing import ts_literal
from .summary import add_to_summary

KEYS_SCHEMA = "id bigint, source_table string"
COUNTS_SCHEMA = "pattern_type string, occurrence_count bigint, as_of timestamp"
ALERTS_SCHEMA = "id bigint, alert_type string, sent_at timestamp"
QUARANTINE_SCHEMA = (
    "record_id bigint, source_table string, error_code string, failed_payload string, occurred_at timestamp"
)
METRICS_SCHEMA = (
    "batch_id long, records long, quarantined long, readings long, pattern_runs long, "
    "started_at timestamp, ended_at timestamp, error string"
)


@dataclass(frozen=True)
class DetectionState:
    """The state folders of one detection (one landing table, or tables detected together)."""
    root: str
    source: str = "raw_api_data"

    def base(self, kind: str) -> str:
        return f"{self.root.rstrip('/')}/{self.source}/{kind}"

    def sources(self, spark: SparkSession) -> list["DetectionState"]:
        """The states of every source table sharing this root."""
        return [DetectionState(self.root, name) for name in storage.children(spark, self.root)]


def _key(batch_id: int) -> str:
    return f"batch_id={batch_id}"


def _batch_runs(spark: SparkSession, state: DetectionState, kind: str) -> dict[int, list[str]]:
    runs = storage.complete_runs(spark, state.base(kind))
    return {int(k.split("=", 1)[1]): v for k, v in runs.items() if k.startswith("batch_id=")}


def committed_batches(spark: SparkSession, state: DetectionState) -> dict[int, str]:
    """``batch_id -> run id`` of the run that committed each batch."""
    return {b: runs[0] for b, runs in _batch_runs(spark, state, "commits").items()}


def _committed_parts(
    spark: SparkSession, state: DetectionState, kind: str, schema: str, after: int = -1
) -> DataFrame:
    chosen = {_key(b): r for b, r in committed_batches(spark, state).items() if b > after}
    return storage.read_parts(spark, state.base(kind), schema, chosen)


def _committed_everywhere(
    spark: SparkSession, state: DetectionState, kind: str, schema: str, compacted: dict[str, int] | None = None
) -> DataFrame:
    """Committed outputs of every detection sharing the state root, skipping batches already
    folded into a compacted landing version (``compacted``: detection -> last batch)."""
    out = spark.createDataFrame([], schema)
    for source in state.sources(spark):
        after = (compacted or {}).get(source.source, -1)
        out = out.unionByName(_committed_parts(spark, source, kind, schema, after))
    return out


def processed_view(spark: SparkSession, landing: DataFrame, state: DetectionState) -> DataFrame:
    """The landing table as the run sees it: flagged processed, or listed by a commit of any
    detection sharing the state root (commits name each key's source table)."""
    done = _committed_everywhere(spark, state, "commits", KEYS_SCHEMA).withColumn("_done", F.lit(True))
    joined = landing.join(done, on=["id", "source_table"], how="left")
    flag = F.when(F.col("_done"), F.lit(True)).otherwise(F.col("processed"))
    return joined.withColumn("processed", flag).drop("_done")


def summary_view(spark: SparkSession, base_summary: DataFrame, state: DetectionState) -> DataFrame:
    """The running summary: the base rows plus every committed batch's counts.

    Equal to applying the batches' upserts in order: counts add, and a type's timestamps are the
    ``as_of`` of the last batch that produced it.
    """
    counts = _committed_everywhere(spark, state, "counts", COUNTS_SCHEMA)
    added = counts.groupBy("pattern_type").agg(
        F.sum("occurrence_count").alias("added_count"), F.max("as_of").alias("detected_at")
    )
    return add_to_summary(base_summary, added)


def history_view(spark: SparkSession, base_history: DataFrame, state: DetectionState) -> DataFrame:
    """The alert history: the base rows plus every committed alert of every detection."""
    sent = _committed_everywhere(spark, state, "alerts", ALERTS_SCHEMA)
    return base_history.select("id", "alert_type", "sent_at").unionByName(sent)


def quarantine_view(spark: SparkSession, base_logs: DataFrame, state: DetectionState) -> DataFrame:
    """The quarantine log: the stored rows plus every committed rejected record, in its columns.

    Text that is not JSON is kept as a JSON string. New rows are numbered above the stored ones.
    """
    rejected = _committed_everywhere(spark, state, "quarantine", QUARANTINE_SCHEMA)
    quoted = F.to_json(F.array("failed_payload"))
    as_string = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    above = base_logs.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    columns = ["id", "source_table", "record_id", "error_message", "failed_payload", "occurred_at"]
    new = rejected.withColumns(
        {
            "id": above + 1 + F.monotonically_increasing_id(),
            "error_message": F.col("error_code"),
            "failed_payload": F.when(F.col("error_code") == F.lit(P.NOT_JSON), as_string).otherwise(
                F.col("failed_payload")
            ),
        }
    )
    return base_logs.select(*columns).unionByName(new.select(*columns))


def run_metrics_view(spark: SparkSession, state: DetectionState) -> DataFrame:
    """Every recorded run of every batch, failed runs included."""
    path = state.base("metrics")
    if not storage.exists(spark, path):
        return spark.createDataFrame([], METRICS_SCHEMA)
    return spark.read.schema(METRICS_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def run_detection(
    spark: SparkSession,
    landing: DataFrame,
    base_summary: DataFrame,
    base_history: DataFrame,
    state_root: str,
    as_of: str | dt.datetime,
    deliver: Callable[[list], bool] | None = None,
    source: str = "raw_api_data",
    compacted: dict[str, int] | None = None,
) -> DataFrame:
    """One detection run over ``landing`` (``id, payload, processed, ingested_at, source_table``),
    whose progress is tracked under ``source`` (the landing table's name).

    Returns the batch's pattern counts (``pattern_type, occurrence_count``), read back from the
    run's written state. ``deliver`` receives the outbox row of a sent alert, with the batch's id
    (by which a sender drops repeats) and its critical counts, and reports delivery; without it a sent alert counts as delivered. The run is idempotent: rerun after
    success it finds an empty batch; rerun after a failure it finishes the same batch. Over a
    landing version written by :func:`compact_landing`, pass the mapping it returned.
    """
    return _detect({source: landing}, base_summary, base_history, state_root, as_of, deliver, compacted)


def run_multi_source_detection(
    spark: SparkSession,
    landings: dict[str, DataFrame],
    base_summary: DataFrame,
    base_history: DataFrame,
    state_root: str,
    as_of: str | dt.datetime,
    deliver: Callable[[list], bool] | None = None,
    rules: RuleSet | None = None,
) -> DataFrame:
    """One detection run over the unprocessed rows of several landing tables together.

    A vehicle's readings from all tables form one sequence (equal times ordered by table name,
    then key), quarantined rows keep their table's name, and the counts go into the summary and
    throttle shared with every other detection on ``state_root``.

    With ``rules`` those rules run instead of the driving rule, and the result is one row per rule
    (see :func:`runwatch.operators.rules.rule_results`); a failed rule is a row with its message.
    """
    return _detect(dict(landings), base_summary, base_history, state_root, as_of, deliver, rules=rules)


def _detect(
    landings: dict[str, DataFrame],
    base_summary: DataFrame,
    base_history: DataFrame,
    state_root: str,
    as_of: str | dt.datetime,
    deliver: Callable[[list], bool] | None,
    compacted: dict[str, int] | None = None,
    rules: RuleSet | None = None,
) -> DataFrame:
    names = sorted(landings)
    spark = landings[names[0]].sparkSession
    state = DetectionState(state_root, "__".join(names))
    run = storage.new_run_id()
    manifests = _batch_runs(spark, state, "manifests")
    committed = committed_batches(spark, state)
    pending = sorted(b for b in manifests if b not in committed)
    if pending:
        batch_id = pending[0]
        keys_path = storage.part_path(state.base("manifests"), _key(batch_id), manifests[batch_id][0])
    else:
        # Only rows whose stored flag is false can join the batch; that filter reaches the scan,
        # and the anti join against committed keys then touches pending rows only.
        done = _committed_everywhere(spark, state, "commits", KEYS_SCHEMA, compacted)
        batch_keys = None
        for name in names:
            unflagged = landings[name].where(F.col("processed") == F.lit(False)).select("id", "source_table")
            part = unflagged.join(done, on=["id", "source_table"], how="left_anti")
            batch_keys = part if batch_keys is None else batch_keys.unionByName(part)
        if batch_keys.isEmpty():
            if rules is not None:
                return rule_results(spark, rules)
            return spark.createDataFrame([], "pattern_type string, occurrence_count bigint")
        known = set(manifests) | set(_batch_runs(spark, state, "metrics"))
        batch_id = (max(known) + 1) if known else 0
        keys_path = storage.write_part(batch_keys, state.base("manifests"), _key(batch_id), run)

    def put(df: DataFrame, kind: str) -> str:
        return storage.write_part(df, state.base(kind), _key(batch_id), run)

    started = dt.datetime.now(dt.timezone.utc)
    seen = Observation(f"detection_{batch_id}_{run}")
    try:
        keys = spark.read.schema(KEYS_SCHEMA).parquet(keys_path)
        batch = None
        for name in names:
            part = landings[name].join(keys, on=["id", "source_table"], how="left_semi")
            batch = part if batch is None else batch.unionByName(part)
        # Decode once: the slim result (payload kept only for rejected rows) is written to the
        # run's folder, counted on the way by the observation, and read back by the quarantine
        # and count steps, so the documents are parsed a single time.
        flags = []
        if rules is not None:
            batch = flag_text(batch, rules.usable_text())
            flags = ["text_rule_id", "pattern_type", "pattern_detected"]
        decoded = P.decode_payloads(batch)
        if rules is not None:
            failed = F.when(F.col("pattern_error"), F.lit(PATTERN_ERROR))
            decoded = decoded.withColumn("error_code", F.coalesce("error_code", failed))
        slim = decoded.select(
            *flags,
            "id",
            "source_table",
            "error_code",
            F.when(F.col("error_code").isNotNull(), F.col("payload")).alias("payload"),
            "vin",
            "update_time",
            "usage_mode",
        ).observe(
            seen,
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("error_code").isNotNull(), 1)).alias("quarantined"),
        )
        decoded = spark.read.parquet(put(slim, "decoded"))
        put(P.quarantine_rows(decoded).withColumn("occurred_at", ts_literal(as_of)), "quarantine")
        readings = P.readings(decoded).select("id", "vin", "update_time", "usage_mode", "source_table")
        if len(names) > 1:
            rank = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("source_table"))
            readings, order = readings.withColumn("source_rank", rank.cast("int")), MULTI_SOURCE_ORDER
        else:
            order = LANDING_ORDER
        if rules is None:
            counts = driving_pattern_counts(state_runs(readings, tiebreak=order))
        else:
            results = rule_results(
                spark, rules, lambda gap: state_runs(readings, tiebreak=order, max_gap_us=gap), decoded
            )
            results = spark.read.parquet(put(results, "rules"))
            counts = sum_counts(results.where(F.col("occurrence_count") > 0))
        counts = spark.read.parquet(put(counts.withColumn("as_of", ts_literal(as_of)), "counts")).select(
            "pattern_type", "occurrence_count"
        )

        history = history_view(spark, base_history, state)
        decision = alerts.throttle_decision(counts, history, as_of)
        outbox = decision.where(F.col("send"))
        delivered = True
        if deliver is not None and not outbox.isEmpty():
            critical = counts.where(F.col("pattern_type").contains("CRITICAL"))
            content = critical.agg(F.sort_array(F.collect_list(F.struct("pattern_type", "occurrence_count")))).scalar()
            message = outbox.select(F.lit(batch_id).alias("batch_id"), "*", content.alias("critical_counts"))
            delivered = bool(deliver(message.collect()))
        put(alerts.append_alert(history, decision, delivered).join(history, on="id", how="left_anti"), "alerts")
        put(keys, "commits")
    except Exception as err:
        _write_metrics(spark, state, batch_id, run, started, seen, None, f"{type(err).__name__}: {err}")
        raise
    pattern_runs = counts.agg(F.sum("occurrence_count")).first()[0] or 0
    _write_metrics(spark, state, batch_id, run, started, seen, int(pattern_runs), None)
    return counts if rules is None else results


def _write_metrics(spark, state, batch_id, run, started, seen, pattern_runs, error) -> None:
    """One metrics row per run of a batch, also for a failed run (with its error)."""
    values = seen.get if error is None else {}
    records, quarantined = values.get("records"), values.get("quarantined")
    readings = None if records is None else records - quarantined
    ended = dt.datetime.now(dt.timezone.utc)
    row = [(batch_id, records, quarantined, readings, pattern_runs, started, ended, error)]
    storage.write_part(spark.createDataFrame(row, METRICS_SCHEMA), state.base("metrics"), _key(batch_id), run)


def multi_source_counts(decoded_sources: list[DataFrame], source_names: list[str]) -> DataFrame:
    """Driving counts over the merged readings of several landing tables.

    A vehicle's readings from all sources form one sequence; equal times are ordered by source
    table name, then key. ``source_names`` lists every source table name.
    """
    ranks = {name: i for i, name in enumerate(sorted(source_names))}
    rank = None
    for name, i in ranks.items():
        rank = (F.when(F.col("source_table") == F.lit(name), F.lit(i)) if rank is None
                else rank.when(F.col("source_table") == F.lit(name), F.lit(i)))
    readings = None
    for decoded in decoded_sources:
        part = P.readings(decoded).select("id", "vin", "update_time", "usage_mode", "source_table")
        readings = part if readings is None else readings.unionByName(part)
    readings = readings.withColumn("source_rank", rank.cast("int"))
    return driving_pattern_counts(state_runs(readings, tiebreak=MULTI_SOURCE_ORDER))



def compact_landing(
    spark: SparkSession, landing: DataFrame, state_root: str, table_path: str, version: str
) -> tuple[str, dict[str, int]]:
    """Write a new version of a landing table with every committed batch's flags applied.

    Returns the new version's path and, per detection, the last batch it includes. Runs over the
    new version pass that mapping as ``compacted`` so they skip those commits, which keeps the
    key history read per run from growing without bound. Nothing is deleted.
    """
    from .landing import write_table_version

    state = DetectionState(state_root)
    through = {s.source: max(committed_batches(spark, s), default=-1) for s in state.sources(spark)}
    path = write_table_version(processed_view(spark, landing, state), table_path, version)
    return path, through
