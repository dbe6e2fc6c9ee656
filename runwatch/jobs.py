"""Named queries: one function per query, taking ``(spark, root)``.

``root`` is the folder that holds the tables as ``{root}/{name}.parquet``. Every function reads
whole tables and returns a DataFrame without collecting it; parameters keep the documented
defaults and can be overridden by keyword.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import payloads as P
from .functions.times import utc_start
from .operators import patterns
from .operators import rules as rules_ops
from .operators import timelines, user_rules
from .operators.runs import MULTI_SOURCE_ORDER, scan_readings, state_runs as _state_runs
from .plans import alerts as alert_plans
from .plans import day_table
from .plans import dashboards as dashboard_plans
from .plans import fleet as fleet_plans
from .plans import history
from .plans import landing as landing_plans
from .plans import reports as report_plans
from .plans import retry
from .plans import detection
from .plans import summary as summary_plans
from . import storage
from .session import cut_lineage, scratch_path, table_state_path
from .sources import api
from .sources import polling
from .sources import topic as topic_source
from .streaming import detection as stream_detection
from .streaming import landing as stream_landing_ops
from .streaming import runs as stream_runs
from .streaming import service, silence
from .sources.tables import API_LANDING, TOPIC_LANDING, Landing, read_landing, read_table, stream_table, unprocessed

# ---------------------------------------------------------------------------------------------
# Decoding and readings


def decoded_landing(
    spark: SparkSession, root: str, spec: Landing = API_LANDING, numeric_fields: tuple[str, ...] = ()
) -> DataFrame:
    """Every row of a landing table with its decoded fields and rejection reason."""
    return P.decode_payloads(read_landing(spark, root, spec), numeric_fields)


def landing_readings(
    spark: SparkSession, root: str, spec: Landing = API_LANDING, numeric_fields: tuple[str, ...] = ()
) -> DataFrame:
    """Readings of a landing table: ``id, vin, update_time, usage_mode`` (+ numeric fields)."""
    decoded = decoded_landing(spark, root, spec, numeric_fields)
    return P.readings(decoded).select("id", "vin", "update_time", "usage_mode", "ingested_at", *numeric_fields)


def landing_runs(spark: SparkSession, root: str, max_gap_us: int | None = None) -> DataFrame:
    """State runs, with durations, over all readings of the API landing table."""
    return _state_runs(landing_readings(spark, root), max_gap_us=max_gap_us)


def scanned_landing(spark: SparkSession, root: str, numeric_fields: tuple[str, ...] = ()) -> DataFrame:
    """Readings of the API landing table with their position, predecessor and run number."""
    readings = landing_readings(spark, root, numeric_fields=numeric_fields).drop("ingested_at")
    return scan_readings(readings, extra_carry=numeric_fields)


def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows whose payload is one JSON object of the expected shape, unchanged."""
    return P.shape_ok(decoded_landing(spark, root)).select("id", F.col("payload").alias("raw_payload"))


def extract_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Payload id and the three reading fields of every well-shaped landing row."""
    return P.shape_ok(decoded_landing(spark, root)).select("id", "raw_id", "vin", "update_time_text", "usage_mode")


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows whose payload cannot be used, with the first failed check as reason."""
    return P.quarantine_rows(decoded_landing(spark, root))


def ordered_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's readings in time order (nulls last, landing key breaking ties) with position."""
    scanned = scanned_landing(spark, root)
    return scanned.select("id", "vin", "update_time", "usage_mode", "seq")


def state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Flags each reading whose mode differs from the vehicle's previous reading."""
    return scanned_landing(spark, root).select("id", "vin", F.col("changed").alias("state_changed"))


def run_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Per-vehicle run number of each reading: the running count of state changes."""
    return scanned_landing(spark, root).select("id", "vin", "run_no")


def state_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per maximal run of one vehicle's consecutive readings in one mode."""
    return landing_runs(spark, root).select("vin", "run_no", "usage_mode", "start_time", "end_time", "reading_count")


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Each run's length from first to last reading, in microseconds and fractional minutes."""
    return landing_runs(spark, root).select("vin", "run_no", "duration_us", "duration_min")


def critical_runs(spark: SparkSession, root: str) -> DataFrame:
    """Driving runs lasting strictly more than 10 minutes."""
    runs = patterns.critical_runs(landing_runs(spark, root))
    return runs.select("vin", "run_no", "start_time", "end_time", "duration_us")


def warning_runs(spark: SparkSession, root: str) -> DataFrame:
    """Driving runs lasting more than 3 and at most 10 minutes."""
    runs = patterns.warning_runs(landing_runs(spark, root))
    return runs.select("vin", "run_no", "start_time", "end_time", "duration_us")


def driving_pattern_counts(spark: SparkSession, root: str) -> DataFrame:
    """The shipped rule over the whole API landing table: critical and warning run counts."""
    return patterns.driving_pattern_counts(landing_runs(spark, root))


def max_gap_runs(spark: SparkSession, root: str, max_gap_s: int = 300) -> DataFrame:
    """State runs that also end where consecutive readings are more than ``max_gap_s`` apart."""
    runs = landing_runs(spark, root, max_gap_us=max_gap_s * 1_000_000)
    return runs.select("vin", "run_no", "usage_mode", "start_time", "end_time", "duration_us")


def inactive_48h(spark: SparkSession, root: str) -> DataFrame:
    """Inactive runs longer than 48 hours, as one warning count."""
    return patterns.inactive_48h(landing_runs(spark, root))


def speed_violation(spark: SparkSession, root: str, limit_kph: float = 130.0) -> DataFrame:
    """Readings whose numeric speed exceeds the limit."""
    return patterns.speed_violation(landing_readings(spark, root, numeric_fields=("speed",)), limit_kph)


def voltage_drop(spark: SparkSession, root: str, limit_volts: float = 0.5) -> DataFrame:
    """Falls in battery voltage between consecutive readings of a vehicle beyond the limit."""
    return patterns.voltage_drop(scanned_landing(spark, root, ("voltage",)), limit_volts)



# ---------------------------------------------------------------------------------------------
# Batches of the landing table

DEFAULT_AS_OF = "2026-03-31T00:00:00Z"


def hourly(ingested_at: str = "ingested_at"):
    """The hourly ingest batch of a row: the UTC hour of its landing time."""
    return utc_start(ingested_at, 3600)


def five_minute(ingested_at: str = "ingested_at"):
    """The 5-minute ingest batch of a row, aligned to the UTC hour."""
    return utc_start(ingested_at, 300)


def batched_counts(readings: DataFrame, batch_start) -> DataFrame:
    """Driving pattern counts per ingest batch; runs never span batches.

    ``batch_start`` is a column expression over ``ingested_at``; rows without one join no batch.
    The batch is part of the scan key, so each (batch, vehicle) sequence is scanned on its own.
    """
    keyed = readings.withColumn("batch_start", batch_start).where(F.col("batch_start").isNotNull())
    runs = _state_runs(keyed, keys=("batch_start", "vin"))
    return patterns.driving_pattern_counts(runs, by=("batch_start",))


def unprocessed_readings(spark: SparkSession, root: str, spec: Landing = API_LANDING) -> DataFrame:
    """Readings of the current batch: landing rows whose flag is false."""
    decoded = P.decode_payloads(unprocessed(read_landing(spark, root, spec)))
    return P.readings(decoded).select("id", "vin", "update_time", "usage_mode", "ingested_at")


def scan_unprocessed(spark: SparkSession, root: str) -> DataFrame:
    """Key and payload of every landing row not yet processed."""
    return unprocessed(read_landing(spark, root)).select("id", F.col("payload").alias("raw_payload"))


def batch_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys of the current batch of unprocessed rows."""
    return landing_plans.batch_ids(read_landing(spark, root))


def mark_processed(spark: SparkSession, root: str) -> DataFrame:
    """The whole landing table after flagging every row of the current batch processed."""
    new = landing_plans.mark_processed(read_landing(spark, root))
    return new.select("id", F.col("payload").alias("raw_payload"), "processed", "ingested_at")


def high_water_scan(spark: SparkSession, root: str, mark: str = "2026-03-20T00:00:00Z") -> DataFrame:
    """Landing rows ingested strictly after the mark."""
    batch, _ = landing_plans.high_water_scan(read_landing(spark, root), mark)
    return batch.select("id", F.col("payload").alias("raw_payload"), "ingested_at")


def retention_split(spark: SparkSession, root: str, as_of: str = "2026-04-15T00:00:00Z") -> DataFrame:
    """Which landing rows are past the 30-day retention (never unprocessed ones)."""
    return landing_plans.retention_flags(read_landing(spark, root), as_of).select("id", "expired")


def landing_maintenance(
    spark: SparkSession, root: str, as_of: str = "2026-04-15T00:00:00Z", table_root: str | None = None
) -> DataFrame:
    """Nightly upkeep of both landing tables: fold committed progress into the processed flags, move
    expired rows to an archive, and rewrite only the days that change.

    The tables are kept by ingest day below ``table_root`` (see :mod:`runwatch.plans.day_table`) and
    copied there from ``root`` at first; by default that is a new folder for each call.
    """
    table_root = table_root or scratch_path(spark, "landing-days")
    commits = read_table(spark, root, "progress_commits")
    reports = []
    for spec in (API_LANDING, TOPIC_LANDING):
        base = f"{table_root}/{spec.table}"
        day_table.import_landing(read_landing(spark, root, spec), base)
        done = commits.where(F.col("source_table") == F.lit(spec.table)).select(F.col("record_id").alias("id"))
        reports.append(day_table.maintain(spark, base, done, as_of).select(F.lit(spec.table).alias("source_table"), "*"))
    return reports[0].unionByName(reports[1])


def quarantine_retry(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Check every quarantined record again and hand the usable ones back to detection.

    Recovered rows become unprocessed in the landing tables below ``table_root`` (as in
    ``landing_maintenance``), and the log without them is written there as a new version, which
    later retries read.
    """
    table_root = table_root or scratch_path(spark, "landing-days")
    for spec in (API_LANDING, TOPIC_LANDING):
        day_table.import_landing(read_landing(spark, root, spec), f"{table_root}/{spec.table}")
    landings = {spec.table: day_table.read_days(spark, f"{table_root}/{spec.table}").drop("day") for spec in (API_LANDING, TOPIC_LANDING)}
    logs = read_table(spark, root, "quarantine_logs")
    versions = storage.complete_runs(spark, f"{table_root}/quarantine_logs")
    if versions:
        newest = max(versions)
        logs = spark.read.parquet(storage.part_path(f"{table_root}/quarantine_logs", newest, versions[newest][0]))
    outcomes = cut_lineage(retry.retry_outcomes(logs, landings))
    recovered = outcomes.where("outcome = 'recovered'")
    for name in landings:
        ids = recovered.where(F.col("source_table") == F.lit(name)).select(F.col("record_id").alias("id"))
        day_table.update_rows(spark, f"{table_root}/{name}", ids, lambda rows: rows.withColumn("processed", F.lit(False)))
    kept = logs.join(recovered.select("id"), "id", "left_anti")
    storage.write_part(kept, f"{table_root}/quarantine_logs", f"version={len(versions):08d}", storage.new_run_id())
    return outcomes.select("id", "outcome", "error_code")


def unprocessed_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Rows waiting for detection per ingest day, and rows whose flag is unknown."""
    return landing_plans.unprocessed_backlog(read_landing(spark, root))


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Payload texts landed more than once."""
    return landing_plans.duplicate_landings(read_landing(spark, root))


def summary_upsert(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The running summary after adding the current batch's driving pattern counts."""
    counts = patterns.driving_pattern_counts(_state_runs(unprocessed_readings(spark, root)))
    return summary_plans.upsert(read_table(spark, root, "pattern_summary"), counts, as_of)


def windowed_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Driving counts when the landing table is processed in separate 5-minute ingest batches."""
    counts = batched_counts(landing_readings(spark, root), five_minute())
    return rules_ops.sum_counts(counts)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly ingest batch: records, rejects, readings and counted pattern runs."""
    decoded = P.decode_payloads(read_landing(spark, root)).withColumn("batch_start", hourly())
    return summary_plans.run_metrics(decoded)


# ---------------------------------------------------------------------------------------------
# Alerts


def last_alert(spark: SparkSession, root: str) -> DataFrame:
    """The latest alert send time over all alert types."""
    return alert_plans.last_alert(read_table(spark, root, "alert_history"))


def alert_throttle(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether the current batch's critical alert may go out under the five-minute throttle."""
    counts = patterns.driving_pattern_counts(_state_runs(unprocessed_readings(spark, root)))
    return alert_plans.throttle_decision(counts, read_table(spark, root, "alert_history"), as_of)


def alert_history_append(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, delivered: bool = True
) -> DataFrame:
    """The alert history after logging a delivered critical alert, if one was sent."""
    history = read_table(spark, root, "alert_history")
    decision = alert_throttle(spark, root, as_of)
    return alert_plans.append_alert(history, decision, delivered)


def alert_throttle_replay(spark: SparkSession, root: str) -> DataFrame:
    """Alerts the throttle would have sent, taking each critical run's end as a candidate."""
    ends = patterns.critical_runs(landing_runs(spark, root)).select(F.col("end_time").alias("sent_at"))
    return alert_plans.throttle_replay(ends)


def alert_digest(
    spark: SparkSession, root: str, sender: str = alert_plans.DEFAULT_SENDER, recipient: str | None = None
) -> DataFrame:
    """One outbox message per hourly batch with critical counts."""
    counts = batched_counts(landing_readings(spark, root), hourly())
    counts = counts.withColumn("as_of", F.col("batch_start") + F.expr("INTERVAL 1 HOUR"))
    return alert_plans.digest(counts, sender, recipient)


def alert_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Critical runs not yet covered by a delivered critical alert."""
    runs = patterns.critical_runs(landing_runs(spark, root))
    return alert_plans.outbox(runs, read_table(spark, root, "alert_history"))


def alert_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long each critical run waited for the next critical alert, to judge the throttle."""
    return alert_plans.alert_delay(critical_runs(spark, root), read_table(spark, root, "alert_history"))


def alert_outbox_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Each hourly batch's critical message with its delivery status and repeated deliveries."""
    counts = batched_counts(landing_readings(spark, root), hourly())
    return alert_plans.delivery_status(counts, read_table(spark, root, "alert_deliveries"))


def all_clear_status(spark: SparkSession, root: str) -> DataFrame:
    """An all-clear notice for each hourly batch without a critical driving count."""
    landing = read_landing(spark, root)
    batches = landing.select(hourly().alias("batch_start")).where(F.col("batch_start").isNotNull())
    counts = batched_counts(landing_readings(spark, root), hourly())
    return alert_plans.all_clear(batches, counts)


# ---------------------------------------------------------------------------------------------
# Dashboards and reports


def dashboard_critical_total(spark: SparkSession, root: str) -> DataFrame:
    """Stat panel: the stored total of critical driving runs, so operators see the headline
    number at a glance; no row while the type has never occurred."""
    return dashboard_plans.critical_total(read_table(spark, root, "pattern_summary"))


def dashboard_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Pie panel: the stored count of every pattern type, to compare how often each occurs."""
    return dashboard_plans.distribution(read_table(spark, root, "pattern_summary"))


def dashboard_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Time-series panel: each pattern type at its last detection time, oldest first (a
    snapshot of the summary; `daily_pattern_timeline` gives the history)."""
    return dashboard_plans.timeline(read_table(spark, root, "pattern_summary"))


def dashboard_recent_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Table panel: the ten newest quarantined records with their error, to spot new kinds of
    bad input quickly."""
    return dashboard_plans.recent_quarantine(read_table(spark, root, "quarantine_logs"))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records per source table and day."""
    return report_plans.quarantine_summary(read_table(spark, root, "quarantine_logs"))


def late_reading_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per day and how many landed more than an hour late."""
    return report_plans.late_reading_counts(landing_readings(spark, root))


def approx_distinct_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting vehicles per day."""
    return report_plans.approx_distinct_vehicles(landing_readings(spark, root))


def run_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate run-duration quantiles per usage mode."""
    return report_plans.run_duration_quantiles(landing_runs(spark, root))


def reading_gap_profile(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between consecutive readings per usage mode, to choose the gap that splits runs."""
    return fleet_plans.reading_gap_profile(scanned_landing(spark, root))


def detection_state_size(spark: SparkSession, root: str) -> DataFrame:
    """Batches and landing keys held in progress commits, per detection and source table."""
    return report_plans.detection_state_size(read_table(spark, root, "progress_commits"))


def _all_readings(spark: SparkSession, root: str, numeric_fields: tuple[str, ...] = ()) -> DataFrame:
    """Readings of both landing tables; ``source_rank`` orders the tables by name."""
    parts = [
        P.readings(decoded_landing(spark, root, spec, numeric_fields)).withColumn("source_rank", F.lit(rank))
        for rank, spec in enumerate((API_LANDING, TOPIC_LANDING))
    ]
    return parts[0].unionByName(parts[1])


def fleet_status(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Current state of every vehicle over both sources: last reading, mode, since when, silence."""
    readings = _all_readings(spark, root).select("vin", "update_time", "usage_mode", "source_rank", "id")
    return fleet_plans.fleet_status(readings, as_of)


def telemetry_history(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Clean history of readings from both landing tables, free of repeated landings.

    With ``out_path`` the history is also written there, partitioned by day, and read back.
    """
    history = fleet_plans.telemetry_history(_all_readings(spark, root, ("speed", "voltage", "odometer")))
    if out_path is None:
        return history
    fleet_plans.write_history(history, out_path)
    return spark.read.parquet(out_path).select(*history.columns)


def threshold_backtest(spark: SparkSession, root: str, thresholds: Sequence[int] = range(1, 61)) -> DataFrame:
    """Runs, vehicles and throttled alerts per day that each driving threshold, in whole minutes,
    would have caused over the history, to choose one before deploying it."""
    return history.threshold_profile(landing_runs(spark, root), thresholds)


def fleet_driving_load(spark: SparkSession, root: str, max_gap_s: int = 300) -> DataFrame:
    """How many vehicles drive at the same time in each hour, over both sources, to choose hours
    for updates and to size the service."""
    runs = _state_runs(_all_readings(spark, root), tiebreak=MULTI_SOURCE_ORDER, max_gap_us=max_gap_s * 1_000_000)
    driving = runs.where(F.col("usage_mode") == F.lit(patterns.DRIVING))
    return timelines.hourly_load(driving, "vin", "start_time", "end_time")


def driving_gap_causes(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of over five minutes in driving data, and whether failed polls or the topic explain them."""
    topic = landing_readings(spark, root, TOPIC_LANDING)
    return history.gap_causes(scanned_landing(spark, root), topic, _responses(spark, root))


def fleet_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs, vehicles, time and detections by day, usage mode and source, with every subtotal."""
    runs = [_state_runs(landing_readings(spark, root, spec)).withColumn("source_table", F.lit(spec.table)) for spec in (API_LANDING, TOPIC_LANDING)]
    return history.usage_report(runs[0].unionByName(runs[1]))


def active_vehicles_by_range(spark: SparkSession, root: str, sketch_path: str | None = None) -> DataFrame:
    """Approximate distinct vehicles over any range of days, answered from one stored sketch a day.

    Sketches are written to ``sketch_path``, by default a new folder under ``spark.checkpoint.dir``.
    """
    sketch_path = sketch_path or scratch_path(spark, "vehicle-sketches")
    history.vehicle_sketches(_all_readings(spark, root)).write.parquet(sketch_path)
    return history.vehicles_by_range(spark.read.parquet(sketch_path))


def fault_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Faults that develop over several records of a vehicle: text rules matched step by step across records."""
    rules = rules_ops.load_rule_set(read_table(spark, root, "rule_catalog"), read_table(spark, root, "text_rules"))
    return history.fault_sequences(P.readings(decoded_landing(spark, root)), rules.usable_text())


def vehicle_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-vehicle driving profile."""
    return report_plans.vehicle_run_stats(landing_runs(spark, root))


def daily_pattern_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Critical and warning driving runs per day of their end."""
    return report_plans.daily_pattern_timeline(landing_runs(spark, root))


def rows_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each alert history row packed into one JSON document."""
    return report_plans.rows_to_json(read_table(spark, root, "alert_history").select("id", "alert_type", "sent_at"))


def payload_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which payload keys appear, how often they are null and which JSON types they hold."""
    decoded = P.decode_payloads(read_landing(spark, root), keep_doc=True)
    return report_plans.payload_key_profile(P.shape_ok(decoded))


# ---------------------------------------------------------------------------------------------
# Rules


def _rules(spark: SparkSession, root: str, enabled_only: bool = True):
    """The duration and text rule catalogs, read as configuration."""
    return (
        rules_ops.load_duration_rules(read_table(spark, root, "rule_catalog"), enabled_only),
        rules_ops.load_text_rules(read_table(spark, root, "text_rules"), enabled_only),
    )


def rule_catalog_check(spark: SparkSession, root: str) -> DataFrame:
    """Every duration or text rule that cannot be evaluated, with the reason."""
    return rules_ops.catalog_check(read_table(spark, root, "rule_catalog"), read_table(spark, root, "text_rules"))


def _readings_runs(readings: DataFrame):
    """Run factory over one readings DataFrame, one scan per distinct gap setting."""
    return lambda gap: _state_runs(readings, max_gap_us=gap)


def run_rules(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Every enabled duration rule over the same telemetry, counts summed per pattern type.

    Each rule's count, or why it failed, is written to ``report_path``, by default a new folder
    under ``spark.checkpoint.dir``.
    """
    rules = rules_ops.load_rule_set(read_table(spark, root, "rule_catalog"), read_table(spark, root, "text_rules"))
    results = rules_ops.rule_results(spark, replace(rules, text=()), _readings_runs(landing_readings(spark, root)))
    report_path = report_path or scratch_path(spark, "rule-results")
    results.write.parquet(report_path)
    return rules_ops.sum_counts(spark.read.schema(results.schema).parquet(report_path).where(F.col("occurrence_count") > 0))


def union_outputs(spark: SparkSession, root: str, spec: Landing = API_LANDING) -> DataFrame:
    """Count rows of every enabled duration and text rule over one landing table."""
    duration_rules, text_rules = _rules(spark, root)
    decoded = decoded_landing(spark, root, spec)
    readings = P.readings(decoded).select("id", "vin", "update_time", "usage_mode")
    parts = []
    counts, _errors = rules_ops.duration_rule_counts(duration_rules, _readings_runs(readings))
    if counts is not None:
        parts.append(counts.select(F.lit("duration").alias("rule_source"), "rule_id", "pattern_type", "occurrence_count"))
    flagged = rules_ops.flag_text(read_landing(spark, root, spec), text_rules)
    parts.append(
        rules_ops.text_rule_counts(flagged).select(
            F.lit("text").alias("rule_source"), "rule_id", "pattern_type", "occurrence_count"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("occurrence_count") > 0)


def union_rule_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Count rows of every enabled rule over the API landing table, duplicates kept."""
    return union_outputs(spark, root, API_LANDING)


def merge_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts summed per type over both landing tables, each detected on its own."""
    both = union_outputs(spark, root, API_LANDING).unionByName(union_outputs(spark, root, TOPIC_LANDING))
    return rules_ops.sum_counts(both)


def critical_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Summed rule counts whose type contains CRITICAL."""
    summed = rules_ops.sum_counts(union_rule_outputs(spark, root))
    return summed.where(F.col("pattern_type").contains("CRITICAL"))


def flag_text_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Each landing record flagged with the first text rule whose ordered steps all match."""
    _, text_rules = _rules(spark, root)
    flagged = rules_ops.flag_text(read_landing(spark, root), text_rules)
    return flagged.select("id", "pattern_detected", "pattern_type")


def text_pattern_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flagged landing records per text pattern type."""
    flagged = flag_text_patterns(spark, root)
    return (
        flagged.where(F.col("pattern_detected"))
        .groupBy("pattern_type")
        .agg(F.count(F.lit(1)).alias("occurrence_count"))
    )


def rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog rule, enabled or not, over all history: matches per rule and day."""
    duration_rules, _ = _rules(spark, root, enabled_only=False)
    readings = landing_readings(spark, root)
    by_gap: dict = {}
    for r in duration_rules:
        if rules_ops.duration_rule_problem(r) is not None:
            continue
        by_gap.setdefault(r.max_gap_us, []).append(r)
    parts = [
        rules_ops.backtest_matches(_state_runs(readings, max_gap_us=gap), group) for gap, group in by_gap.items()
    ]
    out = spark.createDataFrame([], "rule_id bigint, pattern_type string, day date, occurrence_count bigint")
    for p in parts:
        out = out.unionByName(p)
    return out


def rule_golden_diff(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the shipped rule's counts over each golden sample and the rows its
    author expects; a sample without differences gives no row."""
    samples = read_table(spark, root, "golden_samples")
    landed = samples.select("sample_id", F.posexplode("payloads").alias("id", "payload"))
    readings = P.readings(P.decode_payloads(landed)).select("sample_id", "id", "vin", "update_time", "usage_mode")
    runs = _state_runs(readings, keys=("sample_id", "vin"))
    expected = samples.select("sample_id", F.explode("expected").alias("row")).where(F.col("row").isNotNull())
    return rules_ops.golden_diff(
        patterns.driving_pattern_counts(runs, by=("sample_id",)), expected.select("sample_id", "row.*"), by=("sample_id",)
    ).select("sample_id", "side", "pattern_type", "occurrence_count")


# ---------------------------------------------------------------------------------------------
# API ingest


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def rest_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded poll replayed with the retry rule: attempts used, success and body."""
    return api.replay_polls(_responses(spark, root))


def response_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of every successful poll: an object is one record, an array one per element."""
    return api.response_records(api.replay_polls(_responses(spark, root)))


def records_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Fetched object records with one column per top-level key seen in any record."""
    return api.records_to_table(response_records(spark, root))


LANDED_SCHEMA = "request_id bigint, position int, id bigint, raw_payload string, processed boolean, ingested_at timestamp"


def _land(spark: SparkSession, root: str, polls: DataFrame, as_of: str, landing_out: str | None) -> DataFrame:
    """Append the records of ``polls`` to the landed ones; returns the new rows as stored."""
    landing_out = landing_out or table_state_path(spark, "api-landing", root)
    earlier = storage.read_parts(spark, landing_out, LANDED_SCHEMA).select("id")
    existing = read_table(spark, root, "raw_api_data").select("id").unionByName(earlier)
    records = cut_lineage(api.response_records(polls))
    run = storage.new_run_id()
    return spark.read.schema(LANDED_SCHEMA).parquet(
        storage.write_part(api.landing_rows(records, existing, as_of), landing_out, f"landing-{run}", run)
    )


def raw_append(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, landing_out: str | None = None) -> DataFrame:
    """Land every fetched record and return the new landing rows.

    They are appended below ``landing_out``, by default a folder that all landings of ``root``
    share, under keys above those of the landing table and of earlier landings.
    """
    return _land(spark, root, api.replay_polls(_responses(spark, root)), as_of, landing_out)


def api_ingest_run(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, landing_out: str | None = None) -> DataFrame:
    """Replay every poll, apply the retry rule and land the returned records as ``raw_append`` does.

    Returns one row per poll with the records landed.
    """
    polls = api.replay_polls(_responses(spark, root))
    landed = _land(spark, root, polls, as_of, landing_out).groupBy("request_id").agg(F.count(F.lit(1)).alias("records_landed"))
    return polls.join(landed, on="request_id", how="left").select(
        "request_id",
        "attempts",
        "succeeded",
        F.coalesce(F.col("records_landed"), F.lit(0)).cast("bigint").alias("records_landed"),
    )


def endpoint_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily polls, failures, attempts, timeouts and mean response time per endpoint."""
    return api.endpoint_health(_responses(spark, root))


# ---------------------------------------------------------------------------------------------
# Detection runs


def _alert_history(spark: SparkSession, root: str, other: str) -> DataFrame:
    """The alert history with the alerts of detections that keep their progress elsewhere; the throttle is global."""
    state = detection.DetectionState(table_state_path(spark, other, root))
    return detection.history_view(spark, read_table(spark, root, "alert_history"), state)


def _detect(spark: SparkSession, root: str, spec: Landing, as_of: str, state_root: str | None) -> DataFrame:
    state_root = state_root or table_state_path(spark, "detection", root)
    return detection.run_detection(
        spark,
        read_landing(spark, root, spec),
        read_table(spark, root, "pattern_summary"),
        _alert_history(spark, root, "all-rules-detection"),
        state_root,
        as_of,
        source=spec.table,
    )


def incremental_detection(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, state_root: str | None = None
) -> DataFrame:
    """One scheduled detection run over the API landing table; returns the batch's counts.

    Its summary, alert, quarantine and progress writes go to ``state_root``, by default a folder
    under ``spark.checkpoint.dir`` that every run over ``root`` shares, so the next run finds only
    rows landed since; see :mod:`runwatch.plans.detection`.
    """
    return _detect(spark, root, API_LANDING, as_of, state_root)


def kafka_incremental_detection(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, state_root: str | None = None
) -> DataFrame:
    """The same scheduled detection run over the topic landing table."""
    return _detect(spark, root, TOPIC_LANDING, as_of, state_root)


def all_rules_detection(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, state_root: str | None = None
) -> DataFrame:
    """One scheduled run of every enabled duration and text rule over both landing tables; returns
    each rule's count or failure. It keeps its own progress, apart from the driving-rule runs."""
    results = detection.run_multi_source_detection(
        spark,
        {spec.table: read_landing(spark, root, spec) for spec in (API_LANDING, TOPIC_LANDING)},
        read_table(spark, root, "pattern_summary"),
        _alert_history(spark, root, "detection"),
        state_root or table_state_path(spark, "all-rules-detection", root),
        as_of,
        rules=rules_ops.load_rule_set(read_table(spark, root, "rule_catalog"), read_table(spark, root, "text_rules")),
    )
    return results.select("rule_source", "rule_id", "pattern_type", "status", "occurrence_count")


def dashboard_refresh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What the four dashboard panels show right after a first run of all rules."""
    state_root = scratch_path(spark, "dashboard-refresh")
    all_rules_detection(spark, root, as_of, state_root)
    state = detection.DetectionState(state_root)
    return dashboard_plans.all_panels(
        detection.summary_view(spark, read_table(spark, root, "pattern_summary"), state),
        detection.quarantine_view(spark, read_table(spark, root, "quarantine_logs"), state),
    )


def multi_source_detection(spark: SparkSession, root: str) -> DataFrame:
    """Driving counts over the unprocessed rows of both landing tables merged per vehicle."""
    decoded = [P.decode_payloads(unprocessed(read_landing(spark, root, spec))) for spec in (API_LANDING, TOPIC_LANDING)]
    return detection.multi_source_counts(decoded, [API_LANDING.table, TOPIC_LANDING.table])


# ---------------------------------------------------------------------------------------------
# Streams


def _landing_stream(spark: SparkSession, root: str, spec: Landing = API_LANDING) -> DataFrame:
    schema = f"id bigint, {spec.payload_col} string, processed boolean, ingested_at timestamp"
    stream = stream_table(spark, root, spec.table, schema)
    return stream.select(
        "id", F.col(spec.payload_col).alias("payload"), "processed", "ingested_at", F.lit(spec.table).alias("source_table")
    )


def detection_stream(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Hourly detection over the API landing table read as a stream; returns the final summary."""
    state_root = state_root or scratch_path(spark, "detection-stream")
    query = stream_detection.start_detection_stream(
        _landing_stream(spark, root), state_root, f"{state_root}/checkpoint"
    )
    query.awaitTermination()
    return stream_detection.stream_summary(spark, read_table(spark, root, "pattern_summary"), state_root)


def monitoring_service(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """The whole service over the recorded polls read as a stream: land their records, run the
    shipped rule and three user-written ones by the hour, and keep running totals per pattern type."""
    state_root = state_root or scratch_path(spark, "monitoring-service")
    attempts = stream_table(spark, root, "api_responses", polling.ATTEMPT_SCHEMA)
    service.start_service(attempts, state_root, read_table(spark, root, "raw_api_data").select("id")).awaitTermination()
    return service.running_totals(spark, state_root, read_table(spark, root, "pattern_summary"))


def silent_vehicles(spark: SparkSession, root: str, limit_s: int = 48 * 3600, out_root: str | None = None) -> DataFrame:
    """Each time a vehicle sent nothing over either source for longer than the limit, while it lasts
    or with the time it was heard again."""
    out_root = out_root or scratch_path(spark, "silent-vehicles")
    both = _landing_stream(spark, root).unionByName(_landing_stream(spark, root, TOPIC_LANDING))
    records = P.decode_payloads(both).select(F.when(F.col("error_code").isNull(), F.col("vin")).alias("vin"), "ingested_at")
    silence.start_silence_watch(records, out_root, limit_s).awaitTermination()
    return silence.silences(spark, out_root)


def _topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "topic_messages", stream_landing_ops.TOPIC_SCHEMA)


def stream_landing(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Topic messages landed once each, or routed to dead letters; returns every outcome."""
    out_root = out_root or scratch_path(spark, "topic-landing")
    query = stream_landing_ops.start_topic_landing(spark, _topic_stream(spark, root), out_root, f"{out_root}/checkpoint")
    query.awaitTermination()
    outcomes = stream_landing_ops.read_outputs(
        spark, out_root, "outcomes", "topic string, kafka_partition int, kafka_offset bigint, outcome string"
    )
    return outcomes.select("topic", "kafka_partition", "kafka_offset", "outcome")


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct messages, redeliveries, dead letters and keyless messages per topic."""
    return stream_landing_ops.dead_letter_summary(read_table(spark, root, "topic_messages"))


def _run_stateful(spark: SparkSession, root: str, delay_s: int, out_root: str | None) -> str:
    """Run the cross-batch run stream over the API landing table; returns its output folder."""
    out_root = out_root or scratch_path(spark, "stateful-runs")
    readings = P.readings(P.decode_payloads(_landing_stream(spark, root))).select(
        "id", "vin", "update_time", "usage_mode", "ingested_at"
    )
    query = stream_runs.start_stateful_runs(readings, out_root, f"{out_root}/checkpoint", delay_s * 1_000_000)
    query.awaitTermination()
    return out_root


def stateful_runs(spark: SparkSession, root: str, delay_s: int = 600, out_root: str | None = None) -> DataFrame:
    """Driving counts with runs carried across stream batches, plus late readings dropped."""
    return stream_runs.current_counts(spark, _run_stateful(spark, root, delay_s, out_root))


def stateful_run_updates(spark: SparkSession, root: str, delay_s: int = 600, out_root: str | None = None) -> DataFrame:
    """Critical and warning runs of the cross-batch stream, and which of them may still change."""
    return stream_runs.current_runs(spark, _run_stateful(spark, root, delay_s, out_root))


# ---------------------------------------------------------------------------------------------
# User rules


def user_rule_host(
    spark: SparkSession,
    root: str,
    rules: dict | None = None,
    buckets: int = user_rules.DEFAULT_BUCKETS,
    period: str = "day",
) -> DataFrame:
    """User-written pandas rules over the API landing table's readings, one vehicle group and
    period (day or hour) at a time; a failing rule is reported and contributes nothing. By
    default counts readings with missing fields."""
    decoded = decoded_landing(spark, root)
    readings = P.readings(decoded).select("id", "vin", "update_time", "usage_mode", "raw_id")
    rules = rules or {"missing_fields": user_rules.missing_fields_rule}
    return user_rules.host_rules(readings, rules, buckets, period)
