"""DuckDB statements that state what each query returns, for checking the Spark jobs.

Each constant is one complete statement over the tables registered as views under their own
names, written independently of the Spark code (window functions over whole vehicles, JSON
functions instead of Variant). They are meant for small data and for tests; the Spark jobs are
what runs at scale.
"""

from __future__ import annotations

# Valid reading time: date, T or space, clock, optional 1-9 digit fraction, optional zone.
_TIME_RE = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$"


def _decoded_cte(table: str = "raw_api_data", payload: str = "raw_payload", name: str = "decoded") -> str:
    """One row per landing row with error_code and the reading fields."""
    return f"""
{name}_docs AS (
  SELECT id, {payload} AS payload, processed, ingested_at, '{table}' AS source_table,
         CASE WHEN json_valid({payload}) THEN {payload}::JSON END AS doc
  FROM {table}
),
{name}_fields AS (
  SELECT *,
    json_type(doc) AS doc_type,
    json_type(doc, '$.contentJson') AS content_type,
    json_type(doc, '$.contentJson.requestBody') AS body_type,
    json_type(doc, '$.contentJson.requestBody.updateTime') AS time_type,
    json_extract_string(doc, '$.contentJson.requestBody.updateTime') AS update_time_text
  FROM {name}_docs
),
{name}_timed AS (
  SELECT *,
    CASE WHEN time_type = 'VARCHAR' AND regexp_full_match(update_time_text, '{_TIME_RE}') THEN
      try_strptime(
        regexp_extract(update_time_text, '{_TIME_RE}', 1) || 'T' || regexp_extract(update_time_text, '{_TIME_RE}', 2)
        || '.' || rpad(left(regexp_extract(update_time_text, '{_TIME_RE}', 4), 6), 6, '0')
        || CASE WHEN regexp_extract(update_time_text, '{_TIME_RE}', 5) IN ('', 'Z') THEN '+00:00'
                ELSE regexp_extract(update_time_text, '{_TIME_RE}', 5) END,
        '%Y-%m-%dT%H:%M:%S.%f%z')
    END AS update_time
  FROM {name}_fields
),
{name} AS (
  SELECT id, payload, processed, ingested_at, source_table,
    CASE WHEN doc IS NULL THEN 'not_json'
         WHEN doc_type <> 'OBJECT' THEN 'not_object'
         WHEN content_type IS NOT NULL AND content_type <> 'OBJECT' THEN 'bad_content'
         WHEN body_type IS NOT NULL AND body_type <> 'OBJECT' THEN 'bad_body'
         WHEN time_type IS NOT NULL AND time_type <> 'NULL' AND update_time IS NULL THEN 'bad_time'
    END AS error_code,
    json_extract_string(doc, '$.id') AS raw_id,
    json_extract_string(doc, '$.contentJson.requestBody.vin') AS vin,
    update_time_text,
    json_extract_string(doc, '$.contentJson.requestBody.usageModeName') AS usage_mode,
    update_time,
    CASE WHEN json_type(doc, '$.contentJson.requestBody.speedKph') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN json_extract_string(doc, '$.contentJson.requestBody.speedKph')::DECIMAL(38, 10) END AS speed,
    CASE WHEN json_type(doc, '$.contentJson.requestBody.batteryVoltage') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN json_extract_string(doc, '$.contentJson.requestBody.batteryVoltage')::DECIMAL(38, 10) END AS voltage
  FROM {name}_timed
)"""


def _runs_ctes(readings: str = "readings", keys: str = "vin", gap_us: int | None = None, prefix: str = "") -> str:
    """Numbered readings and runs over ``readings`` partitioned by ``keys``."""
    gap = f" OR (update_time - prev_time) > INTERVAL ({gap_us}) MICROSECONDS" if gap_us else ""
    order = "update_time ASC NULLS LAST, id"
    return f"""
{prefix}ordered AS (
  SELECT *, row_number() OVER w AS seq, lag(usage_mode) OVER w AS prev_mode, lag(update_time) OVER w AS prev_time
  FROM {readings} WINDOW w AS (PARTITION BY {keys} ORDER BY {order})
),
{prefix}flagged AS (
  SELECT *, (seq = 1 OR usage_mode IS NULL OR prev_mode IS NULL OR usage_mode <> prev_mode{gap}) AS changed
  FROM {prefix}ordered
),
{prefix}numbered AS (
  SELECT *, sum(CASE WHEN changed THEN 1 ELSE 0 END) OVER (PARTITION BY {keys} ORDER BY {order}
                                                      ROWS UNBOUNDED PRECEDING) AS run_no
  FROM {prefix}flagged
),
{prefix}runs AS (
  SELECT {keys}, run_no, usage_mode, min(update_time) AS start_time, max(update_time) AS end_time,
         count(*) AS reading_count,
         epoch_us(max(update_time)) - epoch_us(min(update_time)) AS duration_us
  FROM {prefix}numbered WHERE usage_mode IS NOT NULL GROUP BY ALL
)"""


_READINGS = f"""WITH {_decoded_cte()},
readings AS (SELECT * FROM decoded WHERE error_code IS NULL AND vin IS NOT NULL),
{_runs_ctes()}"""

_LABELS = """
labelled AS (
  SELECT *, CASE WHEN usage_mode = 'DRIVING' AND duration_us > 600000000 THEN 'DRIVING_CRITICAL_10MIN'
                 WHEN usage_mode = 'DRIVING' AND duration_us > 180000000 AND duration_us <= 600000000
                 THEN 'DRIVING_WARNING_3MIN' END AS pattern_type
  FROM runs
)"""

PARSE_PAYLOADS = f"""WITH {_decoded_cte()}
SELECT id, payload AS raw_payload FROM decoded WHERE error_code IS NULL OR error_code = 'bad_time'"""

EXTRACT_TELEMETRY = f"""WITH {_decoded_cte()}
SELECT id, raw_id, vin, update_time_text, usage_mode FROM decoded
WHERE error_code IS NULL OR error_code = 'bad_time'"""

QUARANTINE_RECORDS = f"""WITH {_decoded_cte()}
SELECT id AS record_id, 'raw_api_data' AS source_table, error_code, payload AS failed_payload
FROM decoded WHERE error_code IS NOT NULL"""

ORDERED_READINGS = f"""{_READINGS}
SELECT id, vin, update_time, usage_mode, seq FROM ordered"""

STATE_CHANGES = f"""{_READINGS}
SELECT id, vin, changed AS state_changed FROM flagged"""

RUN_NUMBERS = f"""{_READINGS}
SELECT id, vin, CAST(run_no AS BIGINT) AS run_no FROM numbered"""

STATE_RUNS = f"""{_READINGS}
SELECT vin, CAST(run_no AS BIGINT) AS run_no, usage_mode, start_time, end_time, reading_count FROM runs"""

RUN_DURATIONS = f"""{_READINGS}
SELECT vin, CAST(run_no AS BIGINT) AS run_no, duration_us, duration_us / 60000000.0 AS duration_min FROM runs"""

CRITICAL_RUNS = f"""{_READINGS}
SELECT vin, CAST(run_no AS BIGINT) AS run_no, start_time, end_time, duration_us FROM runs
WHERE usage_mode = 'DRIVING' AND duration_us > 600000000"""

WARNING_RUNS = f"""{_READINGS}
SELECT vin, CAST(run_no AS BIGINT) AS run_no, start_time, end_time, duration_us FROM runs
WHERE usage_mode = 'DRIVING' AND duration_us > 180000000 AND duration_us <= 600000000"""

DRIVING_PATTERN_COUNTS = f"""{_READINGS}, {_LABELS}
SELECT pattern_type, count(*) AS occurrence_count FROM labelled WHERE pattern_type IS NOT NULL GROUP BY 1"""

MAX_GAP_RUNS = f"""WITH {_decoded_cte()},
readings AS (SELECT * FROM decoded WHERE error_code IS NULL AND vin IS NOT NULL),
{_runs_ctes(gap_us=300_000_000)}
SELECT vin, CAST(run_no AS BIGINT) AS run_no, usage_mode, start_time, end_time, duration_us FROM runs"""

INACTIVE_48H = f"""{_READINGS}
SELECT 'INACTIVE_WARNING_48H' AS pattern_type, count(*) AS occurrence_count FROM runs
WHERE usage_mode = 'INACTIVE' AND duration_us > 172800000000 HAVING count(*) > 0"""

SPEED_VIOLATION = f"""{_READINGS}
SELECT 'SPEED_VIOLATION' AS pattern_type, count(*) AS occurrence_count FROM readings
WHERE speed > 130 HAVING count(*) > 0"""

VOLTAGE_DROP = f"""{_READINGS},
volts AS (SELECT voltage, lag(voltage) OVER (PARTITION BY vin ORDER BY update_time ASC NULLS LAST, id) AS prev_voltage
          FROM readings)
SELECT 'VOLTAGE_DROP' AS pattern_type, count(*) AS occurrence_count FROM volts
WHERE prev_voltage - voltage > 0.5 HAVING count(*) > 0"""

# --- landing upkeep -----------------------------------------------------------------------------

SCAN_UNPROCESSED = "SELECT id, raw_payload FROM raw_api_data WHERE processed = false"

BATCH_IDS = "SELECT DISTINCT id FROM raw_api_data WHERE processed = false AND id IS NOT NULL"

MARK_PROCESSED = """SELECT id, raw_payload, CASE WHEN processed = false THEN true ELSE processed END AS processed,
       ingested_at FROM raw_api_data"""

HIGH_WATER_SCAN = """SELECT id, raw_payload, ingested_at FROM raw_api_data
WHERE ingested_at > TIMESTAMPTZ '2026-03-20 00:00:00+00'"""

RETENTION_SPLIT = """SELECT id, coalesce(processed = true AND ingested_at < TIMESTAMPTZ '2026-04-15 00:00:00+00'
       - INTERVAL 30 DAYS, false) AS expired FROM raw_api_data"""

UNPROCESSED_BACKLOG = """SELECT CAST(ingested_at AS DATE) AS day,
       count(*) FILTER (WHERE processed = false) AS pending,
       count(*) FILTER (WHERE processed IS NULL) AS unknown,
       min(ingested_at) AS oldest
FROM raw_api_data WHERE processed = false OR processed IS NULL GROUP BY 1"""

DUPLICATE_LANDINGS = """SELECT min(id) AS first_id, count(*) AS copies, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM raw_api_data GROUP BY raw_payload HAVING count(*) >= 2"""

# --- state tables -------------------------------------------------------------------------------

LAST_ALERT = "SELECT max(sent_at) AS sent_at FROM alert_history HAVING max(sent_at) IS NOT NULL"

DASHBOARD_CRITICAL_TOTAL = """SELECT occurrence_count FROM pattern_summary
WHERE pattern_type = 'DRIVING_CRITICAL_10MIN'"""

DASHBOARD_DISTRIBUTION = "SELECT pattern_type AS metric, occurrence_count AS value FROM pattern_summary"

DASHBOARD_RECENT_QUARANTINE = """SELECT occurred_at AS time, error_message, record_id FROM quarantine_logs
ORDER BY occurred_at DESC NULLS FIRST, record_id DESC NULLS LAST, id DESC LIMIT 10"""

QUARANTINE_SUMMARY = """SELECT source_table, CAST(occurred_at AS DATE) AS day, count(*) AS records,
       count(DISTINCT record_id) AS distinct_records,
       count(*) FILTER (WHERE regexp_matches(error_message, '[\\r\\n]')) AS multi_line
FROM quarantine_logs GROUP BY 1, 2"""

# --- reports over readings and runs -----------------------------------------------------------------

LATE_READING_COUNTS = f"""{_READINGS}
SELECT CAST(update_time AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(update_time) > 3600000000) AS late,
       max(epoch_us(ingested_at) - epoch_us(update_time)) AS max_lag_us
FROM readings WHERE update_time IS NOT NULL AND ingested_at IS NOT NULL GROUP BY 1"""

VEHICLE_RUN_STATS = f"""{_READINGS}
SELECT vin, count(*) AS runs, count(*) FILTER (WHERE usage_mode = 'DRIVING') AS driving_runs,
       CAST(coalesce(sum(duration_us) FILTER (WHERE usage_mode = 'DRIVING'), 0) AS BIGINT) AS driving_us,
       max(duration_us) FILTER (WHERE usage_mode = 'DRIVING') AS longest_driving_us,
       count(*) FILTER (WHERE usage_mode = 'DRIVING' AND duration_us > 600000000) AS critical,
       count(*) FILTER (WHERE usage_mode = 'DRIVING' AND duration_us > 180000000 AND duration_us <= 600000000) AS warning
FROM runs GROUP BY 1"""

DAILY_PATTERN_TIMELINE = f"""{_READINGS}, {_LABELS}
SELECT CAST(end_time AS DATE) AS day, pattern_type, count(*) AS occurrence_count
FROM labelled WHERE pattern_type IS NOT NULL GROUP BY 1, 2"""

WINDOWED_BATCH_COUNTS = f"""WITH {_decoded_cte()},
readings AS (SELECT *, time_bucket(INTERVAL 5 MINUTES, ingested_at) AS batch_start FROM decoded
             WHERE error_code IS NULL AND vin IS NOT NULL AND ingested_at IS NOT NULL),
{_runs_ctes(keys="batch_start, vin")}, {_LABELS}
SELECT pattern_type, count(*) AS occurrence_count FROM labelled WHERE pattern_type IS NOT NULL GROUP BY 1"""

MULTI_SOURCE_DETECTION = f"""WITH {_decoded_cte()}, {_decoded_cte("raw_kafka_events", "event_payload", "kdecoded")},
readings AS (
  SELECT id, vin, update_time, usage_mode, source_table FROM decoded
  WHERE processed = false AND error_code IS NULL AND vin IS NOT NULL
  UNION ALL
  SELECT id, vin, update_time, usage_mode, source_table FROM kdecoded
  WHERE processed = false AND error_code IS NULL AND vin IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER w AS seq, lag(usage_mode) OVER w AS prev_mode
  FROM readings WINDOW w AS (PARTITION BY vin ORDER BY update_time ASC NULLS LAST, source_table, id)
),
numbered AS (
  SELECT *, sum(CASE WHEN seq = 1 OR usage_mode IS NULL OR prev_mode IS NULL OR usage_mode <> prev_mode
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY vin ORDER BY update_time ASC NULLS LAST, source_table, id ROWS UNBOUNDED PRECEDING) AS run_no
  FROM ordered
),
runs AS (
  SELECT vin, run_no, usage_mode, epoch_us(max(update_time)) - epoch_us(min(update_time)) AS duration_us
  FROM numbered WHERE usage_mode IS NOT NULL GROUP BY ALL
), {_LABELS}
SELECT pattern_type, count(*) AS occurrence_count FROM labelled WHERE pattern_type IS NOT NULL GROUP BY 1"""

_BATCH_COUNTS = f"""{_decoded_cte()},
breadings AS (SELECT * FROM decoded WHERE processed = false AND error_code IS NULL AND vin IS NOT NULL),
{_runs_ctes(readings="breadings")}, {_LABELS},
batch_counts AS (SELECT pattern_type, count(*) AS occurrence_count FROM labelled
                 WHERE pattern_type IS NOT NULL GROUP BY 1)"""

SUMMARY_UPSERT = f"""WITH {_BATCH_COUNTS}
SELECT coalesce(s.pattern_type, b.pattern_type) AS pattern_type,
       CASE WHEN b.pattern_type IS NULL THEN s.occurrence_count
            WHEN s.pattern_type IS NULL THEN b.occurrence_count
            ELSE s.occurrence_count + b.occurrence_count END AS occurrence_count,
       CASE WHEN b.pattern_type IS NULL THEN s.last_detected_at ELSE TIMESTAMPTZ '2026-03-31 00:00:00+00' END
         AS last_detected_at,
       CASE WHEN b.pattern_type IS NULL THEN s.updated_at ELSE TIMESTAMPTZ '2026-03-31 00:00:00+00' END AS updated_at
FROM pattern_summary s FULL OUTER JOIN batch_counts b ON s.pattern_type = b.pattern_type"""

INCREMENTAL_DETECTION = f"""WITH {_BATCH_COUNTS}
SELECT pattern_type, occurrence_count FROM batch_counts"""

ALERT_OUTBOX = f"""{_READINGS},
last AS (SELECT max(sent_at) AS t FROM alert_history WHERE alert_type = 'CRITICAL_SUMMARY' AND sent_at IS NOT NULL)
SELECT vin, CAST(run_no AS BIGINT) AS run_no, end_time, duration_us FROM runs, last
WHERE usage_mode = 'DRIVING' AND duration_us > 600000000 AND (last.t IS NULL OR end_time > last.t)"""

ALL_CLEAR_STATUS = f"""WITH {_decoded_cte()},
readings AS (SELECT *, date_trunc('hour', ingested_at) AS batch_start FROM decoded
             WHERE error_code IS NULL AND vin IS NOT NULL AND ingested_at IS NOT NULL),
{_runs_ctes(keys="batch_start, vin")}, {_LABELS},
batches AS (SELECT DISTINCT date_trunc('hour', ingested_at) AS batch_start FROM raw_api_data
            WHERE ingested_at IS NOT NULL),
critical AS (SELECT DISTINCT batch_start FROM labelled WHERE pattern_type = 'DRIVING_CRITICAL_10MIN')
SELECT batch_start, 'ALL_CLEAR' AS alert_type FROM batches
WHERE batch_start NOT IN (SELECT batch_start FROM critical)"""

RUN_RULES = f"""{_READINGS},
rules AS (SELECT * FROM rule_catalog WHERE enabled AND usage_mode IS NOT NULL AND max_gap_us IS NULL),
matched AS (
  SELECT r.pattern_type FROM runs JOIN rules r ON runs.usage_mode = r.usage_mode
  WHERE runs.duration_us > r.min_duration_us AND (r.max_duration_us IS NULL OR runs.duration_us <= r.max_duration_us)
)
SELECT pattern_type, count(*) AS occurrence_count FROM matched GROUP BY 1"""

FLAG_TEXT_PATTERNS = """WITH rules AS (
  SELECT rule_id, priority, pattern_type,
         array_to_string(list_transform(steps, lambda s: '(?:' || s || ')'), '[\\s\\S]*?') AS rx
  FROM text_rules WHERE enabled AND len(steps) > 0
),
hits AS (
  SELECT d.id, r.pattern_type, row_number() OVER (PARTITION BY d.id ORDER BY r.priority, r.rule_id) AS k
  FROM raw_api_data d JOIN rules r ON regexp_matches(d.raw_payload, r.rx)
)
SELECT d.id, h.pattern_type IS NOT NULL AS pattern_detected, h.pattern_type
FROM raw_api_data d LEFT JOIN hits h ON h.id = d.id AND h.k = 1"""

TEXT_PATTERN_COUNTS = f"""WITH flagged AS ({FLAG_TEXT_PATTERNS})
SELECT pattern_type, count(*) AS occurrence_count FROM flagged WHERE pattern_detected GROUP BY 1"""

# --- API polls and topic messages ---------------------------------------------------------------

_POLLS = """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt) AS k,
         status_code = 200 AND json_valid(body) AS ok
  FROM api_responses
),
polls AS (
  SELECT request_id,
         CAST(coalesce(min(k) FILTER (WHERE ok), count(*)) AS INTEGER) AS attempts,
         min(k) FILTER (WHERE ok) IS NOT NULL AS succeeded,
         arg_min(body, k) FILTER (WHERE ok) AS body
  FROM ranked WHERE k <= 3 GROUP BY 1
)"""

REST_FETCH = f"""WITH {_POLLS} SELECT request_id, attempts, coalesce(succeeded, false) AS succeeded, body FROM polls"""

API_INGEST_RUN = f"""WITH {_POLLS},
counted AS (
  SELECT request_id, attempts, coalesce(succeeded, false) AS succeeded,
         CASE WHEN NOT coalesce(succeeded, false) THEN 0
              WHEN json_type(body::JSON) = 'OBJECT' THEN 1
              WHEN json_type(body::JSON) = 'ARRAY' THEN json_array_length(body::JSON)
              ELSE 0 END AS records_landed
  FROM polls
)
SELECT request_id, attempts, succeeded, CAST(records_landed AS BIGINT) AS records_landed FROM counted"""

ENDPOINT_FETCH_HEALTH = f"""WITH {_POLLS},
per_poll AS (
  SELECT request_id, arg_min(endpoint, attempt) AS endpoint, arg_min(requested_at, attempt) AS first_at,
         count(*) AS attempts, count(*) FILTER (WHERE status_code IS NULL) AS timeouts,
         sum(elapsed_ms) AS elapsed, count(elapsed_ms) AS timed
  FROM api_responses GROUP BY 1
)
SELECT split_part(p.endpoint, '?', 1) AS endpoint_path, CAST(p.first_at AS DATE) AS day, count(*) AS polls,
       count(*) FILTER (WHERE NOT coalesce(o.succeeded, false)) AS failed_polls,
       CAST(sum(p.attempts) AS BIGINT) AS attempts, CAST(sum(p.timeouts) AS BIGINT) AS timeouts,
       sum(p.elapsed) / sum(p.timed) AS avg_elapsed_ms
FROM per_poll p LEFT JOIN polls o USING (request_id) GROUP BY 1, 2"""

DEAD_LETTER_SUMMARY = """WITH messages AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS copies, any_value(kafka_ts) AS kafka_ts,
         any_value(msg_key) AS msg_key, any_value(msg_value) AS msg_value, bool_or(msg_key IS NULL) AS keyless
  FROM topic_messages GROUP BY 1, 2, 3
)
SELECT topic, CAST(kafka_ts AS DATE) AS day, count(*) AS messages,
       CAST(sum(copies) - count(*) AS BIGINT) AS redeliveries,
       count(*) FILTER (WHERE msg_value IS NULL OR NOT json_valid(msg_value)) AS dead_letters,
       count(*) FILTER (WHERE keyless) AS null_keys
FROM messages GROUP BY 1, 2"""

MORE_QUERIES = [
    "landing_maintenance",
    "quarantine_retry",
    "driving_gap_causes",
    "fleet_usage_report",
    "scan_unprocessed",
    "batch_ids",
    "mark_processed",
    "high_water_scan",
    "retention_split",
    "unprocessed_backlog",
    "duplicate_landings",
    "last_alert",
    "dashboard_critical_total",
    "dashboard_distribution",
    "dashboard_recent_quarantine",
    "quarantine_summary",
    "late_reading_counts",
    "vehicle_run_stats",
    "daily_pattern_timeline",
    "windowed_batch_counts",
    "multi_source_detection",
    "summary_upsert",
    "incremental_detection",
    "alert_outbox",
    "all_clear_status",
    "rule_golden_diff",
    "run_rules",
    "flag_text_patterns",
    "text_pattern_counts",
    "rest_fetch",
    "api_ingest_run",
    "endpoint_fetch_health",
    "dead_letter_summary",
]

# --- more rules, alerts and streams ---------------------------------------------------------------

ALERT_THROTTLE_REPLAY = "WITH RECURSIVE" + f"""{_READINGS[len("WITH"):]},
cands AS (SELECT DISTINCT end_time AS t FROM runs WHERE usage_mode = 'DRIVING' AND duration_us > 600000000),
cand_order AS (SELECT t, row_number() OVER (ORDER BY t) AS k FROM cands),
nexts AS (
  SELECT o1.k, o1.t, (SELECT min(o2.k) FROM cand_order o2 WHERE o2.t >= o1.t + INTERVAL 300 SECOND) AS nk
  FROM cand_order o1
),
sent AS (
  SELECT k, t, nk FROM nexts WHERE k = 1
  UNION ALL
  SELECT n.k, n.t, n.nk FROM sent s JOIN nexts n ON n.k = s.nk
)
SELECT t AS sent_at FROM sent"""

ALERT_THROTTLE = f"""WITH {_BATCH_COUNTS},
flag AS (SELECT coalesce(bool_or(contains(pattern_type, 'CRITICAL')), false) AS has_critical FROM batch_counts),
last AS (SELECT max(sent_at) AS last_sent_at FROM alert_history)
SELECT TIMESTAMPTZ '2026-03-31 00:00:00+00' AS as_of, has_critical, last_sent_at,
       has_critical AND (last_sent_at IS NULL
         OR epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(last_sent_at) >= 300000000) AS send
FROM flag, last"""

KAFKA_INCREMENTAL_DETECTION = f"""WITH {_decoded_cte("raw_kafka_events", "event_payload")},
breadings AS (SELECT * FROM decoded WHERE processed = false AND error_code IS NULL AND vin IS NOT NULL),
{_runs_ctes(readings="breadings")}, {_LABELS}
SELECT pattern_type, count(*) AS occurrence_count FROM labelled WHERE pattern_type IS NOT NULL GROUP BY 1"""


def _rule_counts_cte(table: str, payload: str, enabled_only: bool, name: str) -> str:
    """Per duration rule match counts over one landing table, runs found once per gap setting."""
    enabled = "WHERE enabled" if enabled_only else ""
    return f"""{_decoded_cte(table, payload, f"{name}_dec")},
{name}_rules AS (SELECT * FROM rule_catalog {enabled}),
{name}_gaps AS (SELECT DISTINCT coalesce(max_gap_us, -1) AS g FROM {name}_rules),
{name}_readings AS (
  SELECT d.*, g.g FROM {name}_dec d, {name}_gaps g WHERE d.error_code IS NULL AND d.vin IS NOT NULL
),
{name}_ordered AS (
  SELECT *, row_number() OVER w AS seq, lag(usage_mode) OVER w AS prev_mode, lag(update_time) OVER w AS prev_time
  FROM {name}_readings WINDOW w AS (PARTITION BY g, vin ORDER BY update_time ASC NULLS LAST, id)
),
{name}_numbered AS (
  SELECT *, sum(CASE WHEN seq = 1 OR usage_mode IS NULL OR prev_mode IS NULL OR usage_mode <> prev_mode
                     OR (g >= 0 AND epoch_us(update_time) - epoch_us(prev_time) > g) THEN 1 ELSE 0 END)
            OVER (PARTITION BY g, vin ORDER BY update_time ASC NULLS LAST, id ROWS UNBOUNDED PRECEDING) AS run_no
  FROM {name}_ordered
),
{name}_runs AS (
  SELECT g, vin, run_no, usage_mode, max(update_time) AS end_time,
         epoch_us(max(update_time)) - epoch_us(min(update_time)) AS duration_us
  FROM {name}_numbered WHERE usage_mode IS NOT NULL GROUP BY ALL
),
{name}_matches AS (
  SELECT r.rule_id, r.pattern_type, x.end_time FROM {name}_runs x JOIN {name}_rules r
    ON x.g = coalesce(r.max_gap_us, -1) AND x.usage_mode = r.usage_mode
   AND x.duration_us > r.min_duration_us AND (r.max_duration_us IS NULL OR x.duration_us <= r.max_duration_us)
)"""


def _text_counts_cte(table: str, payload: str, name: str) -> str:
    return f"""{name}_trules AS (
  SELECT rule_id, priority, pattern_type,
         array_to_string(list_transform(steps, lambda s: '(?:' || s || ')'), '[\\s\\S]*?') AS rx
  FROM text_rules WHERE enabled AND len(steps) > 0
),
{name}_hits AS (
  SELECT d.id, r.rule_id, r.pattern_type,
         row_number() OVER (PARTITION BY d.id ORDER BY r.priority, r.rule_id) AS k
  FROM {table} d JOIN {name}_trules r ON regexp_matches(d.{payload}, r.rx)
),
{name}_text AS (
  SELECT 'text' AS rule_source, rule_id, pattern_type, count(*) AS occurrence_count
  FROM {name}_hits WHERE k = 1 GROUP BY ALL
),
{name}_union AS (
  SELECT 'duration' AS rule_source, rule_id, pattern_type, count(*) AS occurrence_count
  FROM {name}_matches GROUP BY ALL
  UNION ALL SELECT * FROM {name}_text
)"""


UNION_RULE_OUTPUTS = f"""WITH {_rule_counts_cte("raw_api_data", "raw_payload", True, "a")},
{_text_counts_cte("raw_api_data", "raw_payload", "a")}
SELECT rule_source, rule_id, pattern_type, occurrence_count FROM a_union WHERE occurrence_count > 0"""

CRITICAL_PATTERNS = f"""WITH {_rule_counts_cte("raw_api_data", "raw_payload", True, "a")},
{_text_counts_cte("raw_api_data", "raw_payload", "a")}
SELECT pattern_type, CAST(sum(occurrence_count) AS BIGINT) AS occurrence_count FROM a_union
WHERE contains(pattern_type, 'CRITICAL') GROUP BY 1"""

MERGE_RULE_COUNTS = f"""WITH {_rule_counts_cte("raw_api_data", "raw_payload", True, "a")},
{_text_counts_cte("raw_api_data", "raw_payload", "a")},
{_rule_counts_cte("raw_kafka_events", "event_payload", True, "k")},
{_text_counts_cte("raw_kafka_events", "event_payload", "k")}
SELECT pattern_type, CAST(sum(occurrence_count) AS BIGINT) AS occurrence_count
FROM (SELECT * FROM a_union UNION ALL SELECT * FROM k_union) WHERE pattern_type IS NOT NULL GROUP BY 1"""

RULE_BACKTEST = f"""WITH {_rule_counts_cte("raw_api_data", "raw_payload", False, "a")}
SELECT rule_id, pattern_type, CAST(end_time AS DATE) AS day, count(*) AS occurrence_count
FROM a_matches GROUP BY ALL"""

STATEFUL_RUNS = f"""WITH {_decoded_cte()},
arrived AS (
  SELECT *, max(update_time) OVER (PARTITION BY vin ORDER BY ingested_at ASC NULLS LAST, id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM decoded WHERE error_code IS NULL AND vin IS NOT NULL AND update_time IS NOT NULL
),
kept AS (SELECT * FROM arrived WHERE prior_max IS NULL OR update_time >= prior_max - INTERVAL 10 MINUTES),
late AS (SELECT count(*) AS n FROM arrived WHERE update_time < prior_max - INTERVAL 10 MINUTES),
{_runs_ctes(readings="kept")}, {_LABELS}
SELECT pattern_type, count(*) AS occurrence_count FROM labelled WHERE pattern_type IS NOT NULL GROUP BY 1
UNION ALL SELECT 'LATE_READINGS', n FROM late WHERE n > 0"""

DETECTION_STREAM = f"""WITH {_decoded_cte()},
readings AS (SELECT *, date_trunc('hour', ingested_at) AS batch_start FROM decoded
             WHERE error_code IS NULL AND vin IS NOT NULL AND ingested_at IS NOT NULL),
{_runs_ctes(keys="batch_start, vin")}, {_LABELS},
added AS (SELECT pattern_type, count(*) AS n, max(batch_start) + INTERVAL 1 HOUR AS at
          FROM labelled WHERE pattern_type IS NOT NULL GROUP BY 1)
SELECT coalesce(s.pattern_type, a.pattern_type) AS pattern_type,
       CASE WHEN a.pattern_type IS NULL THEN s.occurrence_count
            WHEN s.pattern_type IS NULL THEN a.n ELSE s.occurrence_count + a.n END AS occurrence_count,
       CASE WHEN a.pattern_type IS NULL THEN s.last_detected_at ELSE a.at END AS last_detected_at,
       CASE WHEN a.pattern_type IS NULL THEN s.updated_at ELSE a.at END AS updated_at
FROM pattern_summary s FULL OUTER JOIN added a ON s.pattern_type = a.pattern_type"""

STREAM_LANDING = """SELECT DISTINCT topic, kafka_partition, kafka_offset,
       CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) THEN 'landed' ELSE 'dead_letter' END AS outcome
FROM topic_messages"""

PAYLOAD_KEY_PROFILE = f"""WITH {_decoded_cte()},
kept AS (SELECT payload::JSON AS doc FROM decoded WHERE error_code IS NULL OR error_code = 'bad_time'),
top AS (SELECT unnest(json_keys(doc)) AS k, doc FROM kept),
body AS (SELECT unnest(json_keys(doc, '$.contentJson.requestBody')) AS k, doc FROM kept
         WHERE json_type(doc, '$.contentJson.requestBody') = 'OBJECT'),
typed AS (
  SELECT k AS key_path, json_type(doc, '$."' || k || '"') AS t FROM top
  UNION ALL
  SELECT 'contentJson.requestBody.' || k, json_type(doc, '$.contentJson.requestBody."' || k || '"') FROM body
),
kinds AS (
  SELECT key_path, CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                        WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'OBJECT' THEN 'object'
                        WHEN t = 'ARRAY' THEN 'array' ELSE 'null' END AS kind
  FROM typed
)
SELECT key_path, count(*) AS documents, count(*) FILTER (WHERE kind = 'null') AS nulls,
       list_sort(list_distinct(list(kind))) AS value_types
FROM kinds GROUP BY 1"""

MORE_QUERIES += [
    "alert_throttle_replay",
    "alert_throttle",
    "kafka_incremental_detection",
    "union_rule_outputs",
    "critical_patterns",
    "merge_rule_counts",
    "rule_backtest",
    "stateful_runs",
    "detection_stream",
    "stream_landing",
    "payload_key_profile",
]

# --- fleet state, gaps, golden samples and the sender's log -------------------------------------

RULE_GOLDEN_DIFF = f"""WITH elements AS (
  SELECT sample_id, unnest(payloads) AS raw_payload, unnest(range(len(payloads))) AS id,
         false AS processed, NULL::TIMESTAMP AS ingested_at
  FROM golden_samples
),
keyed AS (SELECT *, row_number() OVER () AS key FROM elements),
cases AS (SELECT key AS id, raw_payload, processed, ingested_at FROM keyed),
{_decoded_cte("cases")},
readings AS (
  SELECT k.sample_id, k.id, d.vin, d.update_time, d.usage_mode FROM decoded d JOIN keyed k ON d.id = k.key
  WHERE d.error_code IS NULL AND d.vin IS NOT NULL
),
{_runs_ctes(keys="sample_id, vin")}, {_LABELS},
actual AS (
  SELECT sample_id, pattern_type, count(*) AS occurrence_count FROM labelled WHERE pattern_type IS NOT NULL GROUP BY ALL
),
listed AS (SELECT sample_id, unnest(expected) AS e FROM golden_samples),
expected AS (SELECT sample_id, e.pattern_type, e.occurrence_count FROM listed WHERE e IS NOT NULL)
SELECT sample_id, 'missing' AS side, pattern_type, occurrence_count
FROM (SELECT * FROM expected EXCEPT ALL SELECT * FROM actual)
UNION ALL
SELECT sample_id, 'unexpected' AS side, pattern_type, occurrence_count
FROM (SELECT * FROM actual EXCEPT ALL SELECT * FROM expected)"""

READING_GAP_PROFILE = f"""{_READINGS},
gaps AS (
  SELECT usage_mode, epoch_us(update_time) - epoch_us(prev_time) AS gap FROM ordered
  WHERE usage_mode = prev_mode AND update_time IS NOT NULL AND prev_time IS NOT NULL
)
SELECT usage_mode, count(*) AS gaps, quantile_disc(gap, 0.5) AS p50_us, quantile_disc(gap, 0.9) AS p90_us,
       quantile_disc(gap, 0.99) AS p99_us, max(gap) AS longest_us, count(*) FILTER (gap > 300000000) AS over_5min
FROM gaps GROUP BY 1"""

ALERT_DELAY = f"""{_READINGS},
critical AS (SELECT * FROM runs WHERE usage_mode = 'DRIVING' AND duration_us > 600000000),
answered AS (
  SELECT vin, CAST(run_no AS BIGINT) AS run_no, end_time,
    (SELECT min(sent_at) FROM alert_history a WHERE a.alert_type = 'CRITICAL_SUMMARY' AND a.sent_at >= c.end_time)
      AS alerted_at
  FROM critical c
)
SELECT *, epoch_us(alerted_at) - epoch_us(end_time) AS delay_us FROM answered"""

_BOTH_TABLES = f"""WITH {_decoded_cte()},
{_decoded_cte("raw_kafka_events", "event_payload", "topic")},
both_tables AS (
  SELECT * FROM (SELECT * FROM decoded UNION ALL SELECT * FROM topic) WHERE error_code IS NULL AND vin IS NOT NULL
)"""

FLEET_STATUS = f"""{_BOTH_TABLES},
heard AS (
  SELECT *, row_number() OVER w AS seq, lag(usage_mode) OVER w AS prev_mode FROM both_tables
  WHERE update_time <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
  WINDOW w AS (PARTITION BY vin ORDER BY update_time, source_table, id)
)
SELECT vin, max(update_time) AS last_seen, arg_max_null(usage_mode, seq) AS usage_mode,
       max(update_time) FILTER (seq = 1 OR usage_mode IS DISTINCT FROM prev_mode) AS mode_since,
       epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(max(update_time)) AS silent_us
FROM heard GROUP BY vin"""

TELEMETRY_HISTORY = f"""{_BOTH_TABLES},
copies AS (
  SELECT *, row_number() OVER (PARTITION BY payload ORDER BY ingested_at NULLS LAST, source_table, id) AS k,
         count(*) OVER (PARTITION BY payload) AS landings
  FROM both_tables
)
SELECT source_table, id, CAST(update_time AT TIME ZONE 'UTC' AS DATE) AS day, vin, update_time, usage_mode,
       CAST(speed AS DOUBLE) AS speed_kph, CAST(voltage AS DOUBLE) AS battery_voltage,
       CASE WHEN json_type(payload, '$.contentJson.requestBody.odometerKm') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract_string(payload, '$.contentJson.requestBody.odometerKm')::DOUBLE END AS odometer_km,
       landings
FROM copies WHERE k = 1"""

ALERT_OUTBOX_PER_BATCH = f"""WITH {_decoded_cte()},
readings AS (
  SELECT *, date_trunc('hour', ingested_at) AS batch_start FROM decoded
  WHERE error_code IS NULL AND vin IS NOT NULL AND ingested_at IS NOT NULL
),
{_runs_ctes(keys="batch_start, vin")},
messages AS (
  SELECT batch_start, count(*) AS critical_count FROM runs
  WHERE usage_mode = 'DRIVING' AND duration_us > 600000000 GROUP BY 1
)
SELECT m.batch_start, critical_count,
       CASE WHEN count(*) FILTER (outcome = 'delivered') > 0 THEN 'delivered' ELSE 'pending' END AS status,
       count(d.id) AS attempts, min(attempted_at) FILTER (outcome = 'delivered') AS first_delivered_at,
       greatest(count(*) FILTER (outcome = 'delivered') - 1, 0) AS repeats
FROM messages m LEFT JOIN alert_deliveries d ON d.batch_start = m.batch_start GROUP BY 1, 2"""

DETECTION_STATE_SIZE = """SELECT detection, source_table, count(DISTINCT batch_id) AS batches,
       count(DISTINCT record_id) AS keys
FROM progress_commits GROUP BY 1, 2"""

MORE_QUERIES += [
    "reading_gap_profile",
    "alert_delay",
    "fleet_status",
    "telemetry_history",
    "alert_outbox_per_batch",
    "detection_state_size",
]

FLEET_USAGE_REPORT = f"""WITH {_decoded_cte()}, {_decoded_cte("raw_kafka_events", "event_payload", "kdecoded")},
readings AS (SELECT * FROM decoded WHERE error_code IS NULL AND vin IS NOT NULL
             UNION ALL SELECT * FROM kdecoded WHERE error_code IS NULL AND vin IS NOT NULL),
{_runs_ctes(keys="source_table, vin")},
dated AS (SELECT *, CAST(end_time AS DATE) AS day FROM runs)
SELECT day, usage_mode, source_table, grouping(day) = 1 AS all_days, grouping(usage_mode) = 1 AS all_modes,
       grouping(source_table) = 1 AS all_sources, count(*) AS runs, count(DISTINCT vin) AS vehicles,
       CAST(coalesce(sum(duration_us), 0) AS BIGINT) AS duration_us,
       count(*) FILTER (WHERE usage_mode = 'DRIVING' AND duration_us > 600000000) AS critical,
       count(*) FILTER (WHERE usage_mode = 'DRIVING' AND duration_us > 180000000 AND duration_us <= 600000000) AS warning
FROM dated GROUP BY CUBE (day, usage_mode, source_table) HAVING count(*) > 0"""

DRIVING_GAP_CAUSES = f"""{_READINGS}, {_decoded_cte("raw_kafka_events", "event_payload", "kdecoded")}, {_POLLS},
gaps AS (SELECT vin, prev_time AS gap_start, update_time AS gap_end FROM ordered
         WHERE usage_mode = 'DRIVING' AND prev_mode = 'DRIVING' AND update_time - prev_time > INTERVAL 300 SECONDS),
spans AS (SELECT request_id, min(requested_at) AS a, max(requested_at) AS b FROM api_responses GROUP BY 1),
failed AS (SELECT a, b FROM spans JOIN polls USING (request_id) WHERE NOT coalesce(succeeded, false))
SELECT vin, gap_start, gap_end,
       (SELECT count(*) FROM failed WHERE a <= gap_end AND b >= gap_start) AS failed_polls,
       (SELECT count(*) FROM kdecoded k WHERE k.error_code IS NULL AND k.vin = gaps.vin
          AND k.update_time > gap_start AND k.update_time < gap_end) AS topic_readings
FROM gaps"""

LANDING_MAINTENANCE = """WITH landed AS (
  SELECT 'raw_api_data' AS source_table, id, processed, ingested_at FROM raw_api_data
  UNION ALL SELECT 'raw_kafka_events', id, processed, ingested_at FROM raw_kafka_events),
marked AS (
  SELECT *, processed IS DISTINCT FROM true AND EXISTS (
    SELECT 1 FROM progress_commits c WHERE c.source_table = landed.source_table AND c.record_id = landed.id) AS newly
  FROM landed),
expired AS (
  SELECT *, coalesce((newly OR processed) AND ingested_at < TIMESTAMPTZ '2026-03-16 00:00:00+00', false) AS old FROM marked)
SELECT source_table, CAST(ingested_at AS DATE) AS day, count(*) AS landed, count(*) FILTER (WHERE newly) AS marked,
       count(*) FILTER (WHERE old) AS expired, count(*) FILTER (WHERE NOT old) AS kept, bool_or(newly OR old) AS rewritten
FROM expired GROUP BY 1, 2"""

QUARANTINE_RETRY = f"""WITH {_decoded_cte()}, {_decoded_cte("raw_kafka_events", "event_payload", "kdecoded")},
landed AS (SELECT source_table, id, error_code FROM decoded UNION ALL SELECT source_table, id, error_code FROM kdecoded)
SELECT q.id, CASE WHEN q.record_id IS NULL OR coalesce(q.source_table, '') NOT IN ('raw_api_data', 'raw_kafka_events')
                  THEN 'untraceable' WHEN l.id IS NULL THEN 'gone' WHEN l.error_code IS NOT NULL THEN 'rejected'
                  ELSE 'recovered' END AS outcome, l.error_code
FROM quarantine_logs q LEFT JOIN landed l ON l.source_table = q.source_table AND l.id = q.record_id"""
