"""Polling the telemetry REST API and landing what it returns.

A poll makes up to three attempts: 30 s timeout each, waiting 60 s and then 120 s between them.
An attempt succeeds when it returns status 200 and a body that is exactly one JSON value; any
other status, a timeout or an unparsable body is retried. A body that is an object is one record;
an array is one record per element; anything else gives none. Polling has no cursor, so records
returned twice land twice.

Two entry points share the same rule:

- :func:`replay_polls` applies it to recorded attempts (``api_responses``), as columns;
- :func:`fetch_polls` performs live requests on executors (``mapInPandas``), one request table
  row per poll, with an injectable transport and sleep so it can be tested offline. Tokens are
  passed to the transport as a function argument and never enter a column or a plan.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from itertools import chain, count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json_text import strict_parse_json
from ..functions.times import utc_day

MAX_ATTEMPTS = 3
BACKOFF_S = (60, 120)
TIMEOUT_S = 30
# Takes a URL, a token and a timeout in seconds; gives status and body, (None, None) if the request timed out.
Transport = Callable[[str, str | None, float], tuple[int | None, str | None]]

FETCH_SCHEMA = "request_id bigint, attempts int, succeeded boolean, body string, error string"


def _attempt_ok() -> F.Column:
    return (F.col("status_code") == F.lit(200)) & strict_parse_json(F.col("body")).isNotNull()


def replay_polls(responses: DataFrame) -> DataFrame:
    """``request_id, attempts, succeeded, body`` from recorded attempts.

    Attempts are ranked per poll (a poll has at most a handful of rows), the first three are
    kept, and the first successful one wins; later attempts are ignored.
    """
    return judged_polls(responses).drop("answered_at")


def judged_polls(responses: DataFrame) -> DataFrame:
    """``replay_polls`` with ``answered_at``, when the successful attempt was made (null if none was)."""
    # Attempts are judged first, so that the bodies of failed ones are not shuffled.
    tried = responses.select("request_id", "attempt", "requested_at", F.coalesce(_attempt_ok(), F.lit(False)).alias("_ok"), "body")
    tried = tried.withColumn("body", F.when(F.col("_ok"), F.col("body")))
    ranked = tried.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("request_id").orderBy("attempt"))
    ).where(F.col("_rank") <= MAX_ATTEMPTS)
    per_poll = ranked.groupBy("request_id").agg(
        F.min(F.when(F.col("_ok"), F.col("_rank"))).alias("_success"),
        F.count(F.lit(1)).alias("_logged"),
        F.min_by(F.struct("body", "requested_at"), F.when(F.col("_ok"), F.col("_rank"))).alias("_answer"),
    )
    return per_poll.select(
        "request_id",
        F.coalesce(F.col("_success"), F.col("_logged")).cast("int").alias("attempts"),
        F.col("_success").isNotNull().alias("succeeded"),
        F.when(F.col("_success").isNotNull(), F.col("_answer.body")).alias("body"),
        F.when(F.col("_success").isNotNull(), F.col("_answer.requested_at")).cast("timestamp").alias("answered_at"),
    )


def response_records(polls: DataFrame) -> DataFrame:
    """``request_id, position, record`` for every record of every successful body."""
    doc = strict_parse_json(F.col("body"))
    items = F.try_variant_get(doc, "$", "array<variant>")
    is_object = F.col("body").rlike(r"^[ \t\n\r]*\{")
    elements = F.when(is_object, F.array(doc)).otherwise(F.coalesce(items, F.array().cast("array<variant>")))
    return (
        polls.where(F.col("succeeded"))
        .select("request_id", F.posexplode(elements).alias("position", "_rec"))
        .select("request_id", F.col("position").cast("int"), F.to_json("_rec").alias("record"))
    )


def records_to_table(records: DataFrame) -> DataFrame:
    """One column per top-level key seen in any object record, null where a record lacks it.

    String values give their text, other values their JSON text, JSON null gives null. The key
    set is computed by Spark and only the distinct key names come to the driver. Tables take no two
    columns that differ in case only, so such a key, or one that is named like a leading column, gets
    a number: ``id`` and ``ID`` give ``id`` and ``ID_2``.
    """
    objects = records.withColumn("_doc", F.parse_json("record")).where(F.col("record").rlike(r"^[ \t\n\r]*\{"))
    keys_df = objects.select(
        F.explode(F.map_keys(F.try_variant_get("_doc", "$", "map<string,variant>"))).alias("k")
    ).distinct()
    keys = [r[0] for r in keys_df.collect()]
    preferred = ["id", "source", "schemaVersion", "contentJson"]
    ordered = [k for k in preferred if k in keys] + sorted(k for k in keys if k not in preferred)

    names: dict[str, str] = {}
    for k in ordered:
        taken = {"request_id", "position", *(name.lower() for name in names.values())}
        names[k] = next(name for name in chain([k], (f"{k}_{n}" for n in count(2))) if name.lower() not in taken)

    # Keys of any spelling can be looked up in a map, but not all of them can be written in a path.
    fields = objects.select("request_id", "position", F.try_variant_get("_doc", "$", "map<string,variant>").alias("_fields"))
    return fields.select(
        "request_id",
        "position",
        *[F.try_variant_get(F.col("_fields")[F.lit(k)], "$", "string").alias(names[k]) for k in ordered],
    )


def landing_rows(records: DataFrame, existing_ids: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """New landing rows for ``records`` (``request_id, position, record``).

    Keys are above every existing key and derived from ``(request_id, position)`` alone, so a
    retried task rebuilds exactly the same rows and an idempotent write cannot land a poll twice.
    The offsets come from three scalar aggregates; no global ordering is needed.
    """
    from ..plans.landing import ts_literal

    base = existing_ids.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    first_request = records.agg(F.min("request_id")).scalar()
    width = records.agg(F.coalesce(F.max("position"), F.lit(0)) + F.lit(1)).scalar()
    new_id = base + F.lit(1) + (F.col("request_id") - first_request) * width + F.col("position")
    return records.select(
        "request_id",
        "position",
        new_id.cast("bigint").alias("id"),
        F.col("record").alias("raw_payload"),
        F.lit(False).alias("processed"),
        ts_literal(as_of).alias("ingested_at"),
    )


def endpoint_health(responses: DataFrame) -> DataFrame:
    """Per endpoint path (text before ``?``) and UTC day of a poll's first attempt: polls, failed
    polls, logged attempts, timeouts and mean response time over all logged attempts."""
    outcome = replay_polls(responses).select("request_id", "succeeded")
    per_poll = responses.groupBy("request_id").agg(
        F.min_by("endpoint", "attempt").alias("_endpoint"),
        F.min_by("requested_at", "attempt").alias("_first_at"),
        F.count(F.lit(1)).alias("_attempts"),
        F.count(F.when(F.col("status_code").isNull(), 1)).alias("_timeouts"),
        F.sum("elapsed_ms").alias("_elapsed"),
        F.count("elapsed_ms").alias("_timed"),
    )
    joined = per_poll.join(outcome, on="request_id", how="left")
    return joined.groupBy(
        F.split(F.col("_endpoint"), r"\?").getItem(0).alias("endpoint_path"),
        utc_day("_first_at").alias("day"),
    ).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(~F.coalesce(F.col("succeeded"), F.lit(False)), 1)).alias("failed_polls"),
        F.sum("_attempts").cast("bigint").alias("attempts"),
        F.sum("_timeouts").cast("bigint").alias("timeouts"),
        (F.sum("_elapsed") / F.sum("_timed")).alias("avg_elapsed_ms"),
    )


def urllib_transport() -> Transport:
    """A transport doing a GET with a bearer token: ``(status, body)``, ``(None, None)`` on timeout.

    Built by a factory so the function travels to executors by value.
    """

    def get(url: str, token: str | None, timeout_s: float):
        request = urllib.request.Request(url, headers={"Authorization": f"Bearer {token}"} if token else {})
        try:
            with urllib.request.urlopen(request, timeout=timeout_s) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, None
        except (OSError, http.client.HTTPException):
            return None, None

    return get


def is_json(text: str | None) -> bool:
    """Whether a body is one JSON value; ``NaN`` and ``Infinity`` are not JSON."""

    def reject(value):
        raise ValueError(value)

    try:
        json.loads(text or "", parse_constant=reject)
        return True
    except ValueError:
        return False


def attempts(url: str, token: str | None, transport: Transport, sleep: Callable[[float], None] = time.sleep) -> Iterator[dict]:
    """The attempts of one live poll, up to the first that succeeds."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        started = dt.datetime.now(dt.timezone.utc)
        status, body = transport(url, token, TIMEOUT_S)
        ok = status == 200 and is_json(body)
        yield {
            "attempt": attempt, "requested_at": started, "status": status, "body": body, "ok": ok,
            "elapsed_ms": int((dt.datetime.now(dt.timezone.utc) - started).total_seconds() * 1000),
            "error": None if ok else "timeout" if status is None else f"status {status}",
        }
        if ok:
            return
        if attempt < MAX_ATTEMPTS:
            sleep(BACKOFF_S[attempt - 1])


def fetch_polls(
    requests: DataFrame,
    token: str | None = None,
    transport: Transport | None = None,
    sleep: Callable[[float], None] = time.sleep,
    fail_on_exhausted: bool = True,
) -> DataFrame:
    """Fetch every poll (``request_id, endpoint``) on the executors with the retry rule.

    Returns ``request_id, attempts, succeeded, body, error``. With ``fail_on_exhausted`` a poll
    that fails all attempts fails its task (and so the run) with a ``ConnectionError``; otherwise
    it is reported with ``succeeded`` false. Write the result before using it: a retried task
    fetches again.
    """
    transport = transport or urllib_transport()

    def fetch(batches):
        for pdf in batches:
            out = []
            for request_id, url in zip(pdf["request_id"], pdf["endpoint"]):
                *_, last = attempts(url, token, transport, sleep)
                if not last["ok"] and fail_on_exhausted:
                    raise ConnectionError(f"poll {request_id} failed after {last['attempt']} attempts: {last['error']}")
                out.append((int(request_id), last["attempt"], last["ok"], last["body"] if last["ok"] else None, last["error"]))
            yield pd.DataFrame(out, columns=["request_id", "attempts", "succeeded", "body", "error"])

    return requests.select("request_id", "endpoint").mapInPandas(fetch, FETCH_SCHEMA)
