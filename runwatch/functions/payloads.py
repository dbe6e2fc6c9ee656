"""Decoding landed JSON documents into telemetry fields, with the reason a record is unusable.

A document is usable when it is exactly one JSON object whose ``contentJson`` is missing or an
object and whose ``contentJson.requestBody`` is missing or an object. A missing key is never an
error; an explicit null, text, number or list in those places is. A present, non-null
``updateTime`` must be text holding a valid reading time.

Each document is parsed once into a Variant, the reading's texts are taken from it in one pass and its
time is parsed once; filters and fields then read those columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .json_text import is_json_object_text, is_single_json_value, is_variant_number, listed_json
from .times import parse_reading_time

# Reasons a landed record is rejected, in the order they are checked.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_CONTENT = "bad_content"
BAD_BODY = "bad_body"
BAD_TIME = "bad_time"
ERROR_CODES = (NOT_JSON, NOT_OBJECT, BAD_CONTENT, BAD_BODY, BAD_TIME)

CONTENT = "$.contentJson"
BODY = "$.contentJson.requestBody"

# Numeric reading fields that rules may ask for, by output column name.
NUMERIC_FIELDS = {
    "speed": f"{BODY}.speedKph",
    "voltage": f"{BODY}.batteryVoltage",
    "odometer": f"{BODY}.odometerKm",
}

# The texts of a reading. A JSON string gives its text, any other value but null its JSON text.
_READING = "struct<vin: string, updateTime: string, usageModeName: string>"

# How a Variant shows a number.
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?$"


def _get(listed: Column, path: str, kind: str = "variant") -> Column:
    """A value of the document, the first element of ``listed``; null if it is missing or of another kind."""
    return F.try_variant_get(listed, path.replace("$", "$[0]", 1), kind)


def _exact_text(listed: Column, path: str, text: Column) -> Column:
    """``text``, the field at ``path``, with numbers written as the document writes them (``1.50`` stays ``1.50``).

    A Variant keeps a number's value, not its digits. For the rare number they come from the
    document: the text is cut before every number under the field's key, and of those that stand as
    deep as the field and have its value, the last one counts.
    """
    key, depth = path.rsplit(".", 1)[1], path.count(".")
    parts = F.split(F.col("payload"), rf'"{key}"[ \t\n\r]*:[ \t\n\r]*(?=[-0-9])')
    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("digits"))

    def next_part(seen: Column, part: Column) -> Column:
        digits = F.regexp_extract(part, r"^-?[0-9][0-9.eE+-]*", 0)
        own = (seen["depth"] == depth) & (digits.try_cast("double") == text.try_cast("double"))
        bare = F.regexp_replace(F.regexp_replace(part, r"(?s)\\.", "_"), r'"[^"]*"', "")
        opened = F.length(F.regexp_replace(bare, r"[^\[{]", "")) - F.length(F.regexp_replace(bare, r"[^\]}]", ""))
        return F.struct((seen["depth"] + opened).alias("depth"), F.when(own, digits).otherwise(seen["digits"]).alias("digits"))

    written = F.aggregate(parts, start, next_part)["digits"]
    is_number = text.rlike(_NUMBER) & is_variant_number(_get(listed, path))
    return F.when(is_number, F.coalesce(written, text)).otherwise(text)


def _object_or_missing(listed: Column, path: str) -> Column:
    """True when a path of the document is missing or holds an object.

    Casting to a one-field struct succeeds for any object and fails for every other kind, and it
    only looks up that one field, so it is cheaper than computing the value's schema or copying it.
    """
    return _get(listed, path, "struct<__probe__:variant>").isNotNull() | _get(listed, path).isNull()


def _with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    They sit in a generator (``inline`` of a one-element array). The optimizer neither
    collapses projections nor pushes filters through a generator's output, so later
    expressions and filters read the columns instead of repeating the work.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def decode_payloads(
    landing: DataFrame, numeric_fields: tuple[str, ...] = (), keep_doc: bool = False
) -> DataFrame:
    """Decode the ``payload`` column of a landing DataFrame.

    Adds ``error_code`` (null for usable records), ``raw_id``, ``vin``, ``update_time_text``,
    ``usage_mode``, ``update_time`` (UTC timestamp; null when absent or invalid) and any
    requested ``numeric_fields`` as doubles (null unless a JSON number).
    """
    text, listed, valid = F.col("payload"), F.col("_listed"), F.col("_valid")
    parsed = _with_computed(landing, _listed=listed_json(text))
    parsed = _with_computed(parsed, _valid=is_single_json_value(text, listed))
    parsed = _with_computed(parsed, _reading=F.when(valid, _get(listed, BODY, _READING)))
    parsed = _with_computed(parsed, _time=parse_reading_time(F.col("_reading.updateTime")))
    no_body, time_text, update_time = F.col("_reading").isNull(), F.col("_reading.updateTime"), F.col("_time")

    error = (
        F.when(~valid, F.lit(NOT_JSON))
        .when(~is_json_object_text(text), F.lit(NOT_OBJECT))
        .when(no_body & ~_object_or_missing(listed, CONTENT), F.lit(BAD_CONTENT))
        .when(no_body & ~_object_or_missing(listed, BODY), F.lit(BAD_BODY))
        .when(time_text.isNotNull() & update_time.isNull(), F.lit(BAD_TIME))
    )
    columns = [F.col(c) for c in landing.columns] + [
        error.alias("error_code"),
        _exact_text(listed, "$.id", F.when(valid, _get(listed, "$.id", "string"))).alias("raw_id"),
        _exact_text(listed, f"{BODY}.vin", F.col("_reading.vin")).alias("vin"),
        _exact_text(listed, f"{BODY}.updateTime", time_text).alias("update_time_text"),
        _exact_text(listed, f"{BODY}.usageModeName", F.col("_reading.usageModeName")).alias("usage_mode"),
        update_time.alias("update_time"),
    ]
    for name in numeric_fields:
        is_number = valid & is_variant_number(_get(listed, NUMERIC_FIELDS[name]))
        columns.append(F.when(is_number, _get(listed, NUMERIC_FIELDS[name], "double")).alias(name))
    if keep_doc:
        columns.append(F.when(valid, _get(listed, "$")).alias("_doc"))
    return parsed.select(*columns)


def shape_ok(decoded: DataFrame) -> DataFrame:
    """Records whose document has the expected shape (time not yet judged)."""
    return decoded.where(
        F.col("error_code").isNull() | (F.col("error_code") == F.lit(BAD_TIME))
    )


def usable(decoded: DataFrame) -> DataFrame:
    """Records that are well shaped and whose reading time is valid or absent."""
    return decoded.where(F.col("error_code").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    """Records that fail a check, with their reason in ``error_code``."""
    return decoded.where(F.col("error_code").isNotNull())


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """``record_id, source_table, error_code, failed_payload`` for every rejected record."""
    return rejected(decoded).select(
        F.col("id").alias("record_id"),
        "source_table",
        "error_code",
        F.col("payload").alias("failed_payload"),
    )


def readings(decoded: DataFrame) -> DataFrame:
    """Usable records with a vehicle: the input of run detection."""
    return usable(decoded).where(F.col("vin").isNotNull())
