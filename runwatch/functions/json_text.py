"""Strict JSON text checks as native column expressions.

``try_parse_json`` rejects bad grammar, ``NaN`` and bad escapes, but it stops after the first
complete value and ignores whatever follows (``{"a":1} x`` parses). A landed document must be
exactly one JSON value, so its text is parsed as the first element of a list that ends with a mark:
``[<text>,"~~~~"]``. Trailing text breaks the list or takes the mark's place.

Only a text that brings the mark itself and closes the list early could pass wrongly. A text that holds
the mark, or an escape that could spell it, must therefore parse as an object's member too, where a
string followed by a bracket is an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARK = "~~~~"
_MARK_ESCAPE = "\\u007"


def listed_json(text: Column) -> Column:
    """The Variant of a list with ``text`` as its first element (``$[0]``) and the mark after it."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]')))


def is_single_json_value(text: Column, listed: Column) -> Column:
    """True when ``text`` is exactly one valid JSON value, else false; ``listed`` is its :func:`listed_json`."""
    marked = F.try_variant_get(listed, "$[1]", "string") == F.lit(_MARK)
    brings_mark = text.contains(_MARK) | text.contains(_MARK_ESCAPE)
    member = F.try_parse_json(F.concat(F.lit('{"text":'), text, F.lit("}")))
    return F.coalesce(marked & (~brings_mark | member.isNotNull()), F.lit(False))


def strict_parse_json(text: Column) -> Column:
    """The Variant of ``text`` when it is exactly one valid JSON value, else null."""
    return F.when(is_single_json_value(text, listed_json(text)), F.try_parse_json(text))


def is_json_object_text(text: Column) -> Column:
    """For text that parsed strictly: true when the value is an object."""
    return F.ltrim(text, F.lit(" \t\n\r")).startswith("{")


def variant_kind(value: Column) -> Column:
    """JSON type of a Variant scalar or container, as one of string, number, boolean,
    object, array or null; SQL null when the path was missing."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_variant_number(value: Column) -> Column:
    """True when a Variant holds a JSON number (integer, decimal or floating point).

    The schema is used once: Spark computes an expression that is used twice before the row's other
    conditions are tested, so also for rows that never need it.
    """
    return F.schema_of_variant(value).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
