"""Compare a Spark query's result with a DuckDB statement over the same tables.

Used by the tests and by anyone checking a change on small data: both results are brought to
plain Python values (UTC instants as naive datetimes, decimals and floats rounded) and compared
as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

from pyspark.sql import DataFrame


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if value != value:
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def normalise_rows(rows) -> Counter:
    """Rows as a multiset of comparable tuples."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, root: str):
    """Run ``sql`` in DuckDB with every ``{root}/*.parquet`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def spark_rows(df: DataFrame):
    """Column names and collected rows of a (small) Spark result."""
    return df.columns, [tuple(r) for r in df.collect()]


def diff(df: DataFrame, sql: str, root: str, limit: int = 10) -> dict:
    """Columns and up to ``limit`` rows found on only one side; empty lists mean equal."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, root)
    s, d = normalise_rows(s_rows), normalise_rows(d_rows)
    only_spark = list((s - d).elements())[:limit]
    only_duckdb = list((d - s).elements())[:limit]
    return {
        "columns": (s_cols, d_cols),
        "spark_rows": sum(s.values()),
        "duckdb_rows": sum(d.values()),
        "only_spark": only_spark,
        "only_duckdb": only_duckdb,
    }
