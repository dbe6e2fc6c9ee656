"""Intermediate results on the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.session import scratch_path


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """``df`` written as Parquet and read again.

    Results that several branches read are computed once, and survive the loss of an executor.
    """
    path = scratch_path(df.sparkSession, f"llm-{purpose}")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, purpose: str, **options: str) -> DataFrame:
    """``df`` written in buckets by ``key`` and read again, so that grouping by it moves no rows."""
    spark, name = df.sparkSession, f"llm_{uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    options["path"] = scratch_path(spark, f"llm-{purpose}")
    df.write.options(**options).bucketBy(buckets, key).saveAsTable(name, format="parquet")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the entry in the catalogue only; the files stay where ``path`` says
    return table


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, marked for broadcasting if it has at most ``rows`` rows; for short rows of ids or words.

    A larger side is left to a shuffled join.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
