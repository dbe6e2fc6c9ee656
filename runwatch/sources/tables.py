"""Readers for the landing, state and rule tables.

Every table is one Parquet dataset ``{root}/{name}.parquet``. Readers only declare the scan;
callers select columns and filters so that Parquet column pruning and predicate pushdown apply.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import accept_repeated_keys


@dataclass(frozen=True)
class Landing:
    """A landing table of raw JSON documents with a ``processed`` flag."""

    table: str
    payload_col: str


API_LANDING = Landing("raw_api_data", "raw_payload")
TOPIC_LANDING = Landing("raw_kafka_events", "event_payload")


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """One table as a stream of its files, whether it is a single file or a folder of part files."""
    accept_repeated_keys(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    reader = spark.readStream.schema(schema)
    if path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(path).isDirectory():
        return reader.parquet(table_path(root, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Declare a scan of one table; columns and filters are pruned and pushed by the caller."""
    accept_repeated_keys(spark)
    return spark.read.parquet(table_path(root, name))


def spread_small_input(df: DataFrame, key: str = "id") -> DataFrame:
    """Hash-spread an input that arrived in fewer splits than the cluster has cores.

    Payload decoding is CPU-bound; a small table stored as one row group is otherwise decoded by
    a single task. Large inputs already have many splits and are left untouched (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def read_landing(spark: SparkSession, root: str, spec: Landing = API_LANDING, spread: bool = True) -> DataFrame:
    """A landing table with its payload column named ``payload``.

    Output: ``id, payload, processed, ingested_at, source_table``. ``ingested_at`` is cast to a
    zoned ``TIMESTAMP`` so time arithmetic works whatever the file stored.
    """
    df = read_table(spark, root, spec.table)
    if spread:
        df = spread_small_input(df)
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        F.col(spec.payload_col).alias("payload"),
        F.col("processed").cast("boolean").alias("processed"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
        F.lit(spec.table).alias("source_table"),
    )


def unprocessed(landing: DataFrame) -> DataFrame:
    """The current batch: rows whose flag is false. A null flag is not false."""
    return landing.where(F.col("processed") == F.lit(False))
