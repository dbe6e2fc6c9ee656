"""Reading the telemetry topic.

:func:`kafka_messages` opens the topic with Spark's Kafka source and renames its columns to the
message layout the landing stream uses (``topic, kafka_partition, kafka_offset, kafka_ts,
msg_key, msg_value``). It needs the ``spark-sql-kafka`` package on the cluster; recorded
messages in a Parquet folder (:func:`recorded_messages`) have the same layout and drive the same
stream in tests and replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..streaming.landing import TOPIC_SCHEMA


def kafka_messages(
    spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest", **options: str
) -> DataFrame:
    """A streaming DataFrame of topic messages from Kafka, in the landing layout."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def recorded_messages(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """A streaming DataFrame of recorded topic messages stored as Parquet files in ``folder``."""
    return spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", file_glob).parquet(folder)
