"""Landing topic messages as unprocessed landing rows, with a dead-letter table.

A message is identified by ``(topic, kafka_partition, kafka_offset)``. Repeats inside a micro-batch
are merged, and messages that an earlier micro-batch recorded are left out, however old they are.
Each micro-batch stores which offsets are recorded so far, as ranges without gaps, and the next one
reads only those: a few rows per topic and partition, however long the stream has run. A topic with
gaps in its offsets has one range more for each gap. A message whose value is exactly one
JSON value of any kind is landed; anything else, including an empty or null value, is a dead
letter that keeps the raw message, its coordinates and a reason. Ingestion never stops on a
poison message.

Each micro-batch is written by ``foreachBatch`` into write-once folders named by the batch id and
the run (:mod:`runwatch.storage`); the checkpoint commits after the writes. A replayed batch
writes an identical copy beside the first, and readers take one copy per batch, so each message
lands exactly once across stops and restarts. Only ranges that the same run wrote and that two later
micro-batches have replaced are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import storage
from ..functions.json_text import strict_parse_json
from ..functions.times import utc_day

TOPIC_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, msg_value string"
)
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
PARTITION = ["topic", "kafka_partition"]
# ``last_id`` is the greatest landing key given so far, equal in all rows.
RANGES_SCHEMA = "topic string, kafka_partition int, first_offset bigint, last_offset bigint, last_id bigint"
# Offsets are compared and numbered in blocks of this many, so that no task holds a whole partition.
BLOCK_OFFSETS = 4096
BLOCK = [*PARTITION, "block"]


def message_outcomes(messages: DataFrame) -> DataFrame:
    """Adds ``outcome`` (landed or dead_letter) and ``reason`` to topic messages.

    The JSON check runs once per message, inside a generator the optimizer does not inline.
    """
    valid = strict_parse_json(F.col("msg_value")).isNotNull()
    checked = messages.select("*", F.inline(F.array(F.struct(valid.alias("_valid")))))
    reason = (
        F.when(F.col("msg_value").isNull(), F.lit("null_value"))
        .when(F.col("msg_value") == F.lit(""), F.lit("empty_value"))
        .when(~F.col("_valid"), F.lit("not_json"))
    )
    return (
        checked.withColumn("reason", reason)
        .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("landed")).otherwise(F.lit("dead_letter")))
        .drop("_valid")
    )


def in_blocks(messages: DataFrame) -> DataFrame:
    """``messages`` with ``block``, the first offset of the block that holds theirs."""
    return messages.withColumn("block", F.col("kafka_offset") - F.pmod("kafka_offset", F.lit(BLOCK_OFFSETS)))


def new_messages(delivered: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages (with ``block``) whose offset lies in none of the recorded ranges."""
    blocks = delivered.select(*BLOCK).distinct().join(ranges, PARTITION)
    blocks = blocks.where((F.col("first_offset") < F.col("block") + BLOCK_OFFSETS) & (F.col("last_offset") >= F.col("block")))
    recorded = blocks.groupBy(*BLOCK).agg(F.collect_list(F.struct("first_offset", "last_offset")).alias("_ranges"))
    known = F.exists("_ranges", lambda r: F.col("kafka_offset").between(r["first_offset"], r["last_offset"]))
    return delivered.join(recorded, BLOCK, "left").where(~F.coalesce(known, F.lit(False))).drop("_ranges")


def extended_ranges(ranges: DataFrame, messages: DataFrame, last_id: int) -> DataFrame:
    """``ranges`` with the offsets of new messages; ranges that touch become one."""
    step = F.col("kafka_offset") - F.row_number().over(Window.partitionBy(*BLOCK).orderBy("kafka_offset"))
    added = messages.select(*MESSAGE_KEY, "block", step.alias("_step")).groupBy(*BLOCK, "_step").agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset")
    )
    columns = [*PARTITION, "first_offset", "last_offset"]
    order = Window.partitionBy(*PARTITION).orderBy("first_offset")
    apart = F.coalesce(F.col("first_offset") > F.lag("last_offset").over(order) + 1, F.lit(True))
    every = ranges.select(columns).unionByName(added.select(columns)).withColumn("_apart", apart.cast("long"))
    every = every.withColumn("_range", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = every.groupBy(*PARTITION, "_range").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")
    )
    return merged.select(*columns, F.lit(last_id).cast("bigint").alias("last_id"))


def landed_rows(outcomes: DataFrame, last_id: int) -> DataFrame:
    """Topic-landing rows for landed messages: a key, the value as payload, unprocessed, ingested at
    broker time.

    Keys follow ``last_id`` without gaps, in order of the messages' identities; a repeated
    micro-batch gives the same ones.
    """
    landed = outcomes.where(F.col("outcome") == F.lit("landed"))
    # One row per block of offsets is small enough to be numbered in one task.
    earlier = Window.orderBy(*BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    before = landed.groupBy(*BLOCK).count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    before = before.select(*[F.col(c).alias(f"_{c}") for c in BLOCK], "_before")
    same_block = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in BLOCK]
    place = F.row_number().over(Window.partitionBy(*BLOCK).orderBy("kafka_offset"))
    return landed.withColumn("_place", place).join(before, same_block).select(
        (F.lit(last_id) + F.col("_before") + F.col("_place")).cast("bigint").alias("id"),
        F.col("msg_value").alias("event_payload"),
        F.lit(False).alias("processed"),
        F.col("kafka_ts").alias("ingested_at"),
        *MESSAGE_KEY,
    )


def dead_letters(outcomes: DataFrame) -> DataFrame:
    """Dead-letter rows: the raw message, its coordinates and the reason."""
    return outcomes.where(F.col("outcome") == F.lit("dead_letter")).select(
        *MESSAGE_KEY, "kafka_ts", "msg_key", "msg_value", "reason"
    )


def start_topic_landing(
    spark: SparkSession,
    messages: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the landing stream over a streaming DataFrame of topic messages.

    Writes ``{out_root}/landed``, ``{out_root}/dead_letters`` and ``{out_root}/outcomes``, each
    partitioned by micro-batch id, and the recorded offsets in ``{out_root}/ranges``. Returns the
    running ``StreamingQuery``.
    """
    run, written = storage.new_run_id(), []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        key = f"batch={batch_id}"
        ranges = spark.createDataFrame([], RANGES_SCHEMA)
        if batch_id > 0:
            ranges = storage.read_part(spark, f"{out_root}/ranges", f"batch={batch_id - 1}", RANGES_SCHEMA)
        last_id = ranges.agg(F.coalesce(F.max("last_id"), F.lit(0))).first()[0]
        outcomes = message_outcomes(new_messages(in_blocks(batch.dropDuplicates(MESSAGE_KEY)), ranges)).persist()
        try:
            newest = last_id + outcomes.where(F.col("outcome") == F.lit("landed")).count()
            for name, frame in (
                ("landed", landed_rows(outcomes, last_id)),
                ("dead_letters", dead_letters(outcomes)),
                ("outcomes", outcomes.select(*MESSAGE_KEY, "outcome")),
                ("ranges", extended_ranges(ranges, outcomes, newest)),
            ):
                path = storage.write_part(frame, f"{out_root}/{name}", key, run)
        finally:
            outcomes.unpersist()
        written.append(path)
        if len(written) > 2:
            storage.remove_own_part(spark, written.pop(0), run)

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_outputs(spark: SparkSession, out_root: str, name: str, schema: str) -> DataFrame:
    """One written copy per micro-batch of an output table (landed, dead_letters, outcomes)."""
    return storage.read_parts(spark, f"{out_root}/{name}", schema)


def dead_letter_summary(messages: DataFrame) -> DataFrame:
    """Per topic and UTC day of broker time: distinct messages, redeliveries, dead letters and
    messages without a key.

    Each delivery is judged where it is read, so only the identity, broker time and two flags
    are shuffled (never the message text); copies are identical, so their flags agree.
    """
    judged = message_outcomes(messages).select(
        *MESSAGE_KEY,
        "kafka_ts",
        (F.col("outcome") == F.lit("dead_letter")).alias("_dead"),
        F.col("msg_key").isNull().alias("_keyless"),
    )
    per_message = judged.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("kafka_ts").alias("kafka_ts"),
        F.max("_dead").alias("_dead"),
        F.max("_keyless").alias("_keyless"),
    )
    return per_message.groupBy("topic", utc_day("kafka_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("redeliveries"),
        F.count(F.when(F.col("_dead"), 1)).alias("dead_letters"),
        F.count(F.when(F.col("_keyless"), 1)).alias("null_keys"),
    )
