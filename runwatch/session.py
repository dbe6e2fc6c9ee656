"""Session settings the jobs rely on, and where jobs keep durable scratch data."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. UTC keeps hour and day boundaries, and naive timestamps, in one zone.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # JSON objects with a repeated key are valid JSON; the last value wins, as in most parsers.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "runwatch", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Extra keyword settings are passed with dots written as ``__``, e.g.
    ``spark__sql__shuffle__partitions="8"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let documents repeat a key, as JSON allows; Spark's default rejects them as malformed."""
    key = "spark.sql.variant.allowDuplicateKeys"
    if spark.conf.get(key) != RECOMMENDED_CONF[key]:
        spark.conf.set(key, RECOMMENDED_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and per-batch outputs live below it, so they survive the
    loss of an executor. On a cluster the setting must be made by whoever owns the cluster. Only
    a local-mode session, where driver and executors share one machine, gets a fresh folder of
    its own when the setting is missing.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        value = tempfile.mkdtemp(prefix="runwatch-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", value)
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str, run_id: str | None = None) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{run_id or uuid.uuid4().hex}"


def table_state_path(spark: SparkSession, purpose: str, tables: str) -> str:
    """The folder under the checkpoint root that every run over the folder ``tables`` shares."""
    name = hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{purpose}/{name}"


def cut_lineage(df):
    """Materialise ``df`` to reliable storage and return a DataFrame reading it back.

    Uses ``DataFrame.checkpoint`` (eager), which writes under ``spark.checkpoint.dir`` and so
    survives executor loss, unlike a local checkpoint.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
