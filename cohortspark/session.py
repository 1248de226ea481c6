"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Session setting naming the folder that jobs write their outputs and stores to.
OUTPUT_DIR_CONF = "spark.cohortspark.outputDir"
# Spark's setting for the most bytes of rows that go to a Python worker at a time, and what long texts should use.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def build_session(app_name: str = "cohortspark", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time.

    Extra keyword settings are passed with dots written as double underscores,
    e.g. ``spark__sql__shuffle__partitions="64"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Prune the large side of a join with a bloom filter built from a selective small side.
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    for key, value in conf.items():
        defaults[key.replace("__", ".")] = value
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, as the session names it."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    raise RuntimeError(
        "No shared folder is configured: set spark.checkpoint.dir (or "
        f"{OUTPUT_DIR_CONF}) to a folder every executor can reach."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD/DataFrame checkpoints at the configured shared folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def send_small_batches(spark: SparkSession) -> None:
    """Let the session send rows to Python workers :data:`BATCH_BYTES` at a time, unless it names a size itself.

    An executor and its workers hold several copies of each batch, and by default
    long texts make batches of up to 64 MB. The setting stays, as Spark reads it when a result is computed.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder, cutting its lineage.

    Used for small intermediates that several later steps read, so the large
    input behind them is scanned once, and for results that are both written
    and returned.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Folder that jobs write results and stores to.

    Uses ``spark.cohortspark.outputDir`` when set, else a folder inside the
    shared checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return posixpath.join(checkpoint_root(spark).rstrip("/"), "cohortspark-output")


def output_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(output_root(spark), *parts)
