"""Spark session setup and tuning configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.marketlens.broadcastBytes"
ROWS_PER_TASK = "spark.marketlens.rowsPerTask"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce planning and codegen overhead, which is significant in jobs with many short stages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Small, highly compressed files and shuffles still benefit from parallelism.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Any classic (non-Connect) session also works."""
    builder = SparkSession.builder.appName("marketlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which order-dependent operations are split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)
