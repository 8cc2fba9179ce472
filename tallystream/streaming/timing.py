"""Figures of a stream's micro-batches, from its own progress records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

KEPT_PROGRESS = "spark.sql.streaming.numRecentProgressUpdates"


def keep_progress(spark: SparkSession, batches: int) -> None:
    """Let streams started from now on remember that many micro-batches (Spark: 100)."""
    spark.conf.set(KEPT_PROGRESS, max(batches, int(spark.conf.get(KEPT_PROGRESS))))


def batch_timing(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """``batch_no, input_rows, duration_ms`` of the remembered batches that read something.

    ``batch_no`` counts them from 1; the duration runs from a batch's start until it is stored
    and its progress is saved.
    """
    read = [p for p in query.recentProgress if p["numInputRows"] > 0]
    rows = [
        (i, int(p["numInputRows"]), int(p["durationMs"]["triggerExecution"]))
        for i, p in enumerate(sorted(read, key=lambda p: p["batchId"]), 1)
    ]
    return spark.createDataFrame(rows, "batch_no int, input_rows long, duration_ms long")
