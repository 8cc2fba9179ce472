"""Comparing stored cells with a fresh recount of the records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream import FAMILY
from tallystream.functions import decode_count, row_key
from tallystream.operators.cells import latest_cells
from tallystream.operators.joins import broadcast_if_small


def reconcile(counts: DataFrame, cells: DataFrame, family: str = FAMILY) -> DataFrame:
    """Every ``(row_key, qualifier)`` where stored cells and the recount disagree.

    Only row keys the recount produces are compared. ``missing``: recounted, not stored;
    ``extra``: stored, not recounted; ``differs``: the stored bytes are not the 4-byte
    big-endian recount.
    """
    recount = counts.select(
        row_key("batch_time_ms").alias("row_key"), F.col("word").alias("qualifier"), "cnt"
    )
    keys = broadcast_if_small(recount.select("row_key").distinct())
    stored = latest_cells(
        cells.where(F.col("family") == family).join(keys, "row_key", "left_semi")
    ).select("row_key", "qualifier", F.col("value").alias("stored_value"))
    both = recount.join(stored, ["row_key", "qualifier"], "full_outer")
    decoded = decode_count("stored_value")
    status = (
        F.when(F.col("stored_value").isNull(), "missing")
        .when(F.col("cnt").isNull(), "extra")
        .when(decoded.isNull() | (decoded.cast("bigint") != F.col("cnt")), "differs")
    )
    return (
        both.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            "row_key",
            "qualifier",
            F.col("cnt").alias("recount_cnt"),
            "stored_value",
            "status",
        )
    )
