"""Repairing stored cells: unfinished row keys, 8-byte counts, and what stays unreadable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import encode_count, row_key_is_valid
from tallystream.functions.cells import decode_long, is_count
from tallystream.operators.cells import CELL_KEY


def repair_cells(cells: DataFrame) -> DataFrame:
    """Every distinct stored cell version with what it becomes.

    ``row_key`` gets its suffix where it has digits only, and an 8-byte count becomes one of
    4 bytes where it fits. ``status`` is ``readable``, ``unreadable``, or ``replaced`` where a
    completed key meets a readable cell that had its key from the start. ``stored`` holds
    the key and value as they were. Every write version is repaired on its own.
    """
    long = decode_long("value")
    fits = long.between(-(2**31), 2**31 - 1)
    repaired = cells.select(*CELL_KEY, "value", "batch_id").distinct().select(
        F.when(F.col("row_key").rlike(r"^[0-9]+\z"), F.concat("row_key", F.lit(" ms")))
        .otherwise(F.col("row_key"))
        .alias("row_key"),
        "family",
        "qualifier",
        F.when(fits, encode_count(F.when(fits, long))).otherwise(F.col("value")).alias("value"),
        "batch_id",
        F.struct("row_key", "value").alias("stored"),
    )
    readable = F.coalesce(row_key_is_valid("row_key") & is_count("value"), F.lit(False))
    complete = F.col("stored.row_key") == F.col("row_key")
    versions = repaired.withColumn("readable", readable)
    # Only completed keys can meet another row: their partners are found by the few of them.
    replaced = (
        versions.where(readable & complete)
        .join(versions.where(readable & ~complete).select(*CELL_KEY, "batch_id"), [*CELL_KEY, "batch_id"], "left_semi")
        .select(*CELL_KEY, "batch_id", F.lit(True).alias("taken"))
    )
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("taken") & ~complete, "replaced")
        .otherwise("readable")
    )
    return (
        versions.join(replaced, [*CELL_KEY, "batch_id"], "left")
        .withColumn("status", status)
        .drop("readable", "taken")
    )
