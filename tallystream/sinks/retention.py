"""Two retention tiers of the count table: period rows, and hourly totals of older ones.

An hour's totals are cells of the same table in a family of their own: the row key is the
hour's end, the qualifier the word, the value the total in 8 bytes.

A total includes every period cell of its hour and word that is older than the total itself.
The totals are stored first, and only then are those cells deleted. A run that stops in
between can be repeated: cells that are older than their total are deleted, not added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import parse_row_key, period_end_ms, row_key, row_key_is_valid
from tallystream.functions.cells import decode_count, decode_long, encode_long, is_count
from tallystream.operators.cells import latest_cells
from tallystream.sinks.cell_table import CellTable

HOUR_MS = 3_600_000
HOUR_FAMILY = "hour_counts"


def period_cells(table: CellTable) -> DataFrame:
    """Latest readable cells of the periods, with ``key_ms`` and the ``hour`` they end in."""
    valid = row_key_is_valid("row_key") & (F.col("family") == table.family)
    cells = latest_cells(table.stored().where(valid)).where(is_count("value"))
    key_ms = parse_row_key("row_key")
    # The hour (h - 1, h] that holds the period's end.
    hour = period_end_ms(key_ms - 1, HOUR_MS)
    return cells.where(key_ms.isNotNull()).select(
        "*", key_ms.alias("key_ms"), hour.alias("hour"), decode_count("value").alias("cnt")
    )


def hour_totals(table: CellTable) -> DataFrame:
    """``hour, word, total, batch_id`` of the stored totals."""
    totals = latest_cells(table.stored().where(F.col("family") == HOUR_FAMILY))
    return totals.select(
        parse_row_key("row_key").alias("hour"),
        F.col("qualifier").alias("word"),
        decode_long("value").alias("total"),
        "batch_id",
    )


def store_hour_totals(table: CellTable, keep_after_ms: int) -> None:
    """Add the period cells up to ``keep_after_ms`` that no total includes to their hour's."""
    old = period_cells(table).where(F.col("key_ms") <= keep_after_ms)
    known = hour_totals(table)
    new = (
        old.withColumnRenamed("qualifier", "word")
        .withColumnRenamed("batch_id", "written")
        .join(known, ["hour", "word"], "left")
        .where(F.col("batch_id").isNull() | (F.col("written") > F.col("batch_id")))
        .groupBy("hour", "word")
        .agg((F.sum("cnt") + F.coalesce(F.max("total"), F.lit(0))).alias("total"))
    )
    table.upsert(
        new.select(
            row_key("hour").alias("row_key"),
            F.lit(HOUR_FAMILY).alias("family"),
            F.col("word").alias("qualifier"),
            encode_long("total").alias("value"),
        )
    )


def delete_rolled_up(table: CellTable, keep_after_ms: int) -> None:
    """Delete the period cells up to ``keep_after_ms`` that their hour's total includes."""
    old = period_cells(table).where(F.col("key_ms") <= keep_after_ms)
    known = hour_totals(table).select("hour", F.col("word").alias("qualifier"), F.col("batch_id").alias("rolled"))
    done = old.join(known, ["hour", "qualifier"]).where(F.col("batch_id") < F.col("rolled"))
    table.upsert(
        done.select("row_key", "family", "qualifier", F.lit(None).cast("binary").alias("value"))
    )


def roll_up(table: CellTable, keep_after_ms: int) -> None:
    """Replace the period cells up to ``keep_after_ms``, a full hour, by hourly totals.

    Cells with unreadable keys or values stay in place. The periods must be finished: a cell
    that is written again after its roll-up counts in addition.
    """
    if keep_after_ms % HOUR_MS:
        raise ValueError("keep_after_ms must be a full hour")
    store_hour_totals(table, keep_after_ms)
    delete_rolled_up(table, keep_after_ms)


def tiers(table: CellTable) -> DataFrame:
    """``grain, end_ms, word, total``: the readable counts of both tiers."""
    periods = period_cells(table).select(
        F.lit("period").alias("grain"), F.col("key_ms").alias("end_ms"), F.col("qualifier").alias("word"), "cnt"
    )
    hours = hour_totals(table).select(F.lit("hour"), "hour", "word", "total")
    return periods.union(hours).groupBy("grain", "end_ms", "word").agg(
        F.sum("cnt").cast("bigint").alias("total")
    )
