"""Reading the versioned cell table back.

A cell is ``(row_key, family, qualifier)``; each write adds a version tagged with its
``batch_id``, and a reader sees the version with the highest ``batch_id``. Rows repeated
exactly count once, and a cell whose latest value is null is deleted. All key comparisons are binary (Spark's default collation).

Filters on row keys or qualifiers are applied before the latest-version aggregate, where
they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream import PERIOD_MS
from tallystream.functions import decode_count, parse_row_key, row_key, row_key_is_valid
from tallystream.functions.cells import is_count
from tallystream.functions.periods import row_key_may_be_in
from tallystream.operators.joins import broadcast_if_small
from tallystream.operators.ordered import DEFAULT_CHUNK, running_before

CELL_KEY = ["row_key", "family", "qualifier"]
# Largest epoch-millisecond magnitude a Spark timestamp holds (about year 294,000).
TIMESTAMP_MAX_MS = 9_000_000_000_000_000


def latest_versions(cells: DataFrame) -> DataFrame:
    """The latest version of every cell, also of deleted ones, whose value is null.

    One aggregate with a partial stage: each map task keeps one row per cell, so a cell
    rewritten in every batch does not pile its versions into one reducer.
    """
    return cells.groupBy(*CELL_KEY).agg(
        F.max_by("value", "batch_id").alias("value"), F.max("batch_id").alias("batch_id")
    )


def latest_cells(cells: DataFrame) -> DataFrame:
    """The latest version of every cell: ``(row_key, family, qualifier, value, batch_id)``."""
    return latest_versions(cells).where(F.col("value").isNotNull())


def latest_cells_with_versions(cells: DataFrame) -> DataFrame:
    """Latest version of every cell plus ``versions``, its number of distinct batch ids.

    Copies are folded per ``(cell, batch_id)`` first (rows equal there are exact copies,
    so a hash ``distinct`` does it without sorting), then per cell; both stages combine
    map-side.
    """
    per_version = cells.select(*CELL_KEY, "batch_id", "value").distinct()
    return per_version.groupBy(*CELL_KEY).agg(
        F.max_by("value", "batch_id").alias("value"),
        F.max("batch_id").alias("batch_id"),
        F.count(F.lit(1)).alias("versions"),
    ).where(F.col("value").isNotNull())


# Codes at or above this mark a value that is not a 4-byte count; code - mark is its length.
NOT_A_COUNT = 1 << 40


def latest_decoded(cells: DataFrame, *keys: str) -> DataFrame:
    """The latest version of every cell, decoded: ``cnt`` (null unless the value is a
    4-byte count), ``value_bytes``, ``valid`` and ``batch_id``, grouped on the cell key
    plus ``keys``.

    Each value becomes one long (the count, or a mark above the 32-bit range carrying the
    value's length), so picking the latest is ``max_by`` over two longs: a hash
    aggregate with fixed-width state instead of a sort of the binary values.
    """
    code = F.when(is_count("value"), decode_count("value").cast("bigint")).otherwise(
        F.lit(NOT_A_COUNT) + F.octet_length("value").cast("bigint")
    )
    latest = cells.groupBy(*CELL_KEY, *keys).agg(
        F.max_by(code, "batch_id").alias("_code"), F.max("batch_id").alias("batch_id")
    ).where(F.col("_code").isNotNull())
    valid = F.col("_code") < F.lit(NOT_A_COUNT)
    return (
        latest.withColumn("valid", valid)
        .withColumn("cnt", F.when(valid, F.col("_code").cast("int")))
        .withColumn(
            "value_bytes",
            F.when(valid, F.lit(4)).otherwise((F.col("_code") - F.lit(NOT_A_COUNT)).cast("int")),
        )
        .drop("_code")
    )


def decode_cell_values(cells: DataFrame) -> DataFrame:
    """Latest cells with decoded counts; ``valid`` is false for values not 4 bytes long."""
    return latest_decoded(cells).select("row_key", "qualifier", "value_bytes", "cnt", "valid")


def get_row(cells: DataFrame, key: str | None = None) -> DataFrame:
    """All latest cells of one row with decoded counts. Without a key, the smallest row
    key in binary text order is read (a scalar subquery, evaluated by Spark)."""
    if key is None:
        wanted = cells.select(F.min("row_key")).scalar()
    else:
        wanted = F.lit(key)
    return latest_decoded(cells.where(F.col("row_key") == wanted)).select(
        "qualifier", "cnt", "batch_id"
    )


def scan_row_range(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """Latest cells with ``start <= row_key < stop`` compared as text, counts decoded."""
    in_range = cells.where((F.col("row_key") >= start) & (F.col("row_key") < stop))
    return latest_decoded(in_range).select("row_key", "qualifier", "cnt")


def scan_first_rows(cells: DataFrame, n: int = 1) -> DataFrame:
    """Every latest cell of the first ``n`` row keys in text order, with its position.

    The ``n`` keys come from a top-n (no full sort); they are broadcast to the semi-join
    when ``n`` keys pass the row-count check, which they do for any sensible ``n``.
    """
    keys = cells.select("row_key").distinct().orderBy("row_key").limit(n)
    chosen = cells.join(broadcast_if_small(keys), "row_key", "left_semi")
    in_row = Window.partitionBy("row_key").orderBy("qualifier")
    return (
        latest_decoded(chosen)
        .withColumn("position", F.row_number().over(in_row).cast("int"))
        .select("row_key", "qualifier", "cnt", F.col("batch_id").alias("version"), "position")
    )


def word_series(cells: DataFrame, word: str = "ok") -> DataFrame:
    """The stored count of one word in every row holding it, with the row's time."""
    latest = latest_decoded(cells.where(F.col("qualifier") == word))
    return latest.select("row_key", parse_row_key("row_key").alias("key_ms"), "cnt")


def period_totals(cells: DataFrame) -> DataFrame:
    """Per row: latest cells, the sum of their readable counts, and unreadable cells."""
    d = latest_decoded(cells)
    return d.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("cells"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("total"),
        F.count_if(~F.col("valid")).alias("invalid"),
    )


def timed_counts(cells: DataFrame, start_ms: int | None = None, stop_ms: int | None = None):
    """Latest readable counts of valid row keys as ``(key_ms, row_key, word, cnt)``,
    optionally limited to ``start_ms <= key_ms < stop_ms``.

    The key filter runs before the latest-version aggregate, so it cuts the shuffle.
    """
    if start_ms is not None or stop_ms is not None:
        cells = cells.where(row_key_may_be_in("row_key", start_ms, stop_ms))
    keyed = cells.where(row_key_is_valid("row_key")).withColumn("key_ms", parse_row_key("row_key"))
    if start_ms is not None:
        keyed = keyed.where(F.col("key_ms") >= start_ms)
    if stop_ms is not None:
        keyed = keyed.where(F.col("key_ms") < stop_ms)
    latest = latest_decoded(keyed, "key_ms")
    return latest.where("valid").select(
        "key_ms", "row_key", F.col("qualifier").alias("word"), "cnt"
    )


def word_totals(cells: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """Per word: total stored count and number of rows over a time range of rows."""
    counts = timed_counts(cells, start_ms, stop_ms)
    return counts.groupBy("word").agg(
        F.sum("cnt").cast("bigint").alias("total"), F.count(F.lit(1)).alias("periods")
    )


def top_words(cells: DataFrame, k: int, start_ms: int, stop_ms: int) -> DataFrame:
    """The ``k`` words with the highest total over a range; ties by word ascending.

    ``orderBy().limit(k)`` plans as a top-k (each task keeps ``k`` rows); the rank is
    then numbered over those ``k`` rows only.
    """
    totals = word_totals(cells, start_ms, stop_ms)
    top = totals.orderBy(F.col("total").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "total")


def cells_to_wide_rows(cells: DataFrame) -> DataFrame:
    """Each row as a map from word to readable count; a row with none has an empty map."""
    d = latest_decoded(cells)
    entry = F.when(
        F.col("valid"), F.struct(F.col("qualifier").alias("key"), F.col("cnt").alias("value"))
    )
    return d.groupBy("row_key").agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("word_counts")
    )


def cells_as_of(cells: DataFrame, version: int | None = None) -> DataFrame:
    """Every cell as it stood after write ``version``: its latest version at or below it.

    Without a version, the lower median of the distinct batch ids is used (a scalar
    subquery over the distinct ids, computed by Spark).
    """
    if version is None:
        ids = cells.select("batch_id").distinct()
        bound = ids.select(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)").cast("bigint")
        ).scalar()
    else:
        bound = F.lit(version)
    return latest_cells(cells.where(F.col("batch_id") <= bound)).select(
        *CELL_KEY, "value", "batch_id"
    )


def row_key_report(cells: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """Per distinct row key: whether the job's format produced it, its time, its cells."""
    per_cell = cells.select("row_key", "family", "qualifier").distinct()
    key_ms = parse_row_key("row_key")
    return per_cell.groupBy("row_key").agg(F.count(F.lit(1)).alias("cells")).select(
        "row_key",
        row_key_is_valid("row_key").alias("valid"),
        key_ms.alias("key_ms"),
        F.when(
            key_ms.between(-TIMESTAMP_MAX_MS, TIMESTAMP_MAX_MS),
            F.timestamp_millis(key_ms - F.lit(period_ms)),
        ).alias("period_start"),
        "cells",
    )


def empty_periods(
    cells: DataFrame, start_ms: int, stop_ms: int, period_ms: int = PERIOD_MS
) -> DataFrame:
    """Period ends in ``[start_ms, stop_ms)`` with no valid row key: the series' gaps.

    The candidate ends come from ``range`` over the parameters, so they grow with the
    range asked for, not with the table; stored keys are filtered to the range first.
    """
    spark = cells.sparkSession
    first = -(-start_ms // period_ms) * period_ms
    ends = spark.range(first, stop_ms, period_ms).select(F.col("id").alias("key_ms"))
    present = (
        cells.where(row_key_may_be_in("row_key", start_ms, stop_ms))
        .where(row_key_is_valid("row_key"))
        .select(parse_row_key("row_key").alias("key_ms"))
        .where((F.col("key_ms") >= start_ms) & (F.col("key_ms") < stop_ms))
        .distinct()
    )
    return ends.join(present, "key_ms", "left_anti").select(
        "key_ms", row_key("key_ms").alias("row_key")
    )


def word_periods(cells: DataFrame, start_ms: int | None = None, stop_ms: int | None = None):
    """``(word, key_ms, cnt)``: one row per word and row time (two keys naming the same
    time, such as one with a leading zero, are summed)."""
    counts = timed_counts(cells, start_ms, stop_ms)
    return counts.groupBy("word", "key_ms").agg(F.sum("cnt").alias("cnt"))


def cumulative_word_counts(cells: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """Running total of each word's count across its rows in time order.

    A frequent word's rows are spread over tasks by stretches of time.
    """
    counts = word_periods(cells, start_ms, stop_ms)
    running = running_before(
        counts, ["word"], "key_ms", "cnt", "sum", "before", chunk=PERIOD_MS * DEFAULT_CHUNK
    )
    return running.select(
        "word",
        "key_ms",
        F.col("cnt").cast("int").alias("cnt"),
        (F.coalesce("before", F.lit(0)) + F.col("cnt")).cast("bigint").alias("running_total"),
    )


def word_first_seen(cells: DataFrame) -> DataFrame:
    """Per word: first and last row time it appears in, and how many rows hold it."""
    return word_periods(cells).groupBy("word").agg(
        F.min("key_ms").alias("first_key_ms"),
        F.max("key_ms").alias("last_key_ms"),
        F.count(F.lit(1)).alias("periods"),
    )


def new_words_per_period(cells: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """Per row time: its distinct words and how many of them no earlier row holds.

    A word is new exactly in the row of its first appearance, so one aggregate per word
    (its first ``key_ms``) replaces any comparison between rows.
    """
    pairs = word_periods(cells, start_ms, stop_ms)
    words_per_row = pairs.groupBy("key_ms").agg(F.count(F.lit(1)).alias("words"))
    firsts = (
        pairs.groupBy("word")
        .agg(F.min("key_ms").alias("key_ms"))
        .groupBy("key_ms")
        .agg(F.count(F.lit(1)).alias("new_words"))
    )
    return words_per_row.join(firsts, "key_ms", "left").select(
        "key_ms", "words", F.coalesce("new_words", F.lit(0)).cast("bigint").alias("new_words")
    )


def version_churn(cells: DataFrame) -> DataFrame:
    """Per write version: cells it wrote, how many are still their cell's latest version,
    and how many a later write superseded.

    Both counts are aggregates over ``(cell, version)`` pairs, so a cell rewritten in
    every version never gathers its versions in one task.
    """
    pairs = cells.select(*CELL_KEY, "batch_id").distinct()
    written = pairs.groupBy("batch_id").agg(F.count(F.lit(1)).alias("cells"))
    latest = (
        pairs.groupBy(*CELL_KEY)
        .agg(F.max("batch_id").alias("batch_id"))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("still_latest"))
    )
    return written.join(latest, "batch_id", "left").select(
        "batch_id",
        "cells",
        F.coalesce("still_latest", F.lit(0)).cast("bigint").alias("still_latest"),
        (F.col("cells") - F.coalesce("still_latest", F.lit(0))).cast("bigint").alias("superseded"),
    )
