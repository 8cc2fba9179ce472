"""Checks on the record source: replays, bad records, offset gaps, late records and
per-partition statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import utf8_text
from tallystream.operators.ordered import previous_value, running_before, with_chunk
from tallystream.operators.records import RECORD_KEY, distinct_records
from tallystream.sources.records import RECORD_COLUMNS

PARTITION_KEY = ["topic", "partition"]
# Reasons a record is set aside before counting, in sorted order.
REASONS = ["bad_utf8", "no_time", "no_words", "null_value"]


def dedupe_with_copies(records: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)`` with its columns and ``copies``, the
    number of rows it had.

    Copies are exact, so grouping on all seven columns equals grouping on the key; it
    plans as a hash aggregate whose map-side stage folds copies before the shuffle.
    """
    return records.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def with_reasons(records: DataFrame) -> DataFrame:
    """Distinct records with ``reasons``: every check they fail, sorted.

    ``null_value``: no value. ``bad_utf8``: the value is not valid UTF-8. ``no_time``:
    timestamp type -1. ``no_words``: the decoded value is one or more spaces and nothing
    else (an empty value still yields one empty word).
    """
    recs = distinct_records(records)
    text = utf8_text("value")
    checks = {
        "bad_utf8": F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string")),
        "no_time": F.col("timestampType") == -1,
        "no_words": F.col("value").isNotNull() & (F.length(text) > 0) & (F.rtrim(text) == ""),
        "null_value": F.col("value").isNull(),
    }
    flags = [F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in REASONS]
    reasons = F.filter(F.array(*flags), lambda r: r.isNotNull())
    return recs.withColumn("reasons", reasons)


def offset_gaps(records: DataFrame) -> DataFrame:
    """Runs of absent offsets strictly between a partition's first and last record.

    Each distinct offset is compared with the next smaller present one (a lag computed
    over offset chunks, so one busy partition does not fall into a single task).
    """
    offsets = with_chunk(
        records.select(*PARTITION_KEY, "offset").distinct(), "offset", keys=PARTITION_KEY
    )
    with_prev = previous_value(offsets, PARTITION_KEY, "offset", "offset", "_prev")
    return with_prev.where(F.col("offset") - F.col("_prev") > 1).select(
        *PARTITION_KEY,
        (F.col("_prev") + 1).alias("from_offset"),
        F.col("offset").alias("until_offset"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


def late_records(records: DataFrame, delay_ms: int = 2000) -> DataFrame:
    """Records whose time is more than ``delay_ms`` behind the largest time of the
    earlier offsets of their partition (records without a time are left out)."""
    timed = with_chunk(
        distinct_records(records, "timestamp", "timestampType")
        .where(F.col("timestampType") >= 0)
        .select(*RECORD_KEY, F.unix_millis("timestamp").alias("ts_ms")),
        "offset",
        keys=PARTITION_KEY,
    )
    with_max = running_before(timed, PARTITION_KEY, "offset", "ts_ms", "max", "_max_before")
    return with_max.where(F.col("ts_ms") < F.col("_max_before") - delay_ms).select(
        *RECORD_KEY, "ts_ms", (F.col("_max_before") - F.col("ts_ms")).alias("lateness_ms")
    )


def partition_stats(records: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct records, offset span, null values, value bytes
    and time span of timed records.

    Records are folded per offset first with only narrow derived columns (value length,
    null flag, time), so the values themselves never cross a shuffle.
    """
    per_record = records.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(F.col("value").isNull()).alias("_null"),
        F.first(F.coalesce(F.octet_length("value"), F.lit(0))).alias("_bytes"),
        F.first(F.when(F.col("timestampType") >= 0, F.unix_millis("timestamp"))).alias("_ts"),
    )
    return per_record.groupBy(*PARTITION_KEY).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if("_null").alias("null_values"),
        F.sum("_bytes").cast("bigint").alias("value_bytes"),
        F.min("_ts").alias("min_ts_ms"),
        F.max("_ts").alias("max_ts_ms"),
    )
