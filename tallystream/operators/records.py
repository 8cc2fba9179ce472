"""From broker records to word counts per period.

The counting path is::

    records -> distinct_records -> with_period -> lines -> word_rows -> count_words

Each step is a built-in Spark expression, so the plan stays one scan, one narrow
project/generate stage, a partial (map-side) aggregate and one shuffle on
``(batch_time_ms, word)``; plus one shuffle for removing replayed copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream import PERIOD_MS
from tallystream.functions import epoch_ms, period_end_ms, utf8_text, words

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(topic, partition, offset)``; copies of a replayed record count once.

    Pass ``columns`` to keep only those besides the key, so the dedup shuffle carries
    narrow rows. Rows equal on the key are exact copies, so a ``distinct`` over the kept
    columns is the same as keying on ``(topic, partition, offset)``, and it plans as a
    hash aggregate with a map-side partial stage: a record delivered many times is
    collapsed in each map task before anything is shuffled.
    """
    if columns:
        records = records.select(*dict.fromkeys([*RECORD_KEY, *columns]))
    return records.distinct()


def with_period(records: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """Add ``ts_ms`` (record time in epoch ms) and ``batch_time_ms`` (its period's end)."""
    return records.withColumn("ts_ms", epoch_ms("timestamp")).withColumn(
        "batch_time_ms", period_end_ms("ts_ms", period_ms)
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text with malformed bytes replaced; repeats are kept."""
    return records.select(
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("line"),
    )


def lines(
    records: DataFrame, period_ms: int = PERIOD_MS, already_distinct: bool = False
) -> DataFrame:
    """``(batch_time_ms, line)`` of every distinct record; ``line`` is null for a null value.

    Pass ``already_distinct=True`` for records known to hold no copies (such as the
    output of a deduplication run): the copy-folding shuffle is then skipped and the
    count below needs only its own shuffle.
    """
    recs = records if already_distinct else distinct_records(records, "value", "timestamp")
    return with_period(recs, period_ms).select("batch_time_ms", utf8_text("value").alias("line"))


def word_rows(lines_df: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence of each line, carrying the ``keep`` columns."""
    return lines_df.select(*keep, F.explode(words("line")).alias("word"))


def positioned_words(records: DataFrame) -> DataFrame:
    """``(topic, partition, offset, position, word)`` of every distinct record; position is
    1-based within the line."""
    decoded = distinct_records(records, "value").select(
        *RECORD_KEY, utf8_text("value").alias("line")
    )
    return decoded.select(
        *RECORD_KEY, F.posexplode(words("line")).alias("pos", "word")
    ).select(*RECORD_KEY, (F.col("pos") + 1).cast("int").alias("position"), "word")


def pair_words(lines_df: DataFrame) -> DataFrame:
    """Every word occurrence with weight one, tagged with its period."""
    return word_rows(lines_df, "batch_time_ms").select(
        "batch_time_ms", "word", F.lit(1).alias("n")
    )


def count_words(word_df: DataFrame, *keys: str) -> DataFrame:
    """Exact count of each word within each group of ``keys`` (a period, a batch ...).

    Counts restart in every group; the partial aggregate before the shuffle absorbs
    frequent words, so a hot word costs one row per map task, not one per occurrence.
    """
    return word_df.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("cnt"))


def count_per_period(
    records: DataFrame, period_ms: int = PERIOD_MS, already_distinct: bool = False
) -> DataFrame:
    """``(batch_time_ms, word, cnt)``: exact word counts per record-time period."""
    return count_words(
        word_rows(lines(records, period_ms, already_distinct), "batch_time_ms"), "batch_time_ms"
    )


def period_summary(records: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """Per period holding a record: distinct records, word occurrences, first and last time.

    Words are counted per record before copies are folded, so the shuffle carries a
    number instead of the text.
    """
    tokens = words(utf8_text("value"))
    n_words = F.when(tokens.isNull(), 0).otherwise(F.size(tokens))
    counted = distinct_records(records.withColumn("words", n_words), "words", "timestamp")
    return with_period(counted, period_ms).groupBy("batch_time_ms").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("words").cast("bigint").alias("words"),
        F.min("ts_ms").alias("min_ts_ms"),
        F.max("ts_ms").alias("max_ts_ms"),
    )
