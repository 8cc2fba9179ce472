"""Counting jobs over archived records: decode, periods, tokens, counts and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions import row_key, utf8_text, words
from tallystream.operators import approx, layout, records, spikes
from tallystream.plans import _sql
from tallystream.plans.common import messages
from tallystream.sources import subscribe

# ---------------------------------------------------------------------------------
# Source and decoding


def topic_source(
    spark: SparkSession, tables_dir: str, topics: str = "feed.alpha,chat.in,feed.alpha"
) -> DataFrame:
    """Every record of the listed topics, unchanged; repeats in the list collapse, and
    records delivered twice stay twice (the source does not deduplicate)."""
    return subscribe(messages(spark, tables_dir), topics)


TOPIC_SOURCE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM messages WHERE topic IN ('feed.alpha', 'chat.in')
"""


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value of every record as UTF-8 text, malformed bytes replaced."""
    return records.decode_records(messages(spark, tables_dir))


DECODE_RECORDS_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN key IS NULL THEN NULL ELSE {_sql.decode_utf8("key")} END AS key_text,
       CASE WHEN value IS NULL THEN NULL ELSE {_sql.decode_utf8("value")} END AS line
FROM messages
"""


def project_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded line and period of every distinct record; nothing else survives."""
    return records.lines(messages(spark, tables_dir))


PROJECT_VALUE_SQL = f"""
WITH {_sql.RECORD_LINES}
SELECT batch_time_ms, line FROM lines
"""


# ---------------------------------------------------------------------------------
# Periods, tokens, counts


def batch_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 2-second record-time period: distinct records and first and last time."""
    distinct = records.distinct_records(messages(spark, tables_dir), "timestamp")
    return records.with_period(distinct).groupBy("batch_time_ms").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ts_ms").alias("min_ts_ms"),
        F.max("ts_ms").alias("max_ts_ms"),
    )


BATCH_PERIODS_SQL = f"""
WITH {_sql.RECORD_LINES}
SELECT batch_time_ms, count(*) AS records, min(epoch_ms(ts)) AS min_ts_ms,
       max(epoch_ms(ts)) AS max_ts_ms
FROM lines GROUP BY batch_time_ms
"""


def batch_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each period of the records with its row key, ``<epoch ms> ms``."""
    periods = records.with_period(messages(spark, tables_dir)).select("batch_time_ms").distinct()
    return periods.select("batch_time_ms", row_key("batch_time_ms").alias("row_key"))


BATCH_ROW_KEY_SQL = f"""
WITH {_sql.RECORD_LINES}
SELECT DISTINCT batch_time_ms, CAST(batch_time_ms AS VARCHAR) || ' ms' AS row_key FROM lines
"""


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence of every distinct record with its 1-based position."""
    return records.positioned_words(messages(spark, tables_dir))


TOKENIZE_SQL = f"""
WITH {_sql.RECORD_LINES},
toks AS (SELECT topic, "partition", "offset", {_sql.words_of("line")} AS ws FROM lines)
SELECT topic, "partition", "offset", CAST(generate_subscripts(ws, 1) AS INTEGER) AS position,
       unnest(ws) AS word
FROM toks
"""


def pair_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence with weight one, tagged with its period."""
    return records.pair_words(records.lines(messages(spark, tables_dir)))


PAIR_WORDS_SQL = f"""
WITH {_sql.RECORD_LINES}
SELECT batch_time_ms, word, 1 AS n FROM words
"""


def count_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count of each word in each 2-second record-time period, all topics pooled."""
    return records.count_per_period(messages(spark, tables_dir))


COUNT_PER_BATCH_SQL = f"""
WITH {_sql.PERIOD_COUNTS}
SELECT batch_time_ms, word, cnt FROM counts
"""


def skip_empty_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period holding a record: records, words, and whether it gets a stored row."""
    return layout.stored_periods(records.period_summary(messages(spark, tables_dir)))


SKIP_EMPTY_BATCHES_SQL = f"""
WITH {_sql.RECORD_LINES},
per_record AS (
  SELECT batch_time_ms, coalesce(len({_sql.words_of("line")}), 0) AS n FROM lines
)
SELECT batch_time_ms, count(*) AS records, CAST(sum(n) AS BIGINT) AS words,
       sum(n) > 0 AS stored
FROM per_record GROUP BY batch_time_ms
"""


def topic_period_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per topic and record-time period: the pooled counts broken down by
    the topic the records came from."""
    recs = records.distinct_records(messages(spark, tables_dir), "value", "timestamp")
    per_topic = records.with_period(recs).select(
        "topic", "batch_time_ms", F.explode(words(utf8_text("value"))).alias("word")
    )
    return records.count_words(per_topic, "topic", "batch_time_ms")


TOPIC_PERIOD_COUNTS_SQL = f"""
WITH {_sql.RECORD_LINES}
SELECT topic, batch_time_ms, word, count(*) AS cnt FROM words
GROUP BY topic, batch_time_ms, word
"""


def word_spikes(
    spark: SparkSession, tables_dir: str, periods: int = 30, least: int = 10, times: int = 5
) -> DataFrame:
    """Words that suddenly occur ``times`` as often as in the periods before, and the topic
    that drives each spike. Records without a time are left out."""
    timed = messages(spark, tables_dir).where("timestampType >= 0")
    recs = records.with_period(records.distinct_records(timed, "value", "timestamp"))
    words_of_topics = recs.select(
        "topic", "batch_time_ms", F.explode(words(utf8_text("value"))).alias("word")
    )
    counts = records.count_words(words_of_topics, "topic", "batch_time_ms")
    return spikes.word_spikes(counts, periods, least, times)


WORD_SPIKES_SQL = f"""
WITH {_sql.RECORD_LINES},
timed AS (
  SELECT w.topic, w.batch_time_ms, w.word, count(*) AS cnt
  FROM (SELECT topic, batch_time_ms, unnest({_sql.words_of("line")}) AS word
        FROM lines WHERE ts_type >= 0) w
  GROUP BY ALL
),
pooled AS (
  SELECT batch_time_ms, word, CAST(sum(cnt) AS BIGINT) AS cnt,
         arg_min(topic, (-cnt, topic)) AS topic, max(cnt) AS topic_cnt
  FROM timed GROUP BY batch_time_ms, word
),
series AS (
  SELECT *, CAST(coalesce(sum(cnt) OVER (
    PARTITION BY word ORDER BY batch_time_ms RANGE BETWEEN 60000 PRECEDING AND 1 PRECEDING
  ), 0) AS BIGINT) AS before FROM pooled
)
SELECT batch_time_ms, word, cnt, before, topic, topic_cnt FROM series
WHERE cnt >= 10 AND 6 * cnt >= before
"""


# ---------------------------------------------------------------------------------
# Layout


def encode_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each period's counts as wide-column cells with 4-byte big-endian values."""
    return layout.encode_cells(records.count_per_period(messages(spark, tables_dir)))


ENCODE_CELLS_SQL = f"""
WITH {_sql.PERIOD_COUNTS}
SELECT CAST(batch_time_ms AS VARCHAR) || ' ms' AS row_key, 'word_counts' AS family,
       word AS qualifier, {_sql.encode_count("cnt")} AS value
FROM counts
"""


def wide_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each period as one row holding a map from word to count."""
    return layout.wide_rows(records.count_per_period(messages(spark, tables_dir)))


WIDE_ROWS_SQL = f"""
WITH {_sql.PERIOD_COUNTS}
SELECT CAST(batch_time_ms AS VARCHAR) || ' ms' AS row_key,
       map_from_entries(list({{'key': word, 'value': CAST(cnt AS INTEGER)}} ORDER BY word))
         AS word_counts
FROM counts GROUP BY batch_time_ms
"""


def preview_counts(
    spark: SparkSession, tables_dir: str, n: int = 10, show: bool = True
) -> DataFrame:
    """Per period, the first ``n`` words in word order with their counts: the sample
    the job prints for each batch. With ``show`` every period's sample is also printed to
    the console, fetched one partition after the other.

    The preview holds at most ``n`` rows per period, so it is checkpointed once and both
    the printout and the result read that copy instead of recomputing the counts.
    """
    result = layout.preview(records.count_per_period(messages(spark, tables_dir)), n)
    if show:
        result = result.checkpoint()
        for r in result.orderBy("batch_time_ms", "rank").toLocalIterator():
            if r["rank"] == 1:
                print(f"Batch: {r['batch_time_ms']} ms")
            print(f"({r['word']!r}, {r['cnt']})")
    return result


PREVIEW_COUNTS_SQL = f"""
WITH {_sql.PERIOD_COUNTS},
ranked AS (
  SELECT batch_time_ms, word, cnt,
         CAST(row_number() OVER (PARTITION BY batch_time_ms ORDER BY word) AS INTEGER) AS rank
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""


# ---------------------------------------------------------------------------------
# Approximate summaries (no exact statement; checked against exact counts in tests)


def approx_distinct_words_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per period (HyperLogLog++, 1% standard error)."""
    occurrences = records.word_rows(records.lines(messages(spark, tables_dir)), "batch_time_ms")
    return approx.approx_distinct_per(occurrences, "batch_time_ms")


def approx_top_words(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """Words above ``fraction`` of all word occurrences, with estimated counts."""
    occurrences = records.word_rows(records.lines(messages(spark, tables_dir)))
    return approx.heavy_hitters(occurrences, fraction)

