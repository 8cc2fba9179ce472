"""The streaming jobs run over archived records, and the stored-versus-recount check.

Each streaming job reads the records table as a file stream (one micro-batch per new
file), drains what is there (``availableNow``) and returns its output read back. Output
and checkpoint go to a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions import decode_count, parse_row_key
from tallystream.operators import records
from tallystream.operators.layout import encode_cells
from tallystream.operators.reconcile import reconcile
from tallystream.plans import _sql
from tallystream.plans.common import (
    computed_once,
    count_cells,
    messages,
    table_path,
    work_dir,
)
from tallystream.sinks.cell_table import CellTable
from tallystream.sources import read_record_stream
from tallystream.streaming import (
    StreamSettings,
    start_live_processing_time_job,
    start_untimed_records,
    start_watermarked_counts,
    start_wordcount_stream,
)

LIVE_TOPICS = "feed.alpha,chat.in,notes"


def wordcount_stream_job(
    spark: SparkSession, tables_dir: str, topics: str = LIVE_TOPICS
) -> DataFrame:
    """Run the continuous job over the records until drained; return the cell table's
    latest state ``(row_key, family, qualifier, value)``."""
    base = work_dir(spark, "wordcount_stream")
    stream = read_record_stream(spark, table_path(tables_dir, "messages"), topics)
    settings = StreamSettings(table_path=f"{base}/cells", checkpoint_path=f"{base}/checkpoint")
    start_wordcount_stream(stream, settings).awaitTermination()
    return CellTable(spark, settings.table_path).latest().select(
        "row_key", "family", "qualifier", "value"
    )


WORDCOUNT_STREAM_JOB_SQL = f"""
WITH live AS (SELECT * FROM messages WHERE topic IN ('feed.alpha', 'chat.in', 'notes')),
{_sql.period_counts("live").strip()}
SELECT CAST(batch_time_ms AS VARCHAR) || ' ms' AS row_key, 'word_counts' AS family,
       word AS qualifier, {_sql.encode_count("cnt")} AS value
FROM counts
"""


def watermarked_stream_counts(
    spark: SparkSession, tables_dir: str, topics: str | None = None, delay: str = "2 seconds"
) -> DataFrame:
    """Event-time counts per period with a watermark ``delay`` behind the latest record
    time: ``(batch_time_ms, word, cnt)`` of the periods closed when the stream is
    drained; records arriving after their period closed are not counted. Records without a
    time have no period that could close; they are kept aside and counted at the end."""
    base = work_dir(spark, "watermarked_counts")
    stream = read_record_stream(spark, table_path(tables_dir, "messages"), topics)
    start_watermarked_counts(
        stream, f"{base}/counts", f"{base}/checkpoint", delay=delay
    ).awaitTermination()
    start_untimed_records(
        stream, f"{base}/untimed", f"{base}/untimed-checkpoint"
    ).awaitTermination()
    closed = spark.read.schema("batch_time_ms bigint, word string, cnt bigint").parquet(
        f"{base}/counts"
    )
    untimed = spark.read.schema(stream.schema).parquet(f"{base}/untimed")
    return closed.union(records.count_per_period(untimed))


def live_processing_time_counts(
    spark: SparkSession, tables_dir: str, topics: str | None = None
) -> DataFrame:
    """Counts keyed by the time each micro-batch ran, ignoring record times, stored as
    cells; returned as ``(batch_time_ms, word, cnt)``."""
    base = work_dir(spark, "live_counts")
    stream = read_record_stream(spark, table_path(tables_dir, "messages"), topics)
    settings = StreamSettings(table_path=f"{base}/cells", checkpoint_path=f"{base}/checkpoint")
    start_live_processing_time_job(stream, settings).awaitTermination()
    latest = CellTable(spark, settings.table_path).latest()
    return latest.select(
        parse_row_key("row_key").alias("batch_time_ms"),
        F.col("qualifier").alias("word"),
        decode_count("value").cast("bigint").alias("cnt"),
    )


def reconcile_cells_with_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cells that are missing, extra or different against a fresh recount."""
    counts = computed_once(records.count_per_period(messages(spark, tables_dir)))
    return reconcile(counts, count_cells(spark, tables_dir))


RECONCILE_CELLS_WITH_RECORDS_SQL = f"""
WITH {_sql.PERIOD_COUNTS},
recount AS (
  SELECT CAST(batch_time_ms AS VARCHAR) || ' ms' AS row_key, word AS qualifier, cnt FROM counts
),
stored AS (
  SELECT row_key, qualifier, arg_max(value, batch_id) AS stored_value FROM count_cells
  WHERE family = 'word_counts' AND row_key IN (SELECT row_key FROM recount)
  GROUP BY row_key, qualifier
),
j AS (
  SELECT coalesce(r.row_key, s.row_key) AS row_key,
         coalesce(r.qualifier, s.qualifier) AS qualifier,
         r.cnt AS recount_cnt, s.stored_value,
         CASE WHEN s.stored_value IS NULL THEN 'missing'
              WHEN r.cnt IS NULL THEN 'extra'
              WHEN octet_length(s.stored_value) <> 4
                OR {_sql.decode_count("s.stored_value")} <> r.cnt THEN 'differs' END AS status
  FROM recount r FULL OUTER JOIN stored s
    ON r.row_key = s.row_key AND r.qualifier = s.qualifier
)
SELECT * FROM j WHERE status IS NOT NULL
"""


def backfill_cells(spark: SparkSession, tables_dir: str, table: CellTable) -> CellTable:
    """Recount all stored records by record-time period and replace those periods in
    ``table``: a recounted row ends up holding exactly its recounted words."""
    counts = records.count_per_period(messages(spark, tables_dir))
    table.replace_rows(encode_cells(counts, table.family))
    return table
