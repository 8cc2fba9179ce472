"""Jobs that check and clean the record source: replays, bad records, offset gaps,
late records and per-partition statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallystream.operators import monitoring, records
from tallystream.plans.common import messages, work_dir
from tallystream.sources.records import RECORDS_SCHEMA


def dedupe_replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one row per distinct record with its number of copies; return it read back."""
    out = work_dir(spark, "deduplicated_records")
    monitoring.dedupe_with_copies(messages(spark, tables_dir)).write.parquet(out)
    schema = StructType([*RECORDS_SCHEMA.fields, StructField("copies", LongType())])
    return spark.read.schema(schema).parquet(out)


DEDUPE_REPLAYED_RECORDS_SQL = """
SELECT any_value(key) AS key, any_value(value) AS value, topic, "partition", "offset",
       any_value("timestamp") AS "timestamp", any_value("timestampType") AS "timestampType",
       count(*) AS copies
FROM messages GROUP BY topic, "partition", "offset"
"""


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set bad records aside with their reasons, and count the words of the good ones.

    Returns the quarantine read back; ``count_good_records`` gives both results.
    """
    return count_good_records(messages(spark, tables_dir), work_dir(spark, "quarantine"))[0]


def count_good_records(source: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """``(quarantine, counts)``: bad records with their reasons, and the word counts per
    period of all others. Both are stored under the new folder ``out``."""
    checked = monitoring.with_reasons(source).withColumn("bad", F.size("reasons") > 0)
    checked.write.partitionBy("bad").parquet(f"{out}/records")
    stored = source.sparkSession.read.schema(checked.schema).parquet(f"{out}/records")
    counts = records.count_per_period(stored.where("not bad"), already_distinct=True)
    counts.write.parquet(f"{out}/counts")
    return (
        stored.where("bad").select("topic", "partition", "offset", "reasons"),
        source.sparkSession.read.schema(counts.schema).parquet(f"{out}/counts"),
    )


QUARANTINE_BAD_RECORDS_SQL = """
WITH recs AS (
  SELECT topic, "partition", "offset", any_value(value) AS value,
         any_value("timestampType") AS ts_type
  FROM messages GROUP BY topic, "partition", "offset"
),
flags AS (
  SELECT topic, "partition", "offset",
    list_sort(list_filter([
      CASE WHEN value IS NOT NULL AND try(decode(value)) IS NULL THEN 'bad_utf8' END,
      CASE WHEN ts_type = -1 THEN 'no_time' END,
      CASE WHEN value IS NOT NULL AND octet_length(value) > 0
                AND ltrim(CAST(value AS VARCHAR), ' ') = '' THEN 'no_words' END,
      CASE WHEN value IS NULL THEN 'null_value' END], lambda x: x IS NOT NULL)) AS reasons
  FROM recs
)
SELECT * FROM flags WHERE len(reasons) > 0
"""


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets missing between the first and last record of each partition."""
    return monitoring.offset_gaps(messages(spark, tables_dir))


OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
w AS (
  SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM o
)
SELECT topic, "partition", prev + 1 AS from_offset, "offset" AS until_offset,
       "offset" - prev - 1 AS missing
FROM w WHERE "offset" - prev > 1
"""


def late_record_report(spark: SparkSession, tables_dir: str, delay_ms: int = 2000) -> DataFrame:
    """Records more than ``delay_ms`` behind the latest time seen earlier in their
    partition."""
    return monitoring.late_records(messages(spark, tables_dir), delay_ms)


LATE_RECORD_REPORT_SQL = """
WITH recs AS (
  SELECT topic, "partition", "offset", epoch_ms(any_value("timestamp")) AS ts_ms,
         any_value("timestampType") AS ts_type
  FROM messages GROUP BY topic, "partition", "offset"
),
w AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM recs WHERE ts_type >= 0
)
SELECT topic, "partition", "offset", ts_ms, m - ts_ms AS lateness_ms
FROM w WHERE ts_ms < m - 2000
"""


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, records, offsets, null values, bytes and time span."""
    return monitoring.partition_stats(messages(spark, tables_dir))


TOPIC_PARTITION_STATS_SQL = """
WITH recs AS (
  SELECT topic, "partition", "offset", count(*) AS n, any_value(value) AS value,
         any_value("timestamp") AS ts, any_value("timestampType") AS ts_type
  FROM messages GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS rows, count(*) AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes,
       min(epoch_ms(ts)) FILTER (WHERE ts_type >= 0) AS min_ts_ms,
       max(epoch_ms(ts)) FILTER (WHERE ts_type >= 0) AS max_ts_ms
FROM recs GROUP BY topic, "partition"
"""
