"""Read-back jobs over the stored cell table: latest versions, decoded counts, point
and range reads, time series and rollups over time ranges of period rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import cells as ops
from tallystream.operators.repair import repair_cells
from tallystream.plans import _sql
from tallystream.plans.common import count_cells, work_dir

# Defaults of the time-range reads: the hour before the record traffic and its 30 minutes.
RANGE_START_MS = 1772434800000
RANGE_STOP_MS = 1772440200000
# The half hour of record traffic itself.
TRAFFIC_START_MS = 1772438400000
TRAFFIC_STOP_MS = 1772440200000


def latest_cell_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every cell and its number of distinct versions."""
    return ops.latest_cells_with_versions(count_cells(spark, tables_dir)).select(
        "row_key", "family", "qualifier", "value", "batch_id", "versions"
    )


LATEST_CELL_VERSIONS_SQL = """
SELECT row_key, family, qualifier, arg_max(value, batch_id) AS value,
       max(batch_id) AS batch_id, count(DISTINCT batch_id) AS versions
FROM count_cells GROUP BY row_key, family, qualifier
"""


def decode_cell_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest cells with decoded counts; values not 4 bytes long are flagged invalid and
    also written to a quarantine folder (under the shared checkpoint folder).

    The decoded cells are checkpointed once, so the quarantine write and the result
    read the same computation.
    """
    decoded = ops.decode_cell_values(count_cells(spark, tables_dir)).checkpoint()
    decoded.where(~F.col("valid")).write.parquet(work_dir(spark, "cell_quarantine"))
    return decoded


DECODE_CELL_VALUES_SQL = f"""
WITH {_sql.LATEST_CELLS}
SELECT row_key, qualifier, CAST(octet_length(value) AS INTEGER) AS value_bytes,
       {_sql.decode_count("value")} AS cnt, octet_length(value) = 4 AS valid
FROM latest
"""


def get_row(spark: SparkSession, tables_dir: str, row_key: str | None = None) -> DataFrame:
    """All latest cells of one row (default: the smallest row key)."""
    return ops.get_row(count_cells(spark, tables_dir), row_key)


GET_ROW_SQL = f"""
WITH {_sql.LATEST_CELLS}
SELECT qualifier, {_sql.decode_count("value")} AS cnt, batch_id
FROM latest WHERE row_key = (SELECT min(row_key) FROM count_cells)
"""


def scan_row_range(
    spark: SparkSession,
    tables_dir: str,
    start: str = "1772438400000 ms",
    stop: str = "1772439000000 ms",
) -> DataFrame:
    """Latest cells of row keys in ``[start, stop)`` compared as text."""
    return ops.scan_row_range(count_cells(spark, tables_dir), start, stop)


SCAN_ROW_RANGE_SQL = f"""
WITH {_sql.LATEST_CELLS}
SELECT row_key, qualifier, {_sql.decode_count("value")} AS cnt
FROM latest WHERE row_key >= '1772438400000 ms' AND row_key < '1772439000000 ms'
"""


def scan_counts(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The first ``n`` rows in key order with all their cells in qualifier order."""
    return ops.scan_first_rows(count_cells(spark, tables_dir), n)


SCAN_COUNTS_SQL = f"""
WITH {_sql.LATEST_CELLS},
first_keys AS (SELECT DISTINCT row_key FROM count_cells ORDER BY row_key LIMIT 1)
SELECT row_key, qualifier, {_sql.decode_count("value")} AS cnt, batch_id AS version,
       CAST(row_number() OVER (PARTITION BY row_key ORDER BY qualifier) AS INTEGER) AS position
FROM latest WHERE row_key IN (SELECT row_key FROM first_keys)
"""


def word_series(spark: SparkSession, tables_dir: str, word: str = "ok") -> DataFrame:
    """One word's stored count in every row holding it, with the row's time."""
    return ops.word_series(count_cells(spark, tables_dir), word)


WORD_SERIES_SQL = f"""
WITH {_sql.LATEST_CELLS}
SELECT row_key, {_sql.ROW_KEY_MS} AS key_ms, {_sql.decode_count("value")} AS cnt
FROM latest WHERE qualifier = 'ok'
"""


def period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: latest cells, total of readable counts, unreadable cells."""
    return ops.period_totals(count_cells(spark, tables_dir))


PERIOD_TOTALS_SQL = f"""
WITH {_sql.LATEST_CELLS}
SELECT row_key, count(*) AS cells,
       CAST(coalesce(sum({_sql.decode_count("value")}), 0) AS BIGINT) AS total,
       count(*) FILTER (WHERE octet_length(value) <> 4) AS invalid
FROM latest GROUP BY row_key
"""


def word_totals_in_range(
    spark: SparkSession,
    tables_dir: str,
    start_ms: int = TRAFFIC_START_MS,
    stop_ms: int = TRAFFIC_STOP_MS,
) -> DataFrame:
    """Total stored count of every word over a time range of rows."""
    return ops.word_totals(count_cells(spark, tables_dir), start_ms, stop_ms)


WORD_TOTALS_IN_RANGE_SQL = f"""
WITH {_sql.TIMED_COUNTS}
SELECT word, CAST(sum(cnt) AS BIGINT) AS total, count(*) AS periods
FROM timed WHERE key_ms >= {TRAFFIC_START_MS} AND key_ms < {TRAFFIC_STOP_MS}
GROUP BY word
"""


def top_words_in_range(
    spark: SparkSession,
    tables_dir: str,
    k: int = 10,
    start_ms: int = TRAFFIC_START_MS,
    stop_ms: int = TRAFFIC_STOP_MS,
) -> DataFrame:
    """The ``k`` most frequent words over a time range of rows."""
    return ops.top_words(count_cells(spark, tables_dir), k, start_ms, stop_ms)


TOP_WORDS_IN_RANGE_SQL = f"""
WITH {_sql.TIMED_COUNTS},
totals AS (
  SELECT word, CAST(sum(cnt) AS BIGINT) AS total FROM timed
  WHERE key_ms >= {TRAFFIC_START_MS} AND key_ms < {TRAFFIC_STOP_MS} GROUP BY word
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY total DESC, word ASC) AS INTEGER) AS rank, word, total
  FROM totals
)
SELECT * FROM ranked WHERE rank <= 10
"""


def cells_to_wide_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row as a map from word to readable count."""
    return ops.cells_to_wide_rows(count_cells(spark, tables_dir))


CELLS_TO_WIDE_ROWS_SQL = f"""
WITH {_sql.LATEST_CELLS}
SELECT row_key,
       map_from_entries(coalesce(
         list({{'key': qualifier, 'value': {_sql.decode_count("value")}}} ORDER BY qualifier)
           FILTER (WHERE octet_length(value) = 4),
         [])) AS word_counts
FROM latest GROUP BY row_key
"""


def cells_as_of(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    """Every cell as it stood after a write version (default: the lower median one)."""
    return ops.cells_as_of(count_cells(spark, tables_dir), version)


CELLS_AS_OF_SQL = """
WITH ids AS (SELECT DISTINCT batch_id FROM count_cells),
bound AS (SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id) AS v FROM ids)
SELECT row_key, family, qualifier, arg_max(value, batch_id) AS value, max(batch_id) AS batch_id
FROM count_cells WHERE batch_id <= (SELECT v FROM bound)
GROUP BY row_key, family, qualifier
"""


def row_key_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row key: valid or not, its time, its number of cells."""
    return ops.row_key_report(count_cells(spark, tables_dir))


ROW_KEY_PARSE_SQL = f"""
WITH per_row AS (
  SELECT row_key, count(DISTINCT (family, qualifier)) AS cells FROM count_cells GROUP BY row_key
)
SELECT row_key, {_sql.ROW_KEY_VALID} AS valid, {_sql.ROW_KEY_MS} AS key_ms,
       to_timestamp(0) + to_milliseconds({_sql.ROW_KEY_MS} - 2000) AS period_start, cells
FROM per_row
"""


def empty_periods(
    spark: SparkSession,
    tables_dir: str,
    start_ms: int = RANGE_START_MS,
    stop_ms: int = RANGE_STOP_MS,
) -> DataFrame:
    """2-second periods of a time range that have no stored row."""
    return ops.empty_periods(count_cells(spark, tables_dir), start_ms, stop_ms)


EMPTY_PERIODS_SQL = f"""
WITH present AS (
  SELECT DISTINCT {_sql.ROW_KEY_MS} AS key_ms FROM count_cells WHERE {_sql.ROW_KEY_VALID}
),
ends AS (
  SELECT k AS key_ms FROM range(CAST(ceil({RANGE_START_MS} / 2000) * 2000 AS BIGINT),
                                 {RANGE_STOP_MS}, 2000) t(k)
)
SELECT key_ms, CAST(key_ms AS VARCHAR) || ' ms' AS row_key FROM ends
WHERE key_ms NOT IN (SELECT key_ms FROM present WHERE key_ms IS NOT NULL)
"""


def cumulative_word_counts(
    spark: SparkSession,
    tables_dir: str,
    start_ms: int = RANGE_START_MS,
    stop_ms: int = RANGE_STOP_MS,
) -> DataFrame:
    """Running total of each word's count across rows in time order."""
    return ops.cumulative_word_counts(count_cells(spark, tables_dir), start_ms, stop_ms)


CUMULATIVE_WORD_COUNTS_SQL = f"""
WITH {_sql.TIMED_COUNTS},
per AS (
  SELECT word, key_ms, sum(cnt) AS cnt FROM timed
  WHERE key_ms >= {RANGE_START_MS} AND key_ms < {RANGE_STOP_MS} GROUP BY word, key_ms
)
SELECT word, key_ms, CAST(cnt AS INTEGER) AS cnt,
       CAST(sum(cnt) OVER (PARTITION BY word ORDER BY key_ms) AS BIGINT) AS running_total
FROM per
"""


def word_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: first and last row time holding it and how many rows hold it."""
    return ops.word_first_seen(count_cells(spark, tables_dir))


WORD_FIRST_SEEN_SQL = f"""
WITH {_sql.TIMED_COUNTS}
SELECT word, min(key_ms) AS first_key_ms, max(key_ms) AS last_key_ms,
       count(DISTINCT key_ms) AS periods
FROM timed GROUP BY word
"""


def new_words_per_period(
    spark: SparkSession,
    tables_dir: str,
    start_ms: int = RANGE_START_MS,
    stop_ms: int = RANGE_STOP_MS,
) -> DataFrame:
    """Per row time: its distinct words and how many appear for the first time."""
    return ops.new_words_per_period(count_cells(spark, tables_dir), start_ms, stop_ms)


NEW_WORDS_PER_PERIOD_SQL = f"""
WITH {_sql.TIMED_COUNTS},
pairs AS (
  SELECT DISTINCT key_ms, word FROM timed
  WHERE key_ms >= {RANGE_START_MS} AND key_ms < {RANGE_STOP_MS}
),
firsts AS (SELECT word, min(key_ms) AS key_ms FROM pairs GROUP BY word)
SELECT p.key_ms, count(*) AS words,
       count(*) FILTER (WHERE f.key_ms = p.key_ms) AS new_words
FROM pairs p JOIN firsts f USING (word) GROUP BY p.key_ms
"""


def cell_version_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per write version of the cell table: cells written, still latest, superseded."""
    return ops.version_churn(count_cells(spark, tables_dir))


CELL_VERSION_CHURN_SQL = """
WITH pairs AS (SELECT DISTINCT row_key, family, qualifier, batch_id FROM count_cells),
latest AS (SELECT row_key, family, qualifier, max(batch_id) AS batch_id FROM pairs GROUP BY ALL)
SELECT p.batch_id, count(*) AS cells,
       count(*) FILTER (WHERE l.batch_id = p.batch_id) AS still_latest,
       count(*) FILTER (WHERE l.batch_id <> p.batch_id) AS superseded
FROM pairs p JOIN latest l USING (row_key, family, qualifier)
GROUP BY p.batch_id
"""


def repair_cell_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete row keys that lack their suffix and shorten 8-byte counts.

    Writes a repaired cell table, and a quarantine table with the rows that stay unreadable or
    give way to a complete key, as they were stored. Returns the repaired table.
    """
    out = work_dir(spark, "repaired_cells")
    checked = repair_cells(count_cells(spark, tables_dir))
    checked.write.partitionBy("status").parquet(out)
    rows = spark.read.schema(checked.schema).parquet(out)
    set_aside = rows.where("status != 'readable'")
    set_aside.select("stored.row_key", "family", "qualifier", "stored.value", "batch_id", "status").write.parquet(
        work_dir(spark, "cell_quarantine")
    )
    return rows.where("status = 'readable'").select("row_key", "family", "qualifier", "value", "batch_id")


REPAIR_CELL_TABLE_SQL = """
WITH rows AS (SELECT DISTINCT row_key, family, qualifier, value, batch_id FROM count_cells),
decoded AS (
  SELECT *, regexp_full_match(row_key, '[0-9]+') AS completed,
         CASE WHEN octet_length(value) = 8 THEN ('0x' || hex(value))::UBIGINT::HUGEINT END AS u
  FROM rows
),
counted AS (
  SELECT *, CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS n
  FROM decoded
),
repaired AS (
  SELECT CASE WHEN completed THEN row_key || ' ms' ELSE row_key END AS row_key, family, qualifier,
         CASE WHEN n BETWEEN -2147483648 AND 2147483647
              THEN unhex(substr(hex(value), 9)) ELSE value END AS value, batch_id, completed
  FROM counted
)
SELECT row_key, family, qualifier, value, batch_id FROM repaired
WHERE regexp_full_match(row_key, '[0-9]+ ms') AND octet_length(value) = 4
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, batch_id ORDER BY completed) = 1
"""
