"""DuckDB fragments shared by the SQL statements that state what the jobs return.

Tables are views named after their files. DuckDB has no UTF-8 repair function, so the
value is repaired on its hex form: one regular expression matches, at every byte, either
a complete well-formed UTF-8 sequence (kept, between angle brackets) or a maximal
malformed subpart (a truncated well-formed prefix, or one byte), which becomes ``<>``
and then EF BF BD (U+FFFD).
"""

# Well-formed UTF-8 sequences, as uppercase hex pairs (Unicode Table 3-7).
UTF8_WELL_FORMED = "|".join(
    [
        "[0-7][0-9A-F]",
        "(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]",
        "E0[AB][0-9A-F][89AB][0-9A-F]",
        "(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]",
        "ED[89][0-9A-F][89AB][0-9A-F]",
        "F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]",
        "F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]",
        "F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]",
    ]
)

# Truncated prefixes of well-formed sequences, then any single byte.
UTF8_MALFORMED = "|".join(
    [
        "E0[AB][0-9A-F]",
        "(?:E[1-9A-C]|E[EF])[89AB][0-9A-F]",
        "ED[89][0-9A-F]",
        "F0[9AB][0-9A-F](?:[89AB][0-9A-F])?",
        "F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?",
        "F48[0-9A-F](?:[89AB][0-9A-F])?",
        "[0-9A-F]{2}",
    ]
)


def decode_utf8(expr: str) -> str:
    """SQL decoding the BLOB ``expr`` as UTF-8 with malformed subparts replaced."""
    pattern = f"({UTF8_WELL_FORMED})|{UTF8_MALFORMED}"
    marked = f"regexp_replace(hex({expr}), '{pattern}', '<\\1>', 'g')"
    return (
        f"decode(unhex(replace(replace(replace({marked}, '<>', 'EFBFBD'), '<', ''), '>', '')))"
    )


def words_of(line: str) -> str:
    """SQL list of the words of ``line``: split on single spaces, trailing ones dropped."""
    return (
        f"CASE WHEN {line} = '' THEN [''] "
        f"WHEN rtrim({line}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({line}, ' '), ' ') END"
    )


def period_of(ts: str) -> str:
    return f"CAST((floor(epoch_ms({ts}) / 2000) + 1) * 2000 AS BIGINT)"


def decode_count(value: str) -> str:
    u = f"('0x' || hex({value}))::BIGINT"
    return (
        f"CASE WHEN octet_length({value}) = 4 THEN CAST(CASE WHEN {u} >= 2147483648 "
        f"THEN {u} - 4294967296 ELSE {u} END AS INTEGER) END"
    )


def encode_count(cnt: str) -> str:
    return f"unhex(printf('%08X', CAST({cnt} AS INTEGER)))"


ROW_KEY_VALID = "regexp_full_match(row_key, '[0-9]+ ms')"
ROW_KEY_MS = (
    f"CASE WHEN {ROW_KEY_VALID} THEN "
    "TRY_CAST(regexp_extract(row_key, '^([0-9]+) ms$', 1) AS BIGINT) END"
)

def record_lines(source: str = "messages") -> str:
    """CTEs ``recs`` (distinct records of ``source``), ``lines`` (decoded line and period)
    and ``words`` (one row per word occurrence)."""
    return f"""
recs AS (
  SELECT topic, "partition", "offset", any_value(value) AS value,
         any_value("timestamp") AS ts, any_value("timestampType") AS ts_type
  FROM {source} GROUP BY topic, "partition", "offset"
),
lines AS (
  SELECT topic, "partition", "offset", ts, ts_type, value,
         {period_of("ts")} AS batch_time_ms,
         CASE WHEN value IS NULL THEN NULL ELSE {decode_utf8("value")} END AS line
  FROM recs
),
words AS (
  SELECT topic, "partition", "offset", batch_time_ms,
         unnest({words_of("line")}) AS word
  FROM lines
)"""


def period_counts(source: str = "messages") -> str:
    """``record_lines`` plus ``counts``: word counts per record-time period."""
    return (
        record_lines(source)
        + """,
counts AS (
  SELECT batch_time_ms, word, count(*) AS cnt FROM words GROUP BY batch_time_ms, word
)"""
    )


RECORD_LINES = record_lines()

# Word counts per record-time period.
PERIOD_COUNTS = period_counts()

# Latest version of every cell.
LATEST_CELLS = """
latest AS (
  SELECT row_key, family, qualifier, arg_max(value, batch_id) AS value,
         max(batch_id) AS batch_id
  FROM count_cells GROUP BY row_key, family, qualifier
)"""

# Latest readable counts of valid row keys.
TIMED_COUNTS = (
    LATEST_CELLS
    + f""",
timed AS (
  SELECT {ROW_KEY_MS} AS key_ms, row_key, qualifier AS word, {decode_count("value")} AS cnt
  FROM latest WHERE {ROW_KEY_VALID} AND octet_length(value) = 4
)"""
)

# The ledger's records: each distinct ledger row with the distinct records in its range.
LEDGER_RECORDS = (
    RECORD_LINES
    + """,
ledger AS (SELECT DISTINCT * FROM batch_ranges),
assigned AS (
  SELECT l.batch_time_ms, r.topic, r."partition", r."offset", r.ts, r.ts_type, r.line
  FROM ledger l JOIN lines r
    ON r.topic = l.topic AND r."partition" = l."partition"
   AND r."offset" >= l.from_offset AND r."offset" < l.until_offset
)"""
)
