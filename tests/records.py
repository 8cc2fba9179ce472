"""Building small record tables for tests."""

import datetime

from tallystream.sources.records import RECORDS_SCHEMA


def ts(ms: int) -> datetime.datetime:
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)


def record_rows(values, start_ms=1560335059000, topic="t1", partition=0, step_ms=0, first_offset=0):
    rows = []
    for i, v in enumerate(values):
        value = v.encode("utf-8") if isinstance(v, str) else v
        rows.append((None, value, topic, partition, first_offset + i, ts(start_ms + i * step_ms), 0))
    return rows


def records_df(spark, rows):
    return spark.createDataFrame(rows, RECORDS_SCHEMA)
