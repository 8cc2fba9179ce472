"""Streaming jobs over record files: one file per micro-batch, drained with availableNow."""

import datetime
import functools
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallystream.operators.records import count_per_period
from tallystream.sources import read_record_stream
from tallystream.streaming import (
    Launch,
    StreamSettings,
    start_live_store_job,
    start_watermarked_counts,
)
from tests.records import record_rows

ARROW_SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)

T0 = 1560335059000


def write_files(folder, batches):
    """Write one Parquet file per batch of rows, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        cols = list(zip(*rows)) if rows else [[] for _ in ARROW_SCHEMA]
        table = pa.table([pa.array(list(c), type=f.type) for c, f in zip(cols, ARROW_SCHEMA)], schema=ARROW_SCHEMA)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))


def rows_at(values, ms, topic="t1", first_offset=0):
    return record_rows(values, start_ms=ms, topic=topic, first_offset=first_offset)


def settings_in(scratch, **kw):
    return StreamSettings(
        table_path=os.path.join(scratch, "cells"), checkpoint_path=os.path.join(scratch, "ckpt"), **kw
    )


def test_late_record_dropped_by_watermark(spark, scratch):
    src = os.path.join(scratch, "in")
    write_files(
        src,
        [
            rows_at(["a"], T0),
            rows_at(["z"], T0 + 60_000, first_offset=1),
            rows_at(["z"], T0 + 62_000, first_offset=2),
            rows_at(["late"], T0, first_offset=3),
        ],
    )
    out = os.path.join(scratch, "out")
    q = start_watermarked_counts(
        read_record_stream(spark, src, max_files_per_trigger=1), out, os.path.join(scratch, "ckpt")
    )
    q.awaitTermination()
    got = {(r["batch_time_ms"], r["word"]): r["cnt"] for r in spark.read.parquet(out).collect()}
    assert (T0 + 1000, "a") in got
    assert all(w != "late" for _, w in got)


def put_into(cells, folder):
    """A store that Spark's own files stand for: every put adds to them."""
    cells.write.mode("append").parquet(folder)


ARGS = ["b1:9092", "t1,t2,t1", "SASL_SSL", "g"]


def live_job(spark, scratch, src, args=ARGS, **settings):
    """Run the live job over record files; (the cells put, the site files its store got)."""
    sites = []

    def store(site_file):
        sites.append(site_file)
        return functools.partial(put_into, folder=os.path.join(scratch, "puts"))

    s = StreamSettings(None, os.path.join(scratch, "ckpt"), **settings)
    query = start_live_store_job(
        spark, args, store, s, read=lambda job: read_record_stream(spark, src, job.topics, 1)
    )
    query.awaitTermination()
    found = spark.read.parquet(os.path.join(scratch, "puts")).collect()
    return [(r.row_key, r.family, r.qualifier, bytes(r.value).hex()) for r in found], sites


def test_live_job_puts_one_row_per_batch_with_words(spark, scratch, capsys):
    src = os.path.join(scratch, "in")
    twice = rows_at(["a b a"], T0) + rows_at(["a b a"], T0)
    write_files(src, [twice, rows_at(["  ", None], T0, topic="t2"), rows_at(["a"], T0, topic="t2"), rows_at(["x"], T0, topic="t3")])
    cells, sites = live_job(spark, scratch, src, [*ARGS, "/etc/site.xml"])
    assert sites == ["/etc/site.xml"]
    rows = {}
    for key, family, word, value in cells:
        assert family == "word_counts"
        rows.setdefault(key, {})[word] = value
    assert [rows[key] for key in sorted(rows)] == [{"a": "00000004", "b": "00000002"}, {"a": "00000001"}]
    assert "'a', 4)" in capsys.readouterr().out


def test_live_job_puts_the_same_cells_when_a_batch_is_replayed(spark, scratch):
    src = os.path.join(scratch, "in")
    write_files(src, [rows_at(["a b a"], T0)])

    def stop(counts, epoch_id):
        raise RuntimeError("stopped before the batch was committed")

    with pytest.raises(Exception, match="stopped before"):
        live_job(spark, scratch, src, on_batch=stop)
    cells, _ = live_job(spark, scratch, src)
    assert len(cells) == 4
    assert len(set(cells)) == 2


def test_live_job_needs_four_arguments(spark, scratch):
    with pytest.raises(ValueError, match="3 arguments"):
        live_job(spark, scratch, scratch, ARGS[:3])
    assert Launch.of([*ARGS, "/a", "/b"]).site_file is None
