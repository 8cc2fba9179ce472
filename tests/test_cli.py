"""The command line."""

import os

import pytest

import argparse

from tallystream.__main__ import _convert, available_jobs, main, run_job
from tallystream.plans import cells, counting
from tests.conftest import as_bag, tables


def test_every_job_is_listed(capsys):
    jobs = available_jobs()
    assert "count_per_batch" in jobs and "top_words_in_range" in jobs
    assert "backfill_cells" not in jobs
    assert len(jobs) >= 54
    main(["jobs"])
    assert "count_per_batch: " in capsys.readouterr().out


def test_parameters_take_the_type_of_their_default():
    assert _convert(cells.top_words_in_range, ["k=3", "start_ms=5"]) == {"k": 3, "start_ms": 5}
    assert _convert(counting.topic_source, ["topics=a,b"]) == {"topics": "a,b"}
    with pytest.raises(SystemExit):
        _convert(counting.count_per_batch, ["nope=1"])


def test_run_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "out")
    run_job(spark, "top_words_in_range", tables("sf0.001"), out, ["k=3"])
    written = spark.read.parquet(out)
    assert as_bag(written) == as_bag(cells.top_words_in_range(spark, tables("sf0.001"), k=3))
    assert written.count() <= 3


@pytest.mark.parametrize(
    ("options", "started"),
    [([], "start_wordcount_stream"),
     (["--period-by", "processing-time"], "start_live_processing_time_job")],
)
def test_stream_starts_the_chosen_job(spark, scratch, monkeypatch, options, started):
    from tallystream import streaming
    from tallystream.streaming import launch

    calls = []

    class Query:
        def awaitTermination(self):
            calls.append("awaited")

    monkeypatch.setattr(launch, "read_broker_stream", lambda spark, **options: options["topics"])
    for name in ("start_wordcount_stream", "start_live_processing_time_job"):
        monkeypatch.setattr(
            streaming, name, lambda records, settings, name=name: calls.append(name) or Query()
        )
    main(["stream", "b:9092", "t1", "SASL_SSL", "g", "--table", scratch, "--checkpoint", scratch, *options])
    assert calls == [started, "awaited"]


def test_stream_launch_needs_four_arguments(spark, scratch):
    with pytest.raises(SystemExit):
        main(["stream", "b:9092", "t1", "SASL_SSL", "--table", scratch, "--checkpoint", scratch])


def thrift_like(site_file):
    """A store whose puts go nowhere."""
    return lambda cells: site_file


def test_stream_gets_its_store_from_the_site_file(spark, scratch, monkeypatch):
    from tallystream import streaming
    from tallystream.streaming import launch

    started = []

    class Query:
        def awaitTermination(self):
            pass

    monkeypatch.setattr(launch, "read_broker_stream", lambda spark, **options: None)
    monkeypatch.setattr(
        streaming, "start_live_processing_time_job", lambda _, settings: started.append(settings) or Query()
    )
    args = ["stream", "b:9092", "t1", "SASL_SSL", "g", "/etc/site.xml", "--checkpoint", scratch]
    options = ["--store", f"{__name__}:thrift_like", "--strict", "--period-by", "processing-time"]
    main([*args, *options])
    assert started[0].put_cells(None) == "/etc/site.xml"
    assert started[0].strict and started[0].table_path is None
    with pytest.raises(SystemExit):
        main(args)
