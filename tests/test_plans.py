"""Plan shape: built-in expressions only, filters and column pruning at the scan, and
no more shuffles than the work needs."""

import pytest

from tallystream.functions.periods import row_key_may_be_in
from tallystream.plans import cells, counting, jobs, monitoring
from tests.conftest import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_pruning_reach_the_scan(spark):
    plan = plan_of(counting.topic_source(spark, tables("sf0.001")))
    assert "PushedFilters: [In(topic" in plan
    counts = plan_of(counting.count_per_batch(spark, tables("sf0.001")))
    read_schema = counts[counts.index("ReadSchema:"):].split("\n")[0]
    assert "key:" not in read_schema and "timestampType" not in read_schema


def test_reconciling_recounts_once(spark):
    plan = plan_of(jobs.reconcile_cells_with_records(spark, tables("sf0.001")))
    # The recount is read from its checkpoint; the stored cells are the only table scanned.
    assert "explode" not in plan and "messages.parquet" not in plan


def test_row_range_filter_reaches_the_scan(spark):
    plan = plan_of(cells.scan_row_range(spark, tables("sf0.001")))
    assert "GreaterThanOrEqual(row_key" in plan and "LessThan(row_key" in plan


def test_word_count_shuffles_twice(spark):
    """One shuffle folds replayed copies, one counts (period, word) after a partial
    aggregate."""
    plan = plan_of(counting.count_per_batch(spark, tables("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_count" in plan


def test_counting_deduplicated_records_skips_the_fold(spark):
    from tallystream.operators.records import count_per_period
    from tallystream.plans import monitoring

    clean = monitoring.dedupe_replayed_records(spark, tables("sf0.001")).drop("copies")
    fast = count_per_period(clean, already_distinct=True)
    assert plan_of(fast).count("Exchange hashpartitioning") == 1
    reference = counting.count_per_batch(spark, tables("sf0.001"))
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, reference.collect()))


def test_copies_fold_map_side_and_count_once(spark):
    from tallystream.operators.records import count_per_period
    from tests.records import record_rows, records_df

    # A hot partition: one record delivered 1,000 times plus a third of all rows.
    hot = record_rows(["x y"], first_offset=7) * 1000
    rest = record_rows(["x"] * 500, partition=1) + record_rows(["y"] * 500, partition=0, first_offset=100)
    df = records_df(spark, hot + rest).repartition(4)
    counts = count_per_period(df)
    got = {r["word"]: r["cnt"] for r in counts.collect()}
    assert got == {"x": 501, "y": 501}
    plan = plan_of(counts)
    first_exchange = plan.rindex("Exchange hashpartitioning")
    below = plan[first_exchange:]
    assert "HashAggregate(keys=[" in below and "functions=[]" in below


def test_time_range_reaches_the_cell_scan(spark):
    for job in (cells.top_words_in_range, cells.word_totals_in_range, cells.empty_periods):
        plan = plan_of(job(spark, tables("sf0.001")))
        pushed = plan[plan.index("PushedFilters:"):].split("\n")[0]
        assert "GreaterThanOrEqual(row_key" in pushed, pushed


def test_text_bounds_keep_every_key_in_range(spark):
    keys = [f"{text} ms" for text in ("0", "7", "09", "10", "99", "100", "0100", "999", "1000", "12345678901234")]
    df = spark.createDataFrame([(k,) for k in keys], "row_key string")
    for start, stop in ((0, 10), (7, 100), (10, 1000), (99, 101), (None, 100), (100, None), (-5, 8), (5, 5)):
        kept = {r.row_key for r in df.where(row_key_may_be_in("row_key", start, stop)).collect()}
        times = {k: int(k[:-3]) for k in keys}
        inside = {k for k, t in times.items() if (start is None or t >= start) and (stop is None or t < stop)}
        assert inside <= kept
    # Among keys with as many digits as the bounds, the text range is exact.
    times = [1560335058000, 1560335060000, 1560335062000]
    df = spark.createDataFrame([(f"{t} ms",) for t in times], "row_key string")
    kept = df.where(row_key_may_be_in("row_key", 1560335060000, 1560335062000)).collect()
    assert [r.row_key for r in kept] == ["1560335060000 ms"]
