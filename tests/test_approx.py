"""Approximate jobs stay within their stated error of the exact answer."""

import math

import pytest
from pyspark.sql import functions as F
from tallystream.plans import counting
from tests.conftest import tables


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distinct_words_within_five_percent(spark, data):
    est = {r[0]: r[1] for r in counting.approx_distinct_words_per_period(spark, tables(data)).collect()}
    exact = {
        r[0]: r[1]
        for r in counting.count_per_batch(spark, tables(data)).groupBy("batch_time_ms").count().collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data):
    got = {r["word"]: r["est_count"] for r in counting.approx_top_words(spark, tables(data)).collect()}
    exact = {
        r["word"]: r["c"]
        for r in counting.count_per_batch(spark, tables(data)).groupBy("word").agg(F.sum("cnt").alias("c")).collect()
    }
    n = sum(exact.values())
    must = {w for w, c in exact.items() if c > 0.01 * n}
    assert must <= got.keys()
    assert all(exact[w] >= 0.009 * n for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.001 * n for w in got)
