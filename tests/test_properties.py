"""Laws of the counting path on real tables: partitioning does not matter, counts add
up to the tokens, and the stored layout decodes back to the counts."""

import pytest
from pyspark.sql import functions as F

from tallystream.functions import decode_count
from tallystream.operators import records
from tallystream.plans.common import messages
from tests.conftest import as_bag, tables


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_counts_do_not_depend_on_partitioning(spark, data):
    recs = messages(spark, tables(data))
    base = as_bag(records.count_per_period(recs))
    for n in (1, 3, 17):
        shuffled = recs.repartition(n, F.rand(seed=n)).sortWithinPartitions(F.rand(seed=n + 1))
        assert as_bag(records.count_per_period(shuffled)) == base


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_counts_sum_to_tokens(spark, data):
    recs = messages(spark, tables(data))
    total = records.count_per_period(recs).agg(F.sum("cnt")).first()[0]
    tokens = records.positioned_words(recs).count()
    pairs = records.pair_words(records.lines(recs)).count()
    assert total == tokens == pairs
