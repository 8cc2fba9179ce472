"""Join sizing and shared work folders."""

from tallystream.operators.joins import broadcast_if_small
from tallystream.plans.common import shared_folder, work_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_row_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        joined = big.join(broadcast_if_small(small, max_rows=10), "k")
        assert "BroadcastHashJoin" in plan_of(joined)
        too_big = big.join(broadcast_if_small(small, max_rows=9), "k")
        assert "BroadcastHashJoin" not in plan_of(too_big)
        assert too_big.count() == joined.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_work_dirs_are_new_and_inside_the_shared_folder(spark):
    root = shared_folder(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
