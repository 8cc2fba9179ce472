"""Sketch-based summaries: each aggregates with fixed-size, mergeable partial states,
so map tasks combine before the shuffle and no group is ever materialised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01
# Items the frequent-items sketch tracks; its error bound is a few occurrences per
# tracked slot of the total, far below a tenth of a percent of all words.
TRACKED_ITEMS = 100_000
# Tasks that merge sketches, stage by stage.
MERGE_STAGES = (1024, 32, 1)
# Rank accuracy of percentile sketches: the rank error is at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_per(word_df: DataFrame, key: str = "batch_time_ms") -> DataFrame:
    """``(key, distinct_words)``: HyperLogLog++ estimate of distinct words per key."""
    return word_df.groupBy(key).agg(
        F.approx_count_distinct("word", rsd=DISTINCT_RSD).cast("double").alias("distinct_words")
    )


def heavy_hitters(word_df: DataFrame, fraction: float = 0.01) -> DataFrame:
    """``(word, est_count)``: words estimated above ``fraction`` of all occurrences.

    Each map task sends one frequent-items sketch and its number of words. They are merged in
    stages, so no task receives the sketches of all others. Only the candidates above the
    threshold (at most ``1 / fraction`` of them, with a little margin for estimate error)
    are reported.
    """
    max_reported = int(2 / fraction) + 1
    task = F.pmod(F.spark_partition_id(), F.lit(MERGE_STAGES[0]))
    summary = (
        word_df.select("word", task.alias("task"))
        .groupBy("task")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.expr(f"approx_top_k_accumulate(word, {TRACKED_ITEMS})").alias("sketch"),
        )
    )
    for tasks in MERGE_STAGES[1:]:
        summary = summary.groupBy(F.pmod("task", F.lit(tasks)).alias("task")).agg(
            F.sum("n").alias("n"),
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_ITEMS})").alias("sketch"),
        )
    summary = summary.select("n", F.expr(f"approx_top_k_estimate(sketch, {max_reported})").alias("top"))
    # The cut sits halfway between the must-report and must-not-report levels (1.0 and
    # 0.9 of the fraction), so a sketch error below 0.05 of it cannot misplace a word.
    cut = 0.95 * fraction
    return (
        summary.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") > F.col("n") * F.lit(cut))
        .select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("est_count"))
    )


def percentiles(values: DataFrame, column: str, quantiles: list[float]) -> DataFrame:
    """One row with the approximate ``quantiles`` of ``column``, one column each."""
    sketch = F.percentile_approx(column, quantiles, PERCENTILE_ACCURACY).alias("q")
    out = values.agg(sketch)
    return out.select(
        *[
            F.col("q")[i].cast("bigint").alias(f"p{round(q * 100)}_ms")
            for i, q in enumerate(quantiles)
        ]
    )
