"""Words whose count jumps from one period to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream import PERIOD_MS

# Periods in one stretch of a word's series, besides those looked back on.
STRETCH = 1024


def word_spikes(
    counts: DataFrame,
    periods: int = 30,
    least: int = 10,
    times: int = 5,
    period_ms: int = PERIOD_MS,
    stretch: int = STRETCH,
) -> DataFrame:
    """``batch_time_ms, word, cnt, before, topic, topic_cnt`` of every spike.

    ``counts`` has one row per ``batch_time_ms``, ``topic`` and ``word``. A word spikes where it
    occurs ``least`` times or more over all topics, and at least ``times`` as often as on
    average in the ``periods`` before; a period without the word counts 0. ``topic`` is the
    one with most of the occurrences, of equals the first by name.

    The series of a word that is always frequent isn't one task's work: it is cut into
    stretches of time, and the periods that the next stretch looks back on are sent there, too.
    """
    pooled = counts.groupBy("word", "batch_time_ms").agg(
        F.sum("cnt").alias("cnt"),
        F.min(F.struct((-F.col("cnt")).alias("less"), "topic")).alias("most"),
    )
    time, width, reach = F.col("batch_time_ms"), stretch * period_ms, periods * period_ms
    own = F.floor(time / width)
    sent = pooled.withColumn("own", own).withColumn(
        "stretch", F.explode(F.sequence(own, F.floor((time + reach) / width)))
    )
    earlier = Window.partitionBy("word", "stretch").orderBy("batch_time_ms").rangeBetween(-reach, -1)
    before = F.coalesce(F.sum("cnt").over(earlier), F.lit(0))
    return (
        sent.withColumn("before", before)
        .where((F.col("own") == F.col("stretch")) & (F.col("cnt") >= least))
        .where(periods * F.col("cnt") >= times * F.col("before"))
        .select(
            "batch_time_ms",
            "word",
            "cnt",
            "before",
            "most.topic",
            (-F.col("most.less")).alias("topic_cnt"),
        )
    )
