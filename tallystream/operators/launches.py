"""The job's entry-point arguments: validation and topic subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import split_like_java
from tallystream.operators.joins import broadcast_if_small

# Positions of the launch arguments: brokers, topics, protocol, group, optional site file.
MIN_ARGS = 4
SITE_FILE_ARGS = 5


def _topic_set(args: str = "args"):
    return F.array_sort(F.array_distinct(split_like_java(F.get(F.col(args), 1), ",")))


def check_launches(launches: DataFrame) -> DataFrame:
    """One row per launch: accepted (at least four arguments) and the resolved settings.

    The topic list is split on commas keeping leading and inner empty names, dropping
    trailing ones, without trimming; repeats collapse and names sort by code point. The
    site file is read only with exactly five arguments.
    """
    n = F.size("args")
    accepted = n >= MIN_ARGS

    def arg(i: int):
        return F.when(accepted, F.get(F.col("args"), i))

    return launches.select(
        "launch_id",
        accepted.alias("accepted"),
        arg(0).alias("brokers"),
        F.when(accepted, _topic_set()).alias("topic_set"),
        arg(2).alias("protocol"),
        arg(3).alias("group_id"),
        F.when(n == SITE_FILE_ARGS, F.get(F.col("args"), 4)).alias("site_file"),
    )


def resolve_subscriptions(launches: DataFrame, topics: DataFrame) -> DataFrame:
    """Per accepted launch and subscribed topic: whether the catalog knows the topic
    (exact, case- and space-sensitive) and its partition count."""
    subscribed = launches.where(F.size("args") >= MIN_ARGS).select(
        "launch_id", F.explode(_topic_set()).alias("topic")
    )
    catalog = broadcast_if_small(topics.select("topic", "partitions"))
    return subscribed.join(catalog, "topic", "left").select(
        "launch_id",
        "topic",
        F.col("partitions").isNotNull().alias("known"),
        "partitions",
    )
