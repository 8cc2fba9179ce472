"""Jobs over the job's launch history: argument validation and subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators import launches as ops
from tallystream.plans.common import launches, topics

# The topic list split like the launcher does: leading and inner empty names kept,
# trailing ones dropped, '' giving one empty name.
_TOPIC_LIST = """CASE WHEN args[2] = '' THEN ['']
                   WHEN rtrim(args[2], ',') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(args[2], ','), ',') END"""


def launch_args_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every launch: accepted or not, and its resolved brokers, topics, protocol, group
    and optional site file."""
    return ops.check_launches(launches(spark, tables_dir))


LAUNCH_ARGS_CHECK_SQL = f"""
SELECT launch_id, len(args) >= 4 AS accepted,
       CASE WHEN len(args) >= 4 THEN args[1] END AS brokers,
       CASE WHEN len(args) >= 4 THEN list_sort(list_distinct({_TOPIC_LIST})) END AS topic_set,
       CASE WHEN len(args) >= 4 THEN args[3] END AS protocol,
       CASE WHEN len(args) >= 4 THEN args[4] END AS group_id,
       CASE WHEN len(args) = 5 THEN args[5] END AS site_file
FROM launches
"""


def resolve_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted launch and subscribed topic: known to the catalog or not."""
    return ops.resolve_subscriptions(launches(spark, tables_dir), topics(spark, tables_dir))


RESOLVE_SUBSCRIPTIONS_SQL = f"""
WITH subs AS (
  SELECT DISTINCT launch_id, unnest({_TOPIC_LIST}) AS topic FROM launches WHERE len(args) >= 4
)
SELECT s.launch_id, s.topic, t.topic IS NOT NULL AS known, t.partitions
FROM subs s LEFT JOIN topics t ON t.topic = s.topic
"""
