"""Starting the live job from its command-line arguments.

The arguments are the brokers, the topics, the security protocol, the consumer group and
optionally the store's site file. The job counts words per micro-batch, prints a preview,
and puts each batch as one row into a wide-column store.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallystream.operators.launches import MIN_ARGS, SITE_FILE_ARGS
from tallystream.sources import read_broker_stream
from tallystream.streaming.jobs import StreamSettings, start_live_processing_time_job

USAGE = "arguments: <brokers> <topics> <protocol> <group_id> [site_file]"


@dataclass(frozen=True)
class Launch:
    """The launch arguments. Topics are split on commas; repeats collapse."""

    brokers: str
    topics: str
    protocol: str
    group_id: str
    site_file: str | None = None

    @classmethod
    def of(cls, args: list[str]) -> Launch:
        """Fewer than four arguments are an error. Only of exactly five is the last the site file."""
        if len(args) < MIN_ARGS:
            raise ValueError(f"{len(args)} arguments given; {USAGE}")
        return cls(*args[:MIN_ARGS], args[MIN_ARGS] if len(args) == SITE_FILE_ARGS else None)

    def read(self, spark: SparkSession, max_offsets_per_trigger: int | None = None) -> DataFrame:
        """The records of the topics, from the brokers."""
        return read_broker_stream(
            spark,
            brokers=self.brokers,
            topics=self.topics,
            protocol=self.protocol,
            group_id=self.group_id,
            max_offsets_per_trigger=max_offsets_per_trigger,
        )


def start_live_store_job(
    spark: SparkSession,
    args: list[str],
    store: Callable[[str | None], Callable[[DataFrame], None]],
    settings: StreamSettings,
    read: Callable[[Launch], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the live job with its launch arguments.

    ``store(site_file)`` returns the function that puts a batch's cells into the store; it
    becomes ``settings.put_cells``. ``read(launch)`` reads the record stream, by default from
    the brokers; archived records have to be subscribed to ``launch.topics``.
    """
    launch = Launch.of(args)
    records = read(launch) if read else launch.read(spark)
    return start_live_processing_time_job(
        records, replace(settings, put_cells=store(launch.site_file))
    )
