"""Table locations and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallystream.sources import (
    read_batch_ranges,
    read_cells,
    read_consumer_offsets,
    read_launches,
    read_records,
    read_topics,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, "messages"))


def count_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_cells(spark, table_path(tables_dir, "count_cells"))


def batch_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_batch_ranges(spark, table_path(tables_dir, "batch_ranges"))


def consumer_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_consumer_offsets(spark, table_path(tables_dir, "consumer_offsets"))


def topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topics(spark, table_path(tables_dir, "topics"))


def launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_launches(spark, table_path(tables_dir, "launches"))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A cluster must name one; only a local-mode session without it gets a new folder of
    its own, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and sc.master.startswith("local"):
            folder = tempfile.mkdtemp(prefix="tallystream-")
        if not folder:
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir to a folder every executor can reach"
            )
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir()
    return folder


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, for results that are read more than once."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, inside the shared checkpoint folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
