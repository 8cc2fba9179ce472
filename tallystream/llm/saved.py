"""Intermediate results written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallystream.plans.common import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new shared folder and read it back.

    Later steps then survive lost executors without computing ``df`` again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
