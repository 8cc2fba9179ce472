"""Schemas and readers of the stored tables next to the records.

* cells            the wide-column count table in long form, one row per cell version
* batch_ranges     the offset ledger of the live job's micro-batches
* consumer_offsets committed consumer-group positions
* topics           the topic catalog
* launches         submissions of the job with their command-line arguments

Every reader passes an explicit schema, which saves an inference pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CELLS_SCHEMA = StructType(
    [
        StructField("row_key", StringType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("value", BinaryType()),
        StructField("batch_id", LongType()),
    ]
)

BATCH_RANGES_SCHEMA = StructType(
    [
        StructField("batch_time_ms", LongType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("from_offset", LongType()),
        StructField("until_offset", LongType()),
    ]
)

CONSUMER_OFFSETS_SCHEMA = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("committed_offset", LongType()),
        StructField("commit_time", TimestampType()),
        StructField("metadata", StringType()),
    ]
)

TOPICS_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partitions", IntegerType()),
        StructField("timestamp_type", StringType()),
        StructField("cleanup_policy", StringType()),
        StructField("retention_ms", LongType()),
    ]
)

LAUNCHES_SCHEMA = StructType(
    [
        StructField("launch_id", LongType()),
        StructField("submitted_at", TimestampType()),
        StructField("deploy_mode", StringType()),
        StructField("args", ArrayType(StringType())),
        StructField("principal", StringType()),
        StructField("keytab", StringType()),
    ]
)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """A cell table: one Parquet file, or a folder with files at any depth."""
    return spark.read.schema(CELLS_SCHEMA).option("recursiveFileLookup", True).parquet(path)


def read_batch_ranges(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, BATCH_RANGES_SCHEMA)


def read_consumer_offsets(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, CONSUMER_OFFSETS_SCHEMA)


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TOPICS_SCHEMA)


def read_launches(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LAUNCHES_SCHEMA)
