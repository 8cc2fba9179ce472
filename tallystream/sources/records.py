"""Broker records: the fixed seven-column schema of Spark's Kafka source.

Records can come from a live broker (``read_broker_stream``) or from archived files of
the same schema (``read_records`` for batch jobs, ``read_record_stream`` for a file
stream), so every transform downstream works on either.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORDS_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORDS_SCHEMA.fields]


def parse_topic_list(topics: str) -> list[str]:
    """The topic set of a comma-separated list, as the job's launcher splits it.

    Leading and inner empty names are kept, trailing empty names dropped (``''`` is one
    empty name); nothing is trimmed, so ``' notes'`` and ``'notes'`` differ; repeats
    collapse. The result is sorted so that plans built from it are stable.
    """
    items = topics.split(",")
    if topics != "":
        while items and items[-1] == "":
            items.pop()
    return sorted(set(items))


def subscribe(records: DataFrame, topics: str | list[str]) -> DataFrame:
    """Records of the subscribed topics only; all topics and partitions pool together."""
    names = parse_topic_list(topics) if isinstance(topics, str) else sorted(set(topics))
    return records.where(F.col("topic").isin(names))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Archived records as a batch DataFrame, read with the fixed schema."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(path)


def read_record_stream(
    spark: SparkSession,
    path: str,
    topics: str | list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Archived record files as a stream, one micro-batch per new file (or per group of
    files).

    ``path`` is a directory of Parquet files, or one Parquet file, which is streamed from
    its folder with a name filter. Files are taken in modification-time order.
    """
    reader = spark.readStream.schema(RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_directory(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(path)
    return subscribe(stream, topics) if topics is not None else stream


def broker_source_options(
    brokers: str,
    topics: str,
    protocol: str,
    group_id: str,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for the job's four launch arguments.

    The topic list is deduplicated the way the launcher does it. Progress is kept in the
    query's checkpoint; the group id is still passed so brokers attribute the reads.
    """
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(parse_topic_list(topics)),
        "kafka.security.protocol": protocol,
        "kafka.sasl.kerberos.service.name": "kafka",
        "kafka.group.id": group_id,
        "startingOffsets": starting_offsets or "latest",
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_broker_stream(spark: SparkSession, **source_options) -> DataFrame:
    """Records from a live broker through Spark's Kafka source.

    Needs the ``spark-sql-kafka`` package on the classpath; the options come from
    :func:`broker_source_options`. The seven columns match :data:`RECORDS_SCHEMA`.
    """
    options = broker_source_options(**source_options)
    return spark.readStream.format("kafka").options(**options).load().select(*RECORD_COLUMNS)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
