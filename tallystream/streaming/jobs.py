"""Streaming word-count jobs.

``start_wordcount_stream`` is the main job: records -> distinct records -> words ->
counts per 2-second record-time period -> preview + upsert into the cell table, one
table version per micro-batch. A period's records may arrive over several micro-batches,
so the counts are a streaming aggregation in update mode: each batch emits the new
totals of the (period, word) pairs it touched, and the upsert replaces those cells.
Progress and state live in the checkpoint. A batch replayed after a failure puts the same
cells again, and other writers can share the table. With
``StreamSettings.allowed_lateness`` the job closes periods behind a watermark and its
state stays bounded.

``start_watermarked_counts`` is the event-time variant: a watermark closes each period
after the allowed delay, records of a closed period are dropped, and each period is
emitted once, finished, in append mode; state stays bounded. A watermark can't place
records without a time; ``start_untimed_records`` keeps them in a table of their own.

``start_live_processing_time_job`` keys each micro-batch by the time it ran and ignores
record times; counts restart in every batch.

Each batch's cells go to a cell table, a wide-column store, or both (``StreamSettings``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream import PERIOD_MS
from tallystream.functions import period_end_ms, utf8_text, words
from tallystream.operators.layout import encode_cells
from tallystream.operators.records import RECORD_KEY, count_words
from tallystream.sinks.cell_table import CellTable
from tallystream.streaming.replays import drop_replays

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_FILES = (
    "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
)


@dataclass
class StreamSettings:
    """Where a streaming job keeps its output and progress, and how it triggers.

    ``trigger`` is ``"available_now"`` (drain what exists, then stop) or a processing
    interval such as ``"2 seconds"``. ``allowed_lateness`` (for example ``"15 minutes"``)
    bounds the job's state: replayed copies are remembered, and a period's counts kept
    open, only until the record-time watermark passes them; records arriving later are
    dropped, and records without a time are left to ``start_untimed_records``. Without it
    every period stays open, and replayed copies are told by the ranges of offsets read so
    far: exact for the life of the query, with state that grows with periods and offset gaps.
    ``preview_rows`` is the number of counts printed per batch.
    ``table_path`` is the cell table; None for a job that only puts cells into a store.
    ``put_cells(cells)`` puts a batch's cells into a wide-column store, for example
    ``functools.partial(write_cells_to_store, client_factory=...)``. A replayed batch puts
    the same cells again, and a batch without words puts none. With ``strict`` a record
    with a null value stops the job; otherwise it has no words.
    ``on_batch(counts, epoch_id)`` runs after a batch is stored, for example to commit
    source positions or report metrics; if it raises, the query stops and a restart
    replays that batch.
    """

    table_path: str | None
    checkpoint_path: str
    trigger: str = "available_now"
    allowed_lateness: str | None = None
    preview_rows: int = 10
    state_store: str | None = ROCKSDB_PROVIDER
    on_batch: Callable[[DataFrame, int], None] | None = None
    put_cells: Callable[[DataFrame], None] | None = None
    strict: bool = False


def _trigger(writer, trigger: str):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _use_state_store(records: DataFrame, settings: StreamSettings) -> None:
    spark = records.sparkSession
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, "") or ""
    if settings.state_store and (current == "" or current.endswith("HDFSBackedStateStoreProvider")):
        spark.conf.set(key, settings.state_store)


def _use_checkpoint_files(spark: SparkSession, path: str) -> None:
    """Let checkpoints on a local disk be written through Spark's plain file manager.

    Its default one starts several processes for each file there, which takes longer than
    a small micro-batch's counting; a local rename is atomic with either. Other file systems
    keep the default, and a manager that the session names is left alone.
    """
    if spark.conf.get(FILE_MANAGER, LOCAL_FILES) != LOCAL_FILES:
        return
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    if folder.getFileSystem(hadoop).getUri().getScheme() == "file":
        spark.conf.set(FILE_MANAGER, LOCAL_FILES)
    else:
        spark.conf.unset(FILE_MANAGER)


def print_preview(counts: DataFrame, batch_label: str, rows: int) -> None:
    """Print the batch label and its first ``rows`` counts in (period, word) order."""
    if rows <= 0:
        return
    sample = counts.orderBy("batch_time_ms", "word").limit(rows).collect()
    print(f"-------------------------------------------\nBatch: {batch_label}")
    for r in sample:
        print(f"({r['batch_time_ms']} ms, {r['word']!r}, {r['cnt']})")


def _store_counts(spark: SparkSession, settings: StreamSettings):
    """The function that previews and stores the counts of one micro-batch."""
    table = CellTable(spark, settings.table_path) if settings.table_path else None

    def store(counts: DataFrame, epoch_id: int) -> None:
        # Cached, because the preview and each store read the batch's counts.
        counts = counts.persist()
        try:
            print_preview(counts, str(epoch_id), settings.preview_rows)
            # Computes every partition, which the stream's state needs, whatever is stored.
            if counts.count():
                cells = encode_cells(counts)
                if table:
                    table.upsert(cells)
                if settings.put_cells:
                    settings.put_cells(cells)
            if settings.on_batch is not None:
                settings.on_batch(counts, epoch_id)
        finally:
            counts.unpersist()

    return store


def _value(settings: StreamSettings) -> Column:
    """The record's value; in a strict job a null one is an error."""
    if not settings.strict:
        return F.col("value")
    return F.coalesce("value", F.raise_error(F.lit("NULL_VALUE: a record has no value")))


def _has_time() -> Column:
    """True for records that a watermark can place: it starts at the epoch."""
    return F.coalesce(F.unix_micros("timestamp") > 0, F.lit(False))


def start_untimed_records(
    records: DataFrame, output_path: str, checkpoint_path: str, trigger: str = "available_now"
) -> StreamingQuery:
    """Append the records without a time, unchanged, to a Parquet table.

    The jobs with a watermark leave out exactly these. Counted from this table
    (``operators.records.count_per_period``) they complete those jobs' results.
    """
    writer = (
        records.where(~_has_time())
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, trigger).start()


def start_wordcount_stream(
    records: DataFrame, settings: StreamSettings, period_ms: int = PERIOD_MS
) -> StreamingQuery:
    """Start the record-time job over a streaming DataFrame of records.

    Subscribe the stream to its topics first (``sources.read_record_stream`` or
    ``sources.read_broker_stream`` do it).
    """
    _use_state_store(records, settings)
    _use_checkpoint_files(records.sparkSession, settings.checkpoint_path)
    if settings.allowed_lateness is None:
        distinct = drop_replays(records.select(*RECORD_KEY, "value", "timestamp"))
        tokens = distinct.select(
            period_end_ms(F.unix_millis("timestamp"), period_ms).alias("batch_time_ms"),
            F.explode(words(utf8_text(_value(settings)))).alias("word"),
        )
        counts = count_words(tokens, "batch_time_ms")
    else:
        # Group on the window itself so the watermark can close periods and evict them.
        timed = records.where(_has_time()).withWatermark("timestamp", settings.allowed_lateness)
        distinct = timed.dropDuplicatesWithinWatermark(RECORD_KEY)
        text = utf8_text(_value(settings))
        tokens = distinct.select("timestamp", F.explode(words(text)).alias("word"))
        period = F.window("timestamp", f"{period_ms} milliseconds")
        counts = (
            tokens.groupBy(period.alias("period"), "word")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.unix_millis(F.col("period.end")).alias("batch_time_ms"), "word", "cnt")
        )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", settings.checkpoint_path)
        .foreachBatch(_store_counts(records.sparkSession, settings))
    )
    return _trigger(writer, settings.trigger).start()


def start_watermarked_counts(
    records: DataFrame,
    output_path: str,
    checkpoint_path: str,
    delay: str = "2 seconds",
    period: str = "2 seconds",
    trigger: str = "available_now",
) -> StreamingQuery:
    """Event-time counts per period with a watermark, appended to Parquet as
    ``(batch_time_ms, word, cnt)`` once each period closes.

    A record whose period closed before it arrived is dropped. Grouping is on the
    ``window`` column itself (not a number derived from it), which is what lets the
    watermark evict finished periods from state.
    """
    timed = records.where(_has_time()).withWatermark("timestamp", delay)
    timed = timed.dropDuplicatesWithinWatermark(RECORD_KEY)
    tokens = timed.select(
        "timestamp", F.explode(words(utf8_text("value"))).alias("word")
    )
    counts = tokens.groupBy(F.window("timestamp", period), "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    out = counts.select(
        F.unix_millis(F.col("window.end")).alias("batch_time_ms"), "word", "cnt"
    )
    writer = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, trigger).start()


def start_live_processing_time_job(records: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Counts keyed by the time each micro-batch runs; record times are ignored and
    counts restart in every batch. A record delivered twice counts twice, whether or not
    its copies meet in one batch.

    The batch time is stamped with ``current_timestamp()`` on the stream itself: Spark
    fixes it per micro-batch and records it in the checkpoint, so a replayed batch gets
    the same row key. It is not rounded, so two quick batches never share a key.
    """
    stamped = records.withColumn("_batch_time", F.current_timestamp())
    store_counts = _store_counts(records.sparkSession, settings)

    def store(batch: DataFrame, epoch_id: int) -> None:
        tokens = batch.select(
            F.unix_millis("_batch_time").alias("batch_time_ms"),
            F.explode(words(utf8_text(_value(settings)))).alias("word"),
        )
        store_counts(count_words(tokens, "batch_time_ms"), epoch_id)

    writer = stamped.writeStream.option(
        "checkpointLocation", settings.checkpoint_path
    ).foreachBatch(store)
    return _trigger(writer, settings.trigger).start()
