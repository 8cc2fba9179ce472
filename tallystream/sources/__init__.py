"""Readers for broker records (files or a live broker) and the stored tables."""

from tallystream.sources.records import (
    RECORDS_SCHEMA,
    broker_source_options,
    parse_topic_list,
    read_broker_stream,
    read_record_stream,
    read_records,
    subscribe,
)
from tallystream.sources.tables import (
    BATCH_RANGES_SCHEMA,
    CELLS_SCHEMA,
    CONSUMER_OFFSETS_SCHEMA,
    LAUNCHES_SCHEMA,
    TOPICS_SCHEMA,
    read_batch_ranges,
    read_cells,
    read_consumer_offsets,
    read_launches,
    read_table,
    read_topics,
)

__all__ = [
    "BATCH_RANGES_SCHEMA",
    "CELLS_SCHEMA",
    "CONSUMER_OFFSETS_SCHEMA",
    "LAUNCHES_SCHEMA",
    "RECORDS_SCHEMA",
    "TOPICS_SCHEMA",
    "broker_source_options",
    "parse_topic_list",
    "read_batch_ranges",
    "read_broker_stream",
    "read_cells",
    "read_consumer_offsets",
    "read_launches",
    "read_record_stream",
    "read_records",
    "read_table",
    "read_topics",
    "subscribe",
]
