"""The continuous word-count jobs, on Structured Streaming."""

from tallystream.streaming.jobs import (
    StreamSettings,
    start_live_processing_time_job,
    start_untimed_records,
    start_watermarked_counts,
    start_wordcount_stream,
)
from tallystream.streaming.launch import Launch, start_live_store_job
from tallystream.streaming.timing import batch_timing, keep_progress

__all__ = [
    "Launch",
    "StreamSettings",
    "batch_timing",
    "keep_progress",
    "start_live_processing_time_job",
    "start_live_store_job",
    "start_untimed_records",
    "start_watermarked_counts",
    "start_wordcount_stream",
]
