"""Count-min sketch that tells which hashed items occur at least twice in a corpus.

Every task sketches its own rows and writes the sketch as short deltas between the
counters it touched, about one byte for each item. The partition sketches are merged one
range of counters at a time, and only one bit per counter is kept: "two or more". These
bits go from the shared folder to the executors as files, never through the driver's memory.
A count-min estimate is never too low, so no repeated item is missed; an item seen once
can be reported as repeated, and callers group what is reported exactly.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.saved import saved
from tallystream.llm.words import id_and_text, rows

# Odd multipliers; each gives one row of the sketch.
_ROWS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_RANGE_BITS = 22
# Counters per item in one sketch; deltas of about this size fit a byte.
_SPREAD = 128


class RepeatFilter:
    """The merged sketch: for each level one bit per counter, set where the count reaches it.

    ``files`` names the files, added to the Spark context, that hold the bits. A task reads
    them when it first asks; the filter itself is a few names.
    """

    def __init__(self, bits: int, levels: int, files: list[str]):
        self.bits = bits
        self.levels = levels
        self.files = files

    @cached_property
    def table(self) -> np.ndarray:
        span = min(self.bits, _RANGE_BITS)
        ranges = len(_ROWS) << (self.bits - span)
        table = np.zeros((self.levels, ranges, (1 << span) // 8), dtype=np.uint8)
        for name in self.files:
            with pq.ParquetFile(SparkFiles.get(name)) as file:
                for batch in file.iter_batches(batch_size=8):
                    for part, data in zip(*batch.columns, strict=True):
                        own = np.frombuffer(data.as_buffer(), dtype=np.uint8)
                        table[:, part.as_py()] = own.reshape(self.levels, -1)
        return table.reshape(self.levels, len(_ROWS), -1)

    def __call__(self, items: np.ndarray) -> np.ndarray:
        """How many of the levels each item may reach; with one level, whether it may."""
        reached = np.zeros(len(items), dtype=np.uint8)
        for level in self.table:
            found = np.ones(len(items), dtype=bool)
            for row, multiplier in zip(level, _ROWS, strict=True):
                at = (items * np.uint64(multiplier)) >> np.uint64(64 - self.bits)
                byte = row[at >> np.uint64(3)]
                found &= (byte >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            reached += found
        return reached if len(self.table) > 1 else reached.astype(bool)


def encode_counters(at: np.ndarray) -> bytes:
    """Sorted counter numbers as deltas of one byte each; 255 stands for "255 and on"."""
    delta = np.diff(at, prepend=0)
    carry = delta // 255
    out = np.full(int(carry.sum()) + len(at), 255, dtype=np.uint8)
    out[np.cumsum(carry + 1) - 1] = delta % 255
    return out.tobytes()


def decode_counters(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, dtype=np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255]


def _sketch(items: np.ndarray, bits: int, least: int) -> Iterator[tuple[int, bytes]]:
    """(range of counters, encoded counters); a counter stands once per hit, up to ``least``."""
    span = min(bits, _RANGE_BITS)
    for row, multiplier in enumerate(_ROWS):
        at = np.sort((items * np.uint64(multiplier)) >> np.uint64(64 - bits)).astype(np.int64)
        if len(at) > least:
            at = at[np.concatenate([np.ones(least, dtype=bool), at[least:] != at[:-least]])]
        bounds = np.searchsorted(at, np.arange(0, (1 << bits) + 1, 1 << span))
        for part in np.flatnonzero(np.diff(bounds)):
            own = at[bounds[part] : bounds[part + 1]] - (int(part) << span)
            yield (row << (bits - span)) + int(part), encode_counters(own)


def repeat_filter(
    docs: DataFrame,
    items_of: Callable[[bytes | None], np.ndarray],
    counters_per_word: float = 4,
    levels: tuple[int, ...] = (2,),
    max_bits: int = 29,
) -> tuple[RepeatFilter, int]:
    """Sketch ``items_of(text)`` over all documents.

    Returns the ``RepeatFilter``, which tells how many of the ascending ``levels``
    (numbers of occurrences, at most 65,535) an item reaches, and the bytes of text read.
    Each of the sketch's two rows has up to ``counters_per_word`` counters for a word of the
    corpus, at most ``2**max_bits``, so every task reads at most ``2**max_bits / 4`` bytes
    (128 MB) for each level. More than about ``2**max_bits`` items fill it: results stay the
    same, and more items that occur once reach the exact grouping.
    """
    least = max(levels)
    spark = docs.sparkSession
    source = id_and_text(docs)
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max_bits, max(12, int(size * counters_per_word * 0.15).bit_length()))
    span = min(bits, _RANGE_BITS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            parts, data = zip(*_sketch(np.concatenate(held), bits, least), strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), pa.array(data, pa.binary())], ["part", "data"]
            )

        held, n = [], 0
        for _, text in rows(batches):
            items = items_of(text)
            if len(items):
                held.append(items)
                n += len(items)
            if n >= max(1 << 16, (1 << bits) // _SPREAD):
                yield flush()
                held, n = [], 0
        if held:
            yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def full() -> pa.RecordBatch:
            reached = [np.packbits(counts >= level, bitorder="little") for level in levels]
            packed = np.concatenate(reached).tobytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([packed], pa.binary())], ["part", "data"]
            )

        part, counts = None, np.zeros(1 << span, dtype=np.uint16)
        for batch in batches:
            for key, data in zip(batch.column(0), batch.column(1), strict=True):
                if key.as_py() != part:
                    if part is not None:
                        yield full()
                    part = key.as_py()
                    counts[:] = 0
                at = decode_counters(data.as_py())
                starts = np.flatnonzero(np.diff(at, prepend=-1))
                hits = np.diff(starts, append=len(at))
                own = at[starts]
                counts[own] = np.minimum(counts[own] + hits, least)
        if part is not None:
            yield full()

    schema = "part int, data binary"
    merged = (
        source.mapInArrow(sketch, schema)
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(merge, schema)
    )
    files = saved(merged, "sketch").inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return RepeatFilter(bits, len(levels), [posixpath.basename(file) for file in files]), size
