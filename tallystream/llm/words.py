"""Words of UTF-8 texts and rolling hashes over them, for code that runs inside tasks.

A word is a longest run of bytes other than the six ASCII white-space characters, which
is what ``bytes.split()`` returns. Hashes are 64-bit polynomials over prefix sums, so
every window of a text costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands for a null doc_id where ids are compared: it orders last.
NO_ID = (1 << 63) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
# Words hashed at a time, which bounds the memory of a very long text.
_STEP = 1 << 16

_random = np.random.default_rng(20240601)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# White space and ASCII punctuation.
_NOT_ALNUM = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = 1 << max(16, (n - 1).bit_length())
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each range of ``values``, the same wherever the range lies."""
    n = len(values)
    prefix = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, n), dtype=np.uint64, out=prefix[1:])
    return (prefix[ends] - prefix[starts]) * _power_table(_INVERSE, n)[starts]


def word_hashes(text: bytes, fold_case: bool = False, bare: bool = False) -> np.ndarray:
    """One hash per word of the text, in order.

    ``fold_case`` lower-cases A to Z; ``bare`` also ends words at ASCII punctuation.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = (_NOT_ALNUM if bare else _SPACE)[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[0::2], edges[1::2]
    codes = _FOLDED if fold_case else _CODES
    out = np.empty(len(starts), dtype=np.uint64)
    for i in range(0, len(starts), _STEP):
        a, b = starts[i : i + _STEP], ends[i : i + _STEP]
        out[i : i + _STEP] = _sums(codes[data[a[0] : b[-1]]], a - a[0], b - a[0])
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    starts = np.arange(n)
    return mix(_sums(words, starts, starts + size))


def shingle_set(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct word windows of a text, A to Z lower-cased.

    A text with fewer words than ``size`` has its whole word sequence as the only
    element; one without words has none.
    """
    words = word_hashes(text, fold_case=True) if text else np.empty(0, dtype=np.uint64)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, the text as UTF-8 bytes."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes | None]]:
    """The (doc_id, text) rows of Arrow batches, one text in memory at a time."""
    for batch in batches:
        ids = batch.column(0)
        texts = batch.column(1)
        for i in range(batch.num_rows):
            yield ids[i].as_py(), texts[i].as_py()
