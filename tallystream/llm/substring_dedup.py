"""Removal of passages that already stand earlier in the corpus.

1. Each 20-word window has an anchor, the eight words in it with the smallest hash. Neighbouring
   windows mostly share theirs, so a text has about seven times fewer anchors than windows.
   Equal windows have equal anchors: a count-min sketch over the anchors tells, without
   loss, which windows may occur more than once.
2. Only those windows are grouped exactly, by a 96-bit hash, to find the document in
   which each one first occurs. Tasks keep one entry per window before the shuffle, so a
   passage that stands in a third of all documents costs one entry per task.
3. Each document drops the words of repeated windows that did not start with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.repeats import RepeatFilter, repeat_filter
from tallystream.llm.words import NO_ID, id_and_text, mix, rows, window_hashes, word_hashes

_WINDOWS_PER_FLUSH = 1 << 20
# Text bytes of one block of documents, and of the windows grouped in one go.
_BLOCK_BYTES = 4_000_000
_PRIME = (1 << 31) - 1

_OUT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("kept_text", pa.binary()),
        ("kept_sha256", pa.string()),
    ]
)


def _each(values: np.ndarray, span: int, least_or_most: np.ufunc) -> np.ndarray:
    """The least or the largest of every ``span`` consecutive values."""
    width = 1
    while 2 * width <= span:
        values = least_or_most(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return least_or_most(values[: len(values) - rest], values[rest:])


def _phrases_and_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of all short phrases, the smallest in each window, and how many a window has."""
    size = max(1, window * 2 // 5)
    span = window - size + 1
    if len(words) < window:
        return words[:0], words[:0], span
    phrases = window_hashes(words, size)
    return phrases, _each(phrases, span, np.minimum), span


def anchor_places(words: np.ndarray, window: int) -> np.ndarray:
    """One hash for each place of the text that is the anchor of a window, ties included."""
    phrases, anchors, span = _phrases_and_anchors(words, window)
    if not len(anchors):
        return phrases
    # No anchor exceeds a phrase of its window, so an anchor equals the largest one around it.
    around = _each(np.pad(anchors, span - 1), span, np.maximum)
    return phrases[phrases == around]


def likely_repeated(words: np.ndarray, window: int, shared: RepeatFilter) -> np.ndarray:
    """Places of the windows whose anchor may occur more than once."""
    _, anchors, _ = _phrases_and_anchors(words, window)
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[: len(anchors)])
    lengths = np.diff(np.append(starts, len(anchors)))
    return np.flatnonzero(np.repeat(shared(anchors[starts]), lengths))


def _block_of(doc, blocks: int):
    """Block of a document id, also for ids with a common step; for columns and arrays."""
    return (doc % _PRIME + _PRIME) % _PRIME * 2_654_435_761 % 1_000_000_007 % blocks


def _second_hash(words: np.ndarray, size: int) -> np.ndarray:
    """32 more bits per window, from other word hashes."""
    return (window_hashes(mix(words + np.uint64(1)), size) >> np.uint64(33)).astype(np.int32)


def _nested(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, with_text: bool = True
) -> DataFrame:
    """Drop every word covered by a window whose word sequence also starts earlier.

    "Earlier" is a smaller ``doc_id``, or an earlier place in the same document. Windows
    are judged on the input, not on what is left. Returns one row per input row:
    ``doc_id, n_words, n_removed, kept_text, kept_sha256`` (the kept words joined by one
    space; ``kept_text`` only ``with_text``).

    Null and empty texts have no words. Rows that share a ``doc_id`` count as one
    document's place and keep what that document keeps; a null ``doc_id`` orders last.
    Other columns of ``docs`` are not read.
    """
    shared, size = repeat_filter(
        docs, lambda text: anchor_places(word_hashes(text or b""), window), counters_per_word=1
    )
    blocks = max(1, size // _BLOCK_BYTES)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows that may be repeated, one entry each with its smallest doc_id."""

        def flush() -> pa.RecordBatch:
            key, check, doc = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.lexsort((doc, check, key))
            key, check, doc = key[order], check[order], doc[order]
            first = np.ones(len(key), dtype=bool)
            first[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
            key, check, doc = key[first], check[first], doc[first]
            bucket = (key >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
            at = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
            bounds = np.append(at, len(key))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[at].astype(np.int64)),
                    _nested(key.view(np.int64), bounds, pa.int64()),
                    _nested(check, bounds, pa.int32()),
                    _nested(doc, bounds, pa.int64()),
                ],
                ["bucket", "key", "check", "doc"],
            )

        held, n = [], 0
        for doc_id, text in rows(batches):
            words = word_hashes(text or b"")
            keys = window_hashes(words, window)
            at = likely_repeated(words, window, shared)
            if len(at):
                doc = np.full(len(at), NO_ID if doc_id is None else doc_id, dtype=np.int64)
                held.append((keys[at], _second_hash(words, window)[at], doc))
                n += len(at)
            if n >= _WINDOWS_PER_FLUSH:
                yield flush()
                held, n = [], 0
        if held:
            yield flush()

    def first_documents(group: pa.Table) -> pa.Table:
        """(document, window) for the first document of each window, by document block."""
        key, check, doc = (
            pa.chunked_array([c.flatten() for c in group[name].chunks]).to_numpy()
            for name in ("key", "check", "doc")
        )
        order = np.lexsort((doc, check, key))
        key, check, doc = key[order], check[order], doc[order]
        first = np.ones(len(key), dtype=bool)
        first[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
        key, doc = key[first], doc[first]
        block = _block_of(doc, blocks)
        order = np.lexsort((doc, block))
        key, doc, block = key[order], doc[order], block[order]
        at = np.flatnonzero(np.diff(block, prepend=-1))
        bounds = np.append(at, len(key))
        return pa.table(
            {
                "block": pa.array(block[at], pa.int64()),
                "doc": _nested(doc, bounds, pa.int64()),
                "key": _nested(key, bounds, pa.int64()),
            }
        )

    def keep(texts: pa.Table, firsts: pa.Table) -> pa.Table:
        if firsts.num_rows:
            doc, key = (
                pa.chunked_array([c.flatten() for c in firsts[name].chunks]).to_numpy()
                for name in ("doc", "key")
            )
            order = np.argsort(doc, kind="stable")
            doc, key = doc[order], key[order].view(np.uint64)
        else:
            doc, key = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        out = []
        for doc_id, text in rows(texts.select(["doc_id", "text"]).to_batches()):
            words = (text or b"").split()
            hashes = word_hashes(text or b"")
            keys = window_hashes(hashes, window)
            at = likely_repeated(hashes, window, shared)
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            if len(at):
                low, high = np.searchsorted(doc, NO_ID if doc_id is None else doc_id, "left"), 0
                high = np.searchsorted(doc, NO_ID if doc_id is None else doc_id, "right")
                own = np.isin(keys[at], key[low:high])
                first = np.zeros(len(at), dtype=bool)
                first[np.unique(keys[at], return_index=True)[1]] = True
                starts = at[~(own & first)]
                gone[starts] += 1
                gone[starts + window] -= 1
            kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
            joined = b" ".join(words if len(kept) == len(words) else [words[i] for i in kept])
            digest = hashlib.sha256(joined).hexdigest()
            out.append(
                (doc_id, len(words), len(words) - len(kept), joined if with_text else None, digest)
            )
        columns = zip(*out, strict=True)
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, _OUT, strict=True)], _OUT)

    firsts = (
        id_and_text(docs)
        .mapInArrow(repeated, "bucket long, key array<long>, check array<int>, doc array<long>")
        .groupBy("bucket")
        .applyInArrow(first_documents, "block long, doc array<long>, key array<long>")
    )
    place = _block_of(F.coalesce("doc_id", F.lit(NO_ID)), blocks)
    kept = (
        id_and_text(docs)
        .withColumn("block", place)
        .groupBy("block")
        .cogroup(firsts.groupBy("block"))
        .applyInArrow(
            keep,
            "doc_id long, n_words long, n_removed long, kept_text binary, kept_sha256 string",
        )
    )
    kept = kept.withColumn("kept_text", F.col("kept_text").cast("string"))
    return kept if with_text else kept.drop("kept_text")
