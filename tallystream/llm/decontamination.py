"""Documents that hold passages of test items, also edited ones.

1. The test items' three-word sequences are looked up in every document.
2. A document and an item that share a sequence, however common, are aligned around it word
   by word (Smith-Waterman). The score is the share of the item that the best local alignment
   recovers, less its changes. Passages that lack too many of the item's words to reach the
   least score are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.words import id_and_text, rows, window_hashes, word_hashes

_SEED = 3
_MATCH, _CHANGE, _GAP = 2, 1, 1
# Items looked up in one pass over the documents.
ITEMS_PER_PASS = 50_000


def _item_words(text: bytes | None) -> np.ndarray:
    return word_hashes(text or b"", fold_case=True, bare=True)


def alignment_scores(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of ``item`` with each row of ``passages``, from 0 to 1.

    A word in common adds 2, a changed, added or missing word takes 1; the item itself has 1.
    """
    slope = _GAP * np.arange(passages.shape[1] + 1)
    row = np.zeros((len(passages), passages.shape[1] + 1), dtype=np.int32)
    best = np.zeros(len(passages), dtype=np.int32)
    for word in item:
        step = np.where(passages == word, _MATCH, -_CHANGE)
        new = np.maximum(row - _GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + step)
        # Missing words of the item, for all places of a row at once.
        row = np.maximum.accumulate(new + slope, axis=1) - slope
        best = np.maximum(best, row.max(axis=1))
    return best / (_MATCH * len(item))


def highest_possible(item: np.ndarray, passage: np.ndarray) -> float:
    """A score that no alignment of ``item`` with ``passage`` can exceed.

    Each of the item's words that the passage lacks costs a change or a gap, unless it lies
    outside the aligned part.
    """
    gains = np.where(np.isin(item, passage), _MATCH, -min(_CHANGE, _GAP))
    sums = np.concatenate(([0], np.cumsum(gains)))
    return float((sums - np.minimum.accumulate(sums)).max()) / (_MATCH * len(item))


def _passages(words: np.ndarray, starts: np.ndarray, length: int, least: float) -> np.ndarray:
    """Stretches of ``words`` that cover an item laid at each of ``starts``.

    They leave room on both sides for all the words that a copy scoring ``least`` can have added.
    """
    step = max(1, length // 2)
    added = int(_MATCH * length * (1 - least) / _GAP)
    at = np.unique(starts // step) * step - added
    places = at[:, None] + np.arange(length + step + 2 * added)
    inside = (places >= 0) & (places < len(words))
    return np.where(inside, words[np.clip(places, 0, len(words) - 1)], np.uint64(0))


def _best_score(item: np.ndarray, words: np.ndarray, starts: np.ndarray, least: float) -> float:
    """Best score of ``item`` laid at any of ``starts``; 0 if none can reach ``least``."""
    passages = _passages(words, starts, len(item), least)
    passages = passages[[highest_possible(item, passage) >= least for passage in passages]]
    return max(
        (
            float(alignment_scores(item, passages[k : k + 256]).max())
            for k in range(0, len(passages), 256)
        ),
        default=0.0,
    )


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score`` for each document and test item aligned at ``least``.

    Only alignments with three words in a row in common are looked for: a copy in which every
    second or third word is changed isn't found.
    Items are taken in passes of bounded size, each against all documents.

    Words end at white space and ASCII punctuation, A to Z lower-cased. Null texts, and
    items of fewer than three words, match nothing; repeated rows give a result each, and
    items that share an ``item_id`` are told apart by their text. A null ``doc_id`` is kept.
    Other columns are not read.
    """
    spark = docs.sparkSession
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    passes = -(-items.count() // ITEMS_PER_PASS)
    found = None
    for k in range(passes):
        part = items if passes == 1 else items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k
        )
        one = _leaks_of(docs, [(r.item_id, bytes(r.text or b"")) for r in part.collect()], least)
        found = one if found is None else found.union(one)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, score double")
    return found


def _leaks_of(docs: DataFrame, items: list[tuple[int, bytes]], least: float) -> DataFrame:
    context = docs.sparkSession.sparkContext
    words = [_item_words(text) for _, text in items]
    seeds = [window_hashes(w, _SEED) for w in words]
    lengths = [len(own) for own in seeds]
    every = np.concatenate([*seeds, np.empty(0, np.uint64)])
    order = np.argsort(every, kind="stable")
    # Each distinct sequence, where its holders begin, and for each holder the item and the place.
    among, first = np.unique(every[order], return_index=True)
    first = np.append(first, len(every))
    holders = np.repeat(np.arange(len(items)), lengths)[order]
    offsets = np.concatenate([*map(np.arange, lengths), np.empty(0, np.int64)])[order]
    shared = context.broadcast((among, first, holders, offsets, words, [i for i, _ in items]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        among, first, holders, offsets, item_words, names = shared.value
        for batch in batches:
            out = []
            for doc_id, text in rows(iter([batch])):
                own = _item_words(text)
                windows = window_hashes(own, _SEED)
                if not len(among) or not len(windows):
                    continue
                at = np.minimum(np.searchsorted(among, windows), len(among) - 1)
                places = np.flatnonzero(among[at] == windows)
                if not len(places):
                    continue
                begin = first[at[places]]
                n = first[at[places] + 1] - begin
                held = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
                starts = np.repeat(places, n) - offsets[held]
                by_item = np.argsort(holders[held], kind="stable")
                found, cuts = np.unique(holders[held][by_item], return_index=True)
                for item, own_starts in zip(
                    found.tolist(), np.split(starts[by_item], cuts[1:]), strict=True
                ):
                    score = _best_score(item_words[item], own, own_starts, least)
                    if score >= least:
                        out.append((doc_id, names[item], score))
            columns = zip(*out, strict=True) if out else ([], [], [])
            kinds = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "item_id", "score"],
            )

    return id_and_text(docs).mapInArrow(align, "doc_id long, item_id long, score double")
