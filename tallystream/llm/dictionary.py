"""One dictionary of words for a whole corpus, and texts stored as word numbers.

Tasks number the words of a bounded stretch of text (a shard) on their own and write the
numbers with the shard's word list, cut into parts by a hash of the word. One task then
reads a part of all shards, gives each word its number for the whole corpus, and sends
the numbers back. A word thus costs a few bytes for each shard that holds it, however often
it occurs.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.saved import saved

# Bytes of text in one shard, besides the text that ends it.
SHARD_BYTES = 4 << 20
# Bytes of text for one part of the dictionary.
PART_BYTES = 4 << 20
RUNS = pa.list_(pa.struct([("part", pa.int32()), ("words", pa.binary()), ("counts", pa.binary())]))
RUNS_TYPE = "array<struct<part: int, words: binary, counts: binary>>"


class OwnNumbers(dict):
    """Numbers words in the order in which they are looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def pack(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on in as many bytes each as the largest needs, which come first.

    The lowest bytes of all numbers stand together, then the next ones, so they compress.
    """
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + planes.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given, as 64-bit ones."""
    width = data[0]
    planes = np.frombuffer(data, dtype=np.uint8, offset=1).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :width] = planes.T
    return out.view("<i8").ravel()


def dictionary_parts(docs: DataFrame) -> int:
    """How many parts a dictionary of ``text`` needs, so that one fits a task's memory."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return size // PART_BYTES + 1


def word_runs(numbers: OwnNumbers, counts: np.ndarray, parts: int) -> tuple[np.ndarray, list[dict]]:
    """(new number of each own number, the words by part): the new ones follow the runs' order."""
    words = list(numbers)
    part = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % parts
    order = np.argsort(part, kind="stable")
    new = np.empty(len(words), dtype=np.int64)
    new[order] = np.arange(len(words))
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    runs = [
        {
            "part": i,
            "words": b" ".join([words[k] for k in order[bounds[i] : bounds[i + 1]].tolist()]),
            "counts": pack(counts[order[bounds[i] : bounds[i + 1]]]),
        }
        for i in np.flatnonzero(np.diff(bounds)).tolist()
    ]
    return new, runs


def number_words(
    shards: DataFrame, parts: int, least: int = 1, very_often: int | None = None
) -> DataFrame:
    """Corpus-wide numbers of the words in the ``runs`` of ``shards``, written once.

    ``shard, part, terms`` has the packed numbers of a run; words that occur fewer than
    ``least`` times in their ``corpus`` have 0. Rows without a ``shard`` are the dictionary:
    ``corpus`` and ``entries`` (``term, word, n``) of the words that have a number, left out
    where ``least`` is 1. Numbers start at 2 and are even, or odd for words that occur more than
    ``very_often``; few numbers are left out.
    """

    def number(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        runs = [
            (corpus, words.split(b" "), counts)
            for corpus, words, counts in zip(
                *(table[c].to_pylist() for c in ("corpus", "words", "counts")), strict=True
            )
        ]
        totals: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
        for corpus, words, counts in runs:
            total = totals[corpus]
            for word, n in zip(words, unpack(counts).tolist(), strict=True):
                total[word] += n
        terms, first, entries = {}, 0, []
        for corpus, total in totals.items():
            usual = [word for word, n in total.items() if n >= least]
            terms[corpus] = {
                word: 2 * (1 + part + parts * i) + (very_often is not None and total[word] > very_often)
                for i, word in enumerate(usual, first)
            }
            first += len(usual)
            if least > 1:
                entries.append([{"term": t, "word": w, "n": total[w]} for w, t in terms[corpus].items()])
        packed = [
            pack(np.fromiter((terms[corpus].get(w, 0) for w in words), np.int64, len(words)))
            for corpus, words, _ in runs
        ]
        listed = list(totals) if least > 1 else []
        entry = pa.struct([("term", pa.int64()), ("word", pa.binary()), ("n", pa.int64())])
        return pa.table(
            {
                "shard": pa.array(table["shard"].to_pylist() + [None] * len(listed), pa.int64()),
                "corpus": pa.array(table["corpus"].to_pylist() + listed, pa.string()),
                "part": pa.array([part] * (len(runs) + len(listed)), pa.int32()),
                "terms": pa.array(packed + [None] * len(listed), pa.binary()),
                "entries": pa.array([None] * len(runs) + entries, pa.list_(entry)),
            }
        )

    schema = (
        "shard long, corpus string, part int, terms binary, "
        "entries array<struct<term: long, word: binary, n: long>>"
    )
    runs = shards.select("shard", "corpus", F.inline("runs"))
    return saved(runs.groupBy("part").applyInArrow(number, schema), "word-numbers")


def with_terms(shards: DataFrame, numbers: DataFrame) -> DataFrame:
    """``shards`` with ``terms``: packed numbers by run, null for a shard without words."""
    found = (
        numbers.where("shard is not null")
        .groupBy("shard")
        .agg(F.array_sort(F.collect_list(F.struct("part", "terms")))["terms"].alias("terms"))
    )
    return shards.drop("runs").join(found, "shard", "left")


def terms_of(own: bytes, runs: list[bytes] | None) -> np.ndarray:
    """Corpus-wide numbers in place of a shard's own ones."""
    terms = np.concatenate([unpack(run) for run in runs]) if runs else np.zeros(0, dtype=np.int64)
    return terms[unpack(own)]
