"""Phrases of two to four words that occur far more often than their parts suggest.

Phrases are counted in a trie over word numbers. Below a shallow top, hash containers hold
whole subtrees, each container those of many prefixes. The subtree of a word that is very
frequent in the whole corpus is burst: its phrases go to the containers of prefixes one
word longer, and so on, so that no subtree grows with the corpus. A task that holds many
phrases spills whole containers as sorted runs. Containers are numbered alike in all tasks,
and one task merges all runs of a number.

Only words that reach the least count take part: a phrase is never more frequent than any
of its words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.dictionary import (
    RUNS,
    RUNS_TYPE,
    SHARD_BYTES,
    OwnNumbers,
    dictionary_parts,
    number_words,
    pack,
    terms_of,
    unpack,
    with_terms,
    word_runs,
)
from tallystream.llm.saved import saved

LONGEST = 4
# Occurrences of a word from which its subtree is burst.
BURST = 1 << 16
# Phrases that a task holds before it spills.
HELD = 1 << 18
# Places of a text whose phrases are counted at a time.
_STEP = 1 << 16
_WIDTH = 4
# Upper case becomes lower case, tabs blanks, and ends of pieces a byte that no text holds.
_END = b"\xff"
_TEXT = bytes(
    _END[0] if chr(b) in ".,;:!?" or 0x0A <= b <= 0x0D else 0x20 if b == 0x09 else b
    for b in bytes(range(256)).lower()
)
_SHARDS = f"shard long, corpus string, own_terms binary, n_words long, runs {RUNS_TYPE}"
_PHRASES = "part int, prefix int, phrases binary, counts binary"
# First word and number of words of every shorter phrase inside one of LONGEST words.
_INNER = [(at, n) for n in range(2, LONGEST) for at in range(LONGEST - n + 1)]


def _shards(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Texts of one language as word numbers from 1 on, 0 standing between pieces."""
    number, held, size = 0, {}, 0

    def full() -> Iterator[pa.RecordBatch]:
        nonlocal number
        for lang, (numbers, texts) in held.items():
            own = np.concatenate(texts)
            counts = np.bincount(own, minlength=len(numbers))
            # The end of a piece isn't a word.
            del numbers[_END]
            new, runs = word_runs(numbers, counts[1:], parts)
            columns = {
                "shard": pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64()),
                "corpus": pa.array([lang], pa.string()),
                "own_terms": pa.array([pack(np.append(0, new + 1)[own])], pa.binary()),
                "n_words": pa.array([counts[1:].sum()], pa.int64()),
                "runs": pa.array([runs], RUNS),
            }
            number += 1
            yield pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        for lang, text in zip(*batch.columns, strict=True):
            lang, text = lang.as_py(), text.as_py()
            if lang not in held:
                held[lang] = OwnNumbers({_END: 0}), []
            numbers, texts = held[lang]
            words = text.translate(_TEXT).replace(_END, b" \xff ").split()
            words.append(_END)
            texts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            size += len(text)
            if size >= SHARD_BYTES:
                yield from full()
                held, size = {}, 0
    yield from full()


def _entries(terms: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(words in the prefix, phrases) for the places ``at``, where phrases start.

    Very frequent words, the hot ones, have odd numbers. Phrases are rows of word numbers, padded with 0. A prefix ends at its first word that
    isn't hot. Prefixes of two or more words that are all hot are entries of their own.
    """
    phrases = np.zeros((len(at), LONGEST), dtype=">u4")
    going = np.ones(len(at), dtype=bool)
    for k in range(LONGEST):
        going &= terms[at + k] > 0
        phrases[going, k] = terms[at + k][going]
    unended = np.ones(len(at), dtype=bool)
    for size in range(1, LONGEST + 1):
        unended &= phrases[:, size - 1] > 0
        ends = phrases[:, size - 1] % 2 == 0
        yield size, phrases[unended & ends]
        unended &= ~ends
        if size > 1:
            alone = phrases[unended]
            alone[:, size:] = 0
            yield size, alone


def _containers(phrases: np.ndarray, prefix: int, parts: int) -> np.ndarray:
    """The number of the container that holds the subtree of each phrase's prefix."""
    mixed = np.zeros(len(phrases), dtype=np.uint64)
    for k in range(prefix):
        mixed = (mixed ^ phrases[:, k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(parts)).astype(np.int64)


def _add(trie: dict, prefix: int, phrases: np.ndarray, parts: int) -> None:
    """Count phrases in the containers of their first ``prefix`` words."""
    part = _containers(phrases, prefix, parts)
    order = np.argsort(part, kind="stable")
    keys = phrases[order].view(f"V{_WIDTH * LONGEST}").ravel().tolist()
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for i in np.flatnonzero(np.diff(bounds)).tolist():
        trie[i, prefix].update(keys[bounds[i] : bounds[i + 1]])


def _spill(trie: dict, n: int) -> Iterator[pa.RecordBatch]:
    """Take the largest containers out of the trie, ``n`` phrases or all, as sorted runs."""
    for part, prefix in sorted(trie, key=lambda c: len(trie[c]), reverse=True):
        if n <= 0:
            break
        container = trie.pop((part, prefix))
        n -= len(container)
        run = sorted(container)
        counts = np.fromiter(map(container.__getitem__, run), np.int64, len(run))
        phrases = np.frombuffer(b"".join(run), ">u4").reshape(-1, LONGEST).T.ravel()
        yield pa.RecordBatch.from_pydict(
            {
                "part": pa.array([part], pa.int32()),
                "prefix": pa.array([prefix], pa.int32()),
                "phrases": pa.array([pack(phrases)], pa.binary()),
                "counts": pa.array([pack(counts)], pa.binary()),
            }
        )


def _count(batches: Iterator[pa.RecordBatch], parts: int, most: int) -> Iterator[pa.RecordBatch]:
    """Count the phrases of shards, holding about ``most`` of them."""
    trie: dict[tuple[int, int], Counter] = defaultdict(Counter)
    for batch in batches:
        for own, runs in zip(*batch.columns, strict=True):
            own = unpack(own.as_py())
            # Words that are too rare have the number 0 and end pieces, too.
            terms = np.append(0, terms_of(pack(np.arange(own.max())), runs.as_py()))[own]
            starts = np.flatnonzero((terms[:-1] > 0) & (terms[1:] > 0))
            terms = np.append(terms, np.zeros(LONGEST, dtype=terms.dtype))
            for start in range(0, len(starts), _STEP):
                for prefix, phrases in _entries(terms, starts[start : start + _STEP]):
                    _add(trie, prefix, phrases, parts)
                if (held := sum(map(len, trie.values()))) > most:
                    yield from _spill(trie, held - most // 2)
    yield from _spill(trie, 1 << 62)


def _merge(runs: pa.Table, least: int) -> pa.Table:
    """Phrases of one container that occur ``least`` times or more, with their counts."""
    keys = [unpack(r.as_py()).reshape(LONGEST, -1).T for r in runs["phrases"]]
    prefix = np.repeat(runs["prefix"].to_numpy(), [len(k) for k in keys])
    keys = np.concatenate(keys).astype(">u4")
    counts = np.concatenate([unpack(r.as_py()) for r in runs["counts"]])
    order = np.lexsort(keys.T[::-1])
    keys, counts, prefix = keys[order], counts[order], prefix[order]
    phrases, totals = [], []
    for n in range(2, LONGEST + 1):
        own = (prefix <= n) & (keys[:, n - 1] > 0)
        if not own.any():
            continue
        heads = np.ascontiguousarray(keys[own, :n])
        first = np.flatnonzero(np.append(True, np.any(heads[1:] != heads[:-1], axis=1)))
        found = np.add.reduceat(counts[own], first)
        phrases += heads[first[found >= least]].view(f"V{_WIDTH * n}").ravel().tolist()
        totals += found[found >= least].tolist()
    return pa.table({"phrase": pa.array(phrases, pa.binary()), "a": pa.array(totals, pa.int64())})


def count_phrases(shards: DataFrame, parts: int, least: int, most_held: int = HELD) -> DataFrame:
    """``phrase, a``: phrases of 2 to 4 words that occur ``least`` times or more.

    ``shards`` has ``own_terms`` and ``terms`` (see ``dictionary.with_terms``); the subtrees
    of words with odd numbers are burst. A phrase is its words' numbers, four big-endian bytes each.
    A task holds about ``most_held`` phrases.
    """
    return (
        shards.select("own_terms", "terms")
        .mapInArrow(lambda batches: _count(batches, parts, most_held), _PHRASES)
        .groupBy("part")
        .applyInArrow(lambda runs: _merge(runs, least), "phrase binary, a long")
    )


def _words_in(phrase: str) -> Column:
    return F.call_function("div", F.octet_length(phrase), F.lit(_WIDTH)).cast("int")


def _part(phrase: str, at: Column, n: Column) -> Column:
    """``n`` words of a phrase from word ``at`` on, counted from 0."""
    return F.substring(phrase, at * _WIDTH + 1, n * _WIDTH)


def _not_contained(phrases: DataFrame) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase."""
    inner = F.filter(
        F.array(*(F.struct(F.lit(at).alias("at"), F.lit(n).alias("n")) for at, n in _INNER)),
        lambda x: (x.n < _words_in("phrase")) & (x.at + x.n <= _words_in("phrase")),
    )
    longer = (
        phrases.select("phrase", "a", F.inline(inner))
        .groupBy(_part("phrase", F.col("at"), F.col("n")).alias("phrase"))
        .agg(F.max("a").alias("_longer"))
    )
    mostly_inside = F.coalesce(100 * F.col("_longer") >= 80 * F.col("a"), F.lit(False))
    return phrases.join(longer, "phrase", "left").where(~mostly_inside).drop("_longer")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``score, l, r`` of the cut that scores lowest, the first of equals.

    ``counts`` has the ``lang`` of single words, which one cut of every phrase meets.
    """
    at = F.col("at")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), _words_in("phrase") - 1)).alias("at"))
    left = counts.select("lang", F.col("phrase").alias("_left"), F.col("a").alias("l"))
    right = counts.select(F.col("phrase").alias("_right"), F.col("a").alias("r"))
    found = cuts.join(left, _part("phrase", F.lit(0), at) == F.col("_left")).join(
        right, _part("phrase", at, _words_in("phrase") - at) == F.col("_right")
    )
    # Decimals, because the product may need more than 64 bits.
    product = F.col("a").cast("decimal(19,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    score = F.call_function("div", product, (F.col("l") + F.col("r")).cast("decimal(19,0)"))
    lowest = F.min(F.struct(score.alias("score"), "at", "l", "r")).alias("cut")
    lang = F.max("lang").alias("lang")
    return found.groupBy("phrase", "a").agg(lang, lowest).select("lang", "phrase", "a", "cut.*")


def find_collocations(
    docs: DataFrame, least: int = 30, top: int = 2000, burst: int = BURST, most_held: int = HELD
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Words are split at blanks and tabs, with A to Z in lower case; phrases don't cross
    ``.,;:!?`` or line ends. ``a`` counts a phrase, ``l`` and ``r`` its two parts, and ``n`` all
    words of the language. The score ``2000000 * a / (l + r)``, rounded down, is that of the
    cut where it is lowest. Phrases that occur fewer than ``least`` times don't count, nor do
    those that stand inside one longer phrase for four fifths of their occurrences.
    Equal scores are ordered by ``a``, then by the phrase. A null ``lang`` is ``und``; null
    texts have no words, and repeated rows count again. At most 2**31 different words
    may reach ``least``. ``burst`` and ``most_held`` bound the memory of a task and don't
    change the result.
    """
    source = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.col("text").cast("binary").alias("text"),
    ).where("text is not null")
    parts = dictionary_parts(source)
    shards = saved(source.mapInArrow(lambda b: _shards(b, parts), _SHARDS), "phrase-shards")
    numbers = number_words(shards, parts, least, very_often=burst)
    phrases = saved(count_phrases(with_terms(shards, numbers), parts, least, most_held), "phrases")

    terms = numbers.where("shard is null").select(F.col("corpus").alias("lang"), F.inline("entries"))
    too_many = F.raise_error(F.lit("more than 2**31 frequent words"))
    number = F.when(F.col("term") < 1 << 32, F.unhex(F.lpad(F.hex("term"), 2 * _WIDTH, "0")))
    single = terms.select("lang", number.otherwise(too_many).alias("phrase"), F.col("n").alias("a"))
    counts = phrases.select(F.lit(None).cast("string").alias("lang"), "phrase", "a").union(single)
    scored = _scored(_not_contained(phrases), counts)

    order = [F.col("score").desc(), F.col("a").desc()]
    by_lang = Window.partitionBy("lang")
    # Phrases tied for the last rank stay until their words are known.
    best = scored.withColumn("rank", F.rank().over(by_lang.orderBy(*order))).where(F.col("rank") <= top)
    places = F.sequence(F.lit(0), _words_in("phrase") - 1)
    texts = (
        best.select("*", F.explode(places).alias("place"))
        .withColumn("term", F.conv(F.hex(_part("phrase", F.col("place"), F.lit(1))), 16, 10).cast("long"))
        .join(terms.select("term", F.col("word").cast("string").alias("word")), "term")
        .groupBy("lang", "phrase", "a", "l", "r", "score")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .withColumn("phrase", F.array_join("words.word", " "))
    )
    sizes = shards.groupBy(F.col("corpus").alias("lang")).agg(F.sum("n_words").alias("n"))
    rank = F.row_number().over(by_lang.orderBy(*order, "phrase"))
    return (
        texts.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .join(sizes, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )
