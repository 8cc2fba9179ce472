"""Quality rules: text statistics, and likeness to trusted documents.

The likeness is a log-likelihood ratio. Words and word pairs are hashed into buckets;
one multinomial over the buckets comes from trusted documents, one from the whole corpus.
A document's score is the mean log ratio of its n-grams, and every document is held
against the same threshold, which comes from the scores that trusted documents get when they
are left out of the counts. All of it is built-in column expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.operators.joins import broadcast_if_small

_SPACE = r"[\x20\x09-\x0D]+"
_FEWEST_WORDS = 50
# Parts of the trusted documents, each scored without its own counts.
_PARTS = 8


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _buckets(hashes: Column, n: int) -> Column:
    """Bucket numbers, from 1, of all words and of all pairs of neighbours."""
    return F.concat(
        F.transform(hashes, lambda h: F.pmod(h, F.lit(n)).cast("int") + 1),
        F.zip_with(
            hashes,
            F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
            lambda h, following: F.pmod(F.xxhash64(h, following), F.lit(n)).cast("int") + 1,
        ),
    )


def ngram_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = 10_000
) -> tuple[list[float], list[list[float]]]:
    """log(share among ``trusted`` documents / share in the corpus) of each bucket.

    ``trusted`` lists ``doc_id``. The first result is for all of them; the second has a list for
    each part of them, in which that part's counts are left out. One is added to every count.
    A list has one number per bucket, however large the corpus is; without trusted words all
    are 0.
    """
    counts = (
        _marked(docs, trusted, "left")
        .select("part", _hashes(_words(F.col("text"))).alias("hashes"))
        # An inner explode would make the optimizer hash the words a second time, to filter.
        .select("part", F.explode_outer(_buckets(F.col("hashes"), buckets)).alias("bucket"))
        .where("bucket is not null")
        .groupBy("bucket")
        .agg(F.count("*"), *(F.count_if(F.col("part") == k) for k in range(_PARTS)))
        .collect()
    )
    n, good = [1] * buckets, [1] * buckets
    parts = [[0] * buckets for _ in range(_PARTS)]
    for bucket, times, *of_parts in counts:
        n[bucket - 1] += times
        good[bucket - 1] += sum(of_parts)
        for part, own in zip(parts, of_parts, strict=True):
            part[bucket - 1] = own

    def ratios(good: list[int]) -> list[float]:
        if sum(good) == buckets:
            return [0.0] * buckets
        shift = log(sum(n)) - log(sum(good))
        return [round(log(g) - log(c) + shift, 4) for g, c in zip(good, n, strict=True)]

    return ratios(good), [
        ratios([g - own for g, own in zip(good, part, strict=True)]) for part in parts
    ]


def _marked(docs: DataFrame, trusted: DataFrame, how: str) -> DataFrame:
    """``text``, and for trusted documents the number of the ``part`` to which they belong."""
    ids = trusted.where("doc_id is not null").select("doc_id").distinct()
    ids = ids.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)).cast("int"))
    return docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", how)


def _weights(ratios: list[float]) -> Column:
    return F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")


def _score(hashes: Column, weights: Column, buckets: int, skipped: Column | int = 0) -> Column:
    """Mean log ratio of a text's words and word pairs; the ratios follow ``skipped`` others."""
    total = F.aggregate(
        _buckets(hashes, buckets), F.lit(0.0), lambda s, b: s + F.element_at(weights, b + skipped)
    )
    return total / F.greatest(2 * F.size(hashes), F.lit(1))


def least_score(
    docs: DataFrame, trusted: DataFrame, parts: list[list[float]], buckets: int = 10_000
) -> float:
    """The score under which a document is too unlike the trusted ones.

    Each trusted document is scored by the ratios that leave out its part. The threshold lies
    below the lowest hundredth of these scores by as much as that lies below their median.
    Texts under 50 words don't count; if there is nothing to go by, all pass.
    """
    weights = _weights([ratio for part in parts for ratio in part])
    found = (
        _marked(docs, trusted, "inner")
        .select("part", _hashes(_words(F.col("text"))).alias("hashes"))
        .where(F.size("hashes") >= _FEWEST_WORDS)
        .select(_score(F.col("hashes"), weights, buckets, F.col("part") * buckets).alias("score"))
        .agg(F.percentile_approx("score", [0.01, 0.5], 10_000))
        .first()[0]
    )
    return 2 * found[0] - found[1] if found else float("-inf")


def _windows(hashes: Column, places: Column) -> Column:
    """Three-word windows as sorted numbers: a hash, and the place in the bits of ``places``."""
    return F.when(
        F.size(hashes) > 3,
        F.sort_array(
            F.transform(
                F.slice(hashes, 1, F.size(hashes) - 2),
                lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))
                .bitwiseOR(places)
                .bitwiseXOR(places - i),
            )
        ),
    )


def _repeated(windows: Column, places: Column) -> Column:
    """Places, in order, of the windows whose hash equals that of a neighbour."""

    def same(window: Column, other: Column) -> Column:
        return F.coalesce(window.bitwiseOR(places) == other.bitwiseOR(places), F.lit(False))

    return F.sort_array(
        F.transform(
            F.filter(
                windows,
                lambda w, k: same(w, F.get(windows, k - 1)) | same(w, F.get(windows, k + 1)),
            ),
            lambda w: w.bitwiseAND(places).cast("int"),
        )
    )


def score_documents(docs: DataFrame, trusted: DataFrame, buckets: int = 10_000) -> DataFrame:
    """Statistics and verdict for every document; nothing is dropped.

    Returns ``document`` (the input row as a struct), ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in three-word windows that occur twice or
    more), ``base_failed`` (under 50 words, or more than half of them repeated),
    ``score`` and ``kept`` (passed, and scored at least ``least_score``). Windows are compared by a hash of 64 bits less those that number the
    text's words.

    Null and empty texts have no words and fail. Without any trusted document every score
    is 0. Repeated rows are judged alike, each on its own.
    """
    ratios, parts = ngram_log_ratios(docs, trusted, buckets)
    threshold = least_score(docs, trusted, parts, buckets)
    weights = _weights(ratios)
    zero = F.lit(0).cast("long")

    own = docs.select(F.struct("*").alias("document"))
    text = F.coalesce("document.text", F.lit(""))
    own = own.select("document", _words(text).alias("words"))
    words, hashes = F.col("words"), F.col("hashes")
    # As many low bits as it takes to number the words.
    places = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(words)))) - 1
    own = own.select("document", "words", _hashes(words).alias("hashes"), places.alias("places"))
    own = own.select(
        "document",
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, zero, lambda n, w: n + F.length(w)).alias("word_chars"),
        "places",
        _windows(hashes, F.col("places")).alias("windows"),
        _score(hashes, weights, buckets).alias("score"),
    )
    own = own.withColumn("repeated", _repeated(F.col("windows"), F.col("places")))
    # Each window adds the words that the one before it has not covered yet.
    covered = F.aggregate(
        "repeated",
        F.struct(zero.alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a.n + F.least(F.lit(3), i - a.last)).alias("n"), i.alias("last")),
        lambda a: a.n,
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    own = own.select(
        "document",
        "n_words",
        "word_chars",
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, zero).alias("n_repeat_words"),
        "score",
    )
    failed = (F.col("n_words") < _FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # The row number, always true here, keeps a later filter on the verdict above this step;
    # pushed below it, the filter would compute every statistic once more.
    here = F.monotonically_increasing_id() >= 0
    return own.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= threshold) & here
    )
