"""How five text filters overlap, and what each would remove in every order.

The words of all texts become a sparse document-term matrix: every word has one number for
the whole corpus, and shards hold their documents as compressed sparse rows. A row's sum is
the text's number of words, and its stored entries are the distinct ones. Documents are
then counted by the set of filters that they fail; the figures of all 120 orders follow from
those few counts.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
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
from tallystream.llm.words import NO_ID

FILTERS = "ABCDE"
LEAST_WORDS = 200
_SYMBOLS = re.compile(rb"[#$%&*|]")
_PER_DOCUMENT = {
    "doc_id": pa.int64(),
    "part": pa.string(),
    "digest": pa.binary(),
    "other_failures": pa.string(),
}
_SHARDS = (
    "shard long, doc_id array<long>, part array<string>, digest array<binary>, "
    "other_failures array<string>, row_starts binary, own_terms binary, counts binary, "
    f"corpus string, runs {RUNS_TYPE}"
)


def _other_failures(text: bytes) -> str:
    """The filters C and D, where the text fails them."""
    data = np.frombuffer(text, dtype=np.uint8)
    capitals = np.count_nonzero(data - np.uint8(ord("A")) < 26)
    code_points = np.count_nonzero((data & 0xC0) != 0x80)
    failed = "C" if 100 * capitals > 2 * code_points else ""
    return failed + ("D" if _SYMBOLS.search(text) else "")


def _shards(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Documents as sparse rows over the shard's own word numbers."""

    def full() -> pa.RecordBatch:
        own, n = np.concatenate(terms), np.concatenate(counts)
        totals = np.bincount(own, n, minlength=len(numbers)).astype(np.int64)
        new, runs = word_runs(numbers, totals, parts)
        columns = {"shard": pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64())}
        columns |= {c: pa.array([held[c]], pa.list_(kind)) for c, kind in _PER_DOCUMENT.items()}
        packed = {"row_starts": np.array(starts), "own_terms": new[own], "counts": n}
        columns |= {c: pa.array([pack(x)], pa.binary()) for c, x in packed.items()}
        columns |= {"corpus": pa.array([""]), "runs": pa.array([runs], RUNS)}
        return pa.RecordBatch.from_pydict(columns)

    number, size = 0, 0
    held, starts, terms, counts, numbers = {c: [] for c in _PER_DOCUMENT}, [0], [], [], OwnNumbers()
    for batch in batches:
        for i in range(batch.num_rows):
            doc_id, text, part = (column[i].as_py() for column in batch.columns)
            found = Counter(text.split())
            terms.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
            counts.append(np.fromiter(found.values(), np.int64, len(found)))
            starts.append(starts[-1] + len(found))
            held["doc_id"].append(doc_id)
            held["part"].append(part)
            held["digest"].append(hashlib.blake2b(text, digest_size=16).digest())
            held["other_failures"].append(_other_failures(text))
            size += len(text) + 100
            if size >= SHARD_BYTES:
                yield full()
                number, size = number + 1, 0
                held, starts = {c: [] for c in _PER_DOCUMENT}, [0]
                terms, counts, numbers = [], [], OwnNumbers()
    if size:
        yield full()


def document_term_matrix(docs: DataFrame, part: str = "source") -> DataFrame:
    """The corpus as compressed sparse rows, one table row for each shard of documents.

    Document ``i`` of a shard has the entries ``row_starts[i]`` to ``row_starts[i + 1]`` of
    ``counts`` and of the corpus-wide word numbers, ``terms_of(own_terms, terms)``; these are
    packed (see ``dictionary``). ``doc_id``, ``part`` (``part`` of ``docs``, null as an empty
    string), ``digest`` and ``other_failures`` are arrays over the documents. A null text has
    no words; a null ``doc_id`` becomes the largest number.
    """
    source = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
    )
    parts = dictionary_parts(source)
    shards = saved(source.mapInArrow(lambda b: _shards(b, parts), _SHARDS), "term-shards")
    return with_terms(shards, number_words(shards, parts))


def _row_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, the filters that it fails, except E."""
    for batch in batches:
        for i in range(batch.num_rows):
            shard = {c: batch.column(c)[i] for c in batch.schema.names}
            starts = unpack(shard["row_starts"].as_py())
            sums = np.append(0, np.cumsum(unpack(shard["counts"].as_py())))
            terms = terms_of(shard["own_terms"].as_py(), shard["terms"].as_py())
            stored = np.append(0, np.cumsum(terms > 0))
            words, distinct = np.diff(sums[starts]), np.diff(stored[starts])
            few, dull = words < LEAST_WORDS, 100 * distinct < 50 * words
            fails = [
                "A" * bool(a) + "B" * bool(b) + other.as_py()
                for a, b, other in zip(few, dull, shard["other_failures"], strict=True)
            ]
            kept = [shard[c].values for c in ("doc_id", "part", "digest")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(fails, pa.string())], ["doc_id", "part", "digest", "fails"]
            )


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``part, fails, n, good, toxic``: documents by the set of filters that they fail.

    ``good`` and ``toxic`` count those that ``labels`` marks so. Copies of a text fail E,
    but for the one with the smallest ``doc_id``.
    """
    matrix = document_term_matrix(docs, part).drop("shard", "corpus")
    rows = matrix.mapInArrow(_row_totals, "doc_id long, part string, digest binary, fails string")
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"),
    )
    kind = ["part", "digest", "fails", "good", "toxic"]
    # Rows of one id first, then the copies of a text: each map task sends few rows for
    # a text, however often it was copied.
    by_id = (
        rows.join(marks, "doc_id", "left")
        .fillna(0, ["good", "toxic"])
        .groupBy("doc_id", *kind)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    copies = saved(
        by_id.groupBy(*kind).agg(
            F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("least")
        ),
        "text-copies",
    )
    first = copies.groupBy("digest").agg(F.min("least.doc_id").alias("first"))
    own = F.when(F.col("least.doc_id") == F.col("first"), F.col("least.n")).otherwise(0)
    split = F.array(
        F.struct("fails", own.alias("n")),
        F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - own).alias("n")),
    )
    return (
        copies.join(first, "digest")
        .select("part", "good", "toxic", F.inline(split))
        .groupBy("part", "fails")
        .agg(*(F.sum(x).alias(name) for name, x in {
            "n": F.col("n"), "good": F.col("n") * F.col("good"), "toxic": F.col("n") * F.col("toxic")
        }.items()))
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter removes at each place of every order, per part of the corpus.

    The filters reject a text with fewer than 200 words (A), with less than half of its
    words distinct (B), with more than 2 % capital letters A to Z (C), with one of
    ``#$%&*|`` (D), or equal to the text of a smaller ``doc_id`` anywhere (E). Per part,
    order and step: documents ``kept`` after it, ``removed`` by it, failing its filter but
    removed before (``redundant``) or failing no other (``unique_fails``); removed ones
    that ``labels`` calls good or toxic; and ``shapley``, what the filter removes summed
    over all orders. Of rows that share an id and text, none is a copy of the others.
    An empty table gives no rows.
    """
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    groups = (
        count_failures(docs, labels, part)
        .groupBy("part")
        # At most one entry for each of the 32 sets of filters.
        .agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("groups"))
    )
    steps = (
        groups.select("*", F.explode(orders).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
        .withColumn("own", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("earlier", F.substring("filter_order", F.lit(1), F.col("step") - 1))
    )

    def total(of: str, where) -> Column:
        found = F.filter("groups", where)
        return F.aggregate(found, F.lit(0).cast("long"), lambda s, g: s + g[of])

    def fails(g: Column) -> Column:
        return F.contains(g.fails, F.col("own"))

    def passed(g: Column, filters: str) -> Column:
        """True where the documents fail none of the filters."""
        return F.call_function("translate", filters, g.fails, F.lit("")) == F.col(filters)

    def removed(g: Column) -> Column:
        return fails(g) & passed(g, "earlier")

    in_all_orders = F.aggregate(
        F.filter("groups", fails),
        F.lit(0).cast("long"),
        # Of the filters that a document fails, each comes first equally often.
        lambda s, g: s + F.call_function("div", g.n * 120, F.length(g.fails).cast("long")),
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        total("n", lambda g: passed(g, "earlier") & ~fails(g)).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda g: fails(g) & ~passed(g, "earlier")).alias("redundant"),
        total("n", lambda g: g.fails == F.col("own")).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        in_all_orders.alias("shapley"),
    )
