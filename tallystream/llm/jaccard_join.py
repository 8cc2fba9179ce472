"""Similarity join of documents on the Jaccard coefficient of their word shingles.

1. A count-min sketch of all shingles drops, without loss, every document of which too
   few shingles can occur anywhere else.
2. Documents with equal shingle sets are one class, represented by its smallest id.
3. Representatives that share one of their first shingles, rare ones before common ones (a
   prefix long enough that any two linked documents must share one), are one family. Large
   families are cut by document size, as documents of very different size can't be linked.
4. Families are searched in tasks of bounded size, each with an inverted index: the
   documents that occur in at least T of a document's lists are found by merging its
   short lists and probing the long ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from itertools import groupby
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.components import connected_components
from tallystream.llm.repeats import repeat_filter
from tallystream.llm.saved import saved
from tallystream.llm.words import id_and_text, mix, rows, shingle_set
from tallystream.operators.joins import broadcast_if_small

# Documents that one task compares with each other.
_GROUP = 2000
# Shingles are ordered by how many of these numbers of documents they reach when families
# are formed, so that a passage found in many documents doesn't make one family of them.
_COMMON = (8, 32, 128, 1024)
# Copies of one text from which on their class isn't joined by a shuffle.
_MANY_COPIES = 1000
# How much more a probe of a long list costs than a merge step of a short one.
_PROBE_COST = 0.001


def occurring_at_least(lists: list[np.ndarray], least: int) -> Iterator[tuple[int, int]]:
    """(number, occurrences) of the numbers that stand in ``least`` or more sorted lists.

    DivideSkip: the shorter lists are merged with a heap. The longest are only probed by
    binary search, one after the other, for all numbers that can still occur often enough.
    """
    if len(lists) < least:
        return
    lists = sorted(lists, key=len)
    probed = min(least - 1, int(least / (_PROBE_COST * log2(len(lists[-1]) + 1) + 1)))
    short, long = lists[: len(lists) - probed], lists[len(lists) - probed :]
    merged = groupby(merge(*(own.tolist() for own in short)))
    counted = ((number, sum(1 for _ in copies)) for number, copies in merged)
    likely = [x for x in counted if x[1] >= least - probed]
    numbers, found = np.array(likely, dtype=np.int64).reshape(-1, 2).T
    for left, own in zip(range(probed, 0, -1), long, strict=True):
        possible = found + left >= least
        numbers, found = numbers[possible], found[possible]
        if not len(numbers):
            return
        at = np.minimum(np.searchsorted(own, numbers), len(own) - 1)
        found += own[at] == numbers
    enough = found >= least
    yield from zip(numbers[enough].tolist(), found[enough].tolist(), strict=True)


def _as_hashes(data: bytes | None) -> np.ndarray:
    return np.frombuffer(data or b"", np.uint64)


class _Links:
    """Documents compared one by one, each linked with similar earlier ones.

    Documents come in order of falling size. Each is compared with earlier ones only until it
    is known to be connected with them, so the links returned form a forest and not all pairs
    of a group. Shingles and inverted lists are flat arrays; Python numbers exist for one
    document at a time.
    """

    def __init__(self, shingles: list[np.ndarray], sizes: list[int], percent: int):
        n = len(shingles)
        self.percent = percent
        self.sizes = sizes
        _, number, times = np.unique(
            np.concatenate(shingles), return_inverse=True, return_counts=True
        )
        owner = np.repeat(np.arange(n, dtype=np.int32), [len(x) for x in shingles])
        twice = times[number] > 1
        self.number, owner = number[twice].astype(np.int32), owner[twice]
        self.bounds = np.searchsorted(owner, np.arange(n + 1))
        self.documents = owner[np.argsort(self.number, kind="stable")]
        counts = np.bincount(self.number, minlength=len(times))
        self.starts = np.append(0, np.cumsum(counts))[:-1]
        # How much of each inverted list belongs to documents compared so far.
        self.filled = np.zeros(len(times), dtype=np.int64)
        self.component = np.arange(n)
        self.marked = np.zeros(len(times), dtype=bool)

    def of(self, i: int) -> np.ndarray:
        return self.number[self.bounds[i] : self.bounds[i + 1]]

    def joins(self, common: int, i: int, new: int) -> bool:
        """Whether documents not connected so far are similar; connects them if so."""
        if self.component[i] == self.component[new]:
            return False
        if 100 * common < self.percent * (self.sizes[i] + self.sizes[new] - common):
            return False
        self.component[self.component == self.component[i]] = self.component[new]
        return True

    def add(self, new: int) -> list[int]:
        """The earlier documents that the next one is linked with, one per component."""
        own = self.of(new)
        known = own[self.filled[own] > 0]
        # Earlier documents are at least as large, which raises the overlap that links need.
        least = -(-2 * self.percent * self.sizes[new] // (100 + self.percent))
        linked = []
        if len(known) >= least:
            starts = self.starts[known]
            lists = [
                self.documents[a:b] for a, b in zip(starts, starts + self.filled[known], strict=True)
            ]
            # The first document of a list is the likeliest to be linked with many.
            self.marked[own] = True
            for i in np.unique(self.documents[starts]).tolist():
                if self.joins(int(np.count_nonzero(self.marked[self.of(i)])), i, new):
                    linked.append(i)
            self.marked[own] = False
            if linked:
                apart = self.component != self.component[new]
                lists = [x[apart[x]] for x in lists] if apart[np.concatenate(lists)].any() else []
            for i, common in occurring_at_least([x for x in lists if len(x)], least):
                if self.joins(common, i, new):
                    linked.append(i)
        self.filled[own] += 1
        return linked


def links_within(docs: pa.Table, percent: int) -> pa.Table:
    """Links ``u, v`` that connect the similar documents among ``doc_id, n, shingles``.

    ``shingles`` are those that other documents may have too, ``n`` counts all.
    """
    docs = docs.sort_by([("n", "descending"), ("doc_id", "ascending")])
    ids = docs["doc_id"].to_pylist()
    shingles = [_as_hashes(data) for data in docs["shingles"].to_pylist()]
    index = _Links(shingles, docs["n"].to_pylist(), percent)
    del docs, shingles
    pairs = [(ids[i], ids[j]) for i in range(len(ids)) for j in index.add(i)]
    u, v = zip(*pairs, strict=True) if pairs else ([], [])
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def jaccard_components(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """Link documents whose shingle sets have ``percent`` of their union in common.

    Returns ``doc_id, n_shingles, component_id`` per input row; ``component_id`` is the
    smallest ``doc_id`` that links lead to. No number of partners is capped.

    A document without words has no shingles and no links, one with fewer than ``words``
    words has its whole word sequence as its only shingle. Rows with a null ``doc_id``
    are returned with a null component and link nothing. Rows that share a ``doc_id``
    are one node of the graph. Other columns of ``docs`` are not read.
    """
    # A coarse sketch does: three quarters of a document's shingles must pass it.
    shared, _ = repeat_filter(docs, lambda text: shingle_set(text, words), counters_per_word=1.5)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def full() -> pa.RecordBatch:
            kinds = [*[pa.int64()] * 4, pa.bool_(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(
                columns, ["doc_id", "n", "f1", "f2", "likely", "shingles"]
            )

        out, held = [], 0
        for doc_id, text in rows(batches):
            own = shingle_set(text, words)
            twice = own[shared(own)]
            likely = len(own) and doc_id is not None and 100 * len(twice) >= percent * len(own)
            f1, f2 = (
                int(np.sum(mix(own ^ np.uint64(salt)), dtype=np.uint64).view(np.int64))
                for salt in (1, 2)
            )
            out.append(
                (doc_id, len(own), f1, f2, bool(likely), twice.tobytes() if likely else None)
            )
            held += len(twice) if likely else 1
            if held > 500_000:
                yield full()
                out, held = [], 0
        if out:
            yield full()

    schema = "doc_id long, n long, f1 long, f2 long, likely boolean, shingles binary"
    every = saved(id_and_text(docs).mapInArrow(sets, schema), "shingles")
    likely = every.where("likely")
    classes = likely.groupBy("n", "f1", "f2").agg(
        F.min("doc_id").alias("head"), F.count("*").alias("copies")
    )
    heads = saved(
        likely.join(classes.select(F.col("head").alias("doc_id")).distinct(), "doc_id")
        .select("doc_id", "n", "shingles"),
        "heads",
    )

    # Once more among the representatives: shingles that only exact copies shared are out.
    sources = heads.select("doc_id", F.col("shingles").alias("text"))
    again, _ = repeat_filter(sources, _as_hashes)
    common, _ = repeat_filter(sources, _as_hashes, levels=_COMMON, max_bits=26)

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                out = []
                columns = (c.to_pylist() for c in batch.slice(i, 500).columns)
                for doc_id, n, data in zip(*columns, strict=True):
                    own = _as_hashes(data)
                    own = own[again(own)]
                    # The first in the common order, one more than a linked document can lack.
                    spare = len(own) - -(-percent * n // 100) + 1
                    if spare > 0:
                        order = np.argsort(common(own), kind="stable")[:spare]
                        out.append((doc_id, n, own.tobytes(), own[order].view(np.int64)))
                columns = zip(*out, strict=True) if out else ([], [], [], [])
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["doc_id", "n", "shingles", "first"],
                )

    heads = saved(
        heads.mapInArrow(narrow, "doc_id long, n long, shingles binary, first array<long>"),
        "likely-heads",
    )
    first = heads.select("doc_id", F.explode("first").alias("shingle"))
    leaders = first.groupBy("shingle").agg(F.min("doc_id").alias("v"), F.max("doc_id").alias("w"))
    near = first.join(leaders.where("v < w"), "shingle").select(F.col("doc_id").alias("u"), "v")
    family = connected_components(near.distinct())
    family = family.union(family.select("component", "component").distinct())

    # Large families are cut into overlapping ranges of size: linked documents lie in the same
    # step of the scale or in neighbouring ones. The margin makes up for rounding.
    step = F.floor(F.log("n") / max(0.01, 1.001 * log(100 / percent)))
    large = family.groupBy("component").count().where(F.col("count") > _GROUP)
    cut = (
        family.join(large, "component")
        .join(heads.select(F.col("doc_id").alias("node"), "n"), "node")
        .select("node", "component", F.explode(F.array(step, step - 1)).alias("range"))
        .select("node", F.xxhash64("component", "range").alias("component"))
    )
    family = saved(family.join(large, "component", "left_anti").select("node", "component")
                   .union(cut), "families")

    # Small families share a task; a large one is dealt over every pair of its parts.
    sizes = family.groupBy("component").count()
    parts = sizes.withColumn("parts", F.ceil(F.col("count") / _GROUP))
    groups = max(1, ceil((sizes.agg(F.sum("count")).first()[0] or 0) * 4 / _GROUP))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (
        family.join(parts, "component")
        .select(F.col("node").alias("doc_id"), "component", "parts", part.alias("part"))
        .select("*", other.alias("other"))
        .where("parts = 1 or part != other")
        .select(
            "doc_id",
            F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(groups)))
            .otherwise(
                F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other"))
            )
            .alias("group"),
        )
    )

    links = dealt.join(heads.drop("first"), "doc_id").groupBy("group").applyInArrow(
        lambda group: links_within(group, percent), "u long, v long"
    )
    linked = connected_components(links).withColumnRenamed("node", "head")
    members = saved(
        classes.join(linked, "head", "left").select(
            "n", "f1", "f2", "copies", F.coalesce("component", "head").alias("component_id")
        ),
        "members",
    )
    # Classes of many copies are few and meet their documents without a shuffle.
    hot = members.where(F.col("copies") >= _MANY_COPIES).drop("copies")
    copies = likely.select("doc_id", "n", "f1", "f2")
    same = ["n", "f1", "f2"]
    found = copies.join(broadcast_if_small(hot), same).union(
        copies.join(broadcast_if_small(hot), same, "left_anti").join(
            members.where(F.col("copies") < _MANY_COPIES).drop("copies"), same
        )
    )
    alone = every.where("not likely").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return (
        found.select("doc_id", "n", "component_id").union(alone)
        .withColumnRenamed("n", "n_shingles")
    )
