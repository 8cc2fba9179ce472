"""Packing of tokenised documents into training sequences of several permitted lengths.

Documents are dealt over groups at random, and each group is packed by best fit: pieces
go, longest first, into the open sequence that they fill best. Where none has room, a new
one is opened. Every permitted length is tried on the pieces still to be packed, and the one
that costs least for each token it would hold is taken. In the end every sequence shrinks to
the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.saved import saved

LENGTHS = (512, 1024, 2048, 4096, 8192)
# Length at which attention costs as much as everything else in a training step: with causal
# attention about 12 times the width of the model.
_ATTENTION_EVEN = 65_536


def cost(length: int) -> float:
    """Relative cost of training on one sequence of this length."""
    return length * (1 + length / _ATTENTION_EVEN)


def _fill(room: int, sizes: Sequence[int], counts: Sequence[int], last: int, left: int) -> int:
    """Tokens that fit into ``room``, always taking the largest piece that fits.

    ``sizes`` are the distinct sizes in ascending order, of which those up to ``last`` are
    still to be packed: ``left`` pieces of the last size, and ``counts`` of the others.
    """
    free, at = room, last
    while at >= 0:
        free -= sizes[at] * min(free // sizes[at], left if at == last else counts[at])
        at = min(at, bisect_right(sizes, free)) - 1
    return room - free


def pack_pieces(
    sizes: Sequence[int], lengths: Sequence[int] = LENGTHS
) -> tuple[list[int], list[int]]:
    """(sequence of each piece, final length of each sequence).

    No piece may be longer than the longest length; pieces of equal size keep their order.
    """
    lengths = sorted(lengths)
    free: list[tuple[int, int]] = []
    left = Counter(sizes)
    distinct = sorted(left)
    counts = [left[size] for size in distinct]
    used, where = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        at = bisect_left(free, (size, -1))
        if at < len(free):
            room, number = free.pop(at)
        else:
            last = bisect_left(distinct, size)
            room = min(
                lengths[bisect_left(lengths, size) :],
                key=lambda n: cost(n) / _fill(n, distinct, counts, last, left[size]),
            )
            number = len(used)
            used.append(0)
        left[size] -= 1
        where[i] = number
        used[number] += size
        if room > size:
            insort(free, (room - size, number))
    return where, [lengths[bisect_left(lengths, n)] for n in used]


def pack_documents(
    docs: DataFrame, lengths: Sequence[int] = LENGTHS, docs_per_group: int = 20_000
) -> DataFrame:
    """Deal ``doc_id, n_tokens`` to training sequences.

    Returns one row per piece: ``doc_id, piece, start, n_tokens`` (a document longer than
    the longest length is cut into pieces of that length and a rest), and ``sequence,
    sequence_length, place``: where in which sequence the piece begins. A sequence's id is
    unique and its contents never exceed its length.

    Documents without tokens, or with a null count, take no room and are left out.
    Repeated rows are packed each on its own; a null ``doc_id`` is kept. Other columns
    are not read.
    """
    most = max(lengths)
    docs = saved(docs.select("doc_id", "n_tokens"), "token-counts")
    pieces = (
        docs.where("n_tokens > 0")
        .select(
            "doc_id",
            F.col("n_tokens").cast("long").alias("all"),
            F.posexplode(
                F.sequence(F.lit(0).cast("long"), F.col("n_tokens").cast("long") - 1, F.lit(most))
            ).alias("piece", "start"),
        )
        .select(
            "doc_id", "piece", "start", F.least(F.lit(most), F.col("all") - F.col("start")).alias("n")
        )
    )
    groups = max(1, -(-docs.count() // docs_per_group))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("doc_id", "piece", "n")])
        sizes = group["n"].to_pylist()
        where, final = pack_pieces(sizes, lengths)
        place, used = [], [0] * len(final)
        for size, number in zip(sizes, where, strict=True):
            place.append(used[number])
            used[number] += size
        first = group["group"][0].as_py() << 32
        return pa.table(
            {
                "doc_id": group["doc_id"],
                "piece": group["piece"],
                "start": group["start"],
                "n_tokens": group["n"],
                "sequence": pa.array(np.array(where, np.int64) + first),
                "sequence_length": pa.array([final[i] for i in where], pa.int64()),
                "place": pa.array(place, pa.int64()),
            }
        )

    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "n"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(
            pack,
            "doc_id long, piece int, start long, n_tokens long, "
            "sequence long, sequence_length long, place long",
        )
    )
