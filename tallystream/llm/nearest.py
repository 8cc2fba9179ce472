"""Nearest neighbours by cosine, through a hierarchical k-means tree.

The tree is fitted on a bounded sample and sorts every vector into one leaf. A query visits
leaves best bin first: a priority queue holds the branches not taken, and the closest one is
followed next. How many leaves to visit is measured: the true neighbours of some vectors,
found among all others, say how far the visits have to widen for the recall asked for.

Equal vectors are stored once, with as many of their ids as a result can hold, and large
leaves are split into blocks, so neither a common vector nor a full leaf is one task's work.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.saved import saved

BRANCHES = 8
# A leaf holds at most this part of the sample, whatever the table's size: queries then send
# about the same number of results at every size.
LEAF_SHARE = 1 / 16
SAMPLE_ROWS = 32_768
CALIBRATION_ROWS = 256
# Vectors, and queries, of a leaf that one task compares.
BLOCK_ROWS = 8192


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _means(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """(centres, number of the nearest one for each point) after a few rounds of k-means."""
    centres = points[rng.choice(len(points), min(BRANCHES, len(points)), replace=False)]
    for _ in range(8):
        nearest = _closeness(centres, points).argmax(axis=1)
        used = np.unique(nearest)
        centres = np.stack([points[nearest == i].mean(axis=0) for i in used])
    return centres, _closeness(centres, points).argmax(axis=1)


def _closeness(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Larger for smaller distances between points (rows) and centres (columns)."""
    return 2 * points @ centres.T - (centres**2).sum(axis=1)


class MeansTree:
    """Nodes hold the centres of their branches; a branch leads to a node or to a leaf."""

    def __init__(self, points: np.ndarray, leaf_points: int):
        """Split unit vectors until at most ``leaf_points`` are together."""
        rng = np.random.default_rng(7)
        # Per node (centres, branches); a branch below 0 is leaf -1 - branch.
        self.nodes: list[tuple[np.ndarray, list[int]]] = []
        self.leaves = 0
        self.root = self._grow(points, leaf_points, rng)

    def _grow(self, points: np.ndarray, leaf_points: int, rng: np.random.Generator) -> int:
        if len(points) > leaf_points:
            centres, nearest = _means(points, rng)
            if len(np.unique(nearest)) > 1:
                number = len(self.nodes)
                self.nodes.append((centres, []))
                for i in range(len(centres)):
                    self.nodes[number][1].append(self._grow(points[nearest == i], leaf_points, rng))
                return number
        self.leaves += 1
        return -self.leaves

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each unit vector belongs to."""
        out = np.zeros(len(points), dtype=np.int32)
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -1 - node
            elif len(rows):
                centres, branches = self.nodes[node]
                nearest = _closeness(centres, points[rows]).argmax(axis=1)
                todo += [(branch, rows[nearest == i]) for i, branch in enumerate(branches)]
        return out

    def visits(self, point: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        branches = [(0.0, self.root)]
        while branches:
            _, node = heapq.heappop(branches)
            while node >= 0:
                centres, below = self.nodes[node]
                far = (-_closeness(centres, point[None])[0]).tolist()
                (_, node), *others = sorted(zip(far, below, strict=True))
                for other in others:
                    heapq.heappush(branches, other)
            yield -1 - node


def _valid(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of usable rows, all of the most common length, each pair once."""
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector")
    ).where(F.col("vec_id").isNotNull() & ~wrong & F.exists("vector", lambda x: x != 0))
    lengths = usable.groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.col("count").desc(), "length").first()
    return usable.where(F.size("vector") == (common.length if common else 0)).distinct()


def _best(found: DataFrame, query: str, n: int) -> DataFrame:
    """The ``n`` closest vectors of each query; of equals, those with the smaller ids."""
    order = Window.partitionBy(query).orderBy(F.col("score").desc(), F.col("ids")[0])
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)


def _compare(n: int):
    """Scores of the ``n`` vectors closest to each query, of one block of a leaf."""

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and members.num_rows:
            theirs = _matrix(members["vector"])
            norms = np.linalg.norm(theirs, axis=1)
            most = min(n, len(theirs))
            for at in range(0, queries.num_rows, 256):
                asked = queries.slice(at, 256)
                own = _matrix(asked["vector"])
                near = np.argpartition(-(own @ (theirs / norms[:, None]).T), most - 1, axis=1)[:, :most]
                rows, columns = np.repeat(np.arange(len(own)), most), near.ravel()
                # Summed row by row, so that a pair scores the same in every block.
                dots = (own[rows] * theirs[columns]).sum(axis=1)
                scores = dots / (np.linalg.norm(own, axis=1)[rows] * norms[columns])
                out.append(
                    pa.table(
                        {
                            "query": asked["query"].take(pa.array(rows)),
                            "ids": members["ids"].take(pa.array(columns)),
                            "score": scores,
                        }
                    )
                )
        schema = pa.schema(
            [("query", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]
        )
        return pa.concat_tables([t.cast(schema) for t in out]) if out else schema.empty_table()

    return compare


class NearestIndex:
    """Every vector of a table, sorted into the leaves of a tree.

    ``vectors`` has ``vec_id`` and ``embedding``. Null, empty and zero vectors, those with null
    or non-finite components and those of an unusual length take no part. An id that stands
    beside different vectors counts with each of them. ``k`` is the largest result.
    """

    def __init__(self, vectors: DataFrame, k: int = 5, recall: float = 0.95):
        self.k = k
        self.spark = vectors.sparkSession
        self.vectors = saved(_valid(vectors), "vectors")
        # A result holds k ids besides the query's own: more copies of a vector can't count.
        smallest = Window.partitionBy("vector").orderBy("vec_id")
        points = saved(
            self.vectors.withColumn("place", F.row_number().over(smallest))
            .where(F.col("place") <= k + 1)
            .groupBy("vector")
            .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
            .withColumn("point", F.monotonically_increasing_id()),
            "points",
        )
        sample = points.select("point", "vector").orderBy(F.xxhash64("vector"), "point")
        rows = sample.limit(SAMPLE_ROWS).toArrow()
        self.tree = MeansTree(
            _unit(_matrix(rows["vector"])) if rows.num_rows else np.zeros((0, 1)),
            max(16, int(rows.num_rows * LEAF_SHARE)),
        )
        tree = self.spark.sparkContext.broadcast(self.tree)

        def sort_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaf = tree.value.leaf_of(_unit(_matrix(batch.column("vector"))))
                    yield batch.append_column("leaf", pa.array(leaf, pa.int32()))

        self.points = saved(
            points.mapInArrow(sort_in, "vector array<float>, ids array<long>, point long, leaf int"),
            "leaves",
        )
        sizes = self.points.groupBy("leaf").agg(
            F.count(F.lit(1)).alias("points"), F.sum(F.size("ids")).alias("ids")
        )
        self.sizes = {r.leaf: (r.points, r.ids) for r in sizes.collect()}
        self.least_visits = self._calibrate(rows.slice(0, CALIBRATION_ROWS), recall)

    def _calibrate(self, asked: pa.Table, recall: float) -> int:
        """Leaves to visit so that ``recall`` of the true neighbours of ``asked`` are found."""
        if not asked.num_rows:
            return 1
        k, own, names = self.k, _unit(_matrix(asked["vector"])), asked["point"].to_numpy()

        def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                scores = own @ _unit(_matrix(batch.column("vector"))).T
                scores[names[:, None] == batch.column("point").to_numpy()] = -2
                most = min(k, batch.num_rows)
                near = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                rows = np.repeat(np.arange(len(own)), most)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows, pa.int64()),
                        pa.array(scores[rows, near.ravel()]),
                        batch.column("ids").take(pa.array(near.ravel())),
                        batch.column("leaf").take(pa.array(near.ravel())),
                    ],
                    ["query", "score", "ids", "leaf"],
                )

        found = self.points.mapInArrow(closest, "query long, score double, ids array<long>, leaf int")
        true = _best(found.where("score >= -1.5"), "query", k).select("query", "leaf").collect()
        order = [{leaf: i for i, leaf in enumerate(self.tree.visits(q))} for q in own]
        needed = sorted(order[r.query][r.leaf] + 1 for r in true)
        return needed[int(np.ceil(recall * len(needed))) - 1] if needed else 1

    def search(self, queries: Column) -> DataFrame:
        """``query_id, rank, vec_id, score`` for the rows where ``queries`` holds.

        The ``k`` nearest other ids found, fewer only if there are fewer; equal scores are
        ordered by ``vec_id``. The score is the cosine in double precision.
        """
        asked = self.vectors.where(queries)
        distinct = saved(
            asked.select("vector").distinct().withColumn("query", F.monotonically_increasing_id()),
            "queries",
        )
        k, sizes, least = self.k, self.sizes, self.least_visits
        tree = self.spark.sparkContext.broadcast(self.tree)

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, leaves = [], []
                for i, point in enumerate(_unit(_matrix(batch.column("vector"))) if batch.num_rows else ()):
                    ids = 0
                    for n, leaf in enumerate(tree.value.visits(point)):
                        if n >= least and ids > k:
                            break
                        if leaf in sizes:
                            ids += sizes[leaf][1]
                            rows.append(i)
                            leaves.append(leaf)
                yield batch.take(pa.array(rows, pa.int64())).append_column("leaf", pa.array(leaves, pa.int32()))

        visits = saved(distinct.mapInArrow(visit, "vector array<float>, query long, leaf int"), "visits")
        blocks = self._blocks(visits)
        members = self.points.join(F.broadcast(blocks), "leaf").select(
            "vector",
            "ids",
            "leaf",
            F.pmod(F.xxhash64("point"), "member_blocks").alias("members"),
            F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("asked"),
        )
        sent = visits.join(F.broadcast(blocks), "leaf").select(
            "vector",
            "query",
            "leaf",
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("member_blocks") - 1)).alias("members"),
            F.pmod(F.xxhash64("query"), "query_blocks").alias("asked"),
        )
        block = ["leaf", "members", "asked"]
        found = (
            sent.groupBy(*block)
            .cogroup(members.groupBy(*block))
            .applyInArrow(_compare(k + 1), "query long, ids array<long>, score double")
        )
        near = _best(found, "query", k + 1).groupBy("query").agg(
            F.collect_list(F.struct("score", "ids")).alias("near")
        )
        pairs = (
            asked.join(distinct.join(near, "query").select("vector", "near"), "vector")
            .select(F.col("vec_id").alias("query_id"), F.inline("near"))
            .select("query_id", "score", F.explode("ids").alias("vec_id"))
            .where(F.col("vec_id") != F.col("query_id"))
        )
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
        return (
            pairs.withColumn("rank", rank)
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )

    def _blocks(self, visits: DataFrame) -> DataFrame:
        """Per visited leaf, into how many blocks its vectors and its queries are split."""
        per_leaf = visits.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
        split = [
            (r.leaf, -(-self.sizes[r.leaf][0] // BLOCK_ROWS), -(-r.n // BLOCK_ROWS))
            for r in per_leaf.collect()
        ]
        return self.spark.createDataFrame(split, "leaf int, member_blocks long, query_blocks long")
