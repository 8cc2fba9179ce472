"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.saved import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (u, v)`` but the components' smallest.

    ``component`` is the smallest node that can be reached. Each pass hangs every node's
    neighbours on the smallest one it knows (first the larger, then the smaller
    neighbours), which needs a number of passes that grows with the logarithm of the
    longest path, and never holds a node's neighbours in one place.
    """
    edges = saved(
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .where("u > v")
        .distinct(),
        "edges",
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = (
            both.where("v > u")
            .join(least, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
        )
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(least, "u")
        edges = saved(
            joined.where("v > m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v")))
            .distinct(),
            "edges",
        )
        now = edges.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
