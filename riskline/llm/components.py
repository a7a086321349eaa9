"""Connected components of an undirected graph, as a distributed table job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.session import checkpointed


def _minimum(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node with a link.

    ``edges`` has the long columns ``a`` and ``b``; loops and repeats do no harm. Each pass
    hangs every node's larger, then its smaller neighbours under the smallest one, until
    only stars are left. The number of passes grows with the logarithm of the longest path.
    The joins of a pass are merge joins: tables sent to all tasks go through the driver, where
    those of many passes would pile up.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = checkpointed(edges), None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        lows = _minimum(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lows.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(_minimum(large).hint("merge"), "a")
        edges = checkpointed(small.select("a", F.col("low").alias("b")).union(
            small.where("b != low").select("b", "low")).distinct())
