"""Connected components of a link table by alternating star contractions, each round a few joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.llm.frames import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """For each node u, the pairs (v, least of u and its neighbours) of its neighbours v."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """(node, component) of the nodes in the pairs (a, b); the component is the least node that can be reached.

    The least nodes themselves are left out.

    Larger neighbours move to a node's least neighbour, then smaller ones do, until every node hangs on the
    least node of its component. The number of rounds grows with the logarithm of the longest chain.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "component_links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "component_links")
        moved = _towards_least(large)
        small = moved.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(moved.select("u", F.col("m").alias("v"))).distinct()
        edges = stored(small, "component_links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = after
