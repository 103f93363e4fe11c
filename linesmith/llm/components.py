"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  A node with very
    many neighbours is reduced by a partial minimum before the shuffle.  The number
    of rounds grows with the logarithm of the longest chain.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(edges.select(a, b).where(a != b).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        low = both.groupBy("a").agg(F.least(a, F.min("b")).alias("low"))
        large = both.where(b > a).join(low, "a").select(b.alias("a"), F.col("low").alias("b"))
        # Every edge now points from a larger to a smaller node.
        large = large.where(a > b).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = small.select(b.alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b")))
        edges = stored(edges.where(a > b).distinct(), "edges")
        after = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(a.alias("node"), b.alias("component")).union(edges.select(b, b).distinct())
