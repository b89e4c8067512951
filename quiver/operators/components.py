"""Connected components of an undirected graph.

Every round hangs each node's neighbours on the smallest node among them,
first for the larger neighbours, then for the smaller ones.  The edge list
turns into one star per component, around its smallest node, after a number of
rounds that grows with the logarithm of the graph's size, also for long
chains.  No node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.session import staged


def _hang_larger(edges: DataFrame) -> DataFrame:
    """For every node, link its larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return both.where("other > node").join(least, "node").select(
        F.col("other").alias("high"), F.least("node", "least").alias("low"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """For every node, link its smaller neighbours and itself to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """``node, component`` for every node of ``edges``; ``component`` is the smallest node id it can reach.

    Direction, repeats and self-loops make no difference, except that a node
    with only a self-loop is a component of its own.  Rows with a null end are
    ignored.
    """
    a, b = F.col(left), F.col(right)
    whole = staged(edges.where(a.isNotNull() & b.isNotNull()).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "graph")
    stars, before = whole.where("high != low"), None
    while True:
        stars = staged(_hang_smaller(_hang_larger(stars).distinct()).distinct(), "stars")
        now = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    nodes = whole.select(F.col("high").alias("node")).union(whole.select("low")).distinct()
    return nodes.join(stars.withColumnRenamed("high", "node"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component"))
