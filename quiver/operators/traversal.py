"""Iterative graph algorithms: bounded reachability and follower rank.

Both iterate a join-and-aggregate step.  Each round's result is checkpointed
to the session's checkpoint folder (reliable storage, not executor-local), so
lineage stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.edges import simple_links, valid_edges
from quiver.session import checkpoint_root, kept_by


def k_hop_reach(edges: DataFrame, source_id: int, k: int = 3) -> DataFrame:
    """``user_id, hops``: users reachable from ``source_id`` in 1..k steps, fewest steps.

    Breadth-first search: each round joins the frontier with the edges on the
    follower and keeps users not reached before, each once, so repeated edges
    need no clearing up first.  The source itself is never listed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = edges.select("src", "dst")
    reached = spark.range(1).select(F.lit(source_id).cast("bigint").alias("user_id"),
                                    F.lit(0).alias("hops"))
    frontier = reached.select("user_id")
    for hop in range(1, k + 1):
        step = (
            frontier.join(links, frontier["user_id"] == links["src"])
            .select(F.col("dst").alias("user_id")).distinct()
            .join(reached.select("user_id"), "user_id", "left_anti")
        )
        new = step.select("user_id", F.lit(hop).alias("hops")).checkpoint()
        reached = reached.unionByName(new).checkpoint()
        frontier = new.select("user_id")
    return reached.where(F.col("hops") > 0)


def follower_rank(follows: DataFrame, rounds: int = 20, damping: float = 0.85,
                  checkpoint_every: int = 5) -> DataFrame:
    """``user_id, rank``: random-surfer rank flowing from followers to followees.

    Users are every id on an edge; links are distinct pairs between different
    users.  Each round ``r'(v) = (1-d)/N + d * (sum_{u->v} r(u)/out(u) + S/N)``
    where ``S`` is the rank held by users without out-links.  Ranks sum to 1.
    The links and the users stay where they are, dealt by user, so each round
    shuffles only what flows along the links; rounds are kept in memory (spilling
    to disk) and written to the checkpoint folder every ``checkpoint_every``
    rounds, which bounds both lineage and the work a lost executor repeats.
    """
    spark = follows.sparkSession
    checkpoint_root(spark)
    edges = valid_edges(follows)
    links = simple_links(edges).checkpoint()
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    users = kept_by(
        edges.select(F.explode(F.array("src", "dst")).alias("user_id")).distinct()
        .join(out_deg.select(F.col("src").alias("user_id"), F.lit(True).alias("has_out")), "user_id", "left")
        .select("user_id", F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out")), "user_id")
    n = users.count()
    if n == 0:
        return users.select("user_id", F.lit(0.0).alias("rank"))
    weighted = kept_by(
        links.join(out_deg, "src")
        .select(F.col("src").alias("user_id"), F.col("dst"), (F.lit(1.0) / F.col("out")).alias("share")), "user_id")
    ranks = users.select("user_id", "has_out", F.lit(1.0 / n).alias("rank"))
    held = []
    for i in range(1, rounds + 1):
        dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        incoming = (
            weighted.join(ranks.select("user_id", "rank"), "user_id")
            .groupBy(F.col("dst").alias("user_id"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        )
        ranks = users.join(incoming, "user_id", "left").select(
            "user_id", "has_out",
            (F.lit((1.0 - damping) / n)
             + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(dangling / n))).alias("rank"))
        if i % checkpoint_every == 0 or i == rounds:
            ranks = ranks.checkpoint()
            for old in held:
                old.unpersist()
            held = []
        else:
            ranks = ranks.persist(StorageLevel.MEMORY_AND_DISK)
            held.append(ranks)
    weighted.unpersist()
    users.unpersist()
    return ranks.select("user_id", "rank")
