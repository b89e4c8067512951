"""Friend-of-friend follow suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.edges import simple_links
from quiver.operators.skew import join_through_middle
from quiver.operators.topk import top_k_per_group


def follow_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, candidate_id, score``: up to ``k`` suggestions per user.

    ``score`` is the number of distinct users ``b`` with ``a -> b -> c`` over
    distinct links between different users.  Candidates ``a`` already follows
    (and ``a`` itself) are excluded; ranking is by score descending, then
    candidate id.  Paths through celebrities are spread over many tasks,
    scores are summed per (user, candidate) before the anti-join,
    and the per-user top k is taken in two stages so that a user with a huge
    candidate set is ranked by many tasks.
    """
    links = simple_links(edges)
    first = links.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    second = links.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    scores = (
        join_through_middle(first, second, "b").where(F.col("a") != F.col("c"))
        .groupBy("a", "c").agg(F.count(F.lit(1)).alias("score"))
    )
    known = links.select(F.col("src").alias("a"), F.col("dst").alias("c"))
    fresh = scores.join(known, ["a", "c"], "left_anti")
    ranked = top_k_per_group(fresh, ["a"], [F.col("score").desc(), F.col("c").asc()], k, spread_by="c")
    return (
        ranked.select(F.col("a").alias("user_id"), F.col("rank").cast("int").alias("rank"),
                F.col("c").alias("candidate_id"), "score")
    )
