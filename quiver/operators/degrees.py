"""Follower and following counts and the reports built on them.

All counts here count edge *rows*: a repeated follow row counts each time and
a self-loop counts for its user.  Aggregations are partial-then-final, so a
celebrity followee holding a large share of the rows is combined inside each
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _one():
    return F.lit(1).cast("bigint")


def _zero():
    return F.lit(0).cast("bigint")


def follower_counts(edges: DataFrame) -> DataFrame:
    """``followee, followers``: edge rows into each user that has any."""
    return edges.groupBy(F.col("dst").alias("followee")).agg(F.count(F.lit(1)).alias("followers"))


def following_counts(edges: DataFrame) -> DataFrame:
    """``follower, following``: edge rows out of each user that has any."""
    return edges.groupBy(F.col("src").alias("follower")).agg(F.count(F.lit(1)).alias("following"))


def seeded_follower_counts(followees: DataFrame, seed: int = 10,
                           shard_col: str | None = None) -> DataFrame:
    """``followee, seeded_count`` = rows + ``seed`` x (distinct shards holding the followee).

    This is a fold that starts every shard's partial count at ``seed``.  The
    shard must be a column of the data (for example the source file), never a
    physical partition id, so that the result does not depend on how the
    engine splits or spills the input.  Without ``shard_col`` everything is one
    shard.  ``seed=0`` gives the plain count.
    """
    if shard_col is None:
        per_shard = followees.groupBy("followee").agg(F.count(F.lit(1)).alias("n"))
        return per_shard.select("followee", (F.col("n") + F.lit(seed)).alias("seeded_count"))
    per_shard = followees.groupBy("followee", shard_col).agg(F.count(F.lit(1)).alias("n"))
    return per_shard.groupBy("followee").agg(
        (F.sum("n") + F.lit(seed) * F.count(F.lit(1))).alias("seeded_count"))


def seeded_counts_by_partition(followees: DataFrame, seed: int = 10) -> DataFrame:
    """``followee, seeded_count`` with the seed added once per engine partition.

    This reproduces a fold whose zero value is applied in every partition that
    holds a key: the value depends on how the input happens to be split, which
    is what the report is for (comparing a partition-seeded fold with the plain
    count).  Prefer :func:`seeded_follower_counts` with a data column for any
    result that must be repeatable.
    """
    return seeded_follower_counts(
        followees.withColumn("_partition", F.spark_partition_id()), seed=seed, shard_col="_partition")


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a repeatable preview), or any ``n`` rows.

    An ordered limit plans as a per-task top-n followed by one merge of at most
    ``n`` rows per task.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def follower_count_preview(edges: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` followees with the smallest ids and their follower counts."""
    return preview(follower_counts(edges), n, ["followee"])


def follower_count_histogram(edges: DataFrame) -> DataFrame:
    """``followers, users``: how many users have each follower count."""
    return follower_counts(edges).groupBy("followers").agg(F.count(F.lit(1)).alias("users"))


def top_followed_users(edges: DataFrame, accounts: DataFrame, k: int = 100) -> DataFrame:
    """``rank, user_id, handle, followers`` for the ``k`` most-followed users.

    Ties go to the smaller id.  Only the ``k`` winners (a bounded set) meet the
    account table, so the lookup is a broadcast of ``k`` rows.  The handle is
    trimmed of outer white space with its case kept; it is null for users
    without an account row.
    """
    top = follower_counts(edges).orderBy(F.col("followers").desc(), F.col("followee").asc()).limit(k)
    handles = accounts.select(
        F.col("user_id"), F.regexp_replace("handle", r"^\s+|\s+$", "").alias("handle"))
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col("followers").desc(), F.col("followee").asc())).alias("rank"),
        F.col("followee").alias("user_id"), "followers")
    winners = (
        handles.join(F.broadcast(ranked.select("user_id")), "user_id", "left_semi")
        .groupBy("user_id").agg(F.min("handle").alias("handle"))
    )
    return (
        ranked.join(winners, "user_id", "left")
        .select("rank", "user_id", "handle", "followers")
    )


def user_degree_summary(edges: DataFrame) -> DataFrame:
    """``user_id, followers, following, mutuals`` for every user on an edge.

    ``mutuals`` counts other users followed back and forth.  The three counts
    are stacked and summed per user in one aggregation rather than joined.
    """
    from quiver.operators.reciprocity import mutual_pairs

    ins = edges.select(F.col("dst").alias("user_id"), _one().alias("followers"),
                       _zero().alias("following"), _zero().alias("mutuals"))
    outs = edges.select(F.col("src").alias("user_id"), _zero().alias("followers"),
                        _one().alias("following"), _zero().alias("mutuals"))
    pairs = mutual_pairs(edges).select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    mut = pairs.select("user_id", _zero().alias("followers"), _zero().alias("following"), _one().alias("mutuals"))
    return ins.unionByName(outs).unionByName(mut).groupBy("user_id").agg(
        F.sum("followers").alias("followers"), F.sum("following").alias("following"),
        F.sum("mutuals").alias("mutuals"))


def follower_list(follows: DataFrame, user_id: int) -> DataFrame:
    """``follower_id, rows, first_followed_at`` for the followers of one user.

    The predicate on ``dst`` is pushed to the Parquet scan.
    """
    return (
        follows.where((F.col("dst") == F.lit(user_id)) & F.col("src").isNotNull())
        .groupBy(F.col("src").alias("follower_id"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min("followed_at").alias("first_followed_at"))
    )


