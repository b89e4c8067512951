"""Data-quality reports over the follow table: duplicates, loops, dangling ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.operators.edges import valid_edges

def _one():
    return F.lit(1).cast("bigint")


def _zero():
    return F.lit(0).cast("bigint")


def duplicate_edge_report(follows: DataFrame) -> DataFrame:
    """``src, dst, copies, exact`` for pairs held by two or more rows.

    ``exact`` counts the rows whose ``followed_at`` equals another row's of the
    same pair (null equals null).  Rows are first combined per
    (pair, timestamp), so the second aggregation sees few rows per pair.
    """
    per_time = (
        follows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("src", "dst", "followed_at").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_time.groupBy("src", "dst")
        .agg(F.sum("n").alias("copies"),
             F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(_zero())).alias("exact"))
        .where(F.col("copies") > 1)
    )


def self_loop_report(follows: DataFrame) -> DataFrame:
    """``user_id, loops``: users with rows following themselves, and how many."""
    return (
        follows.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("loops"))
    )


def dangling_edge_report(follows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``user_id, as_follower, as_followee`` for ids on edges but not in accounts.

    Per-user counts are aggregated first; only the one-row-per-user table is
    anti-joined with the account ids.
    """
    edges = valid_edges(follows)
    sides = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("user_id"), _one().alias("f"), _zero().alias("e")),
        F.struct(F.col("dst").alias("user_id"), _zero().alias("f"), _one().alias("e")),
    )))
    per_user = sides.groupBy("user_id").agg(
        F.sum("f").alias("as_follower"), F.sum("e").alias("as_followee"))
    known = accounts.select("user_id").where(F.col("user_id").isNotNull())
    return per_user.join(known, "user_id", "left_anti")


def graph_summary(follows: DataFrame) -> DataFrame:
    """One-row health profile of a follow table.

    ``rows, null_endpoint_rows, edges, distinct_edges, loop_rows, users,
    max_followers, max_following``; counts are 0 and maxima null when empty.
    Parts are stacked and reduced by one final aggregation.
    """
    counts = ["rows", "null_endpoint_rows", "edges", "distinct_edges", "loop_rows", "users"]
    maxima = ["max_followers", "max_following"]

    def part(df: DataFrame, **values: Column) -> DataFrame:
        return df.select(*[values.get(c, _zero()).alias(c) for c in counts],
                         *[values.get(c, F.lit(None).cast("bigint")).alias(c) for c in maxima])

    has_null = F.col("src").isNull() | F.col("dst").isNull()
    rows = part(follows, rows=_one(),
                null_endpoint_rows=F.when(has_null, _one()).otherwise(_zero()),
                edges=F.when(has_null, _zero()).otherwise(_one()),
                loop_rows=F.when(F.col("src") == F.col("dst"), _one()).otherwise(_zero()))
    edges = valid_edges(follows)
    pairs = part(edges.select("src", "dst").distinct(), distinct_edges=_one())
    users = part(edges.select(F.explode(F.array("src", "dst")).alias("u")).distinct(), users=_one())
    ins = part(edges.groupBy("dst").count(), max_followers=F.col("count"))
    outs = part(edges.groupBy("src").count(), max_following=F.col("count"))
    stacked = rows.unionByName(pairs).unionByName(users).unionByName(ins).unionByName(outs)
    return stacked.agg(*[F.coalesce(F.sum(c), _zero()).alias(c) for c in counts],
                       *[F.max(c).alias(c) for c in maxima])
