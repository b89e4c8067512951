"""Whom the most-followed users reach together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.session import staged

#: Bits of one mask column.
MASK_BITS = 63
#: Users counted anew before the others' bounds are looked at.
FIRST_RECOUNTED = 16


def follower_overlap(edges: DataFrame, k: int = 100) -> DataFrame:
    """``user_a, user_b, common, jaccard`` for each two of the ``k`` most-followed users who share a follower.

    Every follower gets one bit for each of the ``k`` users they follow.  Users
    with equal bits are counted once, so the pairs are formed from the different
    masks and not from the followers.  Repeated rows count towards who is
    most followed (ties to the smaller id), but not towards the overlap.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    edges = edges.where("src is not null and dst is not null")
    most = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "dst").limit(k)
    placed = staged(most.select("dst", (F.row_number().over(Window.orderBy("dst")) - 1).alias("place")), "most-followed")
    masks = [f"mask_{i}" for i in range(-(-k // MASK_BITS))]
    bit = F.expr(f"shiftleft(1L, place % {MASK_BITS})")
    held = edges.join(F.broadcast(placed), "dst").groupBy("src").agg(*[
        F.bit_or(F.when(F.floor(F.col("place") / MASK_BITS) == i, bit).otherwise(0)).alias(mask) for i, mask in enumerate(masks)])
    alike = held.groupBy(*masks).agg(F.count(F.lit(1)).alias("followers"))

    def places_in(mask: str, first: int) -> Column:
        bits = F.filter(F.sequence(F.lit(0), F.lit(MASK_BITS - 1)), lambda n: F.getbit(mask, n) == 1)
        return F.transform(bits, lambda n: n + first)

    places = F.flatten(F.array(*[places_in(mask, i * MASK_BITS) for i, mask in enumerate(masks)]))
    one = alike.select("followers", places.alias("places")).select("followers", "places", F.explode("places").alias("a"))
    pairs = one.select("followers", "a", F.explode(F.filter("places", lambda n: n >= F.col("a"))).alias("b"))
    common = staged(pairs.groupBy("a", "b").agg(F.sum("followers").alias("common")), "shared-followers")
    size = lambda end: F.broadcast(common.where("a = b").join(placed, F.col("a") == F.col("place")).select(
        F.col("a").alias(end), F.col("dst").alias(f"user_{end}"), F.col("common").alias(f"size_{end}")))
    return common.where("a < b").join(size("a"), "a").join(size("b"), "b").select(
        "user_a", "user_b", "common", (F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))).alias("jaccard"))


def reach_picks(edges: DataFrame, k: int = 10) -> DataFrame:
    """``rank, user_id, new_reach, total_reach``: ``k`` users picked for the people whom only they add.

    Each pick is the user with the most followers who follow no earlier pick,
    ties to the smaller id; picking ends early when nobody adds anyone.  What a
    user adds can only shrink, so an old count is an upper bound: only users
    whose bound reaches the best new count are counted again.  The pick is the
    same as if all were.  Rows with a null end are ignored.
    """
    follows = staged(edges.where("src is not null and dst is not null").select("src", "dst").distinct(), "follows")
    spark = follows.sparkSession
    bounds = staged(follows.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("adds")), "reach-bounds")
    covered = staged(follows.select("src").limit(0), "covered")
    picks: list[tuple[int, int, int, int]] = []
    order = [F.desc("adds"), F.asc("user_id")]

    def recount(users: DataFrame) -> DataFrame:
        users = users.select("user_id")
        new = follows.join(users, follows["dst"] == users["user_id"]).join(covered, "src", "left_anti")
        counts = new.groupBy("user_id").agg(F.count(F.lit(1)).alias("adds"))
        return staged(users.join(counts, "user_id", "left").na.fill(0, ["adds"]), "recounted")

    while len(picks) < k:
        counted = recount(bounds.orderBy(*order).limit(FIRST_RECOUNTED)) if picks else bounds
        best = counted.orderBy(*order).first()
        if picks and best:
            rivals = bounds.where(F.col("adds") >= best["adds"]).join(counted, "user_id", "left_anti")
            counted = staged(counted.unionByName(recount(rivals)), "recounted")
            best = counted.orderBy(*order).first()
        if not best or not best["adds"]:
            break
        total = best["adds"] + (picks[-1][3] if picks else 0)
        picks.append((len(picks) + 1, best["user_id"], best["adds"], total))
        covered = staged(covered.union(follows.where(F.col("dst") == best["user_id"]).select("src")).distinct(), "covered")
        kept = bounds.join(counted, "user_id", "left_anti").unionByName(counted) if len(picks) > 1 else bounds
        bounds = staged(kept.where((F.col("adds") > 0) & (F.col("user_id") != best["user_id"])), "reach-bounds")
    return spark.createDataFrame(picks, "rank int, user_id long, new_reach long, total_reach long")
