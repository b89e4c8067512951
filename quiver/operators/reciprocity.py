"""Mutual follows, reciprocity and follow-back candidates.

These operators work on distinct relations: repeated rows say nothing more
about whether a follow is returned.  Each is a join of the distinct pair table
with itself on the swapped pair, which partitions by the pair and so is not
skewed by celebrities (a celebrity's many followers are many different pairs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.edges import simple_links


def _reversed(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """``user_a < user_b`` for every pair of distinct users following each other."""
    links = simple_links(edges)
    forward = links.where(F.col("src") < F.col("dst"))
    backward = links.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("src"), F.col("src").alias("dst"))
    return forward.join(backward, ["src", "dst"], "left_semi").select(
        F.col("src").alias("user_a"), F.col("dst").alias("user_b"))


def reciprocity_rate(edges: DataFrame) -> DataFrame:
    """One row ``pairs, reciprocated, rate`` over distinct relations between different users."""
    links = simple_links(edges)
    flagged = links.join(_reversed(links).withColumn("back", F.lit(1)), ["src", "dst"], "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count("back").alias("reciprocated"),
    ).select(
        "pairs", "reciprocated",
        F.when(F.col("pairs") > 0, F.col("reciprocated") / F.col("pairs")).alias("rate"))


def follow_back_candidates(edges: DataFrame) -> DataFrame:
    """``user_id, follower_id``: followers whom the user does not follow back."""
    links = simple_links(edges)
    return (
        links.join(_reversed(links), ["src", "dst"], "left_anti")
        .select(F.col("dst").alias("user_id"), F.col("src").alias("follower_id"))
    )
