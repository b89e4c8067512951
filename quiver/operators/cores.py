"""The core number of every user: how deep in the densely linked heart of the graph they are.

A user's core number is the largest ``k`` for which some set of users holds them
and gives each member at least ``k`` links inside the set.

Every user starts with their number of links.  In each round they take the
largest number that as many of their neighbours still reach; when nothing
changes, these are the core numbers.  After the first round only those look
again who counted on a neighbour that has fallen below them, so most links are
read in few rounds.  Along a chain of users such news travels
one user a round, so whatever hangs on the rest by a single link is taken off
first, a whole chain at a time; all of it has core number 1.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.operators.components import connected_components
from quiver.session import staged

#: Every so many rounds whole chains are removed instead of single users.
CHAIN_ROUND = 5


def _degrees(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("a").alias("user")).agg(F.count(F.lit(1)).alias("core"))


def _chains_with_an_end(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """``user`` for everyone on a chain, users with one or two links each, that ends somewhere."""
    thin = degrees.where("core <= 2")
    ends = links.join(thin.select(F.col("user").alias("a")), "a").join(thin.select(F.col("user").alias("b")), "b")
    alone = thin.select(F.col("user").alias("a"), F.col("user").alias("b"))
    chains = staged(connected_components(ends.unionByName(alone), "a", "b").join(thin, F.col("node") == F.col("user")), "chains")
    return chains.join(chains.where("core = 1").select("component").distinct(), "component").select("user")


def without_hanging_parts(links: DataFrame) -> DataFrame:
    """The ``links`` (``a, b``, both ways round) of users who stay linked at least twice, however long users linked once are removed.

    Single users go first, which is quick and enough for most.  After a few
    rounds, chains that end somewhere go whole.  That halves the loose ends of a
    tree at least, so the number of rounds grows with the logarithm of its size.
    """
    for turn in count(1):
        degrees = staged(_degrees(links), "link-counts")
        if degrees.where("core = 1").isEmpty():
            return links
        single = degrees.where("core = 1").select("user")
        gone = single if turn % CHAIN_ROUND else staged(_chains_with_an_end(links, degrees), "hanging-users")
        links = staged(links.join(gone.toDF("a"), "a", "left_anti").join(gone.toDF("b"), "b", "left_anti"), "links")


def core_numbers(edges: DataFrame) -> DataFrame:
    """``user_id, core`` for every user on an edge.

    Direction, repeated rows and self-loops add no links; a user seen only in
    self-loops has core number 0.  Rows with a null end are ignored.
    """
    edges = edges.where("src is not null and dst is not null").select("src", "dst")
    pairs = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    whole = staged(pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))), "links")
    links = without_hanging_parts(whole)
    cores, unsettled = staged(_degrees(links), "core-numbers"), links
    while True:
        own, other = cores.toDF("a", "own"), cores.toDF("b", "other")
        # Neighbours count by what they reach, at most the user's own number: few groups, also for users with very many links.
        reach = unsettled.join(other, "b").join(own, "a").groupBy("a", "own", F.least("own", "other").alias("reach")).agg(
            F.count(F.lit(1)).alias("n"))
        as_many = F.sum("n").over(Window.partitionBy("a").orderBy(F.desc("reach")))
        recounted = reach.select("a", "own", F.least("reach", as_many).alias("core")).groupBy("a", "own").agg(F.max("core").alias("core"))
        fallen = staged(recounted.where("core < own"), "fallen-numbers")
        if fallen.isEmpty():
            break
        cores = staged(cores.join(fallen.select(F.col("a").alias("user"), F.col("core").alias("now")), "user", "left").select(
            "user", F.coalesce("now", "core").alias("core")), "core-numbers")
        missed = links.join(fallen.toDF("b", "was", "now"), "b").join(cores.toDF("a", "own"), "a").where("own <= was and own > now")
        unsettled = links.join(staged(missed.select("a").distinct(), "unsettled-users"), "a", "left_semi")
    users = edges.select(F.explode(F.array("src", "dst")).alias("user")).distinct()
    linked = whole.select(F.col("a").alias("user")).distinct().withColumn("linked", F.lit(1))
    return users.join(cores, "user", "left").join(linked, "user", "left").select(
        F.col("user").alias("user_id"), F.coalesce("core", "linked", F.lit(0)).cast("int").alias("core"))
