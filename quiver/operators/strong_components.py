"""Strongly connected components: groups of users who can all reach each other along follows.

Users who follow each other belong together, and so do their friends' friends.
They are merged first, which leaves a much smaller graph with short ways.  Users
who soon turn out to be reached from a well-linked user and to reach the same one
are merged with them next.  That takes most links out before the long search.

There every user learns two things: the first user, in an order that says nothing
about the graph, from whom a path leads to them, and the first whom a path from
them leads to.  If both are the same user, so is the group of everyone who sees
that user twice.  Other users can only belong together if they agree on both,
so all links between users who do not are cut, and the rest starts again.

What a user has learnt is passed on along links and also taken over from the
users learnt about, so news travels fast along chains.  Elsewhere the number of
rounds still grows with the longest of the shortest ways through the graph.
The cuts split what is left at random places, so few restarts are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.components import connected_components
from quiver.operators.numbering import number_values
from quiver.session import staged


#: Rounds in which news of well-linked users spreads before the groups seen so far are merged.
EARLY_ROUNDS = 6
#: Such merging ends when one in so many links is left, or when it no longer halves them.
FEW = 10
#: Numbers of users stay below this; how well a user is linked is written above it.
NUMBERS = 1 << 48


def first_seen(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """``node, source, target`` for every node on a link ``a -> b``: the smallest that reaches it and that it reaches, itself included.

    After ``rounds`` the search ends early: then both are nodes that do so, but maybe not the smallest.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    seen = staged(nodes.withColumns({"source": F.col("node"), "target": F.col("node")}), "seen")
    none = F.lit(None).cast("long")
    total, done = None, 0
    while done != rounds and total != (total := seen.agg(F.sum(F.col("source").cast("decimal(38,0)") + F.col("target"))).first()[0]):
        forward = links.join(seen.select(F.col("node").alias("a"), "source"), "a").select(
            F.col("b").alias("node"), "source", none.alias("target"))
        backward = links.join(seen.select(F.col("node").alias("b"), "target"), "b").select(
            F.col("a").alias("node"), none.alias("source"), "target")
        # Only nodes that know an earlier one have something to hand on to those that name them.
        further = lambda end: seen.where(F.col(end) < F.col("node")).select(F.col("node").alias("named"), F.col(end).alias("further"))
        by_source = seen.join(further("source"), F.col("source") == F.col("named")).select(
            "node", F.col("further").alias("source"), none.alias("target"))
        by_target = seen.join(further("target"), F.col("target") == F.col("named")).select(
            "node", none.alias("source"), F.col("further").alias("target"))
        news = seen.unionByName(forward).unionByName(backward).unionByName(by_source).unionByName(by_target)
        seen = staged(news.groupBy("node").agg(F.min("source").alias("source"), F.min("target").alias("target")), "seen")
        done += 1
    return seen


def merged_around_hubs(links: DataFrame, rounds: int = EARLY_ROUNDS) -> tuple[DataFrame, DataFrame]:
    """``number, hub`` for nodes that a few rounds show to be in one group with the node ``hub``, and the links then left.

    The search prefers nodes with many ways through them, as most others reach those soon.
    Nodes without a way in or out are groups of their own, so their links are dropped.
    """
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("out")))))
    loads = ends.groupBy("node").agg(F.sum("out").alias("outs"), F.count_if(F.col("out") == 0).alias("ins"))
    ranked = loads.where("outs > 0 and ins > 0").select("node", (F.col("node") + NUMBERS * (
        127 - F.floor(F.log2(F.col("outs").cast("double") * F.col("ins"))))).alias("ranked"))
    through = staged(links.join(ranked.toDF("a", "from"), "a").join(ranked.toDF("b", "to"), "b").select(
        F.col("from").alias("a"), F.col("to").alias("b")), "through-links")
    hubs = staged(first_seen(through, rounds).where("source = target and source != node").select(
        (F.col("node") % NUMBERS).alias("number"), (F.col("source") % NUMBERS).alias("hub")), "hubs")
    merged = _placed(_placed(through.select((F.col("a") % NUMBERS).alias("a"), (F.col("b") % NUMBERS).alias("b")), hubs, "a"), hubs, "b")
    return hubs, staged(merged.where("a != b").distinct(), "links")


def _placed(rows: DataFrame, hubs: DataFrame, name: str) -> DataFrame:
    """``rows`` with the hub instead of the number in column ``name``, for numbers that have one."""
    return rows.join(hubs.withColumnRenamed("number", name), name, "left").withColumn(name, F.coalesce("hub", name)).drop("hub")


def _merged_friends(edges: DataFrame) -> DataFrame:
    """``user_id, home`` for every user; users joined by mutual follows share a home."""
    pairs = edges.where("src != dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).count()
    friends = connected_components(pairs.where("count = 2"), "a", "b")
    users = edges.select(F.explode(F.array("src", "dst")).alias("user_id")).distinct()
    return users.join(friends, F.col("user_id") == F.col("node"), "left").select("user_id", F.coalesce("component", "user_id").alias("home"))


def strong_components(edges: DataFrame) -> DataFrame:
    """``user_id, component`` for every user on an edge ``src -> dst``.

    ``component`` is the smallest id among the users whom a path leads to and
    another leads back from, the user included.  Repeated rows and self-loops
    make no difference; rows with a null end are ignored.
    """
    edges = staged(edges.where("src is not null and dst is not null").select("src", "dst").distinct(), "edges")
    members = staged(_merged_friends(edges), "members")
    numbers = staged(number_values(members.select("home"), "home"), "numbers")
    members = staged(members.join(numbers, "home").select("user_id", "number"), "members")
    links = staged(edges.join(members.toDF("src", "a"), "src").join(members.toDF("dst", "b"), "dst").where("a != b").select(
        "a", "b").distinct(), "links")
    left = whole = links.count()
    while left * FEW > whole:
        hubs, links = merged_around_hubs(links)
        members = staged(_placed(members, hubs, "number"), "members")
        before, left = left, links.count()
        if left * 2 > before:
            break
    groups = edges.sparkSession.createDataFrame([], "number long, root long")
    while not links.isEmpty():
        seen = first_seen(links)
        groups = groups.unionByName(seen.where("source = target").select(F.col("node").alias("number"), F.col("source").alias("root")))
        left = seen.where("source != target")
        links = staged(links.join(left.withColumnRenamed("node", "a"), "a").join(
            left.withColumnRenamed("node", "b"), ["b", "source", "target"]).select("a", "b"), "links")
    # Those who lost all their links without finding a group are one of their own.
    placed = staged(members.join(groups, "number", "left").select("user_id", F.coalesce("root", "number").alias("root")), "groups")
    names = placed.groupBy("root").agg(F.min("user_id").alias("component"))
    return placed.join(names, "root").select("user_id", "component")
