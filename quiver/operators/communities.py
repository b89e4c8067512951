"""Communities of a graph: groups with more links inside than their users' link counts suggest.

Each user starts as a community of their own and moves to the neighbouring one
that raises modularity most.  All users decide at once, so in each round only
about half of them, drawn by a hash, may move; otherwise two users could keep
changing places.  When few still move, every community becomes one user of a
smaller graph, and the same goes on there until nothing is gained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.skew import PART_ROWS
from quiver.session import kept_by, staged

#: Rounds of moves before the graph is contracted, at most.
ROUNDS = 8
#: A level ends when fewer than one in so many users moved in a round.
FEW = 50
LEVELS = 10


def _moved(links: DataFrame, crowded: DataFrame, state: DataFrame, ends: int, coin: int) -> DataFrame:
    """``state`` after one round; ``moved`` says whose community changed.

    Only what a user's neighbours say moves between tasks, once.  The communities
    around a user in ``crowded`` are dealt over several tasks.
    """
    known = state.join(state.groupBy("community").agg(F.sum("degree").alias("size")), "community")
    near = links.join(known.select(F.col("user").alias("b"), "community", "size"), "b")
    pulls = near.select("a", F.pmod(F.xxhash64("community"), "parts").alias("part"), "community", "size", "weight").repartition(
        "a", "part").groupBy("a", "part", "community", "size").agg(F.sum("weight").alias("pull"))
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)
    homes = known.join(crowded.withColumnRenamed("a", "user"), "user", "left").select(
        F.col("user").alias("a"), "degree", F.col("community").alias("home"), (F.col("size") - F.col("degree")).alias("home_rest"),
        F.explode(parts).alias("part"))
    at_home = F.col("community") == F.col("home")
    others = F.when(at_home, F.col("home_rest")).otherwise(F.col("size"))
    gain = F.col("pull") - F.col("degree") * others / ends
    options = pulls.join(homes, ["a", "part"]).groupBy("a", "degree", "home_rest").agg(
        F.max(F.when(~at_home, F.struct(gain.alias("gain"), "community"))).alias("best"), F.max(F.when(at_home, gain)).alias("stay"))
    stay = F.coalesce("stay", -F.col("degree") * F.col("home_rest") / ends)
    moves = options.where((F.col("best.gain") > stay + 1e-9) & (F.xxhash64("a", F.lit(coin)) % 2 == 0)).select(
        F.col("a").alias("user"), F.col("best.community").alias("into"))
    # Users without a link to another, as whole communities can be, stay where they are.
    return state.drop("moved").join(moves, "user", "left").select(
        "user", "degree", F.coalesce("into", "community").alias("community"), F.col("into").isNotNull().alias("moved"))


def modularity(edges: DataFrame, communities: DataFrame) -> float:
    """How many more of the links are inside ``communities`` (``user_id, community``) than chance would put there."""
    links = undirected_links(edges)
    named = lambda end: communities.toDF(end, f"{end}_in")
    ends = links.join(named("a"), "a").join(named("b"), "b")
    by = ends.groupBy(F.col("a_in").alias("community")).agg(
        F.count(F.lit(1)).alias("degree"), F.count_if(F.col("a_in") == F.col("b_in")).alias("inside"))
    total = links.count()
    return by.select(F.sum(F.col("inside") / total - (F.col("degree") / total) ** 2)).first()[0] or 0.0


def undirected_links(edges: DataFrame) -> DataFrame:
    """``a, b`` and ``b, a`` for every two different users whom any row joins."""
    pairs = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    return pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def find_communities(edges: DataFrame) -> DataFrame:
    """``user_id, community`` for every user with a link to another; ``community`` is the id of one of its users.

    Direction, repeated rows and self-loops make no difference; rows with a null end are ignored.
    """
    links = staged(undirected_links(edges).withColumn("weight", F.lit(1).cast("long")), "links")
    ends = links.count()
    degrees = links.groupBy(F.col("a").alias("user")).agg(F.sum("weight").alias("degree"))
    state = staged(degrees.withColumn("community", F.col("user")).withColumn("moved", F.lit(False)), "communities")
    members = state.select(F.col("user").alias("user_id"), "community")
    coin = 0
    for _ in range(LEVELS):
        users, gained = state.count(), False
        parts = F.ceil(F.count(F.lit(1)) / PART_ROWS)
        crowded = staged(links.groupBy("a").agg(parts.alias("parts")).where("parts > 1"), "crowded-users")
        kept = kept_by(links.join(crowded, "a", "left").withColumn("parts", F.coalesce("parts", F.lit(1))), "b")
        for _ in range(ROUNDS):
            coin += 1
            state = staged(_moved(kept, crowded, state, ends, coin), "communities")
            moved = state.where("moved").count()
            gained |= moved > 0
            if moved * FEW <= users:
                break
        kept.unpersist()
        if not gained:
            break
        homes = state.select("user", F.col("community").alias("into"))
        members = staged(members.join(homes, F.col("community") == F.col("user")).select(
            "user_id", F.col("into").alias("community")), "members")
        place = lambda end: homes.toDF(end, f"{end}_in")
        links = staged(links.join(place("a"), "a").join(place("b"), "b").where("a_in != b_in").groupBy(
            F.col("a_in").alias("a"), F.col("b_in").alias("b")).agg(F.sum("weight").alias("weight")), "links")
        state = staged(state.groupBy(F.col("community").alias("user")).agg(F.sum("degree").alias("degree")).withColumn(
            "community", F.col("user")).withColumn("moved", F.lit(False)), "communities")
    return members
