"""Distances, audiences and communities against plain versions on small random graphs."""

import numpy as np
import pytest

from helpers import edges_df, spark_rows
from quiver.operators import audience, communities, cores
from quiver.operators.communities import find_communities, modularity
from quiver.operators.cores import core_numbers

BIG = 2**40


@pytest.fixture(scope="module")
def follows():
    """A celebrity whom half of all users follow, repeated rows, self-loops and null ends."""
    rng = np.random.default_rng(3)
    pairs = [tuple(map(int, pair)) for pair in rng.integers(0, 150, (330, 2))] + [(i, BIG) for i in range(0, 150, 2)]
    return pairs + pairs[:40] + [(7, 7), (999, 999)], [(None, 3), (3, None), (None, None)]


@pytest.mark.parametrize("first", [1, 4])
def test_reach_picks_match_plain_greedy(spark, follows, monkeypatch, first):
    monkeypatch.setattr(audience, "FIRST_RECOUNTED", first)
    pairs, odd = follows
    followers = {}
    for a, b in pairs:
        followers.setdefault(b, set()).add(a)
    want, reached = [], set()
    for rank in range(1, 7):
        new, user = min((-len(people - reached), user) for user, people in followers.items())
        reached |= followers[user]
        want.append((rank, user, -new, len(reached)))
    assert [tuple(row) for row in audience.reach_picks(edges_df(spark, pairs + odd), 6).collect()] == want
    few = audience.reach_picks(edges_df(spark, [(1, 2), (3, 2), (1, 4), (1, 4)]), 6)
    assert spark_rows(few) == [(1, 2, 2, 2)]
    assert audience.reach_picks(edges_df(spark, [])).count() == 0


def test_overlap_matches_plain_sets(spark, follows):
    pairs, odd = follows
    rows, followers = {}, {}
    for a, b in pairs:
        rows[b] = rows.get(b, 0) + 1
        followers.setdefault(b, set()).add(a)
    top = sorted(sorted(rows, key=lambda user: (-rows[user], user))[:70])
    want = [(a, b, len(followers[a] & followers[b]), len(followers[a] & followers[b]) / len(followers[a] | followers[b]))
            for a in top for b in top if a < b and followers[a] & followers[b]]
    got = sorted(tuple(row) for row in audience.follower_overlap(edges_df(spark, pairs + odd), 70).collect())
    assert got == want and want


def test_communities_find_the_groups_that_are_there(spark):
    """Twelve groups, a few links between them, and one user linked to everybody."""
    rng = np.random.default_rng(5)
    group = lambda i: i // 15
    pairs = [(i, j) for i in range(180) for j in range(180) if i != j and rng.random() < (.5 if group(i) == group(j) else .003)]
    edges = edges_df(spark, pairs + [(i, BIG) for i in range(180)] + [(1, 1), (None, 5), (888, 888), (500, 501)])
    found = find_communities(edges)
    of = {row["user_id"]: row["community"] for row in found.collect()}
    assert sorted(of) == [*range(180), 500, 501, BIG] and of[500] == of[501]
    alike = np.mean([(of[i] == of[j]) == (group(i) == group(j)) for i in range(180) for j in range(i)])
    assert alike > 0.95 and modularity(edges, found) > 0.6
    assert find_communities(edges_df(spark, [])).count() == 0


def test_communities_stay_the_same_when_crowded_users_are_dealt_out(spark, follows, monkeypatch):
    pairs, odd = follows
    edges = edges_df(spark, pairs + odd)
    whole = spark_rows(find_communities(edges))
    monkeypatch.setattr(communities, "PART_ROWS", 4)
    assert spark_rows(find_communities(edges)) == whole and len(whole) > 100


def plain_cores(pairs):
    """Peel off the user with the fewest links left, one at a time."""
    near = {user: set() for pair in pairs for user in pair}
    for a, b in pairs:
        if a != b:
            near[a].add(b), near[b].add(a)
    core, least = {}, 0
    while near:
        user = min(near, key=lambda user: (len(near[user]), user))
        least = max(least, len(near[user]))
        core[user] = least
        for other in near.pop(user):
            near[other].discard(user)
    return core


def test_core_numbers_match_plain_peeling(spark, follows):
    """With a long chain of its own, one that hangs on the rest, one between two users, and a tree."""
    pairs, odd = follows
    chain = lambda first, n: [(first + i, first + i + 1) if i % 3 else (first + i + 1, first + i) for i in range(n)]
    tree = [(5000 + i, 5000 + (i - 1) // 2) for i in range(1, 30)] + [(5029, 3)]
    pairs = pairs + chain(1000, 150) + chain(2000, 150) + [(2000, 5)] + chain(3000, 90) + [(3000, 1), (3090, 2)] + tree
    got = {row["user_id"]: row["core"] for row in core_numbers(edges_df(spark, pairs + odd)).collect()}
    assert got == plain_cores(pairs)


def test_only_users_whose_neighbours_fell_are_counted_again(spark, monkeypatch):
    """A ring in which nobody's number ever falls, and a strip that comes apart from its ends."""
    again = []

    def recorded(df, name, staged=cores.staged):
        kept = staged(df, name)
        if name == "unsettled-users":
            again.append({row["a"] for row in kept.collect()})
        return kept

    monkeypatch.setattr(cores, "staged", recorded)
    ring = [(i, (i + step) % 60) for i in range(60) for step in (1, 2)]
    strip = [(100 + i, 100 + i + step) for i in range(14) for step in (1, 2)]
    got = {row["user_id"]: row["core"] for row in core_numbers(edges_df(spark, ring + strip)).collect()}
    assert got == plain_cores(ring + strip)
    assert again and all(user >= 100 for users in again for user in users)
