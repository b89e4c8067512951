"""Degree, reciprocity, quality and account operators on small hand-built tables."""

import datetime as dt
from collections import Counter

from helpers import canon_rows, edges_df, spark_rows
from quiver.operators import accounts, degrees, quality, reciprocity
from quiver.operators.edges import adjacency_lists, edge_multiplicity, filter_max_id, reverse_edges, valid_edges

T0 = dt.datetime(2020, 1, 1)
T1 = dt.datetime(2021, 1, 1)

# follows rows with repeats, a self-loop, null endpoints and null timestamps
ROWS = [
    (1, 2, T0), (1, 2, T0), (1, 2, T1), (2, 1, None), (3, 2, T0), (2, 3, None), (2, 3, None),
    (4, 4, T0), (4, 4, T0), (5, 2, T1), (None, 2, T0), (6, None, T0), (-3, 5, T0),
]


def follows(spark):
    return edges_df(spark, ROWS, with_time=True)


def edges(spark):
    return valid_edges(follows(spark))


def pairs():
    return [(s, d) for s, d, _ in ROWS if s is not None and d is not None]


def test_edge_basics(spark):
    e = edges(spark)
    assert spark_rows(filter_max_id(e, 4)) == sorted([p for p in pairs() if max(p) < 4], key=repr)
    assert spark_rows(reverse_edges(reverse_edges(e))) == sorted(pairs(), key=repr)
    assert spark_rows(edge_multiplicity(e)) == sorted((s, d, n) for (s, d), n in Counter(pairs()).items())
    lists = spark_rows(adjacency_lists(e))
    assert lists == [(-3, (5,)), (1, (2, 2, 2)), (2, (1, 3, 3)), (3, (2,)), (4, (4, 4)), (5, (2,))]


def test_follower_and_following_counts(spark):
    e = edges(spark)
    assert spark_rows(degrees.follower_counts(e)) == sorted(Counter(d for _, d in pairs()).items())
    assert spark_rows(degrees.following_counts(e)) == sorted(Counter(s for s, _ in pairs()).items())
    assert spark_rows(degrees.follower_count_histogram(e)) == [(1, 2), (2, 2), (5, 1)]
    assert spark_rows(degrees.follower_count_preview(e, 2)) == [(1, 1), (2, 5)]


def test_degree_summary(spark):
    got = {r[0]: r[1:] for r in spark_rows(degrees.user_degree_summary(edges(spark)))}
    assert got[2] == (5, 3, 2)  # followed by 1,1,1,3,5; follows 1,3,3; mutual with 1 and 3
    assert got[4] == (2, 2, 0)  # self-loops count on both sides, never as a mutual
    assert got[-3] == (0, 1, 0)


def test_top_followed_users_with_handles(spark):
    acc = spark.createDataFrame([(2, "  Bob "), (4, None)], "user_id long, handle string")
    got = spark_rows(degrees.top_followed_users(edges(spark), acc, k=3))
    assert got == [(1, 2, "Bob", 5), (2, 3, None, 2), (3, 4, None, 2)]


def test_follower_list(spark):
    got = spark_rows(degrees.follower_list(follows(spark), 2))
    assert got == [(1, 3, T0.isoformat()), (3, 1, T0.isoformat()), (5, 1, T1.isoformat())]


def test_reciprocity(spark):
    e = edges(spark)
    assert spark_rows(reciprocity.mutual_pairs(e)) == [(1, 2), (2, 3)]
    assert spark_rows(reciprocity.reciprocity_rate(e)) == canon_rows([(6, 4, 4 / 6)])
    assert spark_rows(reciprocity.follow_back_candidates(e)) == [(2, 5), (5, -3)]
    empty = edges_df(spark, [(1, 1)])
    assert spark_rows(reciprocity.reciprocity_rate(empty)) == [(0, 0, None)]


def test_quality_reports(spark):
    f = follows(spark)
    assert spark_rows(quality.duplicate_edge_report(f)) == [(1, 2, 3, 2), (2, 3, 2, 2), (4, 4, 2, 2)]
    assert spark_rows(quality.self_loop_report(f)) == [(4, 2)]
    acc = spark.createDataFrame([(1,), (2,), (3,), (4,)], "user_id long")
    assert spark_rows(quality.dangling_edge_report(f, acc)) == [(-3, 1, 0), (5, 1, 1)]
    summary = spark_rows(quality.graph_summary(f))
    assert summary == [(13, 2, 11, 7, 2, 6, 5, 3)]
    none = spark.createDataFrame([], "src long, dst long, followed_at timestamp")
    assert spark_rows(quality.graph_summary(none)) == [(0, 0, 0, 0, 0, 0, None, None)]


def test_accounts(spark):
    # Made-up screen names with case and padding clashes.
    acc = spark.createDataFrame(
        [(1, "Alice"), (2, " alice "), (3, None), (4, "   "), (5, "bob"), (6, "Carol\t")],
        "user_id long, handle string")
    assert spark_rows(accounts.account_issues(acc)) == [
        (1, "handle_clash"), (2, "handle_clash"), (3, "missing_handle"), (4, "missing_handle")]
    assert spark_rows(accounts.handle_lookup(acc)) == [("bob", 5), ("carol", 6)]
    assert sorted(r.user_id for r in accounts.clean_accounts(acc).collect()) == [5, 6]
    names = spark.createDataFrame([("  BOB",), ("carol",), ("alice",)], "name string")
    got = spark_rows(accounts.resolve_handles(names, accounts.handle_lookup(acc)))
    assert got == [("  BOB", 5), ("alice", None), ("carol", 6)]


def test_partition_seeded_fold(spark):
    rows = [("42",), ("42",), ("42",), ("42",), ("7",)]
    one = spark.createDataFrame(rows, "followee string").coalesce(1)
    assert spark_rows(degrees.seeded_counts_by_partition(one, seed=10)) == [("42", 14), ("7", 11)]
    spread = spark.createDataFrame(rows, "followee string").repartition(4, "followee").union(
        spark.createDataFrame(rows[:1], "followee string").repartition(1))
    got = dict(degrees.seeded_counts_by_partition(spread, seed=10).collect())
    assert got["42"] in (25, 35) and got["7"] == 11
    plain = degrees.seeded_follower_counts(one, seed=0)
    assert spark_rows(plain) == [("42", 4), ("7", 1)]
