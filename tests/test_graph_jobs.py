"""Reachability groups, follow leaders, and the jobs that merge and release follow graphs, against plain versions."""

import datetime as dt

import numpy as np

from helpers import edges_df, spark_rows
from quiver.operators.leaders import follow_leaders
from quiver.operators.strong_components import merged_around_hubs, strong_components
from quiver.plans.graph_jobs import merge_follow_sources_job, release_graph_job

BIG = 2**40
ODD_EDGES = [(None, 3), (3, None), (None, None)]


def plain_groups(pairs):
    """The smallest id in each user's group, by searching from every user."""
    following = {user: set() for pair in pairs for user in pair}
    for a, b in pairs:
        following[a].add(b)

    def reached(user):
        seen, left = {user}, [user]
        while left:
            new = following[left.pop()] - seen
            seen |= new
            left += new
        return seen

    reach = {user: reached(user) for user in following}
    return {user: min(other for other in reach[user] if user in reach[other]) for user in following}


def test_groups_match_a_search_from_every_user(spark):
    """Random links, a long chain, a long ring, small rings in a row, and a celebrity."""
    rng = np.random.default_rng(1)
    pairs = [tuple(map(int, pair)) for pair in rng.integers(0, 120, (150, 2))] + [(i, BIG) for i in range(0, 120, 2)]
    pairs += [(1000 + i, 1001 + i) for i in range(40)] + [(2000 + i, 2000 + (i + 1) % 40) for i in range(40)]
    for i in range(3000, 3020, 2):
        pairs += [(i, i + 1), (i + 1, i), (i + 1, i + 2)]
    pairs += pairs[:20] + [(7, 7), (999, 999), (BIG, 5)]
    got = {row["user_id"]: row["component"] for row in strong_components(edges_df(spark, pairs + ODD_EDGES)).collect()}
    assert got == plain_groups(pairs)


def test_a_large_group_is_merged_before_the_long_search(spark):
    """Most links are inside one group or lead to loose ends; only a ring far longer than the first rounds reach is left."""
    rng = np.random.default_rng(3)
    pairs = {tuple(map(int, pair)) for pair in rng.integers(0, 100, (600, 2))} | {(i, 500 + i) for i in range(100)}
    pairs |= {(1000 + i, 1000 + (i + 1) % 300) for i in range(300)}
    links = spark.createDataFrame([pair for pair in pairs if pair[0] != pair[1]], "a long, b long")
    hubs, left = merged_around_hubs(links)
    groups = plain_groups(pairs)
    assert all(groups[row["number"]] == groups[row["hub"]] for row in hubs.collect())
    assert left.where("a < 1000").count() < 10


def test_no_links_give_no_groups(spark):
    assert strong_components(edges_df(spark, ODD_EDGES)).count() == 0
    assert spark_rows(strong_components(edges_df(spark, [(4, 4)]))) == [(4, 4)]


def test_leaders_match_a_plain_count(spark):
    """Made-up follows on whole hours, so that many lie exactly at the limit or at the same moment."""
    rng = np.random.default_rng(4)
    start = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    events = [(i, int(a), int(b), action, start + dt.timedelta(hours=int(hour))) for i, (a, b, hour, action) in enumerate(zip(
        rng.integers(0, 12, 400), rng.integers(0, 15, 400), rng.integers(0, 60, 400), rng.choice(["follow", " FOLLOW ", "unfollow"], 400)))]
    known = [tuple(map(int, pair)) for pair in rng.integers(0, 12, (50, 2))]
    valid = [(i, a, b, at) for i, a, b, action, at in events if a != b and action != "unfollow"]
    copies = {(y, i, x) for i, x, z, at in valid for f, y in known if f == x != y
              for _, a, b, before in valid if (a, b) == (y, z) and at - dt.timedelta(hours=5) <= before < at}
    want = sorted((y, len([c for c in copies if c[0] == y]), len({c[2] for c in copies if c[0] == y})) for y in {c[0] for c in copies})
    log = [(*event, event[4], "web") for event in events + events[:30] + [(900, None, 3, "follow", start), (901, 1, 2, None, start)]]
    table = spark.createDataFrame(log, "event_id long, src long, dst long, action string, event_time timestamp, ingest_time timestamp, client string")
    got = follow_leaders(table, edges_df(spark, known + known[:9] + ODD_EDGES), hours=5)
    assert sorted(map(tuple, got.collect())) == want and want


def test_merge_counts_each_source_and_sets_bad_texts_aside(spark, workdir):
    """Made-up edge texts, some of them broken on purpose."""
    spark.createDataFrame([("1,2",), (" 01 , 2,x",), ("",), ("1",), ("3,4 5,6",)], "value string").write.text(f"{workdir}/lines")
    spark.createDataFrame([("1,2  9,9 u,1 ",), ("1,2",)], "value string").write.text(f"{workdir}/batches")
    day = lambda n: dt.datetime(2020, 1, n)
    follows = edges_df(spark, [(1, 2, day(5)), (1, 2, None), (None, 2, day(1)), (7, 8, None)], with_time=True)
    remote = edges_df(spark, [(1, 2, day(3)), (5, None, None)], with_time=True)
    got = merge_follow_sources_job(follows, remote, f"{workdir}/lines", f"{workdir}/batches", f"{workdir}/edges", f"{workdir}/bad")
    assert spark_rows(got) == [(1, 2, 2, 1, 2, 2, "2020-01-03T00:00:00"), (7, 8, 1, 0, 0, 0, None), (9, 9, 0, 0, 0, 1, None)]
    bad = spark.read.parquet(f"{workdir}/bad")
    assert spark_rows(bad.select("text", "source")) == [("1", "lines"), ("3,4 5,6", "lines"), ("u,1", "batches")]
    assert bad.where("source_file is null or source_file = ''").isEmpty()


def test_release_only_renames_public_users(spark, workdir):
    users = list(range(1, 201)) + [BIG]
    accounts = spark.createDataFrame([(u, {0: True, 1: None}.get(u % 10, False)) for u in users], "user_id long, is_protected boolean")
    rng = np.random.default_rng(6)
    pairs = [(users[a], users[b]) for a, b in rng.integers(0, 201, (900, 2))] + [(2, 2), (2, BIG), (3, 5000)]
    release = lambda n: release_graph_job(edges_df(spark, pairs + pairs[:50] + ODD_EDGES), accounts, f"{workdir}/out{n}", f"{workdir}/key{n}")
    rows = [tuple(row) for row in release(1).collect()]
    key = dict(map(tuple, spark.read.parquet(f"{workdir}/key1").collect()))
    public = {u for u in users if u % 10 > 1}
    assert sorted(rows) == sorted({(key[a], key[b]) for a, b in pairs if {a, b} <= public})
    assert sorted(key.values()) == list(range(1, len(key) + 1))
    release(2)
    assert dict(map(tuple, spark.read.parquet(f"{workdir}/key2").collect())) != key
    assert {line.count(",") for (line,) in spark.read.text(f"{workdir}/out1").collect()} == {1}
