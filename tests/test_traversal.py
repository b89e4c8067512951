"""Reachability and follower rank against straightforward Python versions."""

from collections import deque

import numpy as np

from helpers import edges_df, spark_rows
from quiver.operators.suggestions import follow_suggestions
from quiver.operators.traversal import follower_rank, k_hop_reach


def random_pairs(seed, n=30, rows=80):
    rng = np.random.default_rng(seed)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, n, size=(rows, 2))]
    return pairs + pairs[:4] + [(1, 1)]


def test_k_hop_reach(spark):
    pairs = random_pairs(5)
    for source, k in [(0, 1), (0, 3), (7, 2), (99, 3)]:
        seen = {source: 0}
        queue = deque([source])
        while queue:
            u = queue.popleft()
            if seen[u] == k:
                continue
            for a, b in pairs:
                if a == u and b not in seen:
                    seen[b] = seen[u] + 1
                    queue.append(b)
        want = sorted(((u, h) for u, h in seen.items() if u != source), key=repr)
        assert spark_rows(k_hop_reach(edges_df(spark, pairs), source, k)) == want


def test_follower_rank_matches_power_iteration(spark):
    pairs = random_pairs(7, n=12, rows=30) + [(20, 21)]
    rows = pairs + [(None, 3)]
    users = sorted({u for p in pairs for u in p})
    index = {u: i for i, u in enumerate(users)}
    n = len(users)
    links = {(a, b) for a, b in pairs if a != b}
    out = np.zeros(n)
    for a, _ in links:
        out[index[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(20):
        flow = np.zeros(n)
        for a, b in links:
            flow[index[b]] += r[index[a]] / out[index[a]]
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = dict(follower_rank(edges_df(spark, rows)).collect())
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for u in users:
        assert abs(got[u] - r[index[u]]) < 1e-12


def test_follow_suggestions(spark):
    pairs = random_pairs(11, n=15, rows=60)
    links = {(a, b) for a, b in pairs if a != b}
    want = []
    for a in sorted({a for a, _ in links}):
        scores = {}
        for x, b in links:
            if x != a:
                continue
            for y, c in links:
                if y == b and c != a and (a, c) not in links:
                    scores[c] = scores.get(c, 0) + 1
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        want += [(a, i + 1, c, s) for i, (c, s) in enumerate(ranked)]
    assert spark_rows(follow_suggestions(edges_df(spark, pairs), k=3)) == sorted(want, key=repr)


def test_top_k_per_group_matches_a_full_sort(spark):
    from pyspark.sql import functions as F

    from quiver.operators.topk import top_k_per_group

    rng = np.random.default_rng(3)
    rows = [(int(g), int(i), int(v)) for i, (g, v) in enumerate(rng.integers(0, 4, size=(400, 2)) * [1, 7])]
    rows += [(9, 1000 + i, i % 5) for i in range(300)]  # one large group with ties
    df = spark.createDataFrame(rows, "g long, item long, v long")
    got = spark_rows(top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("item").asc()], 5,
                                     spread_by="item", spread=8).select("g", "rank", "item", "v"))
    want = []
    for g in sorted({r[0] for r in rows}):
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1], r[2]) for i, r in enumerate(best)]
    assert got == sorted(want, key=repr)
