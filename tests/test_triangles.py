"""Paths, closed walks and triangles: hand-sized graphs and random multigraphs.

Random graphs are checked against dense matrix arithmetic (the walk counts
are traces of powers of the multiplicity matrix).
"""

import itertools

import numpy as np
import pytest

from helpers import canon_rows, edges_df, spark_rows
from quiver.operators import approx, replicated, triangles as T
from quiver.operators.edges import filter_max_id

# name, edges, cap, two-paths, closed walks, triangles
HAND_GRAPHS = [
    ("empty", [], None, 0, 0, 0),
    ("cycle", [(1, 2), (2, 3), (3, 1)], None, 3, 3, 1),
    ("transitive", [(1, 2), (2, 3), (1, 3)], None, 1, 0, 0),
    ("mutual", [(1, 2), (2, 3), (3, 1), (2, 1), (3, 2), (1, 3)], None, 12, 6, 2),
    ("square", [(1, 2), (2, 3), (3, 4), (4, 1)], None, 4, 0, 0),
    ("shared_edge", [(1, 2), (2, 3), (3, 1), (2, 4), (4, 1)], None, 6, 6, 2),
    ("duplicate", [(1, 2), (1, 2), (2, 3), (3, 1)], None, 5, 6, 2),
    ("loop", [(1, 1)], None, 1, 1, 0),
    ("double_loop", [(1, 1), (1, 1)], None, 4, 8, 2),
    ("three_loops", [(1, 1), (2, 2), (3, 3)], None, 3, 3, 1),
    ("loop_mutual", [(1, 1), (1, 2), (2, 1)], None, 5, 4, 1),
    ("cap_equal", [(1, 2), (2, 3), (3, 1)], 3, 0, 0, 0),
    ("cap_above", [(1, 2), (2, 3), (3, 1)], 4, 3, 3, 1),
    ("negative", [(-1, 0), (0, 1), (1, -1)], 2, 3, 3, 1),
]


@pytest.mark.parametrize("strategy", T.STRATEGIES)
@pytest.mark.parametrize("name,edges,cap,paths,walks,tris", HAND_GRAPHS, ids=[g[0] for g in HAND_GRAPHS])
def test_hand_graphs(spark, strategy, name, edges, cap, paths, walks, tris):
    e = filter_max_id(edges_df(spark, edges), cap)
    assert spark_rows(T.triangle_count(e, strategy=strategy)) == [(walks, tris)]
    if strategy == "ordered":
        assert spark_rows(T.two_path_count(e)) == [(len([x for x in edges if cap is None or max(x) < cap]), paths)]
        assert e.sparkSession is spark
        assert T.two_paths(e).count() == paths
        assert T.closed_walks(e).count() == walks


def test_shared_edge_support(spark):
    e = edges_df(spark, [(1, 2), (2, 3), (3, 1), (2, 4), (4, 1)])
    assert spark_rows(T.edge_triangle_support(e)) == [(1, 2, 2), (2, 3, 1), (2, 4, 1), (3, 1, 1), (4, 1, 1)]


@pytest.mark.parametrize("method", [replicated.join_tables, replicated.probe_lists])
def test_replicated_count_holds_few_links_at_a_time(spark, monkeypatch, method):
    """One user is in half of all links, and every cell still stays within its bound."""
    monkeypatch.setattr(replicated, "STEP_PATHS", 50)
    rng = np.random.default_rng(7)
    pairs = [(0, i) for i in range(1, 400)] + [(i, 0) for i in range(1, 400, 2)] + [tuple(map(int, p)) for p in rng.integers(1, 400, (600, 2))]
    links, _ = T.links_and_loops(edges_df(spark, pairs))
    groups = replicated.groups_needed(links, cell_links=150)
    assert replicated.fullest_cell(links, groups) <= 150 < links.count() / 5
    m = matrix(pairs, 400)
    np.fill_diagonal(m, 0)
    walks = replicated.closed_walks_by_cell(links, method, cell_links=150)
    assert sum(row["walks"] for row in walks.collect()) == np.trace(m @ m @ m)


def test_unknown_strategy(spark):
    with pytest.raises(ValueError):
        T.triangle_count(edges_df(spark, [(1, 2)]), strategy="nested")


def random_multigraph(seed, n=9, rows=40):
    rng = np.random.default_rng(seed)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, n, size=(rows, 2))]
    pairs += pairs[:5]  # repeated rows
    pairs += [(0, 0), (3, 3)]  # self-loops
    return pairs, n


def matrix(pairs, n):
    m = np.zeros((n, n), dtype=np.int64)
    for a, b in pairs:
        m[a, b] += 1
    return m


@pytest.fixture(scope="module", params=[1, 2, 3])
def graph(request, spark):
    pairs, n = random_multigraph(request.param)
    rows = pairs + [(None, 4), (5, None)]  # null endpoints are not edges
    df = edges_df(spark, rows).where("src IS NOT NULL AND dst IS NOT NULL")
    return df, matrix(pairs, n), n


def test_walk_counts_match_matrix_powers(graph):
    df, m, n = graph
    m2, m3 = m @ m, m @ m @ m
    assert spark_rows(T.triangle_count(df)) == [(int(np.trace(m3)), int(np.trace(m3)) // 3)]
    support = [(x, y, int(m[x, y] * m2[y, x])) for x in range(n) for y in range(n) if m[x, y] * m2[y, x] > 0]
    assert spark_rows(T.edge_triangle_support(df)) == sorted(support, key=repr)
    vertex = [(v, int(m3[v, v])) for v in range(n) if m3[v, v] > 0]
    assert spark_rows(T.vertex_closed_walks(df)) == sorted(vertex, key=repr)
    by_len = [(k, int(np.trace(np.linalg.matrix_power(m, k)))) for k in range(1, 6)]
    assert spark_rows(T.closed_walk_counts_by_length(df)) == sorted(by_len, key=repr)
    for strategy in T.STRATEGIES:
        assert spark_rows(T.closed_walk_total(df, strategy)) == [(int(np.trace(m3)),)]


def test_closed_walk_rows_are_all_walks(graph):
    df, m, n = graph
    want = []
    for a, b, c in itertools.product(range(n), repeat=3):
        want += [(a, b, c)] * int(m[a, b] * m[b, c] * m[c, a])
    assert spark_rows(T.closed_walks(df)) == sorted(want, key=repr)


def test_two_paths_and_load(graph):
    df, m, n = graph
    assert T.two_paths(df).count() == int((m.sum(axis=0) * m.sum(axis=1)).sum())
    load = [(v, int(m[:, v].sum()), int(m[v].sum()), int(m[:, v].sum() * m[v].sum()))
            for v in range(n) if m[:, v].sum() and m[v].sum()]
    assert spark_rows(T.two_path_load_by_middle(df)) == sorted(load, key=repr)


def test_transitive_and_undirected(graph):
    df, m, n = graph
    trans = sum(int(m[a, b] * m[b, c] * m[a, c]) for a, b, c in itertools.permutations(range(n), 3))
    assert spark_rows(T.transitive_triangle_count(df)) == [(trans,)]
    linked = lambda a, b: m[a, b] + m[b, a] > 0
    und = sum(1 for a, b, c in itertools.combinations(range(n), 3) if linked(a, b) and linked(b, c) and linked(a, c))
    assert spark_rows(T.undirected_triangle_count(df)) == [(und,)]


def test_triangle_count_by_cap(graph):
    df, m, n = graph
    caps = [2, 4, 6, 100]
    got = spark_rows(T.triangle_count_by_cap(df, caps))
    want = []
    for cap in caps:
        sub = m[:cap, :cap]
        w = int(np.trace(sub @ sub @ sub))
        want.append((cap, int(sub.sum()), w, w // 3))
    assert got == sorted(want, key=repr)


def test_capped_graph_summary(graph):
    df, m, n = graph
    m2 = m @ m
    supported = sum(1 for x in range(n) for y in range(n) if m[x, y] and m2[y, x])
    w = int(np.trace(m2 @ m))
    want = (int(m.sum()), int((m > 0).sum()), int(np.trace(m)), int((m.sum(axis=1) > 0).sum()),
            int((m.sum(axis=0) * m.sum(axis=1)).sum()), supported, w, w // 3)
    assert spark_rows(T.capped_graph_summary(df)) == [want]


def test_summary_of_empty_graph(spark):
    assert spark_rows(T.capped_graph_summary(edges_df(spark, []))) == [(0,) * 8]


def test_colour_sampled_estimate_is_exact_with_one_colour(graph):
    df, m, n = graph
    w = float(np.trace(m @ m @ m))
    assert spark_rows(approx.approx_triangle_count(df, colors=1)) == canon_rows([(w, w / 3)])


def test_hub_graph(spark):
    n = 60
    pairs = [(i, 0) for i in range(1, n + 1)] + [(0, i) for i in range(1, n + 1)] + [(i, i + 1) for i in range(1, n)]
    e = edges_df(spark, pairs)
    for strategy in T.STRATEGIES:
        assert spark_rows(T.triangle_count(e, strategy)) == [(3 * (n - 1), n - 1)]
    assert spark_rows(T.two_path_count(e)) == [(len(pairs), n * n + 4 * n - 4)]
