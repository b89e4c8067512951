"""Estimates stay within their stated error on the sf0.01 dataset."""

import math
import os

import duckdb
import numpy as np
import pytest

from quiver.operators import approx
from quiver.operators.edges import capped_edges, valid_edges
from quiver.operators.triangles import triangle_count
from quiver.sources.tables import follows_table


@pytest.fixture(scope="module")
def setup(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW follows AS SELECT * FROM '{root}/follows.parquet' "
                "WHERE src IS NOT NULL AND dst IS NOT NULL")
    return follows_table(spark, root), con


def test_distinct_followees(setup):
    follows, con = setup
    exact = con.execute("SELECT count(DISTINCT dst) FROM follows").fetchone()[0]
    est = approx.approx_distinct_followees(valid_edges(follows)).first()[0]
    assert abs(est - exact) <= 0.03 * exact


def test_distinct_followers_per_user(setup):
    follows, con = setup
    exact = dict(con.execute("SELECT dst, count(DISTINCT src) FROM follows GROUP BY dst").fetchall())
    est = dict(approx.approx_distinct_followers(valid_edges(follows)).collect())
    assert set(est) == set(exact)
    rel = [abs(est[u] - exact[u]) / exact[u] for u in exact]
    assert np.mean([r <= 0.05 for r in rel]) >= 0.99 and max(rel) <= 0.15


def test_quantiles(setup):
    follows, con = setup
    counts = np.sort(np.array([c for (c,) in con.execute("SELECT count(*) FROM follows GROUP BY dst").fetchall()]))
    n = len(counts)
    for q, value in approx.approx_follower_count_quantiles(valid_edges(follows)).collect():
        lo = np.searchsorted(counts, value, "left") + 1
        hi = np.searchsorted(counts, value, "right")
        assert hi >= lo, "not an actual follower count"
        assert lo - 0.01 * n <= math.ceil(q * n) <= hi + 0.01 * n


def test_heavy_hitters(setup):
    follows, con = setup
    total = con.execute("SELECT count(*) FROM follows").fetchone()[0]
    freq = dict(con.execute("SELECT dst, count(*) FROM follows GROUP BY dst").fetchall())
    got = dict(approx.approx_heavy_followees(valid_edges(follows)).collect())
    assert {u for u, f in freq.items() if f >= 0.01 * total} <= set(got)
    assert not {u for u, f in freq.items() if f < 0.009 * total} & set(got)
    assert all(abs(got[u] - freq[u]) <= 0.001 * total for u in got)


def test_triangle_estimate(setup):
    follows, _ = setup
    edges = capped_edges(follows, 10000)
    exact = triangle_count(edges).first().closed_walks
    est = approx.approx_triangle_count(edges).first().closed_walks
    assert abs(est - exact) <= 0.1 * exact
