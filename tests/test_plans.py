"""Physical plans: filters and column pruning reach the scan, strategies pick their joins,
and no relational operator falls back to Python."""

import os

import pytest

from quiver.operators import triangles as T
from quiver.operators.degrees import follower_counts
from quiver.operators.edges import capped_edges, valid_edges
from quiver.operators.events import follow_state
from quiver.operators.replicated import closed_walks_by_cell
from quiver.sources.tables import events_table, follows_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def follows(spark, data_dir):
    return follows_table(spark, os.path.join(data_dir, "sf0.001"))


def test_cap_is_pushed_into_the_scan(follows):
    text = plan(capped_edges(follows, 10000))
    assert "LessThan(src,10000)" in text and "LessThan(dst,10000)" in text
    assert "IsNotNull(src)" in text
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in text


def test_follower_count_reads_two_columns_and_combines_before_the_shuffle(follows):
    text = plan(follower_counts(valid_edges(follows)))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in text
    assert "partial_count" in text


@pytest.mark.parametrize("strategy", ["ordered", "shuffle"])
def test_triangle_plans_stay_in_the_jvm(follows, strategy):
    text = plan(T.triangle_count(capped_edges(follows, 10000), strategy=strategy))
    assert not any(node in text for node in PYTHON_NODES)
    if strategy == "shuffle":
        assert "ShuffledHashJoin" in text


def test_replicated_triangles_take_one_shuffle(follows):
    links, _ = T.links_and_loops(capped_edges(follows, 10000))
    text = plan(closed_walks_by_cell(links))
    assert text.count("Exchange") == 1 and "Join" not in text


def test_follow_state_shuffles_the_log_once(spark, data_dir):
    events = events_table(spark, os.path.join(data_dir, "sf0.001"))
    text = plan(follow_state(events, "2026-11-15"))
    assert text.count("Exchange") == 1 and "GreaterThan" not in text and "LessThanOrEqual(event_time" in text
