from types import SimpleNamespace

import pytest

from quiver.session import checkpoint_root, kept_by


def session(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session("yarn"))


def test_joins_leave_a_kept_table_where_it_is(spark):
    """Both sides of a join are shuffled for a plain table, and only the other side for a kept one."""
    rows = spark.range(700).selectExpr("id % 70 as id", "id as n")
    kept = kept_by(rows, "id")
    for table, shuffles in ((rows, 2), (kept, 1)):
        joined = table.join(spark.range(50).hint("merge"), "id")
        assert joined._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") == shuffles
        assert joined.count() == 500
    kept.unpersist()
