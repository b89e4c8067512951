"""Removing deleted accounts from two tables at once."""

import os

import pytest

from helpers import spark_rows
from quiver.plans import jobs
from quiver.streaming import tables


def test_purge_changes_both_tables_or_none(spark, workdir, monkeypatch):
    path = os.path.join(workdir, "graph")
    accounts = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    follows = [(1, 2, "a"), (1, 2, "a"), (1, 9, "b"), (None, 2, "c"), (None, 9, "d"), (8, 8, "e")]
    events = [(1, 1, 2), (2, 9, 1), (3, None, None), (3, None, None), (4, 3, 7)]
    given = {"follows": spark.createDataFrame(follows, "src long, dst long, note string"),
             "follow_events": spark.createDataFrame(events, "event_id long, src long, dst long")}
    receipt = jobs.purge_deleted_accounts(spark, path, accounts, given)
    assert spark_rows(receipt) == [("follow_events", 3, 2, 2), ("follows", 3, 3, 2)]
    state = lambda: {name: spark_rows(table) for name, table in tables.read_together(spark, path, jobs.PURGED_TABLES)[1].items()}
    assert state() == {"follows": [(1, 2, "a"), (1, 2, "a"), (None, 2, "c")], "follow_events": [(1, 1, 2), (3, None, None), (3, None, None)]}
    assert spark_rows(jobs.purge_deleted_accounts(spark, path, accounts)) == [("follow_events", 3, 0, 0), ("follows", 3, 0, 0)]

    # A run that stops before both tables are complete leaves both as they were.
    before = state()
    monkeypatch.setattr(tables, "_fs", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        tables.write_together({name: table.limit(0) for name, table in given.items()}, path, 5)
    monkeypatch.undo()
    assert state() == before
    assert [row[1:] for row in spark_rows(jobs.purge_deleted_accounts(spark, path, accounts.where("user_id != 2")))] == [(2, 1, 1), (0, 3, 1)]
