"""Replaying the follow event log."""

import datetime as dt

from helpers import spark_rows
from quiver.operators import events as ev

SCHEMA = "event_id long, src long, dst long, action string, event_time timestamp, ingest_time timestamp, client string"


def t(h, m=0):
    return dt.datetime(2026, 11, 1) + dt.timedelta(hours=h, minutes=m)


# Made-up event log: a redelivered copy, mixed-case actions, an unknown action,
# a null endpoint, an out-of-order unfollow and a tie broken by event id.
EVENTS = [
    (1, 1, 2, "follow", t(1), t(1, 1), "web"),
    (1, 1, 2, "follow", t(1), t(1, 1), "web"),
    (2, 1, 2, "Unfollow ", t(3), t(30), None),
    (3, 2, 1, "FOLLOW", t(2), t(2), "ios"),
    (4, 3, 1, "mute", t(2), t(2), "ios"),
    (5, None, 1, "follow", t(2), t(2), "ios"),
    (6, 4, 1, "follow", t(5), t(5), "api"),
    (7, 4, 1, "unfollow", t(5), t(5), "api"),
    (8, 5, 1, "unfollow", t(26), t(25, 59), "web"),
    (9, 6, 6, None, t(4), t(4), "web"),
]


def log(spark):
    return spark.createDataFrame(EVENTS, SCHEMA)


def test_dedup_and_validate(spark):
    assert ev.dedup_events(log(spark)).count() == 9
    assert spark_rows(ev.event_issues(log(spark))) == [(4, "unknown_action"), (5, "null_endpoint"), (9, "unknown_action")]
    actions = {r.event_id: r.action for r in ev.valid_events(log(spark)).collect()}
    assert actions == {1: "follow", 2: "unfollow", 3: "follow", 6: "follow", 7: "unfollow", 8: "unfollow"}


def test_follow_state(spark):
    assert spark_rows(ev.follow_state(log(spark))) == [(2, 1, t(2).isoformat())]
    assert spark_rows(ev.follow_state(log(spark), as_of=t(2))) == [(1, 2, t(1).isoformat()), (2, 1, t(2).isoformat())]


def test_upsert(spark):
    snap = spark.createDataFrame(
        [(1, 2, t(-5)), (7, 8, None), (7, 8, t(-9)), (4, 1, None), (None, 1, t(0))],
        "src long, dst long, followed_at timestamp")
    got = spark_rows(ev.upsert_follows(snap, log(spark)))
    assert got == [(2, 1, t(2).isoformat()), (7, 8, t(-9).isoformat())]
    again = ev.upsert_follows(ev.upsert_follows(snap, log(spark)), log(spark))
    assert spark_rows(again) == got


def test_daily_reports(spark):
    assert spark_rows(ev.follow_churn_daily(log(spark))) == [("2026-11-01", 3, 2, 1), ("2026-11-02", 0, 1, -1)]
    growth = spark_rows(ev.follower_growth_daily(log(spark)))
    assert growth == [(1, "2026-11-01", 2, 1, 1), (1, "2026-11-02", 0, 1, -1), (2, "2026-11-01", 1, 1, 0)]
    late = spark_rows(ev.late_event_report(log(spark)))
    assert late == [("2026-11-01", 8, 1, 0, 27 * 3600.0), ("2026-11-02", 1, 0, 1, -60.0)]


def test_unmatched_unfollows(spark):
    got = spark_rows(ev.unmatched_unfollows(log(spark)))
    assert got == [(8, 5, 1, t(26).isoformat())]


def test_validation_and_snapshot_jobs(spark, workdir):
    import os

    from quiver.plans import jobs

    quarantine = jobs.validate_events_job(spark, log(spark), os.path.join(workdir, "clean"),
                                          os.path.join(workdir, "bad"))
    assert sorted(r.event_id for r in quarantine.collect()) == [4, 5, 9]
    assert spark.read.parquet(os.path.join(workdir, "clean")).count() == 6
    table = os.path.join(workdir, "snapshot")
    snap = spark.createDataFrame([(1, 2, t(-5)), (7, 8, t(-9))], "src long, dst long, followed_at timestamp")
    assert jobs.publish_snapshot(spark, snap, table) == 0
    first = spark_rows(jobs.merge_events_into_snapshot(spark, table, log(spark)))
    again = spark_rows(jobs.merge_events_into_snapshot(spark, table, log(spark)))
    assert first == again == [(2, 1, t(2).isoformat()), (7, 8, t(-9).isoformat())]
    version = os.path.join(table, "batch=000000000002")
    attempt = os.listdir(version)[0]
    os.remove(os.path.join(version, attempt, "_SUCCESS"))  # as if the last publish stopped midway
    assert spark_rows(jobs.read_snapshot(spark, table)) == first
