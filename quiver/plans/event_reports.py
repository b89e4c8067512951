"""Reports over the follow event log of a dataset folder.

Each function takes a session and the dataset folder and returns a lazy
DataFrame; the ``*_SQL`` constants state the same result in SQL over a table
named ``follow_events`` (and ``follows`` for the merge), for independent
checking in DuckDB.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from quiver.operators import events as ev
from quiver.sources.tables import accounts_table, events_table, follows_table, read_table

#: Default moment of the point-in-time follow state.
DEFAULT_AS_OF = _dt.datetime(2026, 11, 15, tzinfo=_dt.timezone.utc)

_NORM_ACTION = "lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g'))"
_DEDUP = "SELECT DISTINCT * FROM follow_events"
_VALID = f"""SELECT event_id, src, dst, {_NORM_ACTION} AS action, event_time, ingest_time, client
FROM ({_DEDUP}) WHERE src IS NOT NULL AND dst IS NOT NULL AND {_NORM_ACTION} IN ('follow', 'unfollow')"""
_LAST = f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY src, dst
                                  ORDER BY event_time DESC, event_id DESC) AS rn FROM ({_VALID})) WHERE rn = 1"""
_DAY = "CAST(timezone('UTC', event_time) AS DATE)"


def deduplicated_events(spark: SparkSession, root: str) -> DataFrame:
    """The event log with redelivered copies removed."""
    return ev.dedup_events(events_table(spark, root))


DEDUPLICATED_EVENTS_SQL = _DEDUP


def rejected_events(spark: SparkSession, root: str) -> DataFrame:
    """Events that cannot be applied, with the reason, as written by the validation job."""
    from quiver.plans.jobs import validate_events_job
    from quiver.session import scratch_path

    base = scratch_path(spark, "event-validation")
    return validate_events_job(spark, events_table(spark, root), base + "/clean", base + "/quarantine")


REJECTED_EVENTS_SQL = f"""
SELECT event_id, CASE WHEN src IS NULL OR dst IS NULL THEN 'null_endpoint' ELSE 'unknown_action' END AS reason
FROM ({_DEDUP})
WHERE src IS NULL OR dst IS NULL OR coalesce({_NORM_ACTION} NOT IN ('follow', 'unfollow'), TRUE)
"""


def replayed_follows(spark: SparkSession, root: str) -> DataFrame:
    """Active follow relations after the whole log."""
    return ev.follow_state(events_table(spark, root))


REPLAYED_FOLLOWS_SQL = f"SELECT src, dst, event_time AS followed_at FROM ({_LAST}) WHERE action = 'follow'"


def follows_as_of(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active follow relations at ``as_of``."""
    return ev.follow_state(events_table(spark, root), as_of=as_of)


FOLLOWS_AS_OF_SQL = REPLAYED_FOLLOWS_SQL.replace(
    "WHERE src IS NOT NULL", "WHERE event_time <= TIMESTAMPTZ '2026-11-15 00:00:00+00' AND src IS NOT NULL")


def follow_history(spark: SparkSession, root: str) -> DataFrame:
    """Who followed whom from when to when, as written to the history table."""
    from quiver.session import staged

    return staged(ev.follow_periods(events_table(spark, root)), "follow-history")


FOLLOW_HISTORY_SQL = f"""
WITH changes AS (
  SELECT * FROM (SELECT *, lag(action) OVER (PARTITION BY src, dst ORDER BY event_time, event_id) AS before FROM ({_VALID}))
  WHERE before IS DISTINCT FROM action),
turns AS (SELECT *, lead(event_time) OVER (PARTITION BY src, dst ORDER BY event_time, event_id) AS valid_to FROM changes)
SELECT src, dst, CAST(row_number() OVER (PARTITION BY src, dst ORDER BY event_time, event_id) AS INTEGER) AS period,
       event_time AS valid_from, valid_to FROM turns WHERE action = 'follow'
"""


def account_purge_receipt(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of users without an account took out of the follow snapshot and the event log."""
    from quiver.plans.jobs import purge_deleted_accounts
    from quiver.session import scratch_path

    tables = {"follows": read_table(spark, root, "follows"), "follow_events": read_table(spark, root, "follow_events")}
    return purge_deleted_accounts(spark, scratch_path(spark, "purged"), accounts_table(spark, root), tables)


ACCOUNT_PURGE_RECEIPT_SQL = """
WITH t AS (SELECT 'follows' AS table_name, src, dst FROM follows
           UNION ALL SELECT 'follow_events', src, dst FROM follow_events),
gone AS (SELECT table_name, u FROM (SELECT table_name, src AS u FROM t UNION SELECT table_name, dst FROM t)
         WHERE u IS NOT NULL AND u NOT IN (SELECT user_id FROM accounts)),
rows AS (SELECT table_name, coalesce(src IN (SELECT u FROM gone), FALSE) OR coalesce(dst IN (SELECT u FROM gone), FALSE) AS gone FROM t)
SELECT table_name, count(*) FILTER (NOT gone) AS rows_kept, count(*) FILTER (gone) AS rows_removed,
       (SELECT count(*) FROM gone g WHERE g.table_name = rows.table_name) AS users_removed
FROM rows GROUP BY table_name
"""


def merged_follows(spark: SparkSession, root: str) -> DataFrame:
    """The follow snapshot with the event log merged in, published as a new snapshot version.

    The dataset's follows table is published as version 0 of a versioned
    snapshot table, then the merge job publishes version 1.
    """
    from quiver.plans.jobs import merge_events_into_snapshot, publish_snapshot
    from quiver.session import scratch_path

    table = scratch_path(spark, "follow-snapshot")
    publish_snapshot(spark, follows_table(spark, root), table)
    return merge_events_into_snapshot(spark, table, events_table(spark, root))


MERGED_FOLLOWS_SQL = f"""
WITH s AS (SELECT src, dst, max(followed_at) AS snap_at FROM follows
           WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst),
l AS ({_LAST})
SELECT coalesce(s.src, l.src) AS src, coalesce(s.dst, l.dst) AS dst,
       CASE WHEN l.action IS NULL THEN s.snap_at ELSE l.event_time END AS followed_at
FROM s FULL JOIN l ON s.src = l.src AND s.dst = l.dst
WHERE l.action IS NULL OR l.action = 'follow'
"""


def daily_churn(spark: SparkSession, root: str) -> DataFrame:
    """Follows, unfollows and net change per UTC day."""
    return ev.follow_churn_daily(events_table(spark, root))


DAILY_CHURN_SQL = f"""
SELECT {_DAY} AS day, count(*) FILTER (WHERE action = 'follow') AS follows,
       count(*) FILTER (WHERE action = 'unfollow') AS unfollows,
       count(*) FILTER (WHERE action = 'follow') - count(*) FILTER (WHERE action = 'unfollow') AS net
FROM ({_VALID}) GROUP BY 1
"""


def daily_follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """Followers gained, lost and net per followee and UTC day."""
    return ev.follower_growth_daily(events_table(spark, root))


DAILY_FOLLOWER_GROWTH_SQL = f"""
SELECT dst AS followee, {_DAY} AS day, count(*) FILTER (WHERE action = 'follow') AS gained,
       count(*) FILTER (WHERE action = 'unfollow') AS lost,
       count(*) FILTER (WHERE action = 'follow') - count(*) FILTER (WHERE action = 'unfollow') AS net
FROM ({_VALID}) GROUP BY 1, 2
"""


def arrival_delays(spark: SparkSession, root: str) -> DataFrame:
    """Late and clock-ahead events and the worst delay, per UTC day."""
    return ev.late_event_report(events_table(spark, root))


ARRIVAL_DELAYS_SQL = f"""
WITH d AS (SELECT {_DAY} AS day, (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS delay
           FROM ({_DEDUP}))
SELECT day, count(*) AS events, count(*) FILTER (WHERE delay > 3600) AS late,
       count(*) FILTER (WHERE delay < 0) AS ahead, max(delay) AS max_delay_s
FROM d GROUP BY day
"""


def orphan_unfollows(spark: SparkSession, root: str) -> DataFrame:
    """Unfollows with no earlier follow of the pair in the log."""
    return ev.unmatched_unfollows(events_table(spark, root))


ORPHAN_UNFOLLOWS_SQL = f"""
WITH v AS ({_VALID})
SELECT u.event_id, u.src, u.dst, u.event_time FROM v u
WHERE u.action = 'unfollow' AND NOT EXISTS (
  SELECT 1 FROM v f WHERE f.action = 'follow' AND f.src = u.src AND f.dst = u.dst
    AND (f.event_time < u.event_time OR (f.event_time = u.event_time AND f.event_id < u.event_id)))
"""


#: Follow-back model: train on follows before the first moment, score the week after.
FOLLOW_BACK_TRAIN_BEFORE = _dt.datetime(2026, 11, 20, tzinfo=_dt.timezone.utc)
FOLLOW_BACK_SCORE_UNTIL = _dt.datetime(2026, 11, 24, tzinfo=_dt.timezone.utc)


def follow_back_scores(spark: SparkSession, root: str,
                       train_before: _dt.datetime = FOLLOW_BACK_TRAIN_BEFORE,
                       score_until: _dt.datetime = FOLLOW_BACK_SCORE_UNTIL) -> DataFrame:
    """Follow-back likelihood of each new follow from ``train_before`` to ``score_until``."""
    from pyspark import StorageLevel

    from quiver.operators import follow_back

    examples = follow_back.follow_back_examples(events_table(spark, root), follows_table(spark, root))
    examples = examples.persist(StorageLevel.MEMORY_AND_DISK)
    model = follow_back.train_follow_back(examples, train_before)
    return follow_back.score_follow_back(model, examples, train_before, score_until)
