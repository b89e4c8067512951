"""The streaming jobs run over a dataset folder's event log.

Each function replays the ``follow_events`` table of a dataset folder through
one streaming job of :mod:`quiver.streaming.jobs` (fresh output and checkpoint
folders below the session's checkpoint root), waits until the job has caught
up with the log, and reads the job's result table.  The ``*_SQL`` constants
state the final results in SQL over ``follow_events`` for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.operators.edges import DEFAULT_MAX_ID
from quiver.operators.events import FOLLOW, valid_events
from quiver.plans.event_reports import _LAST, _VALID
from quiver.session import scratch_path
from quiver.sources.tables import events_table, table_path
from quiver.streaming import jobs
from quiver.streaming.tables import run_until_caught_up


def event_log_source(root: str) -> str:
    """A path pattern the file stream source reads the event table from."""
    return table_path(root, "follow_events") + "*"


def copied_event_log(spark: SparkSession, root: str) -> DataFrame:
    """The event table written by the exactly-once event copy job."""
    base = scratch_path(spark, "event-copy")
    run_until_caught_up(jobs.ingest_events(spark, event_log_source(root), base + "/table", base + "/checkpoint"))
    return spark.read.parquet(base + "/table")


COPIED_EVENT_LOG_SQL = "SELECT DISTINCT * FROM follow_events"


def live_follower_counts(spark: SparkSession, root: str) -> DataFrame:
    """Active followers per followee, as kept by the live follower-count job."""
    base = scratch_path(spark, "live-followers")
    run_until_caught_up(jobs.live_follower_counts(spark, event_log_source(root), base + "/table",
                                                  base + "/checkpoint"))
    return jobs.read_live_follower_counts(spark, base + "/table")


LIVE_FOLLOWER_COUNTS_SQL = f"""
SELECT dst AS followee, count(*) FILTER (WHERE action = 'follow') AS followers FROM ({_LAST}) GROUP BY dst
"""


#: The UTC hour of an event, as a timestamp with time zone, in any DuckDB session zone.
_HOUR = "timezone('UTC', date_trunc('hour', timezone('UTC', event_time)))"


def hourly_new_follow_counts(spark: SparkSession, root: str, lateness_hours: int = 2) -> DataFrame:
    """New follows per hour as counted and published by the streaming job; at the end of the log every hour is final."""
    base = scratch_path(spark, "hourly-follows")
    run_until_caught_up(jobs.hourly_new_follows(spark, event_log_source(root), base + "/table",
                                                base + "/checkpoint", lateness_hours=lateness_hours))
    return jobs.publish_final_hours(spark, base + "/table", base + "/published", log_ended=True)


HOURLY_NEW_FOLLOWS_SQL = f"""
SELECT {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end, count(*) AS follows
FROM ({_VALID}) WHERE action = 'follow' AND ingest_time <= {_HOUR} + INTERVAL 3 HOUR
GROUP BY 1, 2
"""


def _hourly_followees(spark: SparkSession, root: str) -> str:
    base = scratch_path(spark, "hourly-followees")
    run_until_caught_up(jobs.hourly_followee_counts(spark, event_log_source(root), base + "/table",
                                                    base + "/checkpoint"))
    return base + "/table"


def follower_spikes(spark: SparkSession, root: str, threshold: int = 3) -> DataFrame:
    """Followees gaining ``threshold`` or more follows within one event-time hour."""
    return jobs.read_follower_spikes(spark, _hourly_followees(spark, root), threshold)


_HOURLY_FOLLOWEES = f"""SELECT dst AS followee, {_HOUR} AS window_start, count(*) AS follows
FROM ({_VALID}) WHERE action = 'follow' GROUP BY 1, 2"""

FOLLOWER_SPIKES_SQL = f"SELECT * FROM ({_HOURLY_FOLLOWEES}) WHERE follows >= 3"


def hourly_top_followees(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` followees gaining most follows in each event-time hour."""
    return jobs.read_top_followees(spark, _hourly_followees(spark, root), k)


HOURLY_TOP_FOLLOWEES_SQL = f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, followee, follows FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY follows DESC, followee) AS rank
  FROM ({_HOURLY_FOLLOWEES})) WHERE rank <= 10
"""


def live_triangle_total(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """The directed triangle count of the live capped graph after the whole log."""
    base = scratch_path(spark, "live-triangles")
    run_until_caught_up(jobs.live_triangle_count(spark, event_log_source(root), base + "/graph",
                                                 base + "/result", base + "/checkpoint", max_id))
    return jobs.read_live_triangle_count(spark, base + "/result")


LIVE_TRIANGLE_TOTAL_SQL = f"""
WITH g AS (SELECT src, dst FROM ({_LAST}) WHERE action = 'follow' AND src < 10000 AND dst < 10000),
t AS (SELECT count(*) AS n FROM g x JOIN g y ON x.dst = y.src JOIN g z ON z.src = y.dst AND z.dst = x.src)
SELECT n AS closed_walks, n // 3 AS triangles FROM t
"""


def first_mutual_follows(spark: SparkSession, root: str) -> DataFrame:
    """When each pair of users first became mutual followers."""
    base = scratch_path(spark, "mutual-alerts")
    run_until_caught_up(jobs.mutual_follow_alerts(spark, event_log_source(root), base + "/table",
                                                  base + "/checkpoint"))
    return jobs.read_mutual_follow_alerts(spark, base + "/table")


FIRST_MUTUAL_FOLLOWS_SQL = f"""
WITH v AS (SELECT least(src, dst) AS user_a, greatest(src, dst) AS user_b, src < dst AS fwd, action,
                  event_time, event_id FROM ({_VALID}) WHERE src <> dst),
s AS (SELECT *,
        last_value(CASE WHEN fwd THEN action END IGNORE NULLS) OVER w AS f_state,
        last_value(CASE WHEN NOT fwd THEN action END IGNORE NULLS) OVER w AS b_state
      FROM v WINDOW w AS (PARTITION BY user_a, user_b ORDER BY event_time, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (SELECT *, coalesce(f_state = 'follow' AND b_state = 'follow', FALSE) AS both_on FROM s),
p AS (SELECT *, coalesce(lag(both_on) OVER (PARTITION BY user_a, user_b ORDER BY event_time, event_id),
                         FALSE) AS was_on FROM m)
SELECT user_a, user_b, min(event_time) AS mutual_at FROM p WHERE both_on AND NOT was_on
GROUP BY user_a, user_b
"""


def live_triangle_estimate(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID,
                           max_sample_pairs: int = 1_000_000) -> DataFrame:
    """The fixed-memory estimate of the live capped graph's triangle count after the whole log.

    The log is replayed in several micro-batches (one Parquet file per batch
    here), as a stream would deliver it.
    """
    base = scratch_path(spark, "triangle-estimate")
    run_until_caught_up(jobs.triangle_estimate_stream(spark, event_log_source(root), base + "/sample",
                                                      base + "/result", base + "/checkpoint", max_id,
                                                      max_sample_pairs))
    return jobs.read_triangle_estimate(spark, base + "/result")
