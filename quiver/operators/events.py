"""The follow event log: cleaning, replaying and summarising it.

Events are ``event_id, src, dst, action, event_time, ingest_time, client``.
A redelivered copy repeats an event in every column, so one row per
``event_id`` is the event.  A *valid* event has both endpoints and an action
that normalises (outer white space removed, lower-cased) to ``follow`` or
``unfollow``.  For a pair, the last valid event by ``event_time`` -- ties to
the larger ``event_id`` -- decides whether it is followed; arrival order never
matters.

Replays are aggregations keyed by the pair (``max`` of a struct ordered by
time, then id), which combine partially inside each task; no operator sorts
a whole user's events in one place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.functions.text import normalize_action
from quiver.functions.timeparts import utc_day
from quiver.sources.tables import EVENT_COLUMNS

FOLLOW = "follow"
UNFOLLOW = "unfollow"
NULL_ENDPOINT = "null_endpoint"
UNKNOWN_ACTION = "unknown_action"

def _zero():
    return F.lit(0).cast("bigint")


def _one():
    return F.lit(1).cast("bigint")


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``, all columns as stored."""
    return events.dropDuplicates(["event_id"])


def _reason() -> Column:
    action = normalize_action(F.col("action"))
    return (
        F.when(F.col("src").isNull() | F.col("dst").isNull(), F.lit(NULL_ENDPOINT))
        .when(action.isNull() | ~action.isin(FOLLOW, UNFOLLOW), F.lit(UNKNOWN_ACTION))
    )


def event_issues(events: DataFrame) -> DataFrame:
    """``event_id, reason`` for every event that cannot be applied."""
    return (
        dedup_events(events).select("event_id", _reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Deduplicated, applicable events with ``action`` normalised."""
    return _applicable(dedup_events(events))


def _applicable(events: DataFrame) -> DataFrame:
    return events.where(_reason().isNull()).withColumn("action", normalize_action(F.col("action"))).select(*EVENT_COLUMNS)


def _last_per_pair(valid: DataFrame) -> DataFrame:
    return (
        valid.groupBy("src", "dst")
        .agg(F.max(F.struct("event_time", "event_id", "action")).alias("last"))
        .select("src", "dst", F.col("last.event_time").alias("event_time"),
                F.col("last.event_id").alias("event_id"), F.col("last.action").alias("action"))
    )


def follow_state(events: DataFrame, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """``src, dst, followed_at``: pairs whose last valid event (up to ``as_of``) is a follow."""
    # Copies of an event are equal, so they cannot change which one is last: the log is shuffled once, by pair.
    valid = _applicable(events)
    if as_of is not None:
        valid = valid.where(F.col("event_time") <= F.lit(as_of).cast("timestamp"))
    last = _last_per_pair(valid)
    return last.where(F.col("action") == FOLLOW).select(
        "src", "dst", F.col("event_time").alias("followed_at"))


def follow_periods(events: DataFrame) -> DataFrame:
    """``src, dst, period, valid_from, valid_to``: from when to when each user followed each other one.

    A pair's events count in the order of ``event_time``, ties by ``event_id``.
    Of several follows in a row the first opens the period, of several unfollows
    the first closes it, and unfollows before any follow change nothing.  An
    open period has no ``valid_to``.  Periods are numbered from 1 within a pair.
    """
    in_turn = Window.partitionBy("src", "dst").orderBy("event_time", "event_id")
    changes = (
        valid_events(events).select("src", "dst", "event_time", "event_id", "action")
        .withColumn("before", F.lag("action").over(in_turn))
        .where(F.col("before").isNull() | (F.col("before") != F.col("action")))
    )
    # What is left takes turns, so the event after a follow is the unfollow that ends it.
    ended = changes.withColumn("valid_to", F.lead("event_time").over(in_turn)).where(F.col("action") == FOLLOW)
    return ended.select("src", "dst", F.row_number().over(in_turn).alias("period"),
                        F.col("event_time").alias("valid_from"), "valid_to")


def upsert_follows(follows: DataFrame, events: DataFrame) -> DataFrame:
    """The follow snapshot with the event log merged in.

    Snapshot pairs keep their latest non-null ``followed_at``.  A pair with
    valid events takes its last event: a follow makes it present (at that
    event's time), an unfollow removes it.  Pairs without events are kept.
    The result depends only on the snapshot and the events, so re-applying the
    same events is a no-op.
    """
    snapshot = (
        follows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("src", "dst").agg(F.max("followed_at").alias("snap_at"))
    )
    last = _last_per_pair(_applicable(events))
    merged = snapshot.join(last, ["src", "dst"], "full")
    return merged.where(F.coalesce(F.col("action") == FOLLOW, F.col("action").isNull())).select(
        "src", "dst",
        F.when(F.col("action").isNull(), F.col("snap_at")).otherwise(F.col("event_time")).alias("followed_at"))


def _day() -> Column:
    return utc_day(F.col("event_time")).alias("day")


def follow_churn_daily(events: DataFrame) -> DataFrame:
    """``day, follows, unfollows, net`` by the UTC day of ``event_time``."""
    valid = valid_events(events)
    return (
        valid.groupBy(_day())
        .agg(F.sum(F.when(F.col("action") == FOLLOW, _one()).otherwise(_zero())).alias("follows"),
             F.sum(F.when(F.col("action") == UNFOLLOW, _one()).otherwise(_zero())).alias("unfollows"))
        .withColumn("net", F.col("follows") - F.col("unfollows"))
    )


def follower_growth_daily(events: DataFrame) -> DataFrame:
    """``followee, day, gained, lost, net`` per followee and UTC day."""
    valid = valid_events(events)
    return (
        valid.groupBy(F.col("dst").alias("followee"), _day())
        .agg(F.sum(F.when(F.col("action") == FOLLOW, _one()).otherwise(_zero())).alias("gained"),
             F.sum(F.when(F.col("action") == UNFOLLOW, _one()).otherwise(_zero())).alias("lost"))
        .withColumn("net", F.col("gained") - F.col("lost"))
    )


def late_event_report(events: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """``day, events, late, ahead, max_delay_s`` per UTC day of ``event_time``.

    ``delay`` is ``ingest_time - event_time`` in seconds; late means above
    ``late_after_s``; ahead means below zero (the client clock ran ahead).
    """
    delay = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1e6)
    return (
        dedup_events(events).select(_day(), delay.alias("delay"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("events"),
             F.sum(F.when(F.col("delay") > late_after_s, _one()).otherwise(_zero())).alias("late"),
             F.sum(F.when(F.col("delay") < 0, _one()).otherwise(_zero())).alias("ahead"),
             F.max("delay").alias("max_delay_s"))
    )


def unmatched_unfollows(events: DataFrame) -> DataFrame:
    """``event_id, src, dst, event_time`` of unfollows with no earlier follow of the pair.

    "Earlier" is by ``(event_time, event_id)``.  Comparing each unfollow with
    the pair's first follow is a join of two per-pair aggregates.
    """
    valid = valid_events(events)
    first_follow = (
        valid.where(F.col("action") == FOLLOW)
        .groupBy("src", "dst").agg(F.min(F.struct("event_time", "event_id")).alias("first"))
    )
    unfollows = valid.where(F.col("action") == UNFOLLOW)
    key = F.struct(F.col("event_time"), F.col("event_id"))
    return (
        unfollows.join(first_follow, ["src", "dst"], "left")
        .where(F.col("first").isNull() | (F.col("first") > key))
        .select("event_id", "src", "dst", "event_time")
    )
