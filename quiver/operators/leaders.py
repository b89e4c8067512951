"""Users whose new follows are copied by their own followers soon after."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.events import FOLLOW, valid_events
from quiver.operators.skew import join_through_middle

_MICROS_PER_HOUR = 3_600_000_000


def follow_leaders(events: DataFrame, follows: DataFrame, hours: int = 24) -> DataFrame:
    """``user_id, copied_follows, followers_led`` for every user whom a follower copied.

    A follow copies a user whom the follower follows, if that user followed the
    same account less than ``hours`` before, or exactly so long, but not at the
    same moment.  ``copied_follows`` counts the copying follows, ``followers_led``
    the followers who made them.

    Time is cut into stretches of ``hours``.  A follow is in time for an earlier
    one if that lies in its own stretch, or in the one before and late enough.
    So the first and the last follow of each stretch say all that is needed,
    and the join is on equal keys, however often a user followed an account.
    """
    span = F.lit(hours * _MICROS_PER_HOUR)
    new = valid_events(events).where((F.col("action") == FOLLOW) & (F.col("src") != F.col("dst"))).select(
        "event_id", "src", "dst", F.unix_micros("event_time").alias("at")).withColumn("stretch", F.col("at") - F.pmod("at", span))
    known = follows.where("src is not null and dst is not null and src != dst").select("src", F.col("dst").alias("user_id")).distinct()
    # Only users with a follow of their own can be copied.
    known = known.join(new.select(F.col("src").alias("user_id")).distinct(), "user_id", "left_semi").select("src", "user_id")
    stretches = new.groupBy(F.col("src").alias("user_id"), "dst", "stretch").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    none = F.lit(None).cast("long")
    earlier = stretches.select("user_id", "dst", "stretch", "first", none.alias("before")).unionByName(
        stretches.select("user_id", "dst", (F.col("stretch") + span).alias("stretch"), none.alias("first"), F.col("last").alias("before")))
    earlier = earlier.groupBy("user_id", "dst", "stretch").agg(F.min("first").alias("first"), F.max("before").alias("before"))
    may_copy = join_through_middle(new, known, "src")
    copied = may_copy.join(earlier, ["user_id", "dst", "stretch"]).where(
        (F.col("first") < F.col("at")) | (F.col("before") >= F.col("at") - span))
    by_follower = copied.groupBy("user_id", "src").agg(F.count(F.lit(1)).alias("copies"))
    return by_follower.groupBy("user_id").agg(F.sum("copies").alias("copied_follows"), F.count(F.lit(1)).alias("followers_led"))
