"""UTC calendar parts do not depend on the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from quiver.functions.timeparts import utc_day, utc_hour


def test_utc_parts_in_any_session_zone(spark):
    ts = dt.datetime(2026, 11, 30, 23, 45, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["UTC", "Asia/Kolkata", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            row = df.select(utc_day(F.col("t")).alias("d"), F.unix_micros(utc_hour(F.col("t"))).alias("h")).first()
            assert row.d == dt.date(2026, 11, 30)
            assert row.h == int(dt.datetime(2026, 11, 30, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
