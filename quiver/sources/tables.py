"""The typed tables of a follower-graph dataset.

A dataset folder holds one Parquet table per name (``<root>/<name>.parquet``):

* ``follows``        -- edge snapshot: src (follower), dst (followee), followed_at
* ``follow_events``  -- event log: event_id, src, dst, action, event_time, ingest_time, client
* ``accounts``       -- one row per user: user_id, handle, display_name, ...
* ``follow_lines``   -- raw one-edge-per-line text: value, source_file
* ``follow_batches`` -- raw many-edges-per-line text: value, source_file

Readers select only the columns the operators use, so Parquet column pruning
applies from the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOLLOWS_SCHEMA = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("followed_at", T.TimestampType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("client", T.StringType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

EVENT_COLUMNS = [f.name for f in EVENTS_SCHEMA.fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the dataset at ``root``."""
    return spark.read.parquet(table_path(root, name))


def follows_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "follows").select("src", "dst", "followed_at")


def events_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "follow_events").select(*EVENT_COLUMNS)


def accounts_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accounts")


def lines_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw text table (``follow_lines`` or ``follow_batches``) as value, source_file."""
    return read_table(spark, root, name).select("value", "source_file")
