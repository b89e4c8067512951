"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Settings every quiver job benefits from.  Adaptive execution re-plans joins
#: from real shuffle sizes (turning small sides into broadcasts and splitting
#: skewed partitions, e.g. the partition holding a celebrity followee).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quiver",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with quiver's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` (or a directory already set on
    the SparkContext), which must be storage every executor can reach; without
    it the job is refused.  A local session, as in tests, gets a private
    temporary folder instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="quiver-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint storage and read it back.

    Cuts the lineage: a lost executor costs a re-read of the file, not a rerun
    of everything before it, and several consumers share one computation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_by(df: DataFrame, key: str) -> DataFrame:
    """Keep ``df`` on the executors' disks, dealt over them and sorted by ``key``, until ``unpersist``.

    Joins on ``key`` then move only the other side, which pays off when a large
    table is joined in every round of an iterative job.  Files do not remember
    how their rows were dealt, so a staged table would be shuffled each time.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = df.repartition(parts, key).sortWithinPartitions(key).persist(StorageLevel.DISK_ONLY)
    kept.count()  # Plans only rely on how the rows were dealt once that has happened.
    return kept
