"""Result tables written by streaming jobs and versioned batch jobs.

Every micro-batch (or version) is written to its own folder, and every write
attempt to a fresh sub-folder of it: ``<path>/batch=<id>/attempt=<stamp>``.
An attempt counts once its write has committed (its ``_SUCCESS`` marker
exists); when a batch was attempted more than once -- a restart replays the
last, possibly half-written batch with the same id and input -- readers take
its latest committed attempt.  Nothing is ever overwritten or deleted.

Three table kinds are built on this:

* **batch-partitioned append** -- the table is the union of all batches.
* **keyed upsert log** -- each batch holds the new rows of the keys it
  changed; the table holds, per key, the row from the latest batch.  Rows
  flagged ``_deleted`` remove their key.  Every ``compact_every`` batches the
  current rows are also written as a snapshot (``<path>/_snapshots/at=<id>``,
  hidden from the batch listing); a read takes the latest snapshot plus the
  batches after it, so reads cost the table's size plus recent changes, not
  its whole history.
* **summed log** -- each batch adds counts to keys; the table holds each key's
  sum over all batches.  Every eighth batch also takes in the seven before it,
  every 64th the 63 before it, and so on.  So a count is rewritten once per
  such level, not once per batch, and a read needs few folders.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch="
SNAPSHOT = "at="
#: So many parts of a summed log are merged into one of the next level.
MERGED_PARTS = 8


def batch_folder(path: str, batch_id: int, prefix: str = BATCH) -> str:
    return f"{path.rstrip('/')}/{prefix}{batch_id:012d}"


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}/_snapshots"


def write_batch(df: DataFrame, path: str, batch_id: int, prefix: str = BATCH) -> str:
    """Write one batch's rows as a new attempt of that batch; returns the attempt folder."""
    attempt = f"{batch_folder(path, batch_id, prefix)}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(attempt)
    return attempt


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _latest_attempt(jvm, fs, batch) -> str | None:
    """Name of the latest committed attempt in the folder of one batch, if there is any."""
    return max((a.getPath().getName() for a in fs.listStatus(batch)
                if a.getPath().getName().startswith("attempt=")
                and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))), default=None)


def committed_attempts(spark: SparkSession, path: str, prefix: str = BATCH) -> dict[int, str]:
    """Batch id -> folder of its latest committed attempt, for every batch below ``path``."""
    jvm, root, fs = _fs(spark, path)
    found: dict[int, str] = {}
    if not fs.exists(root):
        return found
    for batch in fs.listStatus(root):
        name = batch.getPath().getName()
        if not (batch.isDirectory() and name.startswith(prefix)):
            continue
        attempt = _latest_attempt(jvm, fs, batch.getPath())
        if attempt:
            found[int(name[len(prefix):])] = f"{path.rstrip('/')}/{name}/{attempt}"
    return found


def complete_batches(spark: SparkSession, path: str, prefix: str = BATCH) -> list[int]:
    """Ids of the batches below ``path`` with a committed attempt, ascending."""
    return sorted(committed_attempts(spark, path, prefix))


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: str, prefix: str = BATCH) -> DataFrame:
    """The rows of one batch (its latest committed attempt)."""
    return spark.read.schema(schema).parquet(committed_attempts(spark, path, prefix)[batch_id])


def read_batches(spark: SparkSession, path: str, schema: str, after: int | None = None,
                 before: int | None = None, prefix: str = BATCH) -> DataFrame:
    """Rows of the committed batches with ``after < id < before``, plus a ``batch`` column."""
    chosen = {
        b: p for b, p in committed_attempts(spark, path, prefix).items()
        if (after is None or b > after) and (before is None or b < before)
    }
    if not chosen:
        return spark.createDataFrame([], schema + ", batch long")
    rows = spark.read.schema(schema).parquet(*chosen.values())
    ids = F.regexp_extract(F.col("_metadata.file_path"), prefix + r"([0-9]+)/attempt=", 1).cast("long")
    return rows.withColumn("batch", ids)


def write_together(tables: dict[str, DataFrame], path: str, version: int) -> None:
    """Write several tables as one version of the group of tables at ``path``.

    Every table goes to its own folder of the same attempt, and the marker that
    makes the attempt count is written when all are complete.  So readers see
    all tables before the change or all after it, also if a run is stopped.
    """
    attempt = f"{batch_folder(path, version)}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        table.write.parquet(f"{attempt}/{name}")
    jvm, marker, fs = _fs(table.sparkSession, f"{attempt}/_SUCCESS")
    fs.create(marker).close()


def read_together(spark: SparkSession, path: str, names: Sequence[str]) -> tuple[int, dict[str, DataFrame]]:
    """The latest version of a group of tables, and its number."""
    versions = committed_attempts(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version under {path}")
    version = max(versions)
    return version, {name: spark.read.parquet(f"{versions[version]}/{name}") for name in names}


def append_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for a batch-partitioned append table."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
    return write


def upsert_writer(path: str, keys: Sequence[str] | None = None, schema: str | None = None,
                  compact_every: int = 100) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for a keyed upsert log (rows of changed keys).

    With ``keys`` and ``schema`` given, every ``compact_every``-th batch also
    writes a snapshot of the current rows (see :func:`read_keyed`).
    """
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
        if keys and schema and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            snapshot = read_keyed(df.sparkSession, path, keys, schema, keep_deleted=True)
            write_batch(snapshot, _snapshots(path), batch_id, SNAPSHOT)
    return write


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of a batch-partitioned append table."""
    return read_batches(spark, path, schema).drop("batch")


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str], schema: str,
               keep_deleted: bool = False, before_batch: int | None = None) -> DataFrame:
    """The current rows of a keyed upsert log: per key, the row of the latest batch.

    Starts from the latest snapshot, if any, and applies only the batches
    written after it.  With ``before_batch`` the table is read as it was
    before that batch.  The latest row is chosen by a partial-then-final
    ``max`` over ``(batch, row)``, so a key changed in many batches is
    resolved without sorting its history.
    """
    snapshots = [b for b in complete_batches(spark, _snapshots(path), SNAPSHOT)
                 if before_batch is None or b < before_batch]
    log = read_batches(spark, path, schema, after=snapshots[-1] if snapshots else None, before=before_batch)
    if snapshots:
        base = read_batch(spark, _snapshots(path), snapshots[-1], schema, SNAPSHOT)
        log = base.withColumn("batch", F.lit(snapshots[-1]).cast("long")).unionByName(log)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("_last"))
    out = latest.select(*keys, *[F.col("_last." + c).alias(c) for c in values])
    if "_deleted" in values and not keep_deleted:
        out = out.where(~F.coalesce(F.col("_deleted"), F.lit(False))).drop("_deleted")
    return out


def _batches_covered(batch_id: int) -> int:
    """How many batches, up to and with ``batch_id``, the rows of this batch of a summed log stand for."""
    covered = 1
    while (batch_id + 1) % (covered * MERGED_PARTS) == 0:
        covered *= MERGED_PARTS
    return covered


def _summed_parts(spark: SparkSession, path: str, first: int, last: int) -> list[str]:
    """Folders of a summed log that together stand for each batch from ``first`` to ``last`` once."""
    parts = []
    while last >= first:
        folder = batch_folder(path, last)
        jvm, batch, fs = _fs(spark, folder)
        attempt = _latest_attempt(jvm, fs, batch) if fs.exists(batch) else None
        if attempt:
            parts.append(f"{folder}/{attempt}")
        last -= _batches_covered(last) if attempt else 1
    return parts


def sum_writer(path: str, key: str, count: str, schema: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's ``count`` per ``key`` to a summed log.

    A replayed batch is written from the same earlier batches again, so nothing is added twice.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        parts = _summed_parts(df.sparkSession, path, batch_id - _batches_covered(batch_id) + 1, batch_id - 1)
        if parts:
            earlier = df.sparkSession.read.schema(schema).parquet(*parts)
            df = df.unionByName(earlier).groupBy(key).agg(F.sum(count).alias(count))
        write_batch(df, path, batch_id)
    return write


def read_summed(spark: SparkSession, path: str, key: str, count: str, schema: str) -> DataFrame:
    """The current sums of a summed log, one row per ``key``."""
    _, root, fs = _fs(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
    last = max((int(name[len(BATCH):]) for name in names if name.startswith(BATCH)), default=-1)
    parts = _summed_parts(spark, path, 0, last)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts).groupBy(key).agg(F.sum(count).alias(count))


def run_until_caught_up(query) -> None:
    """Block until an ``availableNow`` query has processed its input and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
