"""End-to-end batch jobs over raw text edge lists.

Each job takes its input as a folder path (read with
:func:`quiver.sources.text.read_lines`) or as an already-read lines DataFrame
``value, source_file``, writes its output folder, and returns the DataFrame it
wrote so callers can inspect it.  Output folders must not exist yet: like
Spark's default save mode, every job fails rather than overwrite.  Bad input
never aborts a job; it is set aside to ``rejects_path`` when one is given.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.text import tuple_line
from quiver.operators.degrees import seeded_follower_counts
from quiver.operators.edges import DEFAULT_MAX_ID, filter_max_id
from quiver.operators.numbering import number_values
from quiver.operators.triangles import repeated_walks, triangle_count, weighted_closed_walks
from quiver.session import staged
from quiver.sinks.text import read_csv, read_written_lines, write_csv, write_lines, write_report
from quiver.sources.text import edge_line_quarantine, followee_tokens, parse_edge_lines, read_lines

#: Follower-count modes.  The group, reduce and aggregate variants of the
#: original programs differ only in how the engine combines counts, so all
#: three run the same partial-then-final aggregation.
FOLLOWER_MODES = ("RDDG", "RDDR", "RDDA")

#: Report labels of the triangle jobs, by job and mode.
REDUCE_LABELS = {"RDD": "RDD Reduce Join", "DF": "DF Reduce Join"}
REPLICATED_LABELS = {"RDD": "RDD Replicated Join", "DF": "DF Replicated Join"}

#: Columns of the closed-walk file: where a walk starts, its first stop and its second.
WALK_COLUMNS = ("source", "destination", "twoPathNode")


def _lines(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return read_lines(spark, source) if isinstance(source, str) else source.select("value", "source_file")


def _followee_counts(followees: DataFrame) -> DataFrame:
    return followees.groupBy("followee").agg(F.count(F.lit(1)).alias("followers"))


def follower_count_text_job(spark: SparkSession, source: str | DataFrame, output: str,
                            mode: str = "RDDR", rejects_path: str | None = None) -> DataFrame:
    """Count each followee's tokens and write ``(followee,count)`` lines.

    Input lines hold space-separated ``src,dst`` tokens; a token's followee is
    the exact text of its second field.  Tokens without one are bad: they are
    not counted and go to ``rejects_path`` (with their line) when given.
    """
    if mode not in FOLLOWER_MODES:
        raise ValueError(f"unknown mode {mode!r}; choose one of {FOLLOWER_MODES}")
    followees, bad = followee_tokens(_lines(spark, source))
    result = _followee_counts(followees).select(tuple_line(F.col("followee"), F.col("followers")).alias("value"))
    write_lines(result, output)
    if rejects_path:
        bad.write.parquet(rejects_path)
    return read_written_lines(spark, output)


def follower_count_seeded_job(spark: SparkSession, source: str | DataFrame, output: str,
                              seed: int = 10, rejects_path: str | None = None) -> DataFrame:
    """Write ``(followee,n + seed * f)`` lines: a fold seeded once per input file.

    ``n`` counts the followee's good tokens and ``f`` the input files holding
    any of them.  The input file stands in for the partition a seeded fold
    starts in, which makes the value independent of how Spark splits or
    spills the data.
    """
    followees, bad = followee_tokens(_lines(spark, source))
    seeded = seeded_follower_counts(followees, seed=seed, shard_col="source_file")
    write_lines(seeded.select(tuple_line(F.col("followee"), F.col("seeded_count")).alias("value")), output)
    if rejects_path:
        bad.write.parquet(rejects_path)
    return read_written_lines(spark, output)


def follower_count_csv_job(spark: SparkSession, source: str | DataFrame, output: str,
                           preview_rows: int = 20, show: bool = True) -> DataFrame:
    """Show a preview of the follower counts, then write them as one header-less CSV file."""
    followees, _ = followee_tokens(_lines(spark, source))
    counts = _followee_counts(followees)
    if show:
        counts.show(preview_rows, truncate=False)
    write_csv(counts, output)
    return read_csv(spark, output, "followee string, followers long")


def closed_walk_csv_job(spark: SparkSession, source: str | DataFrame, output: str,
                        max_id: int | None = DEFAULT_MAX_ID, rejects_path: str | None = None) -> DataFrame:
    """Write every closed three-step walk among the edge lines as one header-less CSV file.

    The columns are ``source, destination, twoPathNode``, one row for each
    triple of edge lines ``source -> destination -> twoPathNode -> source``.
    Users are told apart by the text of their ids, so ``012`` and ``12`` are two
    users.  The walks are found among numbers that stand for the texts, which
    keeps the shuffled rows short; the texts come back at the end.
    """
    lines = _lines(spark, source)
    edges = staged(filter_max_id(parse_edge_lines(lines, id_type="string"), max_id).select("src", "dst"), "edge-texts")
    numbers = staged(number_values(edges.select(F.explode(F.array("src", "dst"))), "id"), "id-numbers")
    named = lambda column: numbers.toDF(column, f"{column}_number")
    numbered = edges.join(named("src"), "src").join(named("dst"), "dst").select(
        F.col("src_number").alias("src"), F.col("dst_number").alias("dst"))
    walks = weighted_closed_walks(numbered)
    for column, number in zip(WALK_COLUMNS, ("a", "b", "c")):
        walks = walks.join(named(column).withColumnRenamed(f"{column}_number", number), number)
    write_csv(repeated_walks(walks.select(*WALK_COLUMNS, "n")), output)
    if rejects_path:
        edge_line_quarantine(lines).write.parquet(rejects_path)
    return read_csv(spark, output, ", ".join(f"{column} string" for column in WALK_COLUMNS))


def _triangle_report(spark: SparkSession, source: str | DataFrame, output: str, max_id: int | None,
                     label: str, strategy: str, rejects_path: str | None) -> DataFrame:
    lines = _lines(spark, source)
    # The triangle plan reads its edges in several branches; parse the text once.
    edges = filter_max_id(parse_edge_lines(lines), max_id).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = triangle_count(edges, strategy=strategy)
        report = counts.where(F.col("closed_walks") > 0).select(
            tuple_line(F.lit(label), F.col("triangles")).alias("value"))
        write_report(report, output)
    finally:
        edges.unpersist()
    if rejects_path:
        edge_line_quarantine(lines).write.parquet(rejects_path)
    return read_written_lines(spark, output)


def triangle_reduce_job(spark: SparkSession, source: str | DataFrame, output: str,
                        max_id: int | None = DEFAULT_MAX_ID, mode: str = "DF",
                        rejects_path: str | None = None) -> DataFrame:
    """Count directed triangles under the id cap with shuffle joins; write one report line.

    The report is ``(label,triangles)`` in a single file, or an empty file when
    no closed walk exists.  Unparsable lines are skipped (and written to
    ``rejects_path`` when given).
    """
    if mode not in REDUCE_LABELS:
        raise ValueError(f"unknown mode {mode!r}; choose one of {tuple(REDUCE_LABELS)}")
    return _triangle_report(spark, source, output, max_id, REDUCE_LABELS[mode], "ordered", rejects_path)


def triangle_replicated_job(spark: SparkSession, source: str | DataFrame, output: str,
                            max_id: int | None = DEFAULT_MAX_ID, mode: str = "DF",
                            rejects_path: str | None = None) -> DataFrame:
    """The triangle report computed with linked pairs replicated to every task that may need them.

    The count always equals :func:`triangle_reduce_job`'s.
    """
    if mode not in REPLICATED_LABELS:
        raise ValueError(f"unknown mode {mode!r}; choose one of {tuple(REPLICATED_LABELS)}")
    return _triangle_report(spark, source, output, max_id, REPLICATED_LABELS[mode], "broadcast", rejects_path)


def max_filter_job(spark: SparkSession, source: str | DataFrame, output: str,
                   max_id: int | None = DEFAULT_MAX_ID, single_file: bool = False) -> DataFrame:
    """Copy the edge lines with both ids below ``max_id``, unchanged, to ``output``."""
    edges = parse_edge_lines(_lines(spark, source), keep_line=True)
    write_lines(filter_max_id(edges, max_id), output, "value", single_file=single_file)
    return read_written_lines(spark, output)


def edge_lines_ingest(spark: SparkSession, source: str | DataFrame, table_path: str,
                      quarantine_path: str | None = None, strict: bool = False) -> DataFrame:
    """Load one-edge-per-line text into a typed edge table (Parquet).

    Writes ``src, dst, source_file`` for every valid line and, when given, the
    failing lines with a reason to ``quarantine_path``.  ``strict=True`` fails
    the job on the first unparsable line instead.
    """
    lines = _lines(spark, source)
    edges = parse_edge_lines(lines, on_error="fail" if strict else "quarantine")
    edges.write.parquet(table_path)
    if quarantine_path and not strict:
        edge_line_quarantine(lines).write.parquet(quarantine_path)
    return spark.read.parquet(table_path)


def edge_batches_ingest(spark: SparkSession, source: str | DataFrame, table_path: str,
                        quarantine_path: str | None = None) -> DataFrame:
    """Load many-edges-per-line text into a typed edge table, one row per valid token."""
    from quiver.sources.text import parse_edge_tokens

    edges, bad = parse_edge_tokens(_lines(spark, source))
    edges.write.parquet(table_path)
    if quarantine_path:
        bad.write.parquet(quarantine_path)
    return spark.read.parquet(table_path)


def validate_events_job(spark: SparkSession, events: DataFrame, clean_path: str,
                        quarantine_path: str) -> DataFrame:
    """Split the event log: applicable events (action normalised) and rejected ones.

    Writes ``clean_path`` (one row per applicable event) and ``quarantine_path``
    (``event_id, reason``); returns the quarantine as written.
    """
    from quiver.operators.events import event_issues, valid_events

    valid_events(events).write.parquet(clean_path)
    event_issues(events).write.parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def validate_accounts_job(spark: SparkSession, accounts: DataFrame, clean_path: str,
                          quarantine_path: str) -> DataFrame:
    """Split the account table into usable lookup rows and flagged ones (``user_id, reason``)."""
    from quiver.operators.accounts import account_issues, clean_accounts

    clean_accounts(accounts).write.parquet(clean_path)
    account_issues(accounts).write.parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def _snapshot_versions(spark: SparkSession, table: str) -> list[int]:
    from quiver.streaming.tables import complete_batches

    return complete_batches(spark, table)


SNAPSHOT_SCHEMA = "src long, dst long, followed_at timestamp"


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The latest complete version of a versioned follow snapshot table."""
    from quiver.streaming.tables import read_batch

    versions = _snapshot_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no complete snapshot version under {table}")
    return read_batch(spark, table, versions[-1], SNAPSHOT_SCHEMA)


def publish_snapshot(spark: SparkSession, follows: DataFrame, table: str) -> int:
    """Write ``follows`` as the next version of a versioned snapshot table; returns the version.

    A version becomes visible only when its write has committed (its
    ``_SUCCESS`` marker exists), so readers see the previous version or the
    new one, never a half-written table.
    """
    from quiver.streaming.tables import write_batch

    versions = _snapshot_versions(spark, table)
    version = versions[-1] + 1 if versions else 0
    write_batch(follows.select("src", "dst", "followed_at"), table, version)
    return version


def merge_events_into_snapshot(spark: SparkSession, table: str, events: DataFrame) -> DataFrame:
    """Apply the event log to the latest snapshot version and publish the result.

    The merge is keyed by ``(src, dst)``: new follows are added, unfollowed pairs
    removed, other pairs kept (see :func:`quiver.operators.events.upsert_follows`).
    It depends only on the snapshot and the events, so running it again with
    the same events publishes an identical version.
    """
    from quiver.operators.events import upsert_follows

    merged = upsert_follows(read_snapshot(spark, table), events)
    publish_snapshot(spark, merged, table)
    return read_snapshot(spark, table)


PURGED_TABLES = ("follows", "follow_events")


def purge_deleted_accounts(spark: SparkSession, path: str, accounts: DataFrame,
                           tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Remove every row that names a user without an account from the follow snapshot and the event log.

    ``path`` holds both tables in versions; ``tables`` gives them for the first
    run.  The cleaned tables become the next version together, so a run that
    stops half-way leaves both as they were, and one with nothing to remove
    writes nothing.  Rows with a null end stay unless the other end is such a
    user.  Returns ``table_name, rows_kept, rows_removed, users_removed`` for
    each table.
    """
    from quiver.streaming.tables import read_together, write_together

    version, tables = (-1, tables) if tables else read_together(spark, path, PURGED_TABLES)
    seen = [table.select(F.explode(F.array("src", "dst")).alias("user_id")).distinct().withColumn("name", F.lit(name))
            for name, table in tables.items()]
    users = seen[0].unionByName(seen[1]).where("user_id is not null").join(accounts.select("user_id"), "user_id", "left_anti")
    users = staged(users, "deleted-users")
    deleted = users.select("user_id").distinct()
    cleaned = {name: table.join(deleted.toDF("src"), "src", "left_anti").join(deleted.toDF("dst"), "dst", "left_anti").select(
        *table.columns) for name, table in tables.items()}
    before = {name: table.count() for name, table in tables.items()}
    if version < 0 or not users.isEmpty():
        write_together(cleaned, path, version + 1)
        _, cleaned = read_together(spark, path, PURGED_TABLES)
    receipt = []
    for name, table in cleaned.items():
        kept = table.count()
        receipt.append((name, kept, before[name] - kept, users.where(F.col("name") == name).count()))
    return spark.createDataFrame(receipt, "table_name string, rows_kept long, rows_removed long, users_removed long")
