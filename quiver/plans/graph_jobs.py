"""Jobs that bring follow graphs in from several sources and hand them out.

Each job writes its outputs to folders that must not exist yet and returns its
main output as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.edges import valid_edges
from quiver.operators.numbering import number_at_random
from quiver.session import staged
from quiver.sources.text import edge_line_quarantine, parse_edge_lines, parse_edge_tokens, read_lines


def merge_follow_sources_job(follows: DataFrame, remote: DataFrame, lines_folder: str, batches_folder: str,
                             table_path: str, quarantine_path: str) -> DataFrame:
    """Merge two follow tables and two folders of edge text into one edge table that shows where each follow comes from.

    ``lines_folder`` holds one edge a line, ``batches_folder`` many.  The table
    has one row per ``src, dst``: how often each source holds the pair
    (``follows_rows, remote_rows, line_rows, batch_rows``) and the earliest
    known ``first_followed_at``.  Table rows with a null end are left out.
    Texts that are no edge go to ``quarantine_path`` as ``text, source, source_file``.
    """
    spark = follows.sparkSession
    lines, batches = read_lines(spark, lines_folder), read_lines(spark, batches_folder)
    tokens, bad_tokens = parse_edge_tokens(batches)
    dated = lambda table: table.where("src is not null and dst is not null").select("src", "dst", "followed_at")
    undated = lambda edges: edges.select("src", "dst", F.lit(None).cast("timestamp").alias("followed_at"))
    sources = {"follows_rows": dated(follows), "remote_rows": dated(remote),
               "line_rows": undated(parse_edge_lines(lines)), "batch_rows": undated(tokens)}
    first, *others = [edges.withColumn("source", F.lit(name)) for name, edges in sources.items()]
    for other in others:
        first = first.unionByName(other)
    merged = first.groupBy("src", "dst").agg(
        *[F.count_if(F.col("source") == name).alias(name) for name in sources], F.min("followed_at").alias("first_followed_at"))
    merged.write.parquet(table_path)
    bad_lines = edge_line_quarantine(lines).select(F.col("value").alias("text"), F.lit("lines").alias("source"), "source_file")
    bad_lines.unionByName(bad_tokens.select(F.col("token").alias("text"), F.lit("batches").alias("source"), "source_file")).write.parquet(
        quarantine_path)
    return spark.read.parquet(table_path)


def release_graph_job(follows: DataFrame, accounts: DataFrame, release_path: str, private_path: str) -> DataFrame:
    """Write the follows between public users as ``src,dst`` lines, with a random number in place of each user.

    A user is public if their account says that it is not protected; no account
    or no such statement counts as protected.  The numbers run from 1 without
    gaps.  Only the table at ``private_path`` (``user_id, number``) tells whose
    they are; keep it apart from the release.  The lines are in the order of the
    numbers, so that their places give nothing away either.
    """
    public = staged(accounts.where("not is_protected").select("user_id").distinct(), "public-users")
    edges = valid_edges(follows).select("src", "dst").distinct()
    released = staged(edges.join(public.toDF("src"), "src", "left_semi").join(public.toDF("dst"), "dst", "left_semi"), "released")
    numbers = number_at_random(released.select(F.explode(F.array("src", "dst"))), "user_id")
    numbers.select("user_id", (F.col("number") + 1).alias("number")).write.parquet(private_path)
    numbers = follows.sparkSession.read.parquet(private_path)
    renamed = released.join(numbers.toDF("src", "a"), "src").join(numbers.toDF("dst", "b"), "dst").select("a", "b")
    renamed.orderBy("a", "b").select(F.concat_ws(",", "a", "b").alias("value")).write.text(release_path)
    return follows.sparkSession.read.schema("src long, dst long").csv(release_path)
