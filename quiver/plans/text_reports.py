"""The raw-text jobs run over a dataset folder's text tables.

The ``follow_lines`` and ``follow_batches`` tables hold text lines exactly as
read from folders of edge files (``value, source_file``).  Each function here
runs one job of :mod:`quiver.plans.jobs` on such a table, writes the job's real
output below the session's checkpoint root (fresh folder per run) and reads it
back.  The ``*_SQL`` constants state each result in SQL for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quiver.operators.edges import DEFAULT_MAX_ID
from quiver.plans import jobs
from quiver.session import scratch_path
from quiver.sources.tables import lines_table
from quiver.sources.text import edge_line_quarantine

_SPLIT = "string_split(regexp_replace({t}, ',+$', ''), ',')"
_ID = ("CASE WHEN regexp_full_match(trim({f}, ' '), '-?[0-9]+') "
       "THEN TRY_CAST(trim({f}, ' ') AS BIGINT) END")
_PARSED_LINES = f"""SELECT value, source_file, len(p) AS n, {_ID.format(f='p[1]')} AS src,
       {_ID.format(f='p[2]')} AS dst
FROM (SELECT value, source_file, {_SPLIT.format(t='value')} AS p FROM follow_lines WHERE value <> '')"""
_EDGE_LINES = f"SELECT * FROM ({_PARSED_LINES}) WHERE n >= 2 AND src IS NOT NULL AND dst IS NOT NULL"
_TOKENS = """SELECT * FROM (SELECT source_file, value, unnest(string_split(value, ' ')) AS token
                       FROM follow_batches) WHERE token <> ''"""
_GOOD_FOLLOWEES = f"""SELECT followee, source_file FROM (
  SELECT source_file, string_split(token, ',')[2] AS followee FROM ({_TOKENS})) WHERE followee <> ''"""


def ingested_edge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed edges loaded from the one-edge-per-line text (invalid lines quarantined)."""
    table = scratch_path(spark, "edge-lines")
    return jobs.edge_lines_ingest(spark, lines_table(spark, root, "follow_lines"), table,
                                  quarantine_path=table + "-quarantine")


INGESTED_EDGE_LINES_SQL = f"SELECT src, dst, source_file FROM ({_EDGE_LINES})"


def quarantined_edge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty edge line that does not parse, with the reason."""
    return edge_line_quarantine(lines_table(spark, root, "follow_lines"))


QUARANTINED_EDGE_LINES_SQL = f"""
SELECT value, source_file,
       CASE WHEN n < 2 THEN 'too_few_fields' ELSE 'bad_id' END AS reason
FROM ({_PARSED_LINES}) WHERE n < 2 OR src IS NULL OR dst IS NULL
"""


def ingested_edge_batches(spark: SparkSession, root: str) -> DataFrame:
    """Typed edges loaded from the many-edges-per-line text, one per valid token."""
    table = scratch_path(spark, "edge-batches")
    return jobs.edge_batches_ingest(spark, lines_table(spark, root, "follow_batches"), table,
                                    quarantine_path=table + "-quarantine")


INGESTED_EDGE_BATCHES_SQL = f"""
SELECT src, dst, source_file FROM (
  SELECT source_file, len(p) AS n, {_ID.format(f='p[1]')} AS src, {_ID.format(f='p[2]')} AS dst
  FROM (SELECT source_file, {_SPLIT.format(t='token')} AS p FROM ({_TOKENS})))
WHERE n >= 2 AND src IS NOT NULL AND dst IS NOT NULL
"""


def follower_count_lines(spark: SparkSession, root: str, mode: str = "RDDR") -> DataFrame:
    """``(followee,count)`` lines written by the follower-count text job."""
    out = scratch_path(spark, "follower-count-text")
    return jobs.follower_count_text_job(spark, lines_table(spark, root, "follow_batches"), out, mode,
                                        rejects_path=out + "-rejects")


FOLLOWER_COUNT_LINES_SQL = f"""
SELECT '(' || followee || ',' || count(*) || ')' AS value FROM ({_GOOD_FOLLOWEES}) GROUP BY followee
"""


def seeded_follower_count_lines(spark: SparkSession, root: str, seed: int = 10) -> DataFrame:
    """``(followee,count + seed * files)`` lines written by the seeded-fold job."""
    out = scratch_path(spark, "follower-count-seeded")
    return jobs.follower_count_seeded_job(spark, lines_table(spark, root, "follow_batches"), out, seed)


SEEDED_FOLLOWER_COUNT_LINES_SQL = f"""
SELECT '(' || followee || ',' || (count(*) + 10 * count(DISTINCT source_file)) || ')' AS value
FROM ({_GOOD_FOLLOWEES}) GROUP BY followee
"""


def partition_seeded_follower_counts(spark: SparkSession, root: str, seed: int = 10) -> DataFrame:
    """Follower counts plus ``seed`` for every input partition holding the followee.

    The value depends on how Spark splits the token table, by design; see
    :func:`quiver.operators.degrees.seeded_counts_by_partition`.
    """
    from quiver.operators.degrees import seeded_counts_by_partition
    from quiver.sources.text import followee_tokens

    followees, _ = followee_tokens(lines_table(spark, root, "follow_batches"))
    return seeded_counts_by_partition(followees, seed)


def follower_count_csv(spark: SparkSession, root: str) -> DataFrame:
    """Follower counts as written to the single header-less CSV file."""
    out = scratch_path(spark, "follower-count-csv")
    return jobs.follower_count_csv_job(spark, lines_table(spark, root, "follow_batches"), out, show=True)


FOLLOWER_COUNT_CSV_SQL = f"SELECT followee, count(*) AS followers FROM ({_GOOD_FOLLOWEES}) GROUP BY followee"


def closed_walk_csv(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Every closed three-step walk below the id cap, ids as text, as written to the single CSV file."""
    out = scratch_path(spark, "closed-walks-csv")
    return jobs.closed_walk_csv_job(spark, lines_table(spark, root, "follow_lines"), out, max_id, f"{out}-rejects")


CLOSED_WALK_CSV_SQL = f"""
WITH e AS (SELECT trim(string_split(value, ',')[1], ' ') AS a, trim(string_split(value, ',')[2], ' ') AS b
           FROM ({_EDGE_LINES}) WHERE src < 10000 AND dst < 10000)
SELECT x.a AS source, y.a AS destination, z.a AS "twoPathNode"
FROM e x JOIN e y ON x.b = y.a JOIN e z ON y.b = z.a AND z.b = x.a
"""


def _walks_sql(label: str) -> str:
    return f"""
WITH e AS (SELECT src, dst FROM ({_EDGE_LINES}) WHERE src < 10000 AND dst < 10000),
w AS (SELECT src, dst, count(*) AS m FROM e GROUP BY src, dst),
t AS (SELECT coalesce(sum(x.m * y.m * z.m), 0) AS n
      FROM w x JOIN w y ON x.dst = y.src JOIN w z ON z.src = y.dst AND z.dst = x.src)
SELECT '({label},' || CAST(n // 3 AS BIGINT) || ')' AS value FROM t WHERE n > 0
"""


def triangle_reduce_report(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID,
                           mode: str = "DF") -> DataFrame:
    """The report line of the shuffle-join triangle job."""
    out = scratch_path(spark, "triangle-reduce")
    return jobs.triangle_reduce_job(spark, lines_table(spark, root, "follow_lines"), out, max_id, mode, f"{out}-rejects")


TRIANGLE_REDUCE_REPORT_SQL = _walks_sql("DF Reduce Join")


def triangle_replicated_report(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID,
                               mode: str = "DF") -> DataFrame:
    """The report line of the replicated-join triangle job."""
    out = scratch_path(spark, "triangle-replicated")
    return jobs.triangle_replicated_job(spark, lines_table(spark, root, "follow_lines"), out, max_id, mode, f"{out}-rejects")


TRIANGLE_REPLICATED_REPORT_SQL = _walks_sql("DF Replicated Join")


def capped_edge_lines(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Edge lines with both ids below the cap, copied unchanged by the cap-filter job."""
    out = scratch_path(spark, "max-filter")
    return jobs.max_filter_job(spark, lines_table(spark, root, "follow_lines"), out, max_id)


CAPPED_EDGE_LINES_SQL = f"SELECT value FROM ({_EDGE_LINES}) WHERE src < 10000 AND dst < 10000"
