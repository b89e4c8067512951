"""Reports over a follower-graph dataset folder, one function per question.

Each function takes a session and the dataset folder (see
:mod:`quiver.sources.tables`), plus the question's parameters, and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over tables named ``follows`` and ``accounts``; the test-suite runs them in
DuckDB as an independent check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quiver.operators import approx, degrees, quality, reciprocity, suggestions, traversal, triangles
from quiver.operators.accounts import handle_lookup
from quiver.operators.edges import (
    DEFAULT_MAX_ID, adjacency_lists, capped_edges, edge_multiplicity, reverse_edges, valid_edges)
from quiver.sources.tables import accounts_table, follows_table

#: Id caps of the triangle-growth report.
DEFAULT_CAPS = (100, 1000, 10000, 100000, 1000000)


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return valid_edges(follows_table(spark, root))


def _capped(spark: SparkSession, root: str, max_id: int | None) -> DataFrame:
    return capped_edges(follows_table(spark, root), max_id)


# -- edge tables ------------------------------------------------------------

_VALID = "SELECT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL"
_CAPPED = _VALID + " AND src < 10000 AND dst < 10000"


def capped_edge_table(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Edges with both ids below ``max_id``."""
    return _capped(spark, root, max_id)


CAPPED_EDGES_SQL = _CAPPED


def reversed_edge_table(spark: SparkSession, root: str) -> DataFrame:
    """Every edge reversed: who is followed by whom."""
    return reverse_edges(_edges(spark, root))


REVERSED_EDGES_SQL = f"SELECT dst AS src, src AS dst FROM ({_VALID})"


def weighted_edge_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct ordered pair with its number of rows."""
    return edge_multiplicity(_edges(spark, root))


WEIGHTED_EDGES_SQL = f"SELECT src, dst, count(*) AS weight FROM ({_VALID}) GROUP BY src, dst"


def followee_lists(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Each follower's sorted followee list in the capped graph."""
    return adjacency_lists(_capped(spark, root, max_id))


FOLLOWEE_LISTS_SQL = f"SELECT src, list(dst ORDER BY dst) AS neighbors FROM ({_CAPPED}) GROUP BY src"


# -- degrees ----------------------------------------------------------------

def follower_count_table(spark: SparkSession, root: str) -> DataFrame:
    """Followers of every followed user, counting every edge row."""
    return degrees.follower_counts(_edges(spark, root))


FOLLOWER_COUNTS_SQL = f"SELECT dst AS followee, count(*) AS followers FROM ({_VALID}) GROUP BY dst"


def following_count_table(spark: SparkSession, root: str) -> DataFrame:
    """Number of users each user follows, counting every edge row."""
    return degrees.following_counts(_edges(spark, root))


FOLLOWING_COUNTS_SQL = f"SELECT src AS follower, count(*) AS following FROM ({_VALID}) GROUP BY src"


def follower_count_head(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Follower counts of the ``n`` followees with the smallest ids."""
    return degrees.follower_count_preview(_edges(spark, root), n)


FOLLOWER_COUNT_HEAD_SQL = FOLLOWER_COUNTS_SQL + " ORDER BY followee LIMIT 20"


def follower_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many users have each follower count."""
    return degrees.follower_count_histogram(_edges(spark, root))


FOLLOWER_COUNT_DISTRIBUTION_SQL = (
    f"SELECT followers, count(*) AS users FROM ({FOLLOWER_COUNTS_SQL}) GROUP BY followers")


def most_followed_users(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most-followed users with their handles, for a leaderboard."""
    return degrees.top_followed_users(_edges(spark, root), accounts_table(spark, root), k)


MOST_FOLLOWED_USERS_SQL = f"""
WITH c AS ({FOLLOWER_COUNTS_SQL}),
r AS (SELECT row_number() OVER (ORDER BY followers DESC, followee) AS rank,
             followee AS user_id, followers FROM c)
SELECT CAST(r.rank AS INTEGER) AS rank, r.user_id,
       regexp_replace(a.handle, '^\\s+|\\s+$', '', 'g') AS handle, r.followers
FROM r LEFT JOIN accounts a ON a.user_id = r.user_id
WHERE r.rank <= 100
"""


def degree_table(spark: SparkSession, root: str) -> DataFrame:
    """Followers, followed users and mutual follows of every user on an edge."""
    return degrees.user_degree_summary(_edges(spark, root))


_LINKS = f"SELECT DISTINCT src, dst FROM ({_VALID}) WHERE src <> dst"

DEGREE_TABLE_SQL = f"""
WITH e AS ({_VALID}), l AS ({_LINKS}),
u AS (SELECT src AS user_id FROM e UNION SELECT dst FROM e),
fi AS (SELECT dst AS user_id, count(*) AS followers FROM e GROUP BY dst),
fo AS (SELECT src AS user_id, count(*) AS following FROM e GROUP BY src),
m AS (SELECT x.src AS user_id, count(*) AS mutuals FROM l x JOIN l y ON x.src = y.dst AND x.dst = y.src
      GROUP BY x.src)
SELECT u.user_id, coalesce(followers, 0) AS followers, coalesce(following, 0) AS following,
       coalesce(mutuals, 0) AS mutuals
FROM u LEFT JOIN fi USING (user_id) LEFT JOIN fo USING (user_id) LEFT JOIN m USING (user_id)
"""


def followers_of(spark: SparkSession, root: str, user_id: int = 42) -> DataFrame:
    """The followers of one user, with their row counts and first follow time."""
    return degrees.follower_list(follows_table(spark, root), user_id)


FOLLOWERS_OF_SQL = """
SELECT src AS follower_id, count(*) AS rows, min(followed_at) AS first_followed_at
FROM follows WHERE dst = 42 AND src IS NOT NULL GROUP BY src
"""


# -- reciprocity ------------------------------------------------------------

def mutual_follows(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of distinct users following each other."""
    return reciprocity.mutual_pairs(_edges(spark, root))


MUTUAL_FOLLOWS_SQL = f"""
WITH l AS ({_LINKS})
SELECT x.src AS user_a, x.dst AS user_b FROM l x JOIN l y ON x.src = y.dst AND x.dst = y.src
WHERE x.src < x.dst
"""


def reciprocity_summary(spark: SparkSession, root: str) -> DataFrame:
    """The share of distinct follow relations that are returned."""
    return reciprocity.reciprocity_rate(_edges(spark, root))


RECIPROCITY_SQL = f"""
WITH l AS ({_LINKS})
SELECT count(*) AS pairs, count(y.src) AS reciprocated,
       CASE WHEN count(*) > 0 THEN count(y.src) / count(*) END AS rate
FROM l x LEFT JOIN l y ON x.src = y.dst AND x.dst = y.src
"""


def unreturned_follows(spark: SparkSession, root: str) -> DataFrame:
    """For every user, the followers they do not follow back."""
    return reciprocity.follow_back_candidates(_edges(spark, root))


UNRETURNED_FOLLOWS_SQL = f"""
WITH l AS ({_LINKS})
SELECT x.dst AS user_id, x.src AS follower_id FROM l x
WHERE NOT EXISTS (SELECT 1 FROM l y WHERE y.src = x.dst AND y.dst = x.src)
"""


# -- data quality -----------------------------------------------------------

def duplicate_edges(spark: SparkSession, root: str) -> DataFrame:
    """Follow relations stored more than once, with copy counts."""
    return quality.duplicate_edge_report(follows_table(spark, root))


DUPLICATE_EDGES_SQL = """
WITH t AS (SELECT src, dst, followed_at, count(*) AS n FROM follows
           WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst, followed_at)
SELECT src, dst, CAST(sum(n) AS BIGINT) AS copies,
       CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS exact
FROM t GROUP BY src, dst HAVING sum(n) > 1
"""


def self_loops(spark: SparkSession, root: str) -> DataFrame:
    """Users recorded as following themselves."""
    return quality.self_loop_report(follows_table(spark, root))


SELF_LOOPS_SQL = "SELECT src AS user_id, count(*) AS loops FROM follows WHERE src = dst GROUP BY src"


def dangling_users(spark: SparkSession, root: str) -> DataFrame:
    """Ids on follow edges that have no account row."""
    return quality.dangling_edge_report(follows_table(spark, root), accounts_table(spark, root))


DANGLING_USERS_SQL = f"""
WITH e AS ({_VALID}),
s AS (SELECT src AS user_id, 1 AS f, 0 AS g FROM e UNION ALL SELECT dst, 0, 1 FROM e)
SELECT user_id, CAST(sum(f) AS BIGINT) AS as_follower, CAST(sum(g) AS BIGINT) AS as_followee FROM s
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = s.user_id)
GROUP BY user_id
"""


def follow_table_health(spark: SparkSession, root: str) -> DataFrame:
    """One-row health profile of the follow table."""
    return quality.graph_summary(follows_table(spark, root))


FOLLOW_TABLE_HEALTH_SQL = f"""
WITH e AS ({_VALID})
SELECT count(*) AS rows,
       count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS null_endpoint_rows,
       count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS distinct_edges,
       count(*) FILTER (WHERE src = dst) AS loop_rows,
       (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)) AS users,
       (SELECT max(c) FROM (SELECT count(*) AS c FROM e GROUP BY dst)) AS max_followers,
       (SELECT max(c) FROM (SELECT count(*) AS c FROM e GROUP BY src)) AS max_following
FROM follows
"""


# -- accounts ---------------------------------------------------------------

def account_problems(spark: SparkSession, root: str) -> DataFrame:
    """Accounts unusable as a handle lookup, as written by the account validation job."""
    from quiver.plans.jobs import validate_accounts_job
    from quiver.session import scratch_path

    base = scratch_path(spark, "account-validation")
    return validate_accounts_job(spark, accounts_table(spark, root), base + "/clean", base + "/quarantine")


_NORMS = """SELECT user_id, nullif(lower(regexp_replace(handle, '^\\s+|\\s+$', '', 'g')), '') AS norm
FROM accounts"""

ACCOUNT_PROBLEMS_SQL = f"""
WITH n AS ({_NORMS}),
h AS (SELECT norm, count(DISTINCT user_id) AS holders FROM n WHERE norm IS NOT NULL GROUP BY norm)
SELECT DISTINCT user_id, CASE WHEN n.norm IS NULL THEN 'missing_handle' ELSE 'handle_clash' END AS reason
FROM n LEFT JOIN h USING (norm) WHERE n.norm IS NULL OR h.holders > 1
"""


def handle_directory(spark: SparkSession, root: str) -> DataFrame:
    """Unambiguous normalised handles and their users."""
    return handle_lookup(accounts_table(spark, root))


HANDLE_DIRECTORY_SQL = f"""
WITH n AS ({_NORMS})
SELECT norm AS handle, min(user_id) AS user_id FROM n WHERE norm IS NOT NULL
GROUP BY norm HAVING count(DISTINCT user_id) = 1
"""


# -- paths, walks and triangles ---------------------------------------------

_W = f"SELECT src, dst, count(*) AS m FROM ({_CAPPED}) GROUP BY src, dst"
_WALKS = f"""w AS ({_W}),
walks AS (SELECT x.src AS a, x.dst AS b, y.dst AS c, x.m * y.m * z.m AS n
          FROM w x JOIN w y ON x.dst = y.src JOIN w z ON z.src = y.dst AND z.dst = x.src)"""


def path_pairs(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Every two-step path a -> b -> c of the capped graph, repeats included."""
    return triangles.two_paths(_capped(spark, root, max_id))


PATH_PAIRS_SQL = f"""
WITH e AS ({_CAPPED})
SELECT x.src AS a, x.dst AS b, y.dst AS c FROM e x JOIN e y ON x.dst = y.src
"""


def path_count(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Edge and two-step path counts of the capped graph, without listing paths."""
    return triangles.two_path_count(_capped(spark, root, max_id))


PATH_COUNT_SQL = f"""
WITH e AS ({_CAPPED}),
i AS (SELECT dst AS v, count(*) AS c FROM e GROUP BY dst),
o AS (SELECT src AS v, count(*) AS c FROM e GROUP BY src)
SELECT (SELECT count(*) FROM e) AS edges,
       CAST(coalesce((SELECT sum(i.c * o.c) FROM i JOIN o USING (v)), 0) AS BIGINT) AS two_paths
"""


def path_load_by_middle(spark: SparkSession, root: str, max_id: int | None = None) -> DataFrame:
    """Two-step paths through each middle user (hub finder)."""
    return triangles.two_path_load_by_middle(_capped(spark, root, max_id))


PATH_LOAD_SQL = f"""
WITH e AS ({_VALID}),
i AS (SELECT dst AS user_id, count(*) AS in_rows FROM e GROUP BY dst),
o AS (SELECT src AS user_id, count(*) AS out_rows FROM e GROUP BY src)
SELECT user_id, in_rows, out_rows, in_rows * out_rows AS paths FROM i JOIN o USING (user_id)
"""


def closed_walk_rows(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Every closed three-step walk of the capped graph."""
    return triangles.closed_walks(_capped(spark, root, max_id))


CLOSED_WALK_ROWS_SQL = f"""
WITH e AS ({_CAPPED})
SELECT x.src AS a, x.dst AS b, y.dst AS c
FROM e x JOIN e y ON x.dst = y.src JOIN e z ON z.src = y.dst AND z.dst = x.src
"""


def edge_support(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Closed three-step walks starting with each edge of the capped graph."""
    return triangles.edge_triangle_support(_capped(spark, root, max_id))


EDGE_SUPPORT_SQL = f"""
WITH {_WALKS}
SELECT a AS src, b AS dst, CAST(sum(n) AS BIGINT) AS walks FROM walks GROUP BY a, b
"""


def user_closed_walks(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Closed three-step walks starting at each user of the capped graph."""
    return triangles.vertex_closed_walks(_capped(spark, root, max_id))


USER_CLOSED_WALKS_SQL = f"""
WITH {_WALKS}
SELECT a AS user_id, CAST(sum(n) AS BIGINT) AS walks FROM walks GROUP BY a
"""


def triangle_total(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID,
                   strategy: str = "ordered") -> DataFrame:
    """Closed walks and directed triangles below the id cap (one row)."""
    return triangles.triangle_count(_capped(spark, root, max_id), strategy=strategy)


TRIANGLE_TOTAL_SQL = f"""
WITH {_WALKS}
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS closed_walks,
       CAST(coalesce(sum(n), 0) // 3 AS BIGINT) AS triangles FROM walks
"""


def triangle_total_by_path_joins(spark: SparkSession, root: str,
                                 max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """The triangle count with the two-step paths joined and closed by shuffle joins."""
    return triangles.triangle_count(_capped(spark, root, max_id), strategy="shuffle")


def triangle_total_replicated(spark: SparkSession, root: str,
                              max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """The triangle count with the linked pairs replicated to every task that may need them."""
    return triangles.triangle_count(_capped(spark, root, max_id), strategy="broadcast")


def triangle_total_by_adjacency(spark: SparkSession, root: str,
                                max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """The triangle count by probing replicated lists of neighbours."""
    return triangles.triangle_count(_capped(spark, root, max_id), strategy="adjacency")


def triangle_growth(spark: SparkSession, root: str, caps: Sequence[int] = DEFAULT_CAPS) -> DataFrame:
    """The directed triangle count at several caps, from one pass."""
    return triangles.triangle_count_by_cap(_edges(spark, root), caps)


TRIANGLE_GROWTH_SQL = f"""
WITH caps(m) AS (VALUES (100), (1000), (10000), (100000), (1000000)),
v AS ({_VALID}),
w AS (SELECT src, dst, count(*) AS m FROM v GROUP BY src, dst),
t AS (SELECT greatest(x.src, x.dst, y.dst) AS top, x.m * y.m * z.m AS n
      FROM w x JOIN w y ON x.dst = y.src JOIN w z ON z.src = y.dst AND z.dst = x.src)
SELECT CAST(caps.m AS BIGINT) AS max_id,
       (SELECT count(*) FROM v WHERE src < caps.m AND dst < caps.m) AS edges,
       CAST((SELECT coalesce(sum(n), 0) FROM t WHERE top < caps.m) AS BIGINT) AS closed_walks,
       CAST((SELECT coalesce(sum(n), 0) FROM t WHERE top < caps.m) // 3 AS BIGINT) AS triangles
FROM caps
"""


def capped_graph_profile(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """One-row profile of the capped graph and its triangle workload."""
    return triangles.capped_graph_summary(_capped(spark, root, max_id))


CAPPED_GRAPH_PROFILE_SQL = f"""
WITH e AS ({_CAPPED}), {_WALKS},
s AS (SELECT a, b, sum(n) AS n FROM walks GROUP BY a, b),
i AS (SELECT dst AS v, count(*) AS c FROM e GROUP BY dst),
o AS (SELECT src AS v, count(*) AS c FROM e GROUP BY src)
SELECT (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM w) AS distinct_edges,
       (SELECT count(*) FROM e WHERE src = dst) AS loop_rows,
       (SELECT count(DISTINCT src) FROM e) AS sources,
       CAST(coalesce((SELECT sum(i.c * o.c) FROM i JOIN o USING (v)), 0) AS BIGINT) AS two_paths,
       (SELECT count(*) FROM s) AS supported_edges,
       CAST(coalesce((SELECT sum(n) FROM walks), 0) AS BIGINT) AS closed_walks,
       CAST(coalesce((SELECT sum(n) FROM walks), 0) // 3 AS BIGINT) AS triangles
"""


def transitive_triads(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Weighted transitive triads of the capped graph."""
    return triangles.transitive_triangle_count(_capped(spark, root, max_id))


TRANSITIVE_TRIADS_SQL = f"""
WITH w AS ({_W})
SELECT CAST(coalesce(sum(ab.m * bc.m * ac.m), 0) AS BIGINT) AS transitive
FROM w ab JOIN w bc ON ab.dst = bc.src JOIN w ac ON ac.src = ab.src AND ac.dst = bc.dst
WHERE ab.src <> ab.dst AND bc.src <> bc.dst AND ab.src <> bc.dst
"""


def linked_triples(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Triangles of the capped graph with direction, repeats and loops ignored."""
    return triangles.undirected_triangle_count(_capped(spark, root, max_id))


LINKED_TRIPLES_SQL = f"""
WITH u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ({_CAPPED}) WHERE src <> dst)
SELECT count(*) AS triangles FROM u x JOIN u y ON x.b = y.a JOIN u z ON z.a = x.a AND z.b = y.b
"""


def closed_walks_by_length(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID,
                           lengths: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Closed walks of lengths one to five in the capped graph."""
    return triangles.closed_walk_counts_by_length(_capped(spark, root, max_id), lengths)


CLOSED_WALKS_BY_LENGTH_SQL = f"""
WITH w AS ({_W}),
p AS (SELECT x.src AS a, y.dst AS c, sum(x.m * y.m) AS p FROM w x JOIN w y ON x.dst = y.src GROUP BY ALL),
q AS (SELECT p.a, w.dst AS d, sum(p.p * w.m) AS q FROM p JOIN w ON p.c = w.src GROUP BY ALL),
t AS (
  SELECT 1 AS length, (SELECT coalesce(sum(m), 0) FROM w WHERE src = dst) AS n
  UNION ALL SELECT 2, (SELECT coalesce(sum(x.m * y.m), 0) FROM w x JOIN w y ON x.src = y.dst AND x.dst = y.src)
  UNION ALL SELECT 3, (SELECT coalesce(sum(x.m * y.m * z.m), 0)
                       FROM w x JOIN w y ON x.dst = y.src JOIN w z ON z.src = y.dst AND z.dst = x.src)
  UNION ALL SELECT 4, (SELECT coalesce(sum(x.p * y.p), 0) FROM p x JOIN p y ON x.a = y.c AND x.c = y.a)
  UNION ALL SELECT 5, (SELECT coalesce(sum(q.q * p.p), 0) FROM q JOIN p ON q.a = p.c AND q.d = p.a))
SELECT CAST(length AS INTEGER) AS length, CAST(n AS BIGINT) AS closed_walks FROM t
"""


def who_to_follow(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID, k: int = 10) -> DataFrame:
    """Up to ``k`` friend-of-friend suggestions per user of the capped graph."""
    return suggestions.follow_suggestions(_capped(spark, root, max_id), k)


WHO_TO_FOLLOW_SQL = f"""
WITH l AS (SELECT DISTINCT src, dst FROM ({_CAPPED}) WHERE src <> dst),
s AS (SELECT x.src AS a, y.dst AS c, count(*) AS score FROM l x JOIN l y ON x.dst = y.src
      WHERE y.dst <> x.src
        AND NOT EXISTS (SELECT 1 FROM l z WHERE z.src = x.src AND z.dst = y.dst)
      GROUP BY x.src, y.dst),
r AS (SELECT a, c, score, row_number() OVER (PARTITION BY a ORDER BY score DESC, c) AS rank FROM s)
SELECT a AS user_id, CAST(rank AS INTEGER) AS rank, c AS candidate_id, score FROM r WHERE rank <= 10
"""


def reachable_users(spark: SparkSession, root: str, source_id: int = 7, k: int = 3) -> DataFrame:
    """Users reachable from ``source_id`` within ``k`` steps, fewest steps."""
    return traversal.k_hop_reach(_edges(spark, root), source_id, k)


REACHABLE_USERS_SQL = f"""
WITH RECURSIVE l AS (SELECT DISTINCT src, dst FROM ({_VALID})),
r(user_id, hops) AS (
  SELECT CAST(7 AS BIGINT), 0
  UNION SELECT l.dst, r.hops + 1 FROM r JOIN l ON l.src = r.user_id WHERE r.hops < 3)
SELECT user_id, CAST(min(hops) AS INTEGER) AS hops FROM r WHERE user_id <> 7 GROUP BY user_id
"""


def influence_rank(spark: SparkSession, root: str, rounds: int = 20) -> DataFrame:
    """Random-surfer rank of every user after ``rounds`` rounds."""
    return traversal.follower_rank(follows_table(spark, root), rounds)


# -- estimates --------------------------------------------------------------

def estimated_followee_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct followed users."""
    return approx.approx_distinct_followees(_edges(spark, root))


def estimated_distinct_followers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct followers of every followee (repeats ignored)."""
    return approx.approx_distinct_followers(_edges(spark, root))


def estimated_follower_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Follower-count percentiles: 50th, 90th, 99th and 99.9th."""
    return approx.approx_follower_count_quantiles(_edges(spark, root))


def estimated_heavy_followees(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    """Followees holding at least ``phi`` of all rows, in one pass."""
    return approx.approx_heavy_followees(_edges(spark, root), phi)


def estimated_triangles(spark: SparkSession, root: str, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Colour-sampled estimate of the capped graph's triangle count."""
    return approx.approx_triangle_count(_capped(spark, root, max_id))
