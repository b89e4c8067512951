"""Basic edge operators: valid edges, the id cap, reversal, multiplicity, lists.

An *edge* is a follow row with both endpoints present: ``src`` follows ``dst``.
Repeated rows and self-loops are kept unless an operator says otherwise --
the graph is a multigraph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default exclusive upper bound on user ids for the capped-graph operators.
DEFAULT_MAX_ID = 10000


def valid_edges(follows: DataFrame) -> DataFrame:
    """Rows with both endpoints present, as ``src, dst``."""
    return follows.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")


def filter_max_id(edges: DataFrame, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Keep edges whose two endpoints are both strictly below ``max_id``.

    There is no lower bound, so negative ids pass.  ``max_id=None`` keeps every
    edge.  Written as a column predicate, the cap reaches the Parquet scan as a
    pushed filter.
    """
    if max_id is None:
        return edges
    return edges.where((F.col("src") < F.lit(max_id)) & (F.col("dst") < F.lit(max_id)))


def capped_edges(follows: DataFrame, max_id: int | None = DEFAULT_MAX_ID) -> DataFrame:
    """Valid edges under the id cap: the input of every triangle operator."""
    return filter_max_id(valid_edges(follows), max_id)


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the endpoints of every edge (who-is-followed-by-whom)."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """One row per distinct ordered pair: ``src, dst, weight`` = rows holding it.

    The aggregation is partial-then-final, so repeated rows are combined before
    the shuffle.  Most triangle and path counts run on this weighted form: a
    repeated edge multiplies counts instead of multiplying rows.
    """
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Each follower's followees in ascending order, repeats kept: ``src, neighbors``.

    The list of one user is necessarily held in one row; the total length of
    all lists equals the number of edges.
    """
    return edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))


def in_degrees(edges: DataFrame, name: str = "in_rows") -> DataFrame:
    """``user_id`` and the number of edge rows into it."""
    return edges.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias(name))


def out_degrees(edges: DataFrame, name: str = "out_rows") -> DataFrame:
    """``user_id`` and the number of edge rows out of it."""
    return edges.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias(name))


def simple_links(edges: DataFrame) -> DataFrame:
    """Distinct ordered pairs between different users: ``src, dst``."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
