"""Invariants of the graph operators on random multigraphs (property-based)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import edges_df
from quiver.operators import triangles as T
from quiver.operators.degrees import follower_counts
from quiver.operators.edges import filter_max_id, reverse_edges

PAIRS = st.lists(st.tuples(st.integers(-2, 8), st.integers(-2, 8)), max_size=30)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def total(df):
    return T.triangle_count(df).first().closed_walks


@SETTINGS
@given(pairs=PAIRS)
def test_counts_and_walk_invariants(spark, pairs):
    e = edges_df(spark, pairs)
    assert (follower_counts(e).agg(F.sum("followers")).first()[0] or 0) == len(pairs)
    walks = total(e)
    support = T.edge_triangle_support(e).agg(F.sum("walks")).first()[0] or 0
    assert support == walks
    assert total(reverse_edges(e)) == walks
    assert total(e.repartition(3)) == walks
    loops = sum(1 for a, b in pairs if a == b)
    assert walks % 3 == loops % 3


@SETTINGS
@given(pairs=PAIRS, low=st.integers(-1, 9), extra=st.integers(0, 5))
def test_raising_the_cap_never_lowers_the_count(spark, pairs, low, extra):
    e = edges_df(spark, pairs)
    assert total(filter_max_id(e, low)) <= total(filter_max_id(e, low + extra))
