"""Two-step paths, closed three-step walks and directed triangles.

The graph is a multigraph: with ``m(x, y)`` the number of edge rows ``x -> y``,
the number of *closed walks* of length three is ``trace(M^3)`` -- ordered
triples of edge rows ``(a->b, b->c, c->a)``, repeated rows and self-loops
included -- and the directed triangle count is ``closed_walks div 3``.

Counting strategies
-------------------

``ordered`` (the default) never enumerates the two-step paths.  Walks are
split by how many distinct users they visit:

* one user   -- a self-loop used three times: ``sum m(x,x)^3``;
* two users  -- a loop plus a mutual pair: ``3 * sum m(x,x) m(x,y) m(y,x)``;
* three users -- a triangle of the underlying simple undirected graph.

Triangles of the undirected graph are listed once each by the classic
degree-ordering method: every undirected link is oriented from the endpoint
of lower (degree, id) rank to the higher one, wedges are formed only at the
lowest-ranked corner and closed by a join on the two other corners.  A
user's oriented out-degree is at most ``sqrt(2 * links)``, so a celebrity
followed by a third of all users adds no more work than anyone else -- the
path join of the naive plan would pair every one of its followers with every
one of its followees in a single task.  Each triangle carries the six
directed multiplicities of its corners, from which both cyclic orientations
(and the transitive triads) are weighed.

``shuffle`` is the textbook plan: join the weighted edges into two-step
paths on the middle user, then join the closing edge on both endpoints.

``broadcast`` and ``adjacency`` replicate the linked pairs to every task that
may need them, and list the triangles there: the first joins tables of links,
the second probes each user's list of neighbours.  What a task holds is bounded
whatever the graph's size and shape (see :mod:`quiver.operators.replicated`).

All strategies return the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.operators.edges import edge_multiplicity, in_degrees, out_degrees
from quiver.operators.replicated import closed_walks_by_cell, join_tables, probe_lists
from quiver.operators.skew import join_through_middle
from quiver.session import staged

STRATEGIES = ("ordered", "shuffle", "broadcast", "adjacency")


def _zero():
    return F.lit(0).cast("bigint")


def _one():
    return F.lit(1).cast("bigint")


# --------------------------------------------------------------------------
# Building blocks of the ordered method
# --------------------------------------------------------------------------

def _oriented(links: DataFrame) -> DataFrame:
    """Orient each undirected link from lower to higher (degree, id) rank.

    Returns ``u, v, dv, f, r`` with ``f = m(u,v)``, ``r = m(v,u)`` and ``dv``
    the undirected degree of ``v``.
    """
    degree = (
        links.select(F.explode(F.array("lo", "hi")).alias("n"))
        .groupBy("n").agg(F.count(F.lit(1)).alias("deg"))
    )
    dlo = degree.select(F.col("n").alias("lo"), F.col("deg").alias("dlo"))
    dhi = degree.select(F.col("n").alias("hi"), F.col("deg").alias("dhi"))
    ranked = links.join(dlo, "lo").join(dhi, "hi")
    lo_first = F.col("dlo") <= F.col("dhi")  # ties: lo < hi already
    return ranked.select(
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("u"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("v"),
        F.when(lo_first, F.col("dhi")).otherwise(F.col("dlo")).alias("dv"),
        F.when(lo_first, F.col("fwd")).otherwise(F.col("rev")).alias("f"),
        F.when(lo_first, F.col("rev")).otherwise(F.col("fwd")).alias("r"),
    )


def undirected_triangles(links: DataFrame) -> DataFrame:
    """Every triangle of the undirected graph once, with its directed multiplicities.

    Columns ``u, v, w`` (corners in increasing rank) and ``f1 = m(u,v)``,
    ``r1 = m(v,u)``, ``f2 = m(u,w)``, ``r2 = m(w,u)``, ``f3 = m(v,w)``,
    ``r3 = m(w,v)``.
    """
    o = _oriented(links)
    first = o.select(F.col("u"), F.col("v"), F.col("dv"), F.col("f").alias("f1"), F.col("r").alias("r1"))
    second = o.select(F.col("u"), F.col("v").alias("w"), F.col("dv").alias("dw"),
                      F.col("f").alias("f2"), F.col("r").alias("r2"))
    wedges = first.join(second, "u").where(
        (F.col("dv") < F.col("dw")) | ((F.col("dv") == F.col("dw")) & (F.col("v") < F.col("w"))))
    closing = o.select(F.col("u").alias("v"), F.col("v").alias("w"),
                       F.col("f").alias("f3"), F.col("r").alias("r3"))
    return wedges.join(closing, ["v", "w"]).select(
        "u", "v", "w", "f1", "r1", "f2", "r2", "f3", "r3")


def forward_cycle_weight() -> Column:
    """Weight of the orientation u -> v -> w -> u."""
    return F.col("f1") * F.col("f3") * F.col("r2")


def backward_cycle_weight() -> Column:
    """Weight of the orientation u -> w -> v -> u."""
    return F.col("f2") * F.col("r3") * F.col("r1")


def loop_pair_terms(links: DataFrame, loops: DataFrame) -> DataFrame:
    """For each mutual pair and each looped endpoint x of it: ``x, y, p`` with
    ``p = m(x,x) * m(x,y) * m(y,x)``, the weight of the walks that use x's loop."""
    mutual = links.where((F.col("fwd") > 0) & (F.col("rev") > 0)).select(
        "lo", "hi", (F.col("fwd") * F.col("rev")).alias("pair"))
    ends = mutual.select(
        F.inline(F.array(
            F.struct(F.col("lo").alias("x"), F.col("hi").alias("y"), F.col("pair")),
            F.struct(F.col("hi").alias("x"), F.col("lo").alias("y"), F.col("pair")),
        )))
    return ends.join(loops, "x").select("x", "y", (F.col("pair") * F.col("loops")).alias("p"))


def _reciprocal_weight(links: DataFrame) -> DataFrame:
    """``x, recip`` = sum over other users y of m(x,y) * m(y,x)."""
    mutual = links.where((F.col("fwd") > 0) & (F.col("rev") > 0)).select(
        "lo", "hi", (F.col("fwd") * F.col("rev")).alias("pair"))
    return (
        mutual.select(F.explode(F.array("lo", "hi")).alias("x"), "pair")
        .groupBy("x").agg(F.sum("pair").alias("recip"))
    )


def links_and_loops(edges: DataFrame):
    """Links and loops from one aggregation of the edges by unordered pair.

    Both outputs filter on aggregated columns, so they share a single scan and
    shuffle (the optimiser cannot push the filters below the aggregation and
    split it in two).
    """
    by_pair = edges.groupBy(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).agg(
        F.sum(F.when(F.col("src") < F.col("dst"), _one()).otherwise(_zero())).alias("fwd"),
        F.sum(F.when(F.col("src") > F.col("dst"), _one()).otherwise(_zero())).alias("rev"),
        F.sum(F.when(F.col("src") == F.col("dst"), _one()).otherwise(_zero())).alias("loops"),
    )
    links = by_pair.where(F.col("fwd") + F.col("rev") > 0).select("lo", "hi", "fwd", "rev")
    loops = by_pair.where(F.col("loops") > 0).select(F.col("lo").alias("x"), "loops")
    return links, loops


def loop_walk_terms(links: DataFrame, loops: DataFrame) -> DataFrame:
    """``top, walks`` of the closed walks that use a self-loop: three times, or once with a mutual pair."""
    single = loops.select(F.col("x").alias("top"), (F.col("loops") * F.col("loops") * F.col("loops")).alias("walks"))
    pair = loop_pair_terms(links, loops).select(
        F.greatest("x", "y").alias("top"), (F.col("p") * 3).alias("walks"))
    return single.unionByName(pair)


def closed_walk_terms(edges: DataFrame) -> DataFrame:
    """Closed-walk contributions, each tagged with the largest id it involves.

    Columns ``top, walks``; summing ``walks`` gives ``trace(M^3)`` and summing
    over ``top < m`` gives the count for the graph capped at ``m``.
    """
    links, loops = links_and_loops(edges)
    tri = undirected_triangles(links).select(
        F.greatest("u", "v", "w").alias("top"), ((forward_cycle_weight() + backward_cycle_weight()) * 3).alias("walks"))
    return loop_walk_terms(links, loops).unionByName(tri)


def edge_support_ordered(edges: DataFrame) -> DataFrame:
    """``src, dst, walks``: closed walks starting with each distinct edge (> 0 only)."""
    links, loops = links_and_loops(edges)
    tri = undirected_triangles(links)
    a, b = forward_cycle_weight(), backward_cycle_weight()
    from_triangles = tri.select(F.inline(F.array(
        F.struct(F.col("u").alias("src"), F.col("v").alias("dst"), a.alias("walks")),
        F.struct(F.col("v").alias("src"), F.col("w").alias("dst"), a.alias("walks")),
        F.struct(F.col("w").alias("src"), F.col("u").alias("dst"), a.alias("walks")),
        F.struct(F.col("u").alias("src"), F.col("w").alias("dst"), b.alias("walks")),
        F.struct(F.col("w").alias("src"), F.col("v").alias("dst"), b.alias("walks")),
        F.struct(F.col("v").alias("src"), F.col("u").alias("dst"), b.alias("walks")),
    )))
    looped = loop_pair_terms(links, loops).select(F.inline(F.array(
        F.struct(F.col("x").alias("src"), F.col("y").alias("dst"), F.col("p").alias("walks")),
        F.struct(F.col("y").alias("src"), F.col("x").alias("dst"), F.col("p").alias("walks")),
    )))
    diagonal = loops.join(_reciprocal_weight(links), "x", "left").select(
        F.col("x").alias("src"), F.col("x").alias("dst"),
        ((F.col("loops") * F.col("loops") * F.col("loops"))
         + F.col("loops") * F.coalesce(F.col("recip"), _zero())).alias("walks"))
    return (
        from_triangles.unionByName(looped).unionByName(diagonal)
        .groupBy("src", "dst").agg(F.sum("walks").alias("walks"))
        .where(F.col("walks") > 0)
    )


# --------------------------------------------------------------------------
# Path-join strategies
# --------------------------------------------------------------------------

def _closed_walks_by_paths(weights: DataFrame) -> DataFrame:
    first = weights.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("weight").alias("w1"))
    second = weights.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("weight").alias("w2"))
    closing = weights.select(F.col("src").alias("c"), F.col("dst").alias("a"), F.col("weight").alias("w3"))
    walks = join_through_middle(first, second, "b").join(closing.hint("shuffle_hash"), ["c", "a"])
    return walks.select((F.col("w1") * F.col("w2") * F.col("w3")).alias("walks"))


# --------------------------------------------------------------------------
# Public operators
# --------------------------------------------------------------------------

def closed_walk_total(edges: DataFrame, strategy: str = "ordered") -> DataFrame:
    """One row, ``closed_walks`` = trace(M^3) of the edges, by the chosen strategy."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; choose one of {STRATEGIES}")
    if strategy == "ordered":
        terms = closed_walk_terms(edges)
    elif strategy == "shuffle":
        terms = _closed_walks_by_paths(edge_multiplicity(edges))
    else:
        links, loops = links_and_loops(edges)
        method = join_tables if strategy == "broadcast" else probe_lists
        terms = loop_walk_terms(links, loops).select("walks").unionByName(closed_walks_by_cell(links, method))
    return terms.agg(F.coalesce(F.sum("walks"), _zero()).alias("closed_walks"))


def triangle_count(edges: DataFrame, strategy: str = "ordered") -> DataFrame:
    """Exactly one row ``closed_walks, triangles`` (``triangles = closed_walks div 3``)."""
    return closed_walk_total(edges, strategy).select(
        F.col("closed_walks"), F.expr("closed_walks div 3").alias("triangles"))


def triangle_count_by_cap(edges: DataFrame, caps: Sequence[int]) -> DataFrame:
    """The triangle count at several id caps from one pass over the largest cap.

    A walk belongs to the graph capped at ``m`` exactly when its largest id is
    below ``m``, so all caps share one triangle listing.  Returns one row per
    cap: ``max_id, edges, closed_walks, triangles``.
    """
    caps = sorted(set(int(c) for c in caps))
    if not caps:
        raise ValueError("caps must not be empty")
    capped = edges.where((F.col("src") < caps[-1]) & (F.col("dst") < caps[-1]))
    walk_terms = closed_walk_terms(capped).select(
        "top", F.col("walks"), _zero().alias("rows"))
    edge_terms = capped.select(
        F.greatest("src", "dst").alias("top"), _zero().alias("walks"), F.lit(1).cast("bigint").alias("rows"))
    terms = walk_terms.unionByName(edge_terms)
    sums = []
    for i, cap in enumerate(caps):
        under = F.col("top") < F.lit(cap)
        sums.append(F.coalesce(F.sum(F.when(under, F.col("rows"))), _zero()).alias(f"e{i}"))
        sums.append(F.coalesce(F.sum(F.when(under, F.col("walks"))), _zero()).alias(f"w{i}"))
    wide = terms.agg(*sums)
    rows = F.array(*[
        F.struct(F.lit(cap).cast("bigint").alias("max_id"), F.col(f"e{i}").alias("edges"),
                 F.col(f"w{i}").alias("closed_walks"))
        for i, cap in enumerate(caps)
    ])
    return wide.select(F.inline(rows)).select(
        "max_id", "edges", "closed_walks", F.expr("closed_walks div 3").alias("triangles"))


def edge_triangle_support(edges: DataFrame) -> DataFrame:
    """``src, dst, walks`` for every distinct edge that starts a closed walk.

    ``walks = m(src,dst) * sum_c m(dst,c) m(c,src)``; the column sums to the
    closed-walk total.
    """
    return edge_support_ordered(edges)


def vertex_closed_walks(edges: DataFrame) -> DataFrame:
    """``user_id, walks``: closed three-step walks starting at each user (> 0 only)."""
    return edge_support_ordered(edges).groupBy(F.col("src").alias("user_id")).agg(
        F.sum("walks").alias("walks"))


def two_paths(edges: DataFrame) -> DataFrame:
    """Every two-step path ``a -> b -> c``, one row per ordered pair of edge rows.

    The output has ``sum_v in(v) * out(v)`` rows.  The join on the middle user
    is where a celebrity concentrates work, so crowded middle users are
    spread over many tasks (see :mod:`quiver.operators.skew`).
    """
    first = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    second = edges.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    return join_through_middle(first, second, "b").select("a", "b", "c")


def two_path_load_by_middle(edges: DataFrame) -> DataFrame:
    """``user_id, in_rows, out_rows, paths`` for users with edges both in and out."""
    return (
        in_degrees(edges).join(out_degrees(edges), "user_id")
        .select("user_id", "in_rows", "out_rows", (F.col("in_rows") * F.col("out_rows")).alias("paths"))
    )


def two_path_count(edges: DataFrame) -> DataFrame:
    """One row ``edges, two_paths`` without listing any path."""
    load = two_path_load_by_middle(edges).select(_zero().alias("edges"), F.col("paths").alias("two_paths"))
    rows = edges.select(F.lit(1).cast("bigint").alias("edges"), _zero().alias("two_paths"))
    return rows.unionByName(load).agg(
        F.coalesce(F.sum("edges"), _zero()).alias("edges"),
        F.coalesce(F.sum("two_paths"), _zero()).alias("two_paths"))


def _repeat(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(1).cast("bigint"), n))


def weighted_closed_walks(edges: DataFrame) -> DataFrame:
    """``a, b, c, n``: every different closed walk ``a -> b -> c -> a`` and how often the edge rows give it.

    Built from the triangle listing rather than from all two-step paths: each
    weighted cycle is expanded into its three rotations, and the loop walks are
    added.
    """
    links, loops = links_and_loops(edges)
    tri = undirected_triangles(links)
    a, b = forward_cycle_weight(), backward_cycle_weight()

    def rot(x, y, z, n):
        return F.struct(F.col(x).alias("a"), F.col(y).alias("b"), F.col(z).alias("c"), n.alias("n"))

    cyc = tri.select(F.inline(F.array(
        rot("u", "v", "w", a), rot("v", "w", "u", a), rot("w", "u", "v", a),
        rot("u", "w", "v", b), rot("w", "v", "u", b), rot("v", "u", "w", b),
    )))
    looped = loop_pair_terms(links, loops).select(F.inline(F.array(
        rot("x", "x", "y", F.col("p")), rot("x", "y", "x", F.col("p")), rot("y", "x", "x", F.col("p")),
    )))
    single = loops.select(
        F.col("x").alias("a"), F.col("x").alias("b"), F.col("x").alias("c"),
        (F.col("loops") * F.col("loops") * F.col("loops")).alias("n"))
    return cyc.unionByName(looped).unionByName(single).where(F.col("n") > 0)


def repeated_walks(walks: DataFrame) -> DataFrame:
    """The rows of ``walks`` without ``n``, each ``n`` times."""
    return walks.withColumn("_k", _repeat(F.col("n"))).drop("_k", "n")


def closed_walks(edges: DataFrame) -> DataFrame:
    """Every closed walk ``a -> b -> c -> a`` as a row ``a, b, c``, repeats included."""
    return repeated_walks(weighted_closed_walks(edges))


def transitive_triangle_count(edges: DataFrame) -> DataFrame:
    """One row ``transitive``: weighted transitive triads on three distinct users."""
    links, _ = links_and_loops(edges)
    tri = undirected_triangles(links)
    f1, r1, f2, r2, f3, r3 = (F.col(c) for c in ("f1", "r1", "f2", "r2", "f3", "r3"))
    triads = f1 * f3 * f2 + f2 * r3 * f1 + r1 * f2 * f3 + f3 * r2 * r1 + r2 * f1 * r3 + r3 * r1 * r2
    return tri.agg(F.coalesce(F.sum(triads), _zero()).alias("transitive"))


def undirected_triangle_count(edges: DataFrame) -> DataFrame:
    """One row ``triangles``: sets of three users pairwise linked in some direction."""
    links, _ = links_and_loops(edges)
    return undirected_triangles(links).agg(F.count(F.lit(1)).alias("triangles"))


def capped_graph_summary(edges: DataFrame) -> DataFrame:
    """One-row profile of a (capped) graph and its triangle workload.

    ``edges, distinct_edges, loop_rows, sources, two_paths, supported_edges,
    closed_walks, triangles``; all 0 on an empty graph.  Each part is a small
    aggregate; the parts are stacked and summed, so no part is joined to another.
    """
    cols = ["edges", "distinct_edges", "loop_rows", "sources", "two_paths",
            "supported_edges", "closed_walks"]

    def part(df: DataFrame, **values: Column) -> DataFrame:
        return df.select(*[values.get(c, _zero()).alias(c) for c in cols])

    weights = edge_multiplicity(edges)
    pairs = part(weights,
                 edges=F.col("weight"),
                 distinct_edges=F.lit(1).cast("bigint"),
                 loop_rows=F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(_zero()))
    sources = part(weights.select("src").distinct(), sources=F.lit(1).cast("bigint"))
    paths = part(two_path_load_by_middle(edges), two_paths=F.col("paths"))
    support = part(edge_support_ordered(edges),
                   supported_edges=F.lit(1).cast("bigint"), closed_walks=F.col("walks"))
    stacked = pairs.unionByName(sources).unionByName(paths).unionByName(support)
    total = stacked.agg(*[F.coalesce(F.sum(c), _zero()).alias(c) for c in cols])
    return total.select(*cols, F.expr("closed_walks div 3").alias("triangles"))


def _square(weights: DataFrame) -> DataFrame:
    """Sparse ``M^2``: ``x, z, p`` = number of two-step walks x -> . -> z."""
    first = weights.select(F.col("src").alias("x"), F.col("dst").alias("y"), F.col("weight").alias("w1"))
    second = weights.select(F.col("src").alias("y"), F.col("dst").alias("z"), F.col("weight").alias("w2"))
    return join_through_middle(first, second, "y").groupBy("x", "z").agg(
        F.sum(F.col("w1") * F.col("w2")).alias("p"))


def closed_walk_counts_by_length(edges: DataFrame, lengths: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """``length, closed_walks`` = trace(M^L) for each requested length (1 to 5).

    Lengths 1 and 2 come from loops and mutual pairs, 3 from the ordered
    triangle method, 4 and 5 from a sparse ``M^2`` joined with itself (4) or
    with ``M^3`` (5); intermediate products are aggregated before every join.
    """
    lengths = sorted(set(int(n) for n in lengths))
    if any(n < 1 or n > 5 for n in lengths):
        raise ValueError("lengths must lie between 1 and 5")
    weights = edge_multiplicity(edges)
    parts = []
    if 1 in lengths:
        parts.append(weights.where(F.col("src") == F.col("dst")).select(
            F.lit(1).alias("length"), F.col("weight").alias("walks")))
    if 2 in lengths:
        back = weights.select(F.col("src").alias("dst"), F.col("dst").alias("src"), F.col("weight").alias("w2"))
        parts.append(weights.join(back, ["src", "dst"]).select(
            F.lit(2).alias("length"), (F.col("weight") * F.col("w2")).alias("walks")))
    if 3 in lengths:
        parts.append(closed_walk_terms(edges).select(F.lit(3).alias("length"), "walks"))
    if 4 in lengths or 5 in lengths:
        square = staged(_square(weights), "two-step-walks")
        if 4 in lengths:
            back = square.select(F.col("z").alias("x"), F.col("x").alias("z"), F.col("p").alias("p2"))
            parts.append(square.join(back, ["x", "z"]).select(
                F.lit(4).alias("length"), (F.col("p") * F.col("p2")).alias("walks")))
        if 5 in lengths:
            cube = (
                join_through_middle(square, weights.select(F.col("src").alias("z"), F.col("dst").alias("t"), "weight"), "z")
                .groupBy("x", "t").agg(F.sum(F.col("p") * F.col("weight")).alias("q"))
            )
            back = square.select(F.col("z").alias("x"), F.col("x").alias("t"), F.col("p"))
            parts.append(cube.join(back, ["x", "t"]).select(
                F.lit(5).alias("length"), (F.col("q") * F.col("p")).alias("walks")))
    seeds = [F.struct(F.lit(n).alias("length"), _zero().alias("walks")) for n in lengths]
    zero_rows = weights.sparkSession.range(1).select(F.inline(F.array(*seeds)))
    stacked = zero_rows
    for p in parts:
        stacked = stacked.unionByName(p)
    return stacked.groupBy(F.col("length").cast("int").alias("length")).agg(
        F.sum("walks").cast("bigint").alias("closed_walks"))
