"""Approximate answers with bounded error, for questions asked often or at scale.

* the table-wide distinct count uses Spark's HyperLogLog++ aggregate, while
  per-followee distinct counts are exact (see below);
* quantiles use Spark's Greenwald-Khanna-style ``percentile_approx``;
* heavy hitters use mergeable Misra-Gries summaries built per task with
  pandas (``mapInPandas``) and merged by a Spark aggregation;
* the triangle estimate lists triangles of a colour-sampled subgraph.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.degrees import follower_counts
from quiver.session import checkpoint_root
from quiver.operators.triangles import (
    backward_cycle_weight, forward_cycle_weight, links_and_loops, loop_pair_terms, undirected_triangles)

# Worker-side functions travel with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _zero():
    return F.lit(0).cast("bigint")


def approx_distinct_followees(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row ``followees``: estimated number of distinct users with a follower."""
    return edges.agg(F.approx_count_distinct("dst", rsd).cast("double").alias("followees"))


def approx_distinct_followers(edges: DataFrame) -> DataFrame:
    """``followee, followers``: distinct followers of every followee.

    Per-group sketches cost a fixed buffer per followee (kilobytes each, for
    every one of possibly billions of users) and still miss small counts by a
    follower or two.  Distinct pairs are instead combined inside each task
    before the shuffle and counted per followee after it, which is exact and
    costs one shuffle of the distinct pairs.
    """
    pairs = edges.select("src", "dst").distinct()
    return pairs.groupBy(F.col("dst").alias("followee")).agg(
        F.count(F.lit(1)).cast("double").alias("followers"))


def approx_follower_count_quantiles(edges: DataFrame,
                                    quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                                    accuracy: int = 10000) -> DataFrame:
    """``q, followers``: follower counts at the given quantiles of the distribution.

    Each answer is an actual follower count whose rank is within ``n/accuracy``
    of the exact rank.
    """
    qs = [float(q) for q in quantiles]
    counts = follower_counts(edges)
    found = counts.agg(F.percentile_approx("followers", qs, accuracy).alias("v"))
    return found.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("followers"))))


def _misra_gries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counters = counters.add(batch["key"].value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"key": pd.array(counters.index, dtype="Int64"),
                            "count": counters.values.astype("int64"), "rows": 0})
        total = pd.DataFrame({"key": pd.array([None], dtype="Int64"), "count": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)
    return summarize


def approx_heavy_followees(edges: DataFrame, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """``user_id, followers`` for followees holding at least ``phi`` of all rows.

    Every task keeps a Misra-Gries summary of ``1/epsilon`` counters over its
    rows (one pass, bounded memory); summaries add up to estimates that are
    low by at most ``epsilon * R`` in total.  Users whose estimate reaches
    ``(phi - epsilon) * R`` are reported, so every user at or above
    ``phi * R`` is found and none below ``(phi - epsilon) * R`` is.
    """
    capacity = int(round(1.0 / epsilon))
    keys = edges.select(F.col("dst").alias("key"))
    summaries = keys.mapInPandas(_misra_gries(capacity), "key long, count long, rows long")
    # The merged summaries are small (at most 1/epsilon rows per task); saving
    # them once keeps the data to a single pass for both the total and the filter.
    checkpoint_root(edges.sparkSession)
    merged = summaries.groupBy("key").agg(F.sum("count").alias("count"), F.sum("rows").alias("rows")).checkpoint()
    total = merged.agg(F.sum("rows")).first()[0] or 0
    threshold = (phi - epsilon) * total
    return (
        merged.where(F.col("key").isNotNull() & (F.col("count") > 0) & (F.col("count") >= F.lit(threshold)))
        .select(F.col("key").alias("user_id"), F.col("count").cast("double").alias("followers"))
    )


def approx_triangle_count(edges: DataFrame, colors: int = 2, seed: int = 17) -> DataFrame:
    """One row ``closed_walks, triangles`` (doubles) estimated by colour sampling.

    Every user gets one of ``colors`` colours from a hash of its id; only links
    between same-coloured users are kept, which keeps each triangle with
    probability ``1/colors^2`` and cuts the wedge work by about ``colors``.
    The three-user part is scaled back up; the walks through self-loops are
    counted exactly.  ``colors=1`` gives the exact count.
    """
    links, loops = links_and_loops(edges)
    single = loops.agg(F.sum(F.col("loops") * F.col("loops") * F.col("loops")).alias("w"))
    pair = loop_pair_terms(links, loops).agg((F.sum("p") * 3).alias("w"))

    def color(c):
        return F.pmod(F.xxhash64(F.col(c), F.lit(seed)), F.lit(colors))

    sampled = links.where(color("lo") == color("hi"))
    tri = undirected_triangles(sampled).agg(
        (F.sum(forward_cycle_weight() + backward_cycle_weight()) * 3 * colors * colors).alias("w"))
    total = single.unionByName(pair).unionByName(tri).agg(
        F.coalesce(F.sum(F.col("w").cast("double")), F.lit(0.0)).alias("closed_walks"))
    return total.select("closed_walks", (F.col("closed_walks") / 3).alias("triangles"))
