"""Exact top-k rows per group that stays parallel when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    spread_by: str, spread: int = 16, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order`` (a total order), ranked 1..k.

    Rows are first ranked inside ``(group, bucket)``, with ``bucket`` a hash of
    ``spread_by`` into ``spread`` parts, keeping ``k`` per bucket; only those
    survivors (at most ``spread * k`` per group) are ranked per group.  Every
    row of a group's top ``k`` is in its bucket's top ``k``, so the result is
    exact, while a group holding a large share of all rows is sorted by
    ``spread`` tasks instead of one.
    """
    group = list(group)
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread))
    final = Window.partitionBy(*group).orderBy(*order)
    survivors = df.withColumn("_bucket", bucket).withColumn("_local", F.row_number().over(
        Window.partitionBy(*group, "_bucket").orderBy(*order))).where(F.col("_local") <= k)
    return (
        survivors.drop("_bucket", "_local")
        .withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
    )
