"""Numbers for the distinct values of a column, without gaps, given out by many tasks at once."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.session import staged


def number_values(values: DataFrame, name: str = "value") -> DataFrame:
    """``name, number`` for each distinct non-null value in the only column of ``values``, numbered from 0.

    The values are dealt over the tasks of one shuffle.  Each task's values are
    numbered on their own and moved up by how many the tasks before it have, so
    only one count per task is gathered.  The numbers say nothing about the
    order of the values.
    """
    distinct = values.toDF(name).where(F.col(name).isNotNull()).distinct()
    return _numbered(distinct, name)


def number_at_random(values: DataFrame, name: str = "value") -> DataFrame:
    """As :func:`number_values`, but in an order that nobody can work out from the values.

    Every value gets 16 random bytes from the operating system of the machine
    that reads it; the numbers follow these.  No seed or key is used, so none
    can leak.
    """
    @F.pandas_udf("string")
    def drawn(column: pd.Series) -> pd.Series:
        return pd.Series([os.urandom(16).hex() for _ in column], dtype=object)

    distinct = values.toDF(name).where(F.col(name).isNotNull()).distinct()
    draws = staged(distinct.withColumn("_draw", drawn.asNondeterministic()(F.col(name).cast("string"))), "draws")
    return _numbered(draws.orderBy("_draw").select(name), name)


def _numbered(values: DataFrame, name: str) -> DataFrame:
    """``name, number`` for every row, in the order of the tasks and of the rows in each."""
    dealt = staged(values.withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "values")
    counts = dealt.groupBy("_task").agg(F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_first"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return dealt.join(F.broadcast(counts.withColumn("_before", before)), "_task").select(
        name, (F.col("_row") - F.col("_first") + F.col("_before")).alias("number"))
