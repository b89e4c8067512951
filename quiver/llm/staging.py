"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a lookup side that may be copied to every executor; beyond it the join shuffles.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged lookup table for broadcast if its counted rows allow it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, null text as empty: other columns cannot clash with the operators' own."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_with_ids(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``rows.mapInPandas(function, schema)`` for rows with a ``doc_id`` of whole numbers, which can be null.

    The ids travel as text: next to a null, pandas would turn large ones into inexact floats.
    """
    sent = rows.withColumn("doc_id", F.col("doc_id").cast("string"))
    mapped = sent.mapInPandas(function, schema.replace("doc_id long", "doc_id string"))
    return mapped.withColumn("doc_id", F.col("doc_id").cast("long"))


def table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table of the dataset folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").select(*columns)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
