"""Shards of bounded size by extendible hashing.

A directory maps the first bits of a document's hash to a shard.  Only a shard
that is over its byte limit is split, on the next bit, so sizes stay even
without a fixed number of shards, and a growing corpus moves only the
documents of the shards that overflow.

All steps are built-in SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.staging import table, text_rows
from quiver.session import staged

SHARD_BYTES = 64 * 2**20
#: Bits looked at beyond an even split, so that one pass settles nearly every shard.
SPARE_BITS = 6


def _bits(*columns: str) -> Column:
    return F.lpad(F.bin(F.xxhash64(*columns)), 64, "0")


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document: ``doc_id, n_bytes, shard, depth, shard_bytes``.

    ``shard`` is the hash prefix that names the shard, ``depth`` its number of
    bits.  ``shard_bytes`` stays within ``limit`` unless the shard is a single
    document of more.  Null texts have no bytes.  Rows that repeat an id stay
    together while they fit, then split by row.  An empty table has no shards.
    """
    rows = staged(text_rows(docs).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.monotonically_increasing_id().alias("row")
    ).withColumn("bits", F.concat(_bits("doc_id"), _bits("row"))), "document-sizes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    step = max(math.ceil(math.log2(total / limit)), 0) + SPARE_BITS if total else SPARE_BITS
    settled, depth, left = [], 0, rows
    while True:
        deep = min(depth + step, 128)
        leaf = F.substring("bits", 1, deep)
        leaves = staged(left.groupBy(leaf.alias("leaf")).agg(
            F.sum("n_bytes").alias("size"), F.count(F.lit(1)).alias("docs")), "shard-leaves")
        prefixes = leaves.select("leaf", "size", "docs", F.explode(F.sequence(F.lit(depth), F.lit(deep))).alias("depth")
                                 ).withColumn("shard", F.expr("substring(leaf, 1, depth)"))
        buckets = prefixes.groupBy("shard", "depth").agg(F.sum("size").alias("shard_bytes"), F.sum("docs").alias("docs"))
        fitting = buckets.where((F.col("shard_bytes") <= limit) | (F.col("docs") == 1) | (F.col("depth") == 128))
        directory = staged(prefixes.select("leaf", "shard", "depth").join(
            fitting.select("shard", "depth", "shard_bytes"), ["shard", "depth"]).groupBy("leaf").agg(
            F.min(F.struct("depth", "shard", "shard_bytes")).alias("home")), "shard-directory")
        placed = left.withColumn("leaf", leaf)
        settled.append(placed.join(directory, "leaf").select("doc_id", "n_bytes", "home.shard", "home.depth", "home.shard_bytes"))
        if leaves.join(directory, "leaf", "left_anti").isEmpty():
            break
        left = staged(placed.join(directory, "leaf", "left_anti").select(*rows.columns), "split-further")
        depth, step = deep, 16
    result = settled[0]
    for part in settled[1:]:
        result = result.union(part)
    return result


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` (with unique ``doc_id``) as Parquet, one folder per shard below ``path``."""
    homes = assign_shards(docs, limit).select("doc_id", F.concat(F.lit("b"), F.col("shard")).alias("shard"))
    docs.join(homes, "doc_id").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document of the dataset, at most 64 MB of text each."""
    return assign_shards(table(spark, root, "documents", "doc_id", "text"))
