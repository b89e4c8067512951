"""Lines that many documents share, dropped from all documents but one.

Lines are compared without outer white space and without regard to the case of
A-Z.  Every line long enough to tell something is exploded into a row with its
hash, its document and its position.  Counting documents by hash finds the
shared lines; their rows give each document the positions it loses, and the
other lines are joined again in order.

All steps are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.spans import once
from quiver.llm.staging import ascii_lower, table, text_rows
from quiver.session import staged

#: Code points from which on a line is compared at all; shorter ones are always kept.
MIN_CHARS = 20
#: Documents from which on a line counts as shared.
MIN_DOCUMENTS = 3
#: No more shared lines than this are copied to every task.
BROADCAST_LINES = 100_000

_OUTER_SPACE = " \t\n\x0b\f\r"
_HASH = ["high", "low"]


def _long_lines(text: Column, min_chars: int) -> Column:
    """``high, low, at, first`` of each long line: its hash in two halves, its position, whether the text has it here first."""
    keys = F.transform(F.split(ascii_lower(text), "\n"), lambda line, at: F.struct(
        F.btrim(line, F.lit(_OUTER_SPACE)).alias("key"), at.alias("at")))
    hashed = F.transform(F.filter(keys, lambda line: F.length(line["key"]) >= min_chars), lambda line: F.struct(
        F.xxhash64(line["key"]).alias("high"), F.xxhash64(F.lit(1), line["key"]).alias("low"), line["at"].alias("at")))

    def marked(lines: Column) -> Column:
        changed = lambda line, i, half: line[half] != F.get(lines, i - 1)[half]
        return F.transform(lines, lambda line, i: F.struct(
            line["high"].alias("high"), line["low"].alias("low"), line["at"].alias("at"),
            ((i == 0) | changed(line, i, "high") | changed(line, i, "low")).alias("first")))

    return once(F.array_sort(hashed), marked)


def _in_shared(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose hash is in ``shared``, with its columns.

    A line that very many documents share would crowd one task of a shuffle
    join.  Fewer than ``BROADCAST_LINES`` lines can each be in more than one
    document for every ``BROADCAST_LINES`` mentions of shared lines; these go to
    every task, and only the rows of rarer ones are shuffled.
    """
    mentions = shared.agg(F.sum("documents")).first()[0] or 0
    crowded = F.col("documents") > mentions / BROADCAST_LINES
    found = lines.join(F.broadcast(shared.where(crowded)), _HASH, "left")
    rare = shared.where(~crowded)
    if rare.isEmpty():
        return found.where("documents is not null")
    return found.where("documents is not null").unionByName(
        found.where("documents is null").select(*lines.columns).join(rare, _HASH))


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the positions ``dropped``, which are in order."""
    def between(parts: Column) -> Column:
        lines, ends = parts["lines"], parts["ends"]
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(1), F.size(ends) - 1), lambda i: F.slice(
            lines, F.get(ends, i - 1) + 2, F.get(ends, i) - F.get(ends, i - 1) - 1))), "\n")

    lines = F.split(text, "\n")
    return once(F.struct(lines.alias("lines"), F.concat(
        F.array(F.lit(-1)), dropped, F.array(F.size(lines))).alias("ends")), between)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the lines that enough documents share.

    Returns ``doc_id, text, n_lines, n_dropped`` for each row; ``n_lines``
    counts the lines before dropping.  The document with the largest id of those
    that hold a line keeps all its copies.  A null or empty text is one empty
    line.  Rows that share an id count as documents of their own, and all rows
    with the largest id keep the line; a null id is smaller than any other.
    Other columns are ignored.
    """
    rows = text_rows(docs, id_col, text_col)
    # Rows that are equal in id and text lose the same lines, so that is all a row needs to be known by.
    keyed = rows.withColumn("text_hash", F.xxhash64("text"))
    lines = staged(keyed.select("doc_id", "text_hash", F.inline(_long_lines(F.col("text"), min_chars))), "long-lines")
    shared = staged(lines.where("first").groupBy(*_HASH).agg(
        F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper")).where(
        F.col("documents") >= min_documents), "shared-lines")
    lost = _in_shared(lines, shared).where("not doc_id <=> keeper").groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("at")).alias("dropped"))
    lost = staged(lost, "lost-lines").toDF("id", "hash", "dropped")
    joined = keyed.join(lost, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    return joined.select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("dropped"))).alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def repeated_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document of the dataset has and loses, and a digest of what is left."""
    kept = drop_repeated_lines(table(spark, root, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
