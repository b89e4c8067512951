"""Benchmark passages inside training texts, by position.

Each benchmark text is cut into windows of ten words.  Every window is filed
under its rarest word, counted over the whole corpus.  A text's words are then
posted by position; where a posting meets the rarest word of a window, the
postings of the window's other words are checked at their offsets.  Most
postings belong to no window's rarest word and go no further, and no text is
ever shuffled.

All steps are built-in SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.staging import BROADCAST_ROWS, broadcast_if_small, table, text_rows
from quiver.session import staged

WINDOW_WORDS = 10
#: Words between which a proximity match looks for the words of a window, either side of its rarest one.
NEAR = 15
#: Different words of a window that a proximity match needs, as a share of those it has.
NEAR_SHARE = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters; only A-Z change case."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``terms, items``: each distinct window and the items that hold it; a shorter item is one window."""
    items = text_rows(benchmark, "item_id").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("null")).alias("item"), words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return items.where(F.size("words") > 0).select("item", F.explode(
        F.transform(starts, lambda at: F.slice("words", at, size))).alias("terms")).groupBy("terms").agg(
        F.collect_set("item").alias("items"))


def _filed(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """``windows`` with ``term``, their rarest word over all ``texts``, and its ``offset``."""
    wanted = staged(windows.select(F.explode("terms").alias("term")).distinct(), "benchmark-words")
    counts = texts.select(F.explode("words").alias("term")).join(broadcast_if_small(wanted), "term").groupBy("term").count()
    placed = windows.select("terms", "items", F.posexplode("terms").alias("offset", "term"))
    return placed.join(counts, "term", "left").groupBy("terms").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term")).alias("rarest"),
        F.first("items").alias("items")).select("terms", "items", "rarest.term", "rarest.offset")


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every occurrence of a benchmark window in every text.

    ``benchmark`` holds ``item_id, text``.  Returns one row per input row:
    ``doc_id, n_words, n_hit`` (words inside any occurrence), ``items`` (ids of
    the items found word for word) and ``near_items`` (ids of items of which a
    window's words stand close together in any order), both sorted as
    strings.  Null and empty texts have no words, an item without words has no
    window, repeated rows are each reported and other columns are ignored.
    """
    texts = text_rows(docs).select("doc_id", words(F.col("text")).alias("words"))
    windows = staged(_filed(staged(_windows(benchmark, size), "windows"), texts), "filed-windows")
    # An empty last word stands for the text itself, so that texts without any match stay in the result.
    none = F.array().cast("array<string>")
    itself = windows.sparkSession.range(1).select(
        none.alias("terms"), none.alias("items"), F.lit("").alias("term"), F.lit(0).alias("offset"))
    posted = texts.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("position", "term"))
    start = F.col("position") - F.col("offset")
    exact = (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("terms")) == F.col("terms"))
    around = F.slice("words", F.greatest(F.col("position") - NEAR, F.lit(0)) + 1, 2 * NEAR)
    near = F.size(F.array_intersect("terms", around)) >= NEAR_SHARE * F.size(F.array_distinct("terms"))

    blocks = windows.count() // BROADCAST_ROWS + 1
    met = reduce(DataFrame.union, [posted.join(F.broadcast(part), "term").where(exact | near).select(
        "row", "doc_id", F.size("words").alias("n_words"), start.alias("start"), F.size("terms").alias("length"),
        "items", exact.alias("exact")) for part in (
        windows.where(F.pmod(F.xxhash64("terms"), F.lit(blocks)) == block).unionByName(itself) for block in range(blocks))])
    hit = F.when(F.col("exact") & (F.col("length") > 0), F.struct("start", "length"))
    found = met.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.collect_set(hit).alias("hits"),
        F.collect_set(F.when(F.col("exact"), F.col("items"))).alias("items"),
        F.collect_set("items").alias("near_items"))
    places = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    listed = lambda name: F.array_sort(F.array_distinct(F.flatten(name))).alias(name)
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                        F.size(F.array_distinct(places)).cast("long").alias("n_hit"), listed("items"), listed("near_items"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document of the dataset is benchmark text, and from how many items."""
    found = find_passages(table(spark, root, "documents", "doc_id", "text"),
                          table(spark, root, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
