"""Groups of similar texts by the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets are one class and are compared once.  A class is
posted under the rarest of its n-grams only: two sets that are similar enough
must share one of them.  Pairs under one n-gram are dropped by their sizes, by
the place of the n-gram in both orders, and by how both sets spread over a few
hash ranges.  Short sketches of the pairs that are left then show how far the
sets differ at least, and only what passes is verified, once, on the full sets.

A group of near copies would still give all pairs of its members.  As only
the groups are wanted, each posting list is first compared with its one
member that has the fewest rare n-grams.  Then only those members that this
did not join to it are compared with the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.staging import broadcast_if_small, map_with_ids, table, text_rows
from quiver.operators.components import connected_components
from quiver.session import staged

#: Counters for how often n-grams occur; several share one, which only costs order, never a pair.
COUNTERS = 1 << 20
#: Counters travel in this many blocks, which are summed side by side.
BLOCKS = 64
#: Characters that a task splits into words at a time.
CHUNK = 1_000_000
#: Hash ranges over which the spread of two sets is compared, eight bits of count each.
RANGES = 8

_STEP = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: pd.Series, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct ``size``-word n-grams.

    Words are parted by ASCII white space, A-Z count as a-z.  A shorter text is
    one n-gram; a text without words has none.
    """
    start = 0
    while start < len(texts):
        stop, chars = start, 0
        while stop < len(texts) and chars < CHUNK:
            chars, stop = chars + len(texts.iloc[stop]), stop + 1
        words = [text.encode("utf-8", "surrogatepass").lower().split() for text in texts.iloc[start:stop]]
        start = stop
        flat = np.empty(sum(map(len, words)), dtype=object)
        flat[:] = list(chain.from_iterable(words))
        codes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, dtype=np.uint64)
        grams = codes.copy()
        for i in range(1, size):
            grams = grams[:len(grams) - 1] * _STEP + codes[i:] if len(grams) > 1 else grams[:0]
        at = 0
        for n in map(len, words):
            if n >= size:
                yield np.unique(_mixed(grams[at:at + n - size + 1]))
            elif n:
                whole = codes[at:at + 1]
                for code in codes[at + 1:at + n]:
                    whole = whole * _STEP + code
                yield _mixed(whole + np.uint64(n))
            else:
                yield codes[:0]
            at += n


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * _STEP
    return codes ^ (codes >> np.uint64(29))


def parity_sketch(grams: np.ndarray) -> bytes:
    """One bit for every place in a table about as long as the set: whether an odd number of n-grams falls there."""
    places = max(64, 1 << len(grams).bit_length())
    odd = np.bincount((grams % np.uint64(places)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """How many n-grams at least are in only one of two sets, from their sketches.

    N-grams in both sets cancel out, so every odd place left needs one in only
    one set.  The longer sketch is folded to the length of the shorter one.
    """
    short, long = sorted((a, b), key=len)
    left = int.from_bytes(short, "little")
    for at in range(0, len(long), len(short)):
        left ^= int.from_bytes(long[at:at + len(short)], "little")
    return left.bit_count()


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Per document ``doc_id, n, key`` (``key`` names its n-gram set), and per task ``block, counts`` of its n-grams."""
    import hashlib

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            sizes, keys = [], []
            for grams in ngram_sets(batch["text"], size):
                np.add.at(counts, grams % np.uint64(COUNTERS), np.uint32(1))
                sizes.append(len(grams))
                keys.append(hashlib.md5(grams.tobytes()).digest())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "key": keys, "block": None, "counts": None})
        yield pd.DataFrame({"doc_id": None, "n": None, "key": None, "block": range(BLOCKS),
                            "counts": [part.tobytes() for part in np.split(counts, BLOCKS)]})

    return staged(map_with_ids(
        text_rows(docs), profile, "doc_id long, n long, key binary, block int, counts binary"), "ngram-profiles")


def _ngram_counts(profiles: DataFrame) -> np.ndarray:
    """The sum of all tasks' counters."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, dtype=np.uint32).astype(np.uint64)
        yield pd.DataFrame({"block": list(sums), "counts": [part.tobytes() for part in sums.values()]})

    blocks = profiles.where("block is not null").select("block", "counts").repartition(BLOCKS, "block").mapInPandas(
        add, "block int, counts binary").collect()
    total = np.zeros((BLOCKS, COUNTERS // BLOCKS), dtype=np.uint64)
    for row in blocks:
        total[row["block"]] += np.frombuffer(row["counts"], dtype=np.uint64)
    return total.ravel()


def _class_sets(docs: DataFrame, classes: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """``id, n, grams, spread, sketch`` of every class; ``grams`` are its rarest: as many as a similar set cannot all miss."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, rarest, spreads, sketches = [], [], [], []
            for grams in ngram_sets(batch["text"], size):
                n = len(grams)
                first = n - (percent * n + 99) // 100 + 1 if n else 0
                order = np.lexsort((grams, shared.value[grams % np.uint64(COUNTERS)]))[:first]
                ranges = np.bincount((grams >> np.uint64(61)).astype(int), minlength=RANGES) % 256
                sizes.append(n)
                rarest.append(grams[order].view(np.int64))
                spreads.append(int.from_bytes(ranges.astype(np.uint8).tobytes(), "little", signed=True))
                sketches.append(parity_sketch(grams))
            yield pd.DataFrame({"id": batch["doc_id"], "n": sizes, "grams": rarest, "spread": spreads, "sketch": sketches})

    return staged(text_rows(docs).where("doc_id is not null").mapInPandas(post, "id long, n int, grams array<long>, spread long, sketch binary").join(
        classes.select(F.col("first_id").alias("id")), "id", "left_semi"), "rarest-ngrams")


def _postings(sets: DataFrame) -> DataFrame:
    """``gram, id, n, place, spread`` for the rarest n-grams of every class, without those that only one class has."""
    posted = sets.select("id", F.posexplode("grams").alias("place", "gram"))
    shared_grams = posted.groupBy("gram").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
    met = staged(posted.join(shared_grams.select("gram"), "gram", "left_semi"), "shared-postings")
    return met.join(sets.select("id", "n", "spread"), "id")


def _overlap(n: Column, percent: int) -> Column:
    """How many n-grams two sets of ``n`` in all must share."""
    return F.ceil(F.lit(percent) * n / F.lit(100 + percent))


def _may_match(percent: int) -> Column:
    """Length, positional and spread filters for two postings ``a`` and ``b`` of one n-gram.

    The first n-gram that two similar sets share, in the common order, is
    posted for both, and nothing before it is shared; so a pair passes if one
    of its n-grams leaves room for the overlap it needs.
    """
    need = _overlap(F.col("a.n") + F.col("b.n"), percent)
    room = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    apart = F.lit(0)
    for i in range(RANGES):
        gap = F.abs(F.shiftright("a.spread", 8 * i).bitwiseAND(F.lit(255)) - F.shiftright("b.spread", 8 * i).bitwiseAND(F.lit(255)))
        apart = apart + F.least(gap, 256 - gap)
    return (room >= need) & (F.col("a.n") + F.col("b.n") - apart >= 2 * need)


def _pairs(left: DataFrame, right: DataFrame, percent: int, extra: Column | None = None) -> DataFrame:
    """Distinct candidate pairs ``low, high`` from two posting tables."""
    met = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.id") != F.col("b.id")) & _may_match(percent)
    return left.alias("a").join(right.alias("b"), met if extra is None else met & extra).select(
        F.least("a.id", "b.id").alias("low"), F.greatest("a.id", "b.id").alias("high")).distinct()


def _close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The staged ``low, high`` pairs without those whose sketches differ too much."""
    @F.pandas_udf("long")
    def apart(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([least_difference(x, y) for x, y in zip(a, b)], dtype="int64")

    sketches = sets.select("id", "n", "sketch")
    both = sketches.toDF("low", "n_low", "a").join(broadcast_if_small(pairs), "low").join(
        sketches.toDF("high", "n_high", "b"), "high")
    n = F.col("n_low") + F.col("n_high")
    return both.where(n - apart("a", "b") >= 2 * _overlap(n, percent)).select("low", "high").distinct()


def _similar(docs: DataFrame, sets: DataFrame, compared: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the staged ``low, high`` pairs whose full sets are similar enough."""
    pairs = staged(_close(compared, sets, percent), "close-pairs")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "grams": [
                grams.view(np.int64) for grams in ngram_sets(batch["text"], size)]})

    ids = staged(pairs.select(F.explode(F.array("low", "high")).alias("doc_id")).distinct(), "compared-texts")
    full = staged(text_rows(docs).join(broadcast_if_small(ids), "doc_id", "left_semi").mapInPandas(
        hashed, "id long, grams array<long>"), "compared-sets")
    both = full.toDF("low", "a").join(broadcast_if_small(pairs), "low").join(full.toDF("high", "b"), "high")
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(100 * shared >= percent * (F.size("a") + F.size("b") - shared)).select("low", "high")


def group_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of every text under links of at least ``percent`` % Jaccard similarity.

    Returns one row per input row: ``doc_id, n_shingles, component_id``;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null,
    empty and blank texts have no n-grams and are groups of their own; rows
    that repeat a ``doc_id`` count as one document; other columns are ignored.
    """
    profiles = _profiles(docs, size)
    texts = profiles.where("block is null").select("doc_id", "n", "key")
    classes = staged(texts.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first_id")), "text-classes")
    sets = _class_sets(docs, classes, _ngram_counts(profiles), size, percent)
    postings = staged(_postings(sets), "postings")

    hubs = staged(postings.groupBy("gram").agg(F.min(F.struct("place", "id", "n", "spread")).alias("hub")).select(
        "gram", "hub.*"), "posting-hubs")
    compared = staged(_pairs(hubs, postings, percent), "hub-pairs")
    near_hubs = staged(_similar(docs, sets, compared, size, percent), "links")
    joined = staged(connected_components(near_hubs, "low", "high"), "joined-texts")

    def labelled(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn(
            name, F.coalesce("component", "id")).drop("component")

    hub_groups = labelled(hubs, "hub_group").select("gram", "hub_group")
    listed = staged(labelled(postings.join(hub_groups, "gram"), "own_group"), "grouped-postings")
    others = _pairs(listed.where("own_group != hub_group"), listed, percent,
                    F.col("a.own_group") != F.col("b.own_group")).join(compared, ["low", "high"], "left_anti")
    links = near_hubs.union(_similar(docs, sets, staged(others, "other-pairs"), size, percent))
    groups = connected_components(links, "low", "high").toDF("first_id", "component_id")
    named = classes.join(groups, "first_id", "left").select("key", F.coalesce("component_id", "first_id").alias("component_id"))
    return texts.join(named, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group under links of at least 90 % of shared three-word shingles."""
    return group_similar(table(spark, root, "documents", "doc_id", "text"), size=3, percent=90)
