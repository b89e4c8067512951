"""Phrases whose words stand together more often than chance would have it.

Every run of up to five words gets a fingerprint from a polynomial over its
bytes.  With the running sums of a block of text in hand, the fingerprint of
any stretch of it takes one subtraction and one multiplication.  Fingerprints
are counted over the whole corpus, short phrases first.  A phrase is only
counted if the shorter ones inside it are frequent, so few long ones ever are.

The frequent fingerprints go back to the texts as a bitmap of fixed size.  A
last pass reads the phrases at the places that the bitmap points to and counts
them by their words.  A phrase that merely shares its fingerprint or its bit
with a frequent one is found out there, so all counts are exact.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiver.llm.staging import table
from quiver.session import staged

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"

#: Bits of the bitmap of frequent fingerprints (16 MB).  A fuller bitmap lets more phrases be counted in vain.
FILTER_BITS = 1 << 27
#: Bits of a fingerprint.  Five bytes keep the shuffled rows short; phrases that share one are told apart by the last pass.
FINGERPRINT = np.uint64((1 << 40) - 1)
#: Bytes of text worked on at a time; a longer piece without punctuation is one block all the same.
BLOCK_BYTES = 1 << 20
#: Different fingerprints or phrases that a task adds up before it hands them on.
HELD = 1 << 20

BREAK = b"."
#: A-Z in lower case, every character that ends a piece as a full stop, tabs as spaces.
AS_READ = bytes.maketrans(bytes(range(65, 91)) + b",;:!?\n\x0b\x0c\r\t", bytes(range(97, 123)) + BREAK * 9 + b" ")

_BASE = 0x9E3779B97F4A7C17
_BYTE_VALUES = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64)


class Powers:
    """Powers of the polynomial's base and of its inverse, modulo 2^64, as many as the longest block needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, length: int) -> None:
        if len(self.up) <= length:
            run = lambda base: np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(length, base, np.uint64))])
            self.up, self.down = run(_BASE), run(pow(_BASE, -1, 1 << 64))


def blocks(texts: Iterable[bytes]) -> Iterator[bytes]:
    """The texts in lower case, with one space between words, cut into blocks where a piece ends."""
    def joined(parts: list[bytes]) -> bytes:
        block = BREAK.join(parts)
        while b"  " in block:
            block = block.replace(b"  ", b" ")
        return block

    held, size = [], 0
    for text in texts:
        text, at = text.translate(AS_READ), 0
        while size + len(text) - at > BLOCK_BYTES:
            end = text.find(BREAK, at + BLOCK_BYTES - size)
            end = len(text) if end < 0 else end
            yield joined([*held, text[at:end]])
            held, size, at = [], 0, end
        held.append(text[at:])
        size += len(text) - at
    yield joined(held)


class Block:
    """The words of a block of text, and the fingerprint of any run of them."""

    def __init__(self, text: bytes, salt: int, powers: Powers):
        data = np.frombuffer(text, np.uint8)
        outside = np.ones(len(data) + 2, bool)
        outside[1:-1] = (data == 32) | (data == BREAK[0])
        edges = np.flatnonzero(outside[1:] != outside[:-1])
        self.text, self.salt, self.starts, self.ends = text, np.uint64(salt), edges[::2], edges[1::2]
        powers.reach(len(data))
        self.powers = powers.up
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers.down[:len(data)], out=self.sums[1:])
        #: Whether a word and the next are in one piece.
        self.joined = (data[self.ends[:-1]] == 32) & (self.starts[1:] == self.ends[:-1] + 1)

    def fingerprints(self, first: np.ndarray, size: int) -> np.ndarray:
        """Of the phrases of ``size`` words that begin with the words numbered ``first``."""
        start, end = self.starts[first], self.ends[first + size - 1]
        mixed = (self.sums[end] - self.sums[start]) * self.powers[end] ^ self.salt
        return (mixed ^ (mixed >> np.uint64(32))) & FINGERPRINT

    def phrases(self, frequent: np.ndarray, known: int, most: int) -> Iterator[tuple[int, np.ndarray]]:
        """``size, first`` of all phrases of up to ``most`` words that can be frequent.

        ``frequent`` is the bitmap for phrases of up to ``known`` words; longer ones can be frequent if all their parts can.
        """
        possible = np.ones(len(self.starts), bool)
        for size in range(1, most + 1):
            if size > 1:
                possible = possible[:-1] & possible[1:]
            if size == 2:
                possible &= self.joined
            first = np.flatnonzero(possible)
            if size <= known:
                first = first[in_bitmap(frequent, self.fingerprints(first, size))]
                possible = np.zeros(len(possible), bool)
                possible[first] = True
            yield size, first


def in_bitmap(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    slots = fingerprints & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def text_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Block]]:
    """Each language's texts in blocks, from batches of ``lang, text``."""
    powers = Powers()
    for batch in batches:
        for language, rows in batch.groupby("lang"):
            salt = int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")
            for text in blocks(map(bytes, rows["text"])):
                yield language, Block(text, salt, powers)


def _fingerprint_bitmap(texts: DataFrame, before: np.ndarray, known: int, most: int, min_count: int) -> np.ndarray:
    """``before`` with the bits of all frequent phrases of ``known + 1`` to ``most`` words."""
    shared = texts.sparkSession.sparkContext.broadcast(before)

    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        values, counts = map(np.concatenate, zip(*parts))
        order = np.argsort(values)
        values, counts = values[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        return values[first], np.add.reduceat(counts, first)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for _, block in text_blocks(batches):
            for size, first in block.phrases(shared.value, known, most):
                if size > known and len(first):
                    parts.append(np.unique(block.fingerprints(first, size), return_counts=True))
                    held += len(parts[-1][0])
            if held > HELD:
                parts = [summed(parts)]
                held = len(parts[0][0])
                if held > HELD // 2:
                    yield pd.DataFrame({"fingerprint": parts[0][0].view(np.int64), "n": parts[0][1]})
                    parts, held = [], 0
        if parts:
            values, counts = summed(parts)
            yield pd.DataFrame({"fingerprint": values.view(np.int64), "n": counts})

    slot = F.col("fingerprint").bitwiseAND(64 * len(before) - 1)
    words = texts.mapInPandas(count, "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count).select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    bitmap = before.copy()
    bitmap[words["word"].to_numpy()] |= words["bits"].to_numpy().view(np.uint64)
    return bitmap


def count_phrases(texts: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                  filter_bits: int = FILTER_BITS) -> DataFrame:
    """``lang, phrase, n``: how often each frequent phrase of up to ``max_words`` words occurs.

    ``texts`` holds ``lang, text`` without nulls, the text as binary.  The empty
    phrase stands for all words of a language, however few.
    """
    bitmap = np.zeros(filter_bits // 64, np.uint64)
    for known, most in ((0, 1), (1, 2), (2, max_words)):
        if known < most <= max_words:
            bitmap = _fingerprint_bitmap(texts, bitmap, known, most, min_count)
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = {}
        rows = lambda: pd.concat([pd.DataFrame({"lang": language, "phrase": list(counts), "n": list(counts.values())})
                                  for language, counts in found.items()])
        for language, block in text_blocks(batches):
            counts = found.setdefault(language, Counter())
            counts[b""] += len(block.starts)
            for size, first in block.phrases(shared.value, max_words, max_words):
                stretches = map(slice, block.starts[first].tolist(), block.ends[first + size - 1].tolist())
                counts.update(map(block.text.__getitem__, stretches))
            if sum(map(len, found.values())) > HELD:
                yield rows()
                found = {}
        if found:
            yield rows()

    counted = texts.mapInPandas(count, "lang string, phrase binary, n long")
    return counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n")).where(
        (F.col("n") >= min_count) | (F.col("phrase") == ""))


def find_collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                      lang_col: str = "lang", text_col: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame:
    """Each language's ``top`` phrases of two or more words by how much more often they occur than their parts suggest.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  ``a`` counts the phrase,
    ``n`` all words of the language, ``l`` and ``r`` the two parts at the cut
    that explains the phrase best, and ``score`` is ``1000 * a * n / (l * r)``,
    rounded down.  Words are what stands between spaces and tabs; no phrase goes
    across punctuation or a line break.  A phrase that never occurs outside a
    longer one is left out.  Null and empty texts have no words; a null language
    is ``und``; repeated rows each count; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counts = staged(count_phrases(texts, max_words, min_count, filter_bits), "phrase-counts")
    total = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).withColumn("words", words)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    size = F.size("words")
    inner = phrases.select("lang", "n", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    free = phrases.join(around, ["lang", "phrase"], "left").where("around is null or around < n")

    cuts = free.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    parts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
                        part(F.col("cut") + 1, size).alias("right"))
    counted = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    # The products can pass 64 bits, so they are decimals of 38 digits.
    exact = lambda a, b: f"cast({a} as decimal(19, 0)) * cast({b} as decimal(19, 0))"
    scored = parts.join(counted("left", "l"), ["lang", "left"]).join(counted("right", "r"), ["lang", "right"]).join(
        total, "lang").withColumn("score", F.expr(f"({exact('1000 * a', 'total')}) div ({exact('l', 'r')})"))
    best = scored.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score")


def collocation_report(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language in the dataset's documents."""
    return find_collocations(table(spark, root, "documents", "lang", "text"))
