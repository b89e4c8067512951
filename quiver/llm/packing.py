"""Best-fit packing of tokenised documents into fixed-length training sequences.

Minimum bin slack: each sequence takes the longest piece left, and a bitset
subset-sum search over the lengths still available finds the fullest way to
fill the rest.  Pieces of one length are interchangeable, so the search runs
on the histogram of lengths (at most ``capacity`` entries however large the
corpus is) and applies each combination as often as the counts allow.  The
pieces themselves never leave the executors: each one is numbered among those
of its length and looks up its place in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiver.llm.staging import map_with_ids, table, text_rows
from quiver.session import staged

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
#: Id that ends every document.
END_ID = 0
#: Encoded words that a task remembers; frequent words come early, so later ones need no room.
CACHED_WORDS = 200_000
#: Letters up to here change case alike in every library.
LAST_LATIN = "\u024f"
#: The vocabulary spells bytes as characters: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
#: Pieces of one length that one task numbers.
NUMBERED_TOGETHER = 200_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; ``path`` defaults to the file in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class WordIds(dict):
    """Token ids by word, as little-endian 32-bit integers, encoded when first asked for.

    The tokenizer drops white space and never joins characters across it, so
    a text's ids are its words' ids in order.  It also parts letters from
    punctuation and ignores case, so ``Word,`` is ``word`` and ``,``.
    """

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(definition)
        self.cached_words = cached_words

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(".,")
        plain = letters.lower()
        if not plain.isalpha() or max(letters) > LAST_LATIN:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        elif plain != word:
            ids = self[plain] + self[word[len(letters):]]
        else:  # one run of lower-case letters needs no normalising or splitting
            signs = word.encode().decode("latin-1").translate(BYTE_SIGNS)
            ids = b"".join(token.id.to_bytes(4, "little") for token in self.tokenizer.model.tokenize(signs))
        if len(self) < self.cached_words:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's tokens and an end id, cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``; only documents longer
    than ``capacity`` are cut.  An empty or null text is its end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([END_ID], dtype="<u4").tobytes()

    types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):  # one text at a time is a Python string
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_pylist([dict(zip(types, row)) for row in rows], schema=pa.schema(types))

    return text_rows(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(cut, PIECES)


def fullest(counts: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, longest lengths first; ``counts[n]`` has length ``n``."""
    sums, steps = 1, []
    limit = (1 << (room + 1)) - 1
    for length in range(min(room, len(counts) - 1), 0, -1):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & limit
            left, take = left - take, take * 2
        if sums >> room & 1:
            break
    at, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


def packing_plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Places for every piece: rows ``length, first, copies, sequence, offset``.

    The pieces of ``length`` numbered ``first`` to ``first + copies - 1`` go to
    the sequences from ``sequence`` on, one each, all at ``offset``.
    """
    counts = [0] * (capacity + 1)
    for length, count in histogram.items():
        counts[length] = count
    used, sequence, rows = [0] * (capacity + 1), 0, []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            chosen = fullest(counts, capacity - longest)
            counts[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            copies, offset = min(counts[length] // n for length, n in chosen.items()), 0
            for length, n in sorted(chosen.items(), reverse=True):
                for _ in range(n):
                    rows.append((length, used[length], copies, sequence, offset))
                    used[length] += copies
                    offset += length
                counts[length] -= n * copies
            sequence += copies
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"], dtype="int64")


def numbered(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """``pieces`` with ``number``: a count from 0 among the pieces of the same length.

    Lengths that many pieces share are counted in groups side by side; the
    sizes of the groups then give each group its first number.
    """
    groups = max(histogram.values(), default=0) // NUMBERED_TOGETHER + 1
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("size")).select(
        "length", "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32"))
    return dealt.withColumn("place", place).join(firsts, ["length", "bucket"]).select(
        *pieces.columns, (F.col("before") + F.col("place") - 1).alias("number"))


def pack(docs: DataFrame, definition: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document's tokens into as few sequences of ``capacity`` tokens as the search finds.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Null and empty texts are packed as their end id;
    repeated rows are packed as often as they occur; an empty table gives no
    rows.  ``definition`` is the tokenizer's JSON.
    """
    pieces = staged(token_pieces(docs, definition or tokenizer_json(), capacity), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = packing_plan(histogram, capacity).sort_values(["length", "first"])
    longest_run = max(histogram.values(), default=0) + 1
    shared = docs.sparkSession.sparkContext.broadcast(
        ((plan["length"] * longest_run + plan["first"]).to_numpy(), plan[["first", "sequence", "offset"]].to_numpy()))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, places = shared.value
        for batch in batches:
            at = np.searchsorted(keys, batch["length"] * longest_run + batch["number"], side="right") - 1
            first, sequence, offset = places[at].T
            yield batch.drop(columns="number").assign(sequence_id=sequence + batch["number"] - first, offset=offset)

    return map_with_ids(numbered(pieces, histogram), place, PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the dataset, packed into sequences of 2048 tokens."""
    return pack(table(spark, root, "documents", "doc_id", "text"))
