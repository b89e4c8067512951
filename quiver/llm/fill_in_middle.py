"""Training texts for models that fill a gap: prefix and suffix first, then the middle.

A text is cut at two places into prefix, middle and suffix.  A mark goes in
front of each part, and the parts are put into training order inside one byte
buffer: two neighbouring stretches change places when each is reversed and then
both together are.  The same exchange, the other way round, gives back the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.staging import table, text_rows

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)

#: Texts of a hundred that are rearranged; the others stay plain.
REARRANGED = 90
#: Rearranged texts of a hundred whose suffix comes before the prefix.
SUFFIX_FIRST = 20

ROWS = "doc_id {}, n long, form string, prefix_chars long, middle_chars long, text binary"


def exchange(buffer: bytearray, first: int, second: int, end: int) -> None:
    """Let ``buffer[first:second]`` and ``buffer[second:end]`` change places by three reversals."""
    for a, b in ((first, second), (second, end), (first, end)):
        buffer[a:b] = buffer[a:b][::-1]


def units(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of ASCII letters and the other characters of a UTF-8 text start, and where any character does."""
    data = np.frombuffer(text, np.uint8)
    letter = ((data | 32) - np.uint8(97)) < 26
    character = (data & 0xC0) != 0x80
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    return np.flatnonzero(character & ~inside), character


def rearranged(text: bytes, start: int, end: int, suffix_first: bool) -> bytearray:
    """``text`` with its middle, the bytes from ``start`` to ``end``, moved behind prefix and suffix."""
    buffer = bytearray(text)
    buffer[end:end] = SUFFIX
    buffer[start:start] = MIDDLE
    buffer[0:0] = PREFIX
    exchange(buffer, 0 if suffix_first else start + MARK, end + 2 * MARK, len(buffer))
    return buffer


def original(text: bytes, form: str) -> bytes:
    """The text that :func:`fill_in_middle` made ``text`` from."""
    if form == "plain":
        return text
    buffer = bytearray(text)
    # No mark can arise where two parts meet, so the first one found is the one put in.
    first, second = (0, buffer.find(PREFIX)) if form == "spm" else (buffer.find(SUFFIX), buffer.find(MIDDLE))
    middle = buffer.find(MIDDLE) - second if form == "spm" else first
    exchange(buffer, first, second, len(buffer))
    for at in (len(buffer) - (second - first), middle, 0):
        del buffer[at:at + MARK]
    return bytes(buffer)


def fill_in_middle(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text in its training form.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, text`` for each row:
    ``n`` counts the units between which a text can be cut (runs of ASCII
    letters, other characters one by one); ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``.  Cuts and form are
    drawn by a hash of ``seed`` and the id, so they are the same in every run.
    Null texts count as empty; empty texts and texts that hold a mark stay
    plain; rows with a null id share one draw; repeated rows are each returned;
    other columns are ignored.
    """
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    rows = text_rows(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def arrange(text: bytes, draw: str) -> tuple:
        starts, character = units(text)
        n = len(starts)
        h1, h2, h3, h4 = (int(draw[at:at + 8], 16) for at in range(0, 32, 8))
        if not text or h3 % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, text
        start, end = (int(starts[k]) if k < n else len(text) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
        suffix_first = h4 % 100 < SUFFIX_FIRST
        return (n, "spm" if suffix_first else "psm", int(character[:start].sum()), int(character[start:end].sum()),
                bytes(rearranged(text, start, end, suffix_first)))

    def arrange_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = pd.DataFrame([arrange(bytes(text), draw) for text, draw in zip(batch["text"], batch["draw"])],
                                columns=["n", "form", "prefix_chars", "middle_chars", "text"])
            yield made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"}).assign(doc_id=batch["doc_id"])

    # Ids travel as text: next to a null, pandas would turn large ones into inexact floats.
    made = rows.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       draw.alias("draw")).mapInPandas(arrange_all, ROWS.format("string"))
    return made.withColumns({"doc_id": F.col("doc_id").cast(id_type), "text": F.col("text").cast("string")})


def restored(text: Column, form: Column) -> Column:
    """The original of each text of :func:`fill_in_middle`."""
    @F.pandas_udf("binary")
    def restore(texts: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([original(bytes(text), form) for text, form in zip(texts, forms)], dtype=object)

    return restore(text.cast("binary"), form).cast("string")


def fill_in_middle_report(spark: SparkSession, root: str) -> DataFrame:
    """Form and cuts of every document of the dataset, with digests of the training text and of the text restored from it."""
    made = fill_in_middle(table(spark, root, "documents", "doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
