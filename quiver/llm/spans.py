"""Pattern matches with their positions, from built-in SQL functions alone.

A span is ``struct<start:int,end:int,value:string>``; ``start`` and ``end``
count code points from 0, ``end`` exclusive.

The work grows with the length of a text and not with its square, also for
texts with very many matches: arrays are built in parts of bounded size, and
stretches of a text are cut from its pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"
KINDED = "array<struct<kind:string,start:int,end:int>>"

#: Entries of an array that are combined in one go.
PART = 256
#: Code points of a piece of text.
PIECE = 512


def no_spans() -> Column:
    return F.array().cast(SPANS)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers ``values``, it and all before it combined, for instance their sum or greatest."""
    def simple(some: Column) -> Column:
        last = lambda done: F.get(done, F.size(done) - 1)
        return F.aggregate(some, F.array().cast("array<int>"), lambda done, x: F.concat(
            done, F.array(F.coalesce(combine(last(done), x), x))))

    def joined(parts: Column) -> Column:
        ends = simple(F.transform(parts, lambda part: F.get(part, F.size(part) - 1)))
        return once(ends, lambda ends: F.flatten(F.transform(parts, lambda part, i: F.transform(
            part, lambda x: F.coalesce(combine(F.get(ends, i - 1), x), x)))))

    def in_parts(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(PART))
        return once(F.transform(starts, lambda at: simple(F.slice(values, at, PART))), joined)

    return once(values, lambda values: F.when(F.size(values) <= PART, simple(values)).otherwise(in_parts(values)))


def match_spans(text: Column, pattern: str, only_if: str | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, in text order.

    The text between matches (``split``) and the matches themselves
    (``regexp_extract_all``) come from the same left-to-right search, so their
    running lengths are the positions.  ``only_if`` is a cheaper pattern that
    any text with a match also has; other texts are not searched.
    """
    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        ends = running(F.zip_with(gaps, found, lambda gap, value: F.length(gap) + F.length(value)), lambda a, b: a + b)
        return F.zip_with(ends, found, lambda end, value: F.struct(
            (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))

    spans = once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(text.rlike(only_if or pattern), spans).otherwise(no_spans())


def of_kind(kind: str, spans: Column) -> Column:
    """``spans`` as ``struct<kind,start,end>`` entries."""
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def span_text(spans: Column) -> Column:
    """Entries of :func:`of_kind` as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def apart_from(spans: Column, others: Column) -> Column:
    """The ``spans`` that share no character with any of ``others``."""
    def entry(known: bool) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), F.lit(known).alias("known"), s["end"].alias("end"), s["value"].alias("value"))

    def free(mixed: Column) -> Column:
        """``mixed`` holds both in order of their starts."""
        reached = running(F.transform(mixed, lambda s: F.when(s["known"], s["end"]).otherwise(0)), F.greatest)
        ahead = running(F.transform(F.reverse(mixed), lambda s: F.when(s["known"], s["start"])), F.least)
        kept = once(F.struct(reached.alias("reached"), F.reverse(ahead).alias("ahead")), lambda by: F.transform(
            mixed, lambda s, i: F.struct(
                s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
                (~s["known"] & (F.get(by["reached"], i) <= s["start"])
                 & F.coalesce(F.get(by["ahead"], i) >= s["end"], F.lit(True))).alias("free"))))
        return F.transform(F.filter(kept, lambda s: s["free"]), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))

    mixed = F.array_sort(F.concat(F.transform(spans, entry(False)), F.transform(others, entry(True))))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(once(mixed, free))


def text_pieces(text: Column) -> Column:
    """``text`` cut into pieces for :func:`stretch`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def stretch(pieces: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` to ``end`` of the text in ``pieces``; empty if there are none."""
    first = F.floor(start / PIECE).cast("int")
    held = F.array_join(F.slice(pieces, first + 1, F.floor(F.greatest(end - 1, start) / PIECE).cast("int") - first + 1), "")
    return F.when(end > start, F.substring(held, start - first * PIECE + 1, end - start)).otherwise("")
