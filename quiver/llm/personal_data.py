"""Personal data in texts: known formats, plus identifiers found by their surroundings.

Seeds are e-mail addresses, IPv4 addresses, payment card and phone numbers
found by format.  The words around the seeds become patterns.  Patterns and
the identifiers they surround form a graph that is scored in rounds: a pattern
is as reliable as the identifiers it surrounds, and an unknown identifier is
as likely as its patterns are reliable.  An identifier is reported where a word
next to it reaches ``MIN_SCORE``, whatever the word on its other side, and
everywhere if its patterns reach it on average.  So a number that follows a
telling word once is not taken for personal data wherever else it stands.

All steps are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.spans import (
    KINDED, SPANS, apart_from, match_spans, no_spans, of_kind, once, running, span_text, stretch, text_pieces)
from quiver.llm.staging import broadcast_if_small, table, text_rows
from quiver.session import staged

KINDS = ("email", "ip", "card", "phone")

# A match can only begin where the characters before it do not already belong to it,
# or where the last match ended; saying so keeps the search linear on long runs.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word with a digit or an at sign: what an identifier looks like.
IDENTIFIER = r"(?:\G|(?<!\S))[^\s0-9@]*+[0-9@]\S*+"
#: Punctuation around a word, which belongs neither to an identifier nor to the words beside it.
AROUND = r"^[^\p{L}\p{N}@+_]+|[^\p{L}\p{N}@_]+$"

_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
VALID_IP = rf"^{_PART}(?:\.{_PART}){{3}}$"

#: Characters of context in which the neighbouring word is looked for.
CONTEXT = 60
ROUNDS = 3
#: Different identifiers a pattern must surround before it counts in full; fewer weigh it down.
SUPPORT = 5
MIN_SCORE = 0.8
#: Digits that a found number needs to pass for an address, card or phone number.
MIN_DIGITS = 6


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.split(F.reverse(number), "")
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def known_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind whose format and check digits hold; a failing match is dropped, not retried."""
    number = lambda low, high: lambda s: F.length(digits(s["value"])).between(low, high)
    cards = F.filter(match_spans(text, CARD, "[0-9]"), number(13, 19))
    return {
        "email": match_spans(text, EMAIL, "@"),
        "ip": F.filter(match_spans(text, IP, r"[0-9]\.[0-9]"), lambda s: s["value"].rlike(VALID_IP)),
        "card": F.filter(cards, lambda s: passes_luhn(digits(s["value"]))),
        "phone": F.filter(match_spans(text, PHONE, r"\+[0-9]"), number(9, 15)),
    }


def _identifiers(text: Column) -> Column:
    """Spans of what looks like an identifier, without the punctuation around it."""
    def bare(s: Column) -> Column:
        lead = F.length(F.regexp_extract(s["value"], r"^[^\p{L}\p{N}@+_]*", 0))
        value = F.regexp_replace(s["value"], AROUND, "")
        start = s["start"] + lead
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))

    return F.transform(match_spans(text, IDENTIFIER, "[0-9@]"), bare)


def resembles(value: Column, kind: Column) -> Column:
    """Whether ``value`` looks like others of its kind: an address has letters, a number has none and enough digits."""
    letters = value.rlike(r"\p{L}")
    return F.when(kind == "email", letters).otherwise(~letters & (F.length(digits(value)) >= MIN_DIGITS))


def _mentions(found: DataFrame) -> DataFrame:
    """One row per identifier-like span: ``row, start, end, value, kind`` (null if unknown) and its two ``patterns``."""
    def labelled(spans: Column, kind: str | None) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            F.lit(kind).cast("string").alias("kind")))

    others = apart_from(F.col("identifiers"), F.concat(*[F.col(kind) for kind in KINDS]))
    spans = F.concat(*[labelled(F.col(kind), kind) for kind in KINDS], labelled(others, None))
    # Only the word itself counts, so that "member:" and "member" are one pattern.
    word = lambda text, end: F.lower(F.regexp_replace(F.regexp_extract(F.trim(text), end, 0), AROUND, ""))

    def with_patterns(pieces: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["kind"].alias("kind"), F.array(
                F.concat(F.lit("before:"), word(stretch(pieces, F.greatest(s["start"] - CONTEXT, F.lit(0)), s["start"]), r"\S+$")),
                F.concat(F.lit("after:"), word(stretch(pieces, s["end"], s["end"] + CONTEXT), r"^\S+"))).alias("patterns")))

    return found.select("row", F.inline(once(text_pieces(F.col("text")), with_patterns)))


def discovered(found: DataFrame) -> DataFrame:
    """Unknown identifiers whose surroundings mark them as personal data: ``row, kind, start, end, score``."""
    mentions = staged(_mentions(found), "mentions")
    links = staged(mentions.select("value", "kind", F.explode("patterns").alias("pattern")).distinct(), "pattern-graph")
    known = links.where("kind is not null").select("pattern", "kind", "value", F.lit(1.0).alias("score"))
    unknown = links.where("kind is null").select("pattern", "value")
    sizes = links.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"))
    seeded = known.groupBy("pattern", "kind").agg(F.sum("score").alias("weight"))
    reliability = lambda weights: weights.join(sizes, "pattern").select(
        "pattern", "kind", (F.col("weight") / F.greatest("size", F.lit(SUPPORT))).alias("reliable"))
    weights = seeded
    for _ in range(ROUNDS):
        patterns = reliability(weights)
        guesses = unknown.join(patterns, "pattern").groupBy("value", "kind").agg(F.sum("reliable").alias("reliable"))
        surrounded = unknown.groupBy("value").agg(F.count(F.lit(1)).alias("around"))
        scores = guesses.join(surrounded, "value").select("value", "kind", (F.col("reliable") / F.col("around")).alias("score"))
        gained = unknown.join(scores, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("weight"))
        weights = seeded.union(gained).groupBy("pattern", "kind").agg(F.sum("weight").alias("weight"))
        weights = staged(weights, "pattern-weights")
    best = scores.where(F.col("score") >= MIN_SCORE).groupBy("value").agg(
        F.max(F.struct("score", "kind")).alias("best"))
    # The edge of a text is no word, so it tells nothing by itself.
    telling = staged(reliability(weights).where((F.col("reliable") >= MIN_SCORE) & ~F.col("pattern").isin("before:", "after:"))
                     .groupBy("pattern").agg(F.max(F.struct(F.col("reliable").alias("score"), "kind")).alias("best")),
                     "telling-words")
    others = mentions.where("kind is null")
    here = others.select("row", "start", "end", "value", F.explode("patterns").alias("pattern")).join(
        broadcast_if_small(telling), "pattern")
    everywhere = others.join(best, "value")
    columns = ["row", "start", "end", "value", "best"]
    return here.select(*columns).union(everywhere.select(*columns)).where(resembles(F.col("value"), F.col("best.kind"))).groupBy(
        "row", "start", "end").agg(F.max("best").alias("best")).select(
        "row", F.col("best.kind").alias("kind"), "start", "end", F.col("best.score").alias("score"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data of every text.

    Returns one row per input row: ``doc_id``, ``known`` and ``found`` (arrays
    of ``kind, start, end``, the first by format, the second by surroundings,
    each by kind as in ``KINDS``, then start).  Null and empty texts have
    none; repeated rows are each reported; other columns are ignored.
    """
    rows = text_rows(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    looked = F.col("text").rlike("[0-9@]")
    spans = {**known_spans(F.col("text")), "identifiers": _identifiers(F.col("text"))}
    found = staged(rows.select(
        "row", "doc_id", F.when(looked, F.col("text")).alias("text"),
        *[F.when(looked, column).otherwise(no_spans()).cast(SPANS).alias(name) for name, column in spans.items()],
    ), "known-personal-data")
    order = F.array(*[F.lit(kind) for kind in KINDS])
    extra = discovered(found.where("text is not null")).groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        F.array_position(order, F.col("kind")).alias("rank"), "start", "end", "kind"))).alias("extra"))
    known = F.flatten(F.array(*[of_kind(kind, F.col(kind)) for kind in KINDS]))
    return found.join(extra, "row", "left").select("doc_id", known.alias("known"), F.coalesce(F.transform(
        "extra", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))),
        F.array().cast(KINDED)).alias("found"))


def in_order(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind, start, end`` entries by kind as listed, then start."""
    only = lambda kind: F.filter(spans, lambda s: s["kind"] == kind)
    return F.flatten(F.array(*[F.array_sort(only(kind)) for kind in kinds]))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans leave one mark each."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replaced(parts: Column) -> Column:
        done = lambda i: F.coalesce(F.get(parts["reached"], i - 1), F.lit(0))
        marked = F.transform(parts["spans"], lambda s, i: F.concat(
            stretch(parts["pieces"], done(i), s["start"]), F.lit("["), s["kind"], F.lit("]")))
        return F.concat(F.array_join(marked, ""), stretch(parts["pieces"], done(F.size(parts["spans"])), F.length(text)))

    marked = once(by_start, lambda spans: once(F.struct(
        spans.alias("spans"), running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("reached"),
        text_pieces(text).alias("pieces")), replaced))
    return F.when(F.size(spans) > 0, marked).otherwise(text)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the personal data in every document of the dataset."""
    found = find_personal_data(table(spark, root, "documents", "doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(span_text(F.col("known")), 256).alias("base_sha256"),
                        span_text(in_order(F.concat("known", "found"), KINDS)).alias("spans"))
