"""String normalisation shared by the event, account and report operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def normalize_action(action: Column) -> Column:
    """Event action with outer white space removed and lower-cased.

    ``' Follow'``, ``'FOLLOW'`` and ``'follow'`` all become ``'follow'``; null stays null.
    """
    return F.lower(strip_whitespace(action))


def normalize_handle(handle: Column) -> Column:
    """Normal form of a screen name: outer white space removed, every character in its simple lower case.

    A capital sigma or a dotted capital I has one lower case wherever it stands.

    Null and empty normal forms become null, so they never match each other.
    """
    norm = F.lower(F.translate(strip_whitespace(handle), "İΣ", "iσ"))
    return F.when(norm != "", norm)


def tuple_line(key: Column, value: Column) -> Column:
    """Render ``(key,value)``, the line format of the follower and triangle reports."""
    return F.concat(F.lit("("), key.cast("string"), F.lit(","), value.cast("string"), F.lit(")"))


def csv_line(*fields: Column) -> Column:
    """The fields as one line of RFC 4180: commas between them, quotes around those that need them.

    A field with a comma, a quote or any line break is quoted, and quotes inside
    it are doubled.  A null is an empty field, an empty text an empty pair of quotes.
    """
    def field(value: Column) -> Column:
        text = value.cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.isNull(), F.lit("")).when((text == "") | text.rlike('[,"\\r\\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(field, fields))
