"""Parsing user ids out of text.

A textual id is valid when, after removing surrounding ASCII spaces, it is an
optional minus sign followed by ASCII digits and fits a signed 64-bit integer.
Leading zeros are allowed (``042`` is 42).  Everything else -- headers, ``NULL``,
``usr12``, ``+5``, an empty field -- is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An id: optional minus sign, then one or more ASCII digits, nothing else.
ID_PATTERN = r"^-?[0-9]+\z"


def _stripped(text: Column) -> Column:
    return F.btrim(text, F.lit(" "))


def is_valid_id_text(text: Column) -> Column:
    """True when ``text`` holds a valid id (see module doc); false for null."""
    stripped = _stripped(text)
    return F.coalesce(parse_id(text).isNotNull(), F.lit(False))


def parse_id(text: Column) -> Column:
    """The id held by ``text`` as a bigint, or null when it is not a valid id."""
    stripped = _stripped(text)
    return F.when(stripped.rlike(ID_PATTERN), stripped.try_cast("bigint"))
