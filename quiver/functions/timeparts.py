"""Calendar parts of timestamps in UTC, whatever the session time zone is.

Spark's ``to_date`` and ``date_trunc`` use the session time zone; these work
on the instant itself (microseconds since the epoch), so daily and hourly
reports cut at UTC boundaries on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    hours = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))
