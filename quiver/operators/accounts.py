"""Account table checks and handle resolution.

A handle's normal form is the handle without outer white space, lower-cased;
case and padding never make two handles differ.  Handle counts are
aggregated per normal form (partial-then-final), so even a normal form shared
by very many accounts never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.functions.text import normalize_handle

MISSING_HANDLE = "missing_handle"
HANDLE_CLASH = "handle_clash"


def _normalized(accounts: DataFrame) -> DataFrame:
    return accounts.select("user_id", normalize_handle(F.col("handle")).alias("norm"))


def _holders(norms: DataFrame) -> DataFrame:
    return (
        norms.where(F.col("norm").isNotNull())
        .groupBy("norm").agg(F.countDistinct("user_id").alias("holders"), F.min("user_id").alias("user_id"))
    )


def account_issues(accounts: DataFrame) -> DataFrame:
    """``user_id, reason`` for accounts that cannot serve as a handle lookup.

    ``missing_handle`` when the normal form is null or empty, otherwise
    ``handle_clash`` when another account has the same normal form.
    """
    norms = _normalized(accounts)
    clashing = _holders(norms).where(F.col("holders") > 1).select("norm")
    missing = norms.where(F.col("norm").isNull()).select("user_id", F.lit(MISSING_HANDLE).alias("reason"))
    clashes = norms.join(clashing, "norm").select("user_id", F.lit(HANDLE_CLASH).alias("reason"))
    return missing.unionByName(clashes).distinct()


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """The accounts passing :func:`account_issues`, all columns kept."""
    return accounts.join(account_issues(accounts).select("user_id"), "user_id", "left_anti")


def handle_lookup(accounts: DataFrame) -> DataFrame:
    """``handle, user_id`` for every normal form held by exactly one account."""
    return (
        _holders(_normalized(accounts)).where(F.col("holders") == 1)
        .select(F.col("norm").alias("handle"), "user_id")
    )


def resolve_handles(names: DataFrame, lookup: DataFrame, column: str = "name") -> DataFrame:
    """Attach ``user_id`` to typed names (any case or padding) via a handle lookup."""
    return names.join(
        lookup, normalize_handle(names[column]) == lookup["handle"], "left"
    ).drop("handle")
