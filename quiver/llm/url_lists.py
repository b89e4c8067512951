"""URL filter lists as they stood when each page was fetched.

List entries are dated additions and removals of a domain.  They become
intervals in which the domain is listed, and every capture is held against the
intervals of its host and the domains above it that were open at fetch time.
The intervals are first gathered per distinct host, of which there are far
fewer than captures, so a host with very many pages costs no more than others.

All steps are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and closing dot; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """``list_name, domain, listed_from, listed_to`` from dated entries ``list_name, domain, action, changed_at``.

    ``action`` is ``add`` or ``remove``; each holds until the next entry of the
    same list and domain, ``listed_to`` (exclusive) is null for the last.  At
    the same moment a removal wins.  Entries with a null or unknown value are
    ignored; repeats make no difference.
    """
    domain = F.rtrim(F.lower(F.trim("domain")), F.lit("."))
    known = entries.where("action in ('add', 'remove') and changed_at is not null and list_name is not null").select(
        "list_name", domain.alias("domain"), "action", "changed_at").where("domain != ''")
    moments = known.groupBy("list_name", "domain", "changed_at").agg(F.max("action").alias("action"))
    history = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    return moments.withColumn("listed_to", F.lead("changed_at").over(history)).where("action = 'add'").select(
        "list_name", "domain", F.col("changed_at").alias("listed_from"), "listed_to")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Which lists held each capture's host, or a domain above it, when it was fetched.

    ``captures`` holds ``page_id, url, fetched_at``.  Returns one row per
    capture: ``page_id, url, host, fetched_at, lists`` (sorted names) and
    ``blocked``.  A capture without a host or a fetch time is on no list.
    """
    seen = captures.select("page_id", "url", url_host(F.col("url")).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda at: F.array_join(
        F.slice(labels, at, F.size(labels)), "."))
    hosts = seen.where("host is not null").select("host").distinct().select("host", F.explode(above).alias("domain"))
    known = hosts.join(listed_intervals(entries), "domain").groupBy("host").agg(
        F.collect_set(F.struct("list_name", "listed_from", "listed_to")).alias("intervals"))
    open_then = lambda i: (i["listed_from"] <= F.col("fetched_at")) & (
        i["listed_to"].isNull() | (F.col("fetched_at") < i["listed_to"]))
    lists = F.array_sort(F.array_distinct(F.transform(F.filter("intervals", open_then), lambda i: i["list_name"])))
    return seen.join(known, "host", "left").select(
        "page_id", "url", "host", "fetched_at", F.coalesce(lists, F.array().cast("array<string>")).alias("lists")
    ).withColumn("blocked", F.size("lists") > 0)
