"""Secrets in texts, weighed by who else has them.

Candidates are assigned passwords and tokens, access key ids, long hex strings
and other long random-looking words.  Each candidate's hash is counted over
the whole corpus by distinct repositories and owners: a value that several
owners hold is a copied example, one that a single owner holds looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.spans import SPANS, apart_from, match_spans, span_text
from quiver.session import staged

KINDS = ("assign", "access", "hex", "random")

NAMES = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGN = NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Any other long word of letters and digits; counted as a secret only where one owner alone has it.
RANDOM = r"(?:\G|(?<![A-Za-z0-9+/_=-]))(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"

MIN_ASSIGNED = 8
#: Owners from which on a value counts as a copied example.
EXAMPLE_OWNERS = 2


def candidate_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind; a match that is too short is dropped, not retried."""
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= MIN_ASSIGNED
    return {
        "assign": F.filter(match_spans(text, ASSIGN, NAMES), long_enough),
        "access": match_spans(text, ACCESS, "AKIA"),
        "hex": match_spans(text, HEX),
        "random": match_spans(text, RANDOM, "[0-9]"),
    }


def find_secrets(docs: DataFrame, owner: Column, repository: Column,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate secret of every text, with how widely its value is held.

    Returns one row per input row: ``doc_id`` and ``secrets``, an array of
    ``start, rank, end, kind, owners, repositories, example`` by start, then
    kind.  Null and empty texts have none; repeated rows are each reported; a
    null owner or repository counts as one of its own.
    """
    name = lambda column: F.coalesce(column.cast("string"), F.lit("\0"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = candidate_spans(text)
    found = staged(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        name(owner).alias("owner"), name(repository).alias("repository"),
        *[column.cast(SPANS).alias(kind) for kind, column in spans.items()]), "secret-candidates")
    unclaimed = apart_from(F.col("random"), F.concat("assign", "access", "hex"))
    by_kind = {**{kind: F.col(kind) for kind in KINDS}, "random": unclaimed}

    def hashed(rank: int, kind: str, spans: Column) -> Column:
        value = lambda s: F.regexp_extract(s["value"], ASSIGN, 1) if kind == "assign" else s["value"]
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            F.sha2(value(s), 256).alias("hash")))

    mentions = found.select("row", "owner", "repository", F.inline(F.concat(*[
        hashed(rank, kind, spans) for rank, (kind, spans) in enumerate(by_kind.items())])))
    holders = mentions.select("hash", "owner", "repository").distinct().groupBy("hash").agg(
        F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    secrets = mentions.join(holders, "hash").withColumn("example", F.col("owners") >= EXAMPLE_OWNERS).where(
        "kind != 'random' or not example").groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
            "start", "rank", "end", "kind", "owners", "repositories", "example"))).alias("secrets"))
    empty = F.array().cast(secrets.schema["secrets"].dataType)
    return found.select("row", "doc_id").join(secrets, "row", "left").select(
        "doc_id", F.coalesce("secrets", empty).alias("secrets"))


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in every document; a source is an owner, its languages are its repositories."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    found = find_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    live = F.size(F.filter("secrets", lambda s: ~s["example"])).cast("long")
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS[:3]],
        F.sha2(span_text(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"), live.alias("n_live"))
