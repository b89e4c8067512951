"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the dataset folder (for labels and benchmark texts), and returns documents
again; the last one returns packed pieces.  ``run`` writes every stage's result
to the shared checkpoint storage, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.contamination import find_passages
from quiver.llm.packing import pack
from quiver.llm.personal_data import find_personal_data, redacted
from quiver.llm.similar_texts import group_similar
from quiver.llm.staging import broadcast_if_small, table
from quiver.llm.toxicity import fit_toxicity, toxicity_score
from quiver.session import staged


def _keyed(docs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a key for each row in ``_row``, and the texts under that key as ``doc_id, text``.

    Ids can be null or repeat, so decisions are joined back by this key.  It is
    written out with the rows, as it would differ if it were computed again.
    """
    keyed = staged(docs.withColumn("_row", F.monotonically_increasing_id()), name)
    return keyed, keyed.select(F.col("_row").alias("doc_id"), "text")


def _without(keyed: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The documents of ``keyed`` whose ``_row`` is not in ``dropped``."""
    return keyed.join(broadcast_if_small(staged(dropped.select("_row"), name)), "_row", "left_anti").drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels", "doc_id", "toxic"))
    return docs.where(toxicity_score(spark, model, F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares 80 % of its five-word shingles."""
    keyed, texts = _keyed(docs, "documents-to-compare")
    others = staged(group_similar(texts, size=5, percent=80).where("doc_id != component_id").select(
        F.col("doc_id").alias("_row"), "component_id"), "other-members")
    members = others.union(others.select("component_id", "component_id").distinct())
    named = staged(keyed.select("_row", "doc_id").join(members, "_row"), "group-members")
    kept = named.groupBy("component_id").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")).select("first._row")
    return _without(keyed, named.join(kept, "_row", "left_anti"), "near-copies")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark text."""
    keyed, texts = _keyed(docs, "documents-to-search")
    found = find_passages(texts, table(spark, sf_dir, "benchmark", "item_id", "text"))
    return _without(keyed, found.where("n_hit > 0").select(F.col("doc_id").alias("_row")), "benchmark-texts")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    keyed, texts = _keyed(docs, "documents-to-redact")
    spans = find_personal_data(texts).select(F.col("doc_id").alias("_row"), F.concat("known", "found").alias("_spans")).where(
        F.size("_spans") > 0)
    marked = keyed.join(broadcast_if_small(staged(spans, "personal-data")), "_row", "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("_spans")))
    length = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return marked.withColumn("text", text).withColumn("n_chars", length).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens, placed in sequences of 2048."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the dataset's documents."""
    docs = table(spark, sf_dir, "documents", "doc_id", "text", "lang", "source", "n_chars")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
