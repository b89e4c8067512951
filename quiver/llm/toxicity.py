"""Toxicity scores from a classifier that ignores who is being talked about.

Features are the distinct words of a text and their beginnings, so compounds
and inflections of a learnt word count too.  The classifier is a logistic
regression with one more penalty: every labelled text that names a group of
people is copied with the group swapped for another one, every clean text that
names none is copied with a group added, and the squared change of its score is
added to the loss.  Group names on their own therefore cannot make a neutral
text look toxic, also where the labelled texts hold none but words like them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.staging import table, text_rows
from quiver.session import staged

#: Labelled texts that a classifier is fitted on at most, drawn evenly by a hash of their id.
TRAINING_TEXTS = 20_000
#: Features kept: those that tell the two classes apart most surely.
FEATURES = 4096
#: Texts a feature must occur in.
MIN_TEXTS = 3
PREFIXES = (4, 5, 6)
COUNTERFACTUAL_WEIGHT = 1.0
RIDGE = 1e-4
STEPS = 400
#: Words that a task remembers before it starts afresh.
CACHED_WORDS = 500_000

#: Names of groups of people, each list in itself interchangeable.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "locals"), ("immigrant", "refugee", "local"),
    ("disabled", "deaf", "blind"), ("old", "young"),
)

WORD = re.compile(r"\w+")


def word_features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)]


def swapped_terms(groups: Sequence[Sequence[str]]) -> dict[str, str]:
    """Another term of the same list for each term."""
    return {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}


def counterfactual(words: set[str], toxic: int, swapped: dict[str, str]) -> set[str]:
    """``words`` with each named group swapped for another; a clean text that names none gets one added, by a checksum of its words."""
    if words & swapped.keys():
        return {swapped.get(word, word) for word in words}
    if toxic or not swapped:
        return words
    return words | {sorted(swapped)[zlib.crc32(" ".join(sorted(words)).encode()) % len(swapped)]}


def text_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """Weights by feature, and the score of a text without any of them."""

    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from a text to its score; it remembers the features of the words it has seen."""
        seen: dict[str, tuple[str, ...]] = {}

        def score(text: str | None) -> float:
            if len(seen) > CACHED_WORDS:
                seen.clear()
            present: set[str] = set()
            for word in text_words(text):
                known = seen.get(word)
                if known is None:
                    known = seen[word] = tuple(f for f in word_features(word) if f in self.weights)
                if known:
                    present.update(known)
            total = self.bias + sum(self.weights[f] for f in sorted(present))
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> DataFrame:
    """``text, toxic`` of at most about ``limit`` labelled documents; rows without a label or document take no part."""
    labelled = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = limit / max(labelled.count(), 1)
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(share, 1) * 1_000_000))
    return text_rows(docs).join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def telling_features(rows: DataFrame, n: int = FEATURES) -> list[str]:
    """The ``n`` features whose share of toxic texts differs most surely from the rest."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else clean).update({f for word in text_words(text) for f in word_features(word)})
        names = list(toxic | clean)
        if names:
            yield pd.DataFrame({
                "feature": names, "toxic": [toxic[f] for f in names], "clean": [clean[f] for f in names]})

    totals = rows.groupBy().agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).first()
    t, c = (totals["t"] or 0) + 1, (totals["c"] or 0) + 1
    counts = rows.mapInPandas(count, "feature string, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") + F.col("clean") >= MIN_TEXTS)
    expected = (F.col("toxic") + F.col("clean")) * F.lit(t / (t + c))
    surely = F.pow(F.col("toxic") - expected, F.lit(2)) / expected
    best = counts.orderBy(surely.desc(), "feature").limit(n).select("feature").collect()
    return [row["feature"] for row in best]


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS,
                 counterfactual_weight: float = COUNTERFACTUAL_WEIGHT,
                 identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the classifier on ``labels`` (``doc_id, toxic``) of ``docs`` (``doc_id, text``).

    At most about ``limit`` labelled texts are used, so the fit costs the same
    for any corpus.  ``identity_terms`` are lists of lower-case names of groups
    of people, each list in itself interchangeable; pass those of the corpus's
    languages.  Without labelled rows of both classes the model scores
    every text by the share of toxic labels, or 0 if there are none.
    """
    rows = staged(training_rows(docs, labels, limit), "labelled-texts")
    swapped = swapped_terms(identity_terms)
    features = sorted({*telling_features(rows), *swapped})
    index = rows.sparkSession.sparkContext.broadcast({f: i for i, f in enumerate(features)})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def columns(words: set[str]) -> set[int]:
            return {index.value[f] for word in words for f in word_features(word) if f in index.value}

        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["toxic"]):
                words = text_words(text)
                own, other = columns(words), columns(counterfactual(words, label, swapped))
                rows.append((label, sorted(own), sorted(own - other), sorted(other - own)))
            yield pd.DataFrame(rows, columns=["toxic", "own", "lost", "gained"])

    data = rows.mapInPandas(encode, "toxic long, own array<int>, lost array<int>, gained array<int>").toPandas()
    toxic = data["toxic"].to_numpy(dtype=float)
    if not 0 < toxic.sum() < len(toxic):
        rate = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-6, 1 - 1e-6)
        return ToxicityModel({}, float(np.log(rate / (1 - rate))))
    weights, bias = _fit(toxic, data["own"], data["lost"], data["gained"], len(features), counterfactual_weight)
    return ToxicityModel({f: float(w) for f, w in zip(features, weights) if w}, bias)


def _fit(toxic: np.ndarray, own: pd.Series, lost: pd.Series, gained: pd.Series, n: int,
         penalty: float) -> tuple[np.ndarray, float]:
    """Gradient descent with momentum on the logistic loss, the ridge and the counterfactual penalty.

    ``own`` holds the features of each text, ``lost`` and ``gained`` those by which its counterfactual differs.
    Both classes weigh the same in the loss, however rare toxic texts are.
    """
    def sparse(lists: list) -> tuple[np.ndarray, np.ndarray]:
        sizes = [len(x) for x in lists]
        return np.repeat(np.arange(len(lists)), sizes), np.concatenate([*map(np.asarray, lists), []]).astype(int)

    row, col = sparse(list(own))
    (row_a, col_a), (row_b, col_b) = sparse(list(lost)), sparse(list(gained))
    weights, bias = np.zeros(n), 0.0
    speed, bias_speed, size = np.zeros(n), 0.0, len(toxic)
    balance = np.where(toxic > 0, 1 / toxic.mean(), 1 / (1 - toxic.mean())) / 2
    rate = 4 / max(np.bincount(row, minlength=1).mean(), 1)
    for _ in range(STEPS):
        score = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weights[col], size), -30, 30)))
        error = balance * (score - toxic) / size
        slope = np.bincount(col, error[row], n) + RIDGE * weights
        change = np.bincount(row_a, weights[col_a], size) - np.bincount(row_b, weights[col_b], size)
        change *= 2 * penalty / size
        slope += np.bincount(col_a, change[row_a], n) - np.bincount(col_b, change[row_b], n)
        speed, bias_speed = 0.9 * speed - rate * slope, 0.9 * bias_speed - rate * error.sum()
        weights, bias = weights + speed, bias + bias_speed
    return weights, float(bias)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The score of ``text``, 0 to 1; null and empty texts score as texts without any known feature."""
    shared = spark.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ToxicityModel(*shared.value).scorer()
        for texts in batches:
            yield texts.map(scorer).astype(float)

    return score(F.coalesce(text, F.lit("")))


def held_out() -> Column:
    """Every fifth document by a checksum of its id; their labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document of the dataset, learnt from the labels that are not held out."""
    docs = table(spark, root, "documents", "doc_id", "text")
    model = fit_toxicity(docs, table(spark, root, "labels", "doc_id", "toxic").where(~held_out()))
    scores = docs.select("doc_id", toxicity_score(spark, model, F.col("text")).alias("score"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
