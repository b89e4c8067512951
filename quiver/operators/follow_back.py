"""Will a new follow be returned?  A follow-back model learned from the event log.

For a valid follow ``a -> b`` at time ``t`` the label is 1 when ``b`` validly
follows ``a`` within the following seven days.  Features use only the follow
snapshot table and events before ``t``:

* whether the snapshot already holds ``b -> a`` or ``a -> b``;
* follower and following counts of both users in the snapshot (log scale);
* the id distance of the two users (log scale): ids are handed out in
  sign-up order, and people who join together tend to know each other;
* whether the log already holds a follow ``b -> a`` before ``t``.

Everything is a join on a user or on a user pair with per-user and per-pair
aggregates, and the model is Spark ML's logistic regression, so training and
scoring are distributed like any other job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.operators.edges import valid_edges
from quiver.operators.events import FOLLOW, valid_events

FEATURES = ["rev_snapshot", "fwd_snapshot", "a_in", "a_out", "b_in", "b_out", "id_gap", "rev_before"]
RETURN_WINDOW = "INTERVAL 7 DAYS"


def _follows(events: DataFrame) -> DataFrame:
    return (
        valid_events(events)
        .where((F.col("action") == FOLLOW) & (F.col("src") != F.col("dst")))
        .select("event_id", F.col("src").alias("a"), F.col("dst").alias("b"), F.col("event_time").alias("t"))
    )


def follow_back_examples(events: DataFrame, follows: DataFrame) -> DataFrame:
    """One row per valid follow: ``event_id, a, b, t``, the features and ``label``."""
    new = _follows(events)
    back = new.select(F.col("a").alias("rb"), F.col("b").alias("ra"), F.col("t").alias("rt"))
    returned = (
        new.join(back, (F.col("a") == F.col("ra")) & (F.col("b") == F.col("rb"))
                 & (F.col("rt") > F.col("t")) & (F.col("rt") <= F.col("t") + F.expr(RETURN_WINDOW)), "left_semi")
        .select("event_id", F.lit(1.0).alias("label"))
    )
    earlier = (
        new.join(back, (F.col("a") == F.col("ra")) & (F.col("b") == F.col("rb")) & (F.col("rt") < F.col("t")),
                 "left_semi")
        .select("event_id", F.lit(1.0).alias("rev_before"))
    )
    snapshot = valid_edges(follows).distinct()
    rev = snapshot.select(F.col("src").alias("b"), F.col("dst").alias("a"), F.lit(1.0).alias("rev_snapshot"))
    fwd = snapshot.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.lit(1.0).alias("fwd_snapshot"))
    edges = valid_edges(follows)
    ins = edges.groupBy(F.col("dst").alias("u")).agg(F.log1p(F.count(F.lit(1))).alias("in_deg"))
    outs = edges.groupBy(F.col("src").alias("u")).agg(F.log1p(F.count(F.lit(1))).alias("out_deg"))

    def degree(prefix: str, table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col("u").alias(prefix), F.col(name).alias(f"{prefix}_{name.split('_')[0]}"))

    examples = (
        new.join(rev, ["a", "b"], "left").join(fwd, ["a", "b"], "left")
        .join(degree("a", ins, "in_deg"), "a", "left").join(degree("a", outs, "out_deg"), "a", "left")
        .join(degree("b", ins, "in_deg"), "b", "left").join(degree("b", outs, "out_deg"), "b", "left")
        .join(earlier, "event_id", "left").join(returned, "event_id", "left")
        .withColumn("id_gap", F.log1p(F.abs(F.col("a") - F.col("b")).cast("double")))
    )
    return examples.fillna(0.0, subset=FEATURES + ["label"])


def train_follow_back(examples: DataFrame, before: _dt.datetime) -> PipelineModel:
    """Fit a scaled logistic regression on the examples with ``t`` before ``before``."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(examples.where(F.col("t") < F.lit(before)))


def score_follow_back(model: PipelineModel, examples: DataFrame, start: _dt.datetime,
                      end: _dt.datetime) -> DataFrame:
    """``event_id, score``: the probability of a follow-back for follows in ``[start, end)``."""
    window = examples.where((F.col("t") >= F.lit(start)) & (F.col("t") < F.lit(end)))
    scored = model.transform(window)
    return scored.select("event_id", vector_to_array("probability")[1].alias("score"))
