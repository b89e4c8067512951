"""The follow-back model separates returned follows from the rest on sf0.01."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from quiver.operators import follow_back
from quiver.plans import event_reports
from quiver.sources.tables import events_table, follows_table


def test_follow_back_auc(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scores = event_reports.follow_back_scores(spark, root)
    examples = follow_back.follow_back_examples(events_table(spark, root), follows_table(spark, root))
    joined = scores.join(examples.select("event_id", "label", "t"), "event_id")
    assert joined.count() == scores.count() == scores.select("event_id").distinct().count()
    assert joined.where("t < '2026-11-20' OR t >= '2026-11-24'").count() == 0
    assert joined.where("score < 0 OR score > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.6
