"""The stages of the corpus pipeline on documents without ids.

All texts and addresses here are made up for the tests.
"""

import corpus_pipeline


def test_stages_reach_documents_without_an_id(spark, workdir):
    copied = " ".join(f"word{i}" for i in range(30))
    passage = " ".join(f"item{i}" for i in range(12))
    rows = [(None, copied), (7, copied), (3, copied), (None, f"so {passage} it is"), (None, "to a@b.example"), (None, None), (5, "rest")]
    docs = spark.createDataFrame([(i, text, len(text or "")) for i, text in rows], "doc_id long, text string, n_chars long")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    left = lambda stage: sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, workdir).collect()), key=str)
    assert left(corpus_pipeline.drop_near_copies) == sorted(rows[2:], key=str)
    assert left(corpus_pipeline.drop_benchmark_texts) == sorted(rows[:3] + rows[4:], key=str)
    assert left(corpus_pipeline.redact_personal_data) == sorted(rows[:4] + [(None, "to [email]")] + rows[5:], key=str)
