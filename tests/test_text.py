"""Parsing raw edge text, reading folders, writers and the end-to-end jobs."""

import csv
import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import spark_rows
from quiver.plans import jobs
from quiver.sources.text import (
    edge_line_quarantine, followee_tokens, parse_edge_lines, parse_edge_tokens, read_lines)

# Deliberately malformed edge lines, made up for this test.
LINES = [
    ("1,2", (1, 2), None),
    ("1,2,9", (1, 2), None),
    ("12,34,2011-03-14", (12, 34), None),
    (" 12 , 34", (12, 34), None),
    ("12, 34", (12, 34), None),
    ("12,34 ", (12, 34), None),
    ("000000000012,34", (12, 34), None),
    ("12,034", (12, 34), None),
    ("-5,3", (-5, 3), None),
    ("7,7", (7, 7), None),
    ("12,", None, "too_few_fields"),
    ("12", None, "too_few_fields"),
    (",,", None, "too_few_fields"),
    ("follower_id,followee_id", None, "bad_id"),
    ("usr12,34", None, "bad_id"),
    ("12,NULL", None, "bad_id"),
    ("1,2 3,4", None, "bad_id"),
    ("+5,3", None, "bad_id"),
    (",5", None, "bad_id"),
    ("9223372036854775808,1", None, "bad_id"),
    ("1,2\t", None, "bad_id"),
    ("1,34\r", None, "bad_id"),
]


@pytest.fixture()
def lines(spark):
    rows = [(v, "edges/0.csv") for v, _, _ in LINES] + [("", "edges/0.csv")]
    return spark.createDataFrame(rows, "value string, source_file string")


def test_parse_edge_lines(spark, lines):
    want = sorted([(e[0], e[1], "edges/0.csv") for _, e, _ in LINES if e], key=repr)
    assert spark_rows(parse_edge_lines(lines)) == want


def test_quarantine_reasons(spark, lines):
    want = sorted([(v, "edges/0.csv", r) for v, _, r in LINES if r], key=repr)
    assert spark_rows(edge_line_quarantine(lines)) == want


def test_strict_parsing_fails_even_when_only_counting_capped_rows(spark, lines):
    strict = parse_edge_lines(lines, on_error="fail").where(F.col("src") < 10)
    with pytest.raises(Exception, match="unparsable edge line"):
        strict.select("src").collect()


def test_strict_parsing_accepts_clean_lines(spark):
    clean = spark.createDataFrame([("1,2", "a"), ("", "a"), ("3,4,x", "a")], "value string, source_file string")
    assert spark_rows(parse_edge_lines(clean, on_error="fail")) == [(1, 2, "a"), (3, 4, "a")]


def test_later_fields_never_spoil_an_edge(spark):
    """Made-up lines whose third field is a line separator or more commas."""
    rows = [("1,2,\u2028", "a"), ("3,4,,,", "a"), ("5, 6 ,x,7", "a"), ("8,\u2028", "a"), ("9,,", "a"), (",,", "a"), (",9", "a")]
    lines = spark.createDataFrame(rows, "value string, source_file string")
    assert spark_rows(parse_edge_lines(lines)) == [(1, 2, "a"), (3, 4, "a"), (5, 6, "a")]
    assert {row["value"]: row["reason"] for row in edge_line_quarantine(lines).collect()} == {
        "8,\u2028": "bad_id", "9,,": "too_few_fields", ",,": "too_few_fields", ",9": "bad_id"}


def test_unknown_error_mode(spark, lines):
    with pytest.raises(ValueError):
        parse_edge_lines(lines, on_error="skip")


def test_tokens(spark):
    # Made-up token lines: double and trailing spaces, odd tokens.
    rows = [("5,42 5,042  5,u42 5 5, 5,42,1 ", "b/1.txt"), ("", "b/1.txt"), ("6,42", "b/2.txt")]
    df = spark.createDataFrame(rows, "value string, source_file string")
    followees, bad = followee_tokens(df)
    assert sorted(r.followee for r in followees.collect()) == ["042", "42", "42", "42", "u42"]
    assert sorted(r.token for r in bad.collect()) == ["5", "5,"]
    edges, rejected = parse_edge_tokens(df)
    assert spark_rows(edges) == [(5, 42, "b/1.txt"), (5, 42, "b/1.txt"), (5, 42, "b/1.txt"), (6, 42, "b/2.txt")]
    assert sorted(r.token for r in rejected.collect()) == ["5", "5,", "5,u42"]


def write_files(root, files):
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write(text)


def test_read_lines_keeps_relative_file_names(spark, workdir):
    write_files(workdir, {"edges/a.csv": "1,2\n\n3,4\n", "edges/deep/b.csv": "5,6\n"})
    got = spark_rows(read_lines(spark, workdir))
    assert got == [("", "edges/a.csv"), ("1,2", "edges/a.csv"), ("3,4", "edges/a.csv"), ("5,6", "edges/deep/b.csv")]


def test_follower_count_text_job(spark, workdir):
    src = os.path.join(workdir, "in")
    write_files(src, {"p1.txt": "1,2 3,2 3,2\n2,4 9,x\n", "p2.txt": "7,2  8,07 \n9\n"})
    out = os.path.join(workdir, "out")
    result = jobs.follower_count_text_job(spark, src, out, "RDDG", rejects_path=os.path.join(workdir, "bad"))
    assert sorted(r.value for r in result.collect()) == ["(07,1)", "(2,4)", "(4,1)", "(x,1)"]
    assert spark.read.parquet(os.path.join(workdir, "bad")).count() == 1
    with pytest.raises(AnalysisException):
        jobs.follower_count_text_job(spark, src, out, "RDDR")
    with pytest.raises(ValueError):
        jobs.follower_count_text_job(spark, src, os.path.join(workdir, "o2"), "MODE")


def test_seeded_job_counts_files_not_partitions(spark, workdir):
    src = os.path.join(workdir, "in")
    write_files(src, {"a.txt": "1,2 3,2\n", "b.txt": "4,2\n", "c.txt": "5,2 5,3\n"})
    got = jobs.follower_count_seeded_job(spark, src, os.path.join(workdir, "out"), seed=10)
    assert sorted(r.value for r in got.collect()) == ["(2,34)", "(3,11)"]
    plain = jobs.follower_count_seeded_job(spark, src, os.path.join(workdir, "out0"), seed=0)
    assert sorted(r.value for r in plain.collect()) == ["(2,4)", "(3,1)"]


def test_csv_job_writes_one_headerless_file(spark, workdir):
    src = os.path.join(workdir, "in")
    write_files(src, {"a.txt": "1,2 3,2 4,\"q\n", "b.txt": "1,x,y 2,a\n"})
    out = os.path.join(workdir, "out")
    got = jobs.follower_count_csv_job(spark, src, out, show=False)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    assert spark_rows(got) == [('"q', 1), ("2", 2), ("a", 1), ("x", 1)]
    with open(os.path.join(out, parts[0])) as f:
        assert '"""q",1' in f.read().splitlines()


@pytest.mark.parametrize("job,labels", [(jobs.triangle_reduce_job, jobs.REDUCE_LABELS),
                                        (jobs.triangle_replicated_job, jobs.REPLICATED_LABELS)])
def test_triangle_jobs(spark, workdir, job, labels):
    src = os.path.join(workdir, "in")
    write_files(src, {"a.csv": "1,2\n2,3\n3,1\n1,2\nbad line\n\n", "b.csv": "7,8\n8,9\n9,7\n"})
    got = job(spark, src, os.path.join(workdir, "out"), max_id=5, mode="RDD")
    assert [r.value for r in got.collect()] == [f"({labels['RDD']},2)"]
    empty_out = os.path.join(workdir, "empty")
    empty = job(spark, src, empty_out, max_id=2, mode="DF")
    assert empty.count() == 0
    assert len([f for f in os.listdir(empty_out) if f.startswith("part-")]) == 1
    with pytest.raises(ValueError):
        job(spark, src, os.path.join(workdir, "x"), mode="DSET")


def test_max_filter_job_copies_lines_unchanged(spark, workdir):
    src = os.path.join(workdir, "in")
    write_files(src, {"a.csv": " 1 , 2\n1,2,extra\n99,x\n5,50\n3,4\n3,4\n"})
    got = jobs.max_filter_job(spark, src, os.path.join(workdir, "out"), max_id=10, single_file=True)
    assert sorted(r.value for r in got.collect()) == [" 1 , 2", "1,2,extra", "3,4", "3,4"]


def test_ingest_jobs(spark, workdir):
    src = os.path.join(workdir, "in")
    write_files(src, {"e/a.csv": "1,2\n12,\n3,4\n", "e/b.csv": "x,y\n5,6\n"})
    table = os.path.join(workdir, "t")
    got = jobs.edge_lines_ingest(spark, src, table, table + "-q")
    assert spark_rows(got) == [(1, 2, "e/a.csv"), (3, 4, "e/a.csv"), (5, 6, "e/b.csv")]
    assert spark.read.parquet(table + "-q").count() == 2
    with pytest.raises(Exception):
        jobs.edge_lines_ingest(spark, src, os.path.join(workdir, "strict"), strict=True)


def test_textual_ids_keep_leading_zeros_apart(spark):
    from quiver.operators.edges import filter_max_id
    from quiver.operators.triangles import triangle_count

    rows = [("1,07", "a"), ("07,3", "a"), ("3,1", "a"), ("7,3", "a"), ("x,3", "a")]
    df = spark.createDataFrame(rows, "value string, source_file string")
    text_edges = parse_edge_lines(df, id_type="string")
    assert spark_rows(text_edges) == [("07", "3", "a"), ("1", "07", "a"), ("3", "1", "a"), ("7", "3", "a")]
    assert spark_rows(triangle_count(filter_max_id(text_edges, 10))) == [(3, 1)]
    assert spark_rows(triangle_count(filter_max_id(parse_edge_lines(df), 10))) == [(6, 2)]
    assert spark_rows(triangle_count(filter_max_id(text_edges, 5))) == [(0, 0)]
    with pytest.raises(ValueError):
        parse_edge_lines(df, id_type="int")


def test_csv_keeps_white_space_around_fields(spark, workdir):
    from quiver.sinks.text import write_csv

    path = os.path.join(workdir, "csv")
    write_csv(spark.createDataFrame([(" 42\t", 1)], "followee string, followers int"), path)
    assert [row.value for row in spark.read.text(path).collect()] == [" 42\t,1"]


def test_handles_that_end_in_sigma_are_equal(spark):
    from quiver.functions.text import normalize_handle

    rows = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",), (" ΟΔΟσ ",)], "handle string")
    assert rows.select(normalize_handle(F.col("handle")).alias("handle")).distinct().count() == 1


def test_triangle_report_sets_invalid_lines_aside(spark, workdir):
    lines = spark.createDataFrame([("1,2", "a"), ("2,3", "a"), ("3,1", "a"), ("x,1", "a")], "value string, source_file string")
    rejects = os.path.join(workdir, "rejects")
    report = jobs.triangle_reduce_job(spark, lines, os.path.join(workdir, "out"), rejects_path=rejects)
    assert [row.value for row in report.collect()] == ["(DF Reduce Join,1)"]
    assert [row.value for row in spark.read.parquet(rejects).collect()] == ["x,1"]


def test_a_carriage_return_stays_in_its_field_and_line(spark, workdir):
    batches = spark.createDataFrame([("1,34\r 1,34\r 2,5", "a")], "value string, source_file string")
    counts = jobs.follower_count_csv_job(spark, batches, os.path.join(workdir, "csv"), show=False)
    assert spark_rows(counts) == [("34\r", 2), ("5", 1)]
    (part,) = glob.glob(os.path.join(workdir, "csv", "part-*"))
    with open(part, newline="") as file:
        assert sorted(csv.reader(file)) == [["34\r", "2"], ["5", "1"]]
    for job, values in ((jobs.follower_count_text_job, ["(34\r,2)", "(5,1)"]), (jobs.follower_count_seeded_job, ["(34\r,12)", "(5,11)"])):
        assert sorted(row.value for row in job(spark, batches, os.path.join(workdir, job.__name__)).collect()) == values
    lines = spark.createDataFrame([("1,2,a\rb", "a"), ("x\r", "a")], "value string, source_file string")
    assert [row.value for row in jobs.max_filter_job(spark, lines, os.path.join(workdir, "capped")).collect()] == ["1,2,a\rb"]


def test_closed_walks_tell_ids_apart_by_their_text(spark, workdir):
    rows = [("12, 3", "a"), ("3,4,x", "a"), (" 4,12", "a"), ("4,12", "a"), ("4,012", "a"), ("012,012", "a"), ("3,90", "a"), ("y,1", "a")]
    lines = spark.createDataFrame(rows, "value string, source_file string")
    out, rejects = os.path.join(workdir, "walks"), os.path.join(workdir, "rejects")
    walks = jobs.closed_walk_csv_job(spark, lines, out, max_id=50, rejects_path=rejects)
    assert walks.columns == ["source", "destination", "twoPathNode"]
    cycle = [("12", "3", "4"), ("3", "4", "12"), ("4", "12", "3")]
    assert spark_rows(walks) == sorted(cycle * 2 + [("012", "012", "012")], key=repr)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1 and spark.read.parquet(rejects).count() == 1
    with pytest.raises(Exception, match="exist"):
        jobs.closed_walk_csv_job(spark, lines, out)


def test_numbers_have_no_gaps(spark):
    from quiver.operators.numbering import number_values

    values = spark.range(0, 5000, 1, 7).selectExpr("CASE WHEN id % 9 > 0 THEN id % 1000 END AS id")
    numbers = number_values(values, "id").collect()
    assert sorted(row["number"] for row in numbers) == list(range(1000))
    assert sorted(row["id"] for row in numbers) == list(range(1000))
