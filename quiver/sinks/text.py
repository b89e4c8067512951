"""Text and CSV writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.text import csv_line, tuple_line


def write_tuples(df: DataFrame, path: str, key: str, value: str, mode: str = "errorifexists") -> None:
    """Write ``(key,value)`` lines, one file per task, in no particular order."""
    df.select(tuple_line(F.col(key), F.col(value)).alias("value")).write.mode(mode).text(path)


def write_lines(df: DataFrame, path: str, column: str = "value", single_file: bool = False,
                mode: str = "errorifexists") -> None:
    """Write one text line per row from ``column``; to one file when ``single_file``."""
    out = df.select(F.col(column).alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists") -> None:
    """Write header-less CSV lines, quoted by RFC 4180 rules where needed; to one file by default.

    White space around a field is kept.  Only a line feed ends a row, so a
    carriage return inside a field stays there (see :func:`read_csv`).

    Gathering into one file is a single task by nature: use it for reports,
    not for full-size tables.
    """
    write_lines(df.select(csv_line(*map(F.col, df.columns)).alias("value")), path, single_file=single_file, mode=mode)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows written by :func:`write_csv`, for fields without line feeds."""
    return spark.read.schema(schema).options(escape='"', lineSep="\n", emptyValue="").csv(path)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines written by the functions here, as ``value``; a carriage return is part of its line."""
    return spark.read.option("lineSep", "\n").text(path)


def write_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a small report (a handful of ``value`` lines) as exactly one file.

    An empty report still produces the folder, with an empty part file.
    """
    df.select("value").repartition(1).write.mode(mode).text(path)
