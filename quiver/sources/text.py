"""Raw text edge lists: reading folders of text files and parsing them.

Two layouts exist:

* **edge lines** -- one ``src,dst`` edge per line, optionally with more fields;
* **edge batches** -- many space-separated ``src,dst`` tokens per line.

Both are read as a DataFrame ``value string, source_file string`` in which
``source_file`` is the file's path relative to the folder that was read.  All
parsing is done with built-in column expressions, so it runs inside
whole-stage code generation and never leaves the JVM.

Trailing empty fields do not count, as with the JVM's ``String.split(",")``:
``12,`` has a single field while ``,12`` has two.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.functions.ids import parse_id

#: Reasons recorded in an edge-line quarantine.
TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file below ``path`` (recursively) as ``value, source_file``.

    ``source_file`` is the file path relative to ``path``; when ``path`` names a
    single file it is the file's name.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return raw.select("value", relative_name(F.col("_metadata.file_path"), path).alias("source_file"))


def relative_name(file_path: Column, folder: str) -> Column:
    """``file_path`` relative to ``folder``; the bare file name when it does not lie below it."""
    below = (urlparse(folder).path.rstrip("/") or folder.rstrip("/")) + "/"
    start = F.instr(file_path, below)
    return F.when(start > 0, F.substring(file_path, start + len(below), F.length(file_path))).otherwise(
        F.substring_index(file_path, "/", -1))


def first_fields(text: Column) -> tuple[Column, Column]:
    """Fields one and two of comma-separated ``text``; field two is null when there is no comma.

    They are cut out directly, since Spark works out a split anew for every use of one of its fields.
    """
    second = F.substring_index(F.substring_index(text, ",", 2), ",", -1)
    return F.substring_index(text, ",", 1), F.when(F.contains(text, F.lit(",")), second)


def _line_reason(value: Column) -> Column:
    src, dst = map(parse_id, first_fields(value))
    return (
        F.when(value == "", F.lit(None))
        .when(src.isNotNull() & dst.isNotNull(), F.lit(None))
        .when(~F.contains(F.rtrim(value, F.lit(",")), F.lit(",")), F.lit(TOO_FEW_FIELDS))
        .otherwise(F.lit(BAD_ID))
    )


def parse_edge_lines(lines: DataFrame, on_error: str = "quarantine",
                     keep_line: bool = False, id_type: str = "long") -> DataFrame:
    """Typed edges from one-edge-per-line text.

    Fields one and two, stripped of ASCII spaces, must be valid ids (see
    :mod:`quiver.functions.ids`); later fields are ignored.  Empty lines are
    skipped.  Other failing lines are left out (``on_error="quarantine"``; use
    :func:`edge_line_quarantine` to list them) or abort the job
    (``on_error="fail"``).  Returns ``src, dst, source_file`` plus the original
    ``value`` when ``keep_line`` is set.

    ``id_type="long"`` gives bigint ids, so ``007`` and ``7`` are one user;
    ``id_type="string"`` keeps each id's text (stripped of spaces), so they
    are two users -- comparisons with a numeric cap still use the number.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"unknown on_error {on_error!r}; use 'quarantine' or 'fail'")
    if id_type not in ("long", "string"):
        raise ValueError(f"unknown id_type {id_type!r}; use 'long' or 'string'")
    first, second = first_fields(F.col("value"))

    def ident(field: Column) -> Column:
        number = parse_id(field)
        if id_type == "long":
            return number
        return F.when(number.isNotNull(), F.btrim(field, F.lit(" ")))

    parsed = lines.select(
        "value",
        "source_file",
        ident(first).alias("src"),
        ident(second).alias("dst"),
        _line_reason(F.col("value")).alias("reason"),
    ).where(F.col("value") != "")
    if on_error == "fail":
        # Guard each output column so the error fires even when a later
        # projection or filter would not otherwise evaluate the other field.
        failure = F.raise_error(F.concat(
            F.lit("unparsable edge line in "), F.col("source_file"), F.lit(": "), F.col("value")))
        src = F.when(F.col("reason").isNull(), F.col("src")).otherwise(failure)
        dst = F.when(F.col("reason").isNull(), F.col("dst")).otherwise(failure)
        parsed = parsed.select("value", "source_file", src.alias("src"), dst.alias("dst"))
    else:
        parsed = parsed.where("src is not null and dst is not null")
    out = ["src", "dst", "source_file"] + (["value"] if keep_line else [])
    return parsed.select(*out)


def edge_line_quarantine(lines: DataFrame) -> DataFrame:
    """Every non-empty line that fails edge parsing: ``value, source_file, reason``.

    ``reason`` is ``too_few_fields`` (fewer than two fields) or ``bad_id``
    (field one or two is not a valid id).  Repeated lines stay repeated.
    """
    return (
        lines.select("value", "source_file", _line_reason(F.col("value")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def split_tokens(lines: DataFrame) -> DataFrame:
    """One row per token of many-edges-per-line text: ``token, source_file, value``.

    Lines are split on single spaces and empty tokens (from double or trailing
    spaces) are dropped.
    """
    return (
        lines.select("value", "source_file", F.explode(F.split("value", " ")).alias("token"))
        .where(F.col("token") != "")
    )


def parse_edge_tokens(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed edges from many-edges-per-line text, and the failing tokens.

    A token's fields one and two must be valid ids; later fields are ignored.
    Returns ``(edges, quarantine)``: ``src, dst, source_file`` for every valid
    token (repeats kept) and ``token, source_file, value`` for every other one.
    """
    tokens = split_tokens(lines)
    first, second = first_fields(F.col("token"))
    typed = tokens.select(
        "token", "source_file", "value",
        parse_id(first).alias("src"),
        parse_id(second).alias("dst"),
    )
    ok = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return (
        typed.where(ok).select("src", "dst", "source_file"),
        typed.where(~ok).select("token", "source_file", "value"),
    )


def followee_tokens(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Followee text of every good token, and the bad tokens with their line.

    The follower-count jobs never examine the first field: a token is good when
    its second comma-separated field is present and non-empty, and its followee
    is that field's exact text (``042`` and ``42`` are different users).
    Returns ``(followees, bad)`` with columns ``followee, source_file`` and
    ``token, source_file, value``.
    """
    tokens = split_tokens(lines)
    followee = F.get(F.split("token", ","), 1)
    typed = tokens.select("token", "source_file", "value", followee.alias("followee"))
    good = F.coalesce(F.col("followee") != "", F.lit(False))
    return (
        typed.where(good).select("followee", "source_file"),
        typed.where(~good).select("token", "source_file", "value"),
    )
