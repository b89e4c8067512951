"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame


def canon(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return canon(float(value)) if value != value.to_integral_value() else int(value)
    if isinstance(value, float):
        if value == int(value) and abs(value) < 2**53:
            return int(value)
        return float(f"{value:.10g}")
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def canon_rows(rows) -> list[tuple]:
    return sorted((tuple(canon(v) for v in row) for row in rows), key=repr)


def spark_rows(df: DataFrame) -> list[tuple]:
    return canon_rows(df.collect())


def duck(sql: str, tables: dict[str, str]) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each name bound to a Parquet file; return columns and rows."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, canon_rows(cur.fetchall())


def edges_df(spark, pairs, with_time=False):
    """A follows-shaped DataFrame from ``(src, dst)`` pairs (None allowed)."""
    if with_time:
        return spark.createDataFrame(pairs, "src long, dst long, followed_at timestamp")
    return spark.createDataFrame([tuple(p) for p in pairs], "src long, dst long")
