"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if isinstance(value, float) and math.isnan(value):
            return ("n", "nan")
        return ("n", round(float(value), 6))
    if hasattr(value, "__float__") and not isinstance(value, str):
        return ("n", round(float(value), 6))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if hasattr(value, "toArray"):
        return ("l", tuple(_norm(float(v)) for v in value.toArray()))
    if value is None:
        return ("z", None)
    return ("s", str(value))


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same(spark_df, source_dir: str, sql: str) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    columns, expected = duckdb_rows(source_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in columns], (spark_df.columns, columns)
    got = normalise(spark_df.collect())
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
