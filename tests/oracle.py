"""Compare Spark results with plain SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["loans", "loan_lenders", "loan_updates", "loan_csv_lines", "loan_pledges"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return ("null",)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, digits))
    if isinstance(value, int):
        return ("num", round(float(value), digits))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v), digits) for v in value.toArray())
    return ("v", value)


def normalised(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_df, tables_dir: str, sql: str, digits: int = 6) -> None:
    """Same column names and the same bag of rows, floats to ``digits`` decimals."""
    want_cols, want = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    g, w = normalised(spark_df.collect(), digits), normalised(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    assert g == w, [(a, b) for a, b in zip(g, w) if a != b][:5]
