"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["movie_ratings", "movie_titles", "rating_lines", "delivery_files", "title_lines"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(r) for r in df.collect()]
    return df.columns, rows


def assert_matches(df, data_dir: str, sql: str) -> int:
    """Assert the DataFrame equals the SQL result as a multiset; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    left, right = normalise(s_rows), normalise(d_rows)
    if left != right:
        only_s = [r for r in left if r not in right][:5]
        only_d = [r for r in right if r not in left][:5]
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} reference rows; "
            f"only in spark: {only_s}; only in reference: {only_d}"
        )
    return len(left)
