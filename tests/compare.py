"""Comparing DataFrame results with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def normalise(value):
    """A hashable, engine-independent form of one result value: floats
    rounded to 6 places, structs and lists as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in tuple(value))
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows(records) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same(df, con, sql: str) -> int:
    """Assert the DataFrame holds the same multiset of rows as the SQL."""
    got = rows(tuple(r) for r in df.collect())
    want = rows(con.sql(sql).fetchall())
    if got != want:
        extra = sorted(set(got) - set(want), key=repr)[:5]
        missing = sorted(set(want) - set(got), key=repr)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")
    return len(got)
