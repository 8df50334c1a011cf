"""Compare a Spark result with reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from tidymart.schemas import SOURCE_NAMES


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), 2)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_sql(source_dir: str, sql: str, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in duck(source_dir).sql(sql).fetchall()]


def assert_same(df, source_dir: str, sql: str, ordered: bool = False, digits: int = 6):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(source_dir, sql, digits)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)} expected"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
