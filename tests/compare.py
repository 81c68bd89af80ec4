"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from ordermill.sources.schemas import FEEDS


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 3)) if isinstance(v, float) else repr(v)) for v in row)


def rows_differ(spark_rows, duck_rows, tol: float = 1e-6, tolerances: dict[int, float] | None = None):
    """None when the two row multisets match, else a short description of the first difference."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return f"width {len(ra)} != {len(rb)}"
        for i, (x, y) in enumerate(zip(ra, rb)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{ra} != {rb}"
                    continue
                t = (tolerances or {}).get(i, tol)
                if abs(float(x) - float(y)) > t + 1e-9:
                    return f"{ra} != {rb}"
            elif x != y:
                return f"{ra} != {rb}"
    return None
