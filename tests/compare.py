"""Compare a Spark result with an expected-result DuckDB query as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from moraflow import schemas


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def diff(spark_df, con, sql: str, limit: int = 5):
    cols = spark_df.columns
    left = Counter(tuple(norm(v) for v in r) for r in spark_df.collect())
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    right = Counter(tuple(norm(v) for v in r) for r in res.fetchall())
    problems = []
    if cols != dcols:
        problems.append(f"columns differ: {cols} vs {dcols}")
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    if only_l or only_r:
        problems.append(f"spark {sum(left.values())} rows, duckdb {sum(right.values())} rows")
        problems += [f"  spark only: {r}" for r in only_l] + [f"  duckdb only: {r}" for r in only_r]
    return problems
