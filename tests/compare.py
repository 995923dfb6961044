"""Helpers to compare a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter
from decimal import Decimal

TABLES = ["observations", "raw_readings", "csv_uploads", "city_coords", "city_normals", "forecasts", "model_runs", "forecast_draws"]


def duck_connection(base_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x, digits)) for k, x in v.items()))
    if isinstance(v, (_dt.datetime, _dt.date, int, str)):
        return v
    if hasattr(v, "asDict"):
        return normalize(tuple(v), digits)
    return v


def row_key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(normalize(x) for x in r) for r in df.collect()), key=row_key)


def duck_rows(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(normalize(x) for x in r) for r in res.fetchall()), key=row_key)


def _close(a, b) -> bool:
    """Equal, or doubles one unit of the last compared digit apart: sums in another order may round the other way."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.5e-6)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    cols, expected = duck_rows(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = spark_rows(spark_df)
    only_spark, only_sql = (sorted((x - y).elements(), key=row_key) for x, y in ((Counter(got), Counter(expected)), (Counter(expected), Counter(got))))
    if _close(tuple(only_spark), tuple(only_sql)):
        return None
    return f"rows {len(got)} vs {len(expected)}; only spark {only_spark[:limit]}; only sql {only_sql[:limit]}"
