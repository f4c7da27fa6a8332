"""Order-insensitive comparison of result rows, doubles rounded to a few digits."""

import math

import duckdb

TABLES = ["cell_catalog", "phone_trace", "taxi_trace", "bus_trace", "truck_trace"]


def duck(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        return round(v, digits) + 0.0 if math.isfinite(v) else str(v)
    if hasattr(v, "asDict"):
        v = tuple(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_diff(spark_rows, duck_rows, digits=4):
    """None when both multisets of rows are equal, else a short description."""
    a = sorted((_norm(tuple(r), digits) for r in spark_rows), key=repr)
    b = sorted((_norm(tuple(r), digits) for r in duck_rows), key=repr)
    if len(a) != len(b):
        return f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"{x} != {y}"
    return None
