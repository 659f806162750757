"""Comparing a Spark result with a DuckDB result as multisets of rows, with a float tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("inpatient_claims", "claims_export", "synthetic_claims")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.date()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__), str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(a, datetime.datetime):
        a = a.date()
    if isinstance(b, datetime.datetime):
        b = b.date()
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], float_cols: set[int] = frozenset()) -> None:
    """Order-insensitive comparison; float columns are matched to 6 decimals for sorting, 1e-7 when compared."""
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows from Spark, {len(duck_rows)} from DuckDB"

    def sort_key(row):
        return _key(tuple(None if i in float_cols and x is not None else _norm(x) for i, x in enumerate(row)) +
                    tuple(_norm(x) for i, x in enumerate(row) if i in float_cols))

    left = sorted(spark_rows, key=sort_key)
    right = sorted(duck_rows, key=sort_key)
    bad = [(a, b) for a, b in zip(left, right) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ; first: {bad[0]}"
