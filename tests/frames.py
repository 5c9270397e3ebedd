"""Comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

from fxloom.schemas import TABLES


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, (datetime, date)):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records, columns):
    rows = [tuple(_norm(r[c]) for c in columns) for r in records]
    def key(t):
        return tuple(
            (x is None, str(type(x)), (round(x, 4) if isinstance(x, float) else x) if x is not None else 0)
            for x in t
        )

    return sorted(rows, key=key)


def assert_same_rows(spark_df, duck_rel_or_df, columns=None, rel_tol=1e-9):
    """Assert both results hold the same rows, in any order, with float tolerance."""
    cols = columns or spark_df.columns
    left = [r.asDict(recursive=True) for r in spark_df.select(*cols).collect()]
    rel = duck_rel_or_df
    right = [dict(zip(rel.columns, rec)) for rec in rel.fetchall()]
    lrows, rrows = _rows(left, cols), _rows(right, cols)
    assert len(lrows) == len(rrows), f"row counts differ: spark {len(lrows)} vs sql {len(rrows)}"
    for a, b in zip(lrows, rrows):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), f"{c}: {x} != {y} in {a} vs {b}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {a} vs {b}"
