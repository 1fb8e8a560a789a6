"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("reviews", "review_lines", "user_requests", "product_requests", "stop_words",
          "lineitem", "orders", "part")


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row, digits):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, digits):.{digits}f}"))
        else:
            out.append((0 if v is None else 2, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows_match(got, exp, digits: int = 4):
    """Multiset equality of row tuples, floats compared with a tolerance."""
    assert len(got) == len(exp), (len(got), len(exp))
    got = sorted(got, key=lambda r: _key(r, digits))
    exp = sorted(exp, key=lambda r: _key(r, digits))
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), (g, e)


def assert_same(spark_df, sql: str, folder: str, digits: int = 4):
    """Compare a Spark result with DuckDB SQL: same columns, same rows."""
    got_cols = spark_df.columns
    want = duck(folder).execute(sql)
    want_cols = [d[0] for d in want.description]
    assert want_cols == list(got_cols), (want_cols, got_cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert_rows_match(got, want.fetchall(), digits)
