"""Helpers that compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, sf_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def normalized(rows, columns):
    out = [tuple(_norm(r[c] if not isinstance(r, tuple) else r[i]) for i, c in enumerate(columns)) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, sql: str, sf_dir: str, rel_tol: float = 0.0) -> None:
    cols, expected = duckdb_rows(sql, sf_dir)
    actual_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    actual = sorted([tuple(_norm(r[c]) for c in cols) for r in actual_rows], key=_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(actual) == len(exp), f"row counts differ: {len(actual)} vs {len(exp)}"
    for a, e in zip(actual, exp, strict=True):
        if rel_tol == 0.0:
            assert a == e, f"row differs:\n spark  {a}\n duckdb {e}"
        else:
            for x, y in zip(a, e, strict=True):
                if isinstance(x, float) and isinstance(y, float):
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), f"{a} vs {e}"
                else:
                    assert x == y, f"row differs:\n spark  {a}\n duckdb {e}"
