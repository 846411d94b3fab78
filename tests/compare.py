"""Compare a Spark result with reference rows as multisets.

Floating-point values are compared with a relative tolerance, because sums
of doubles depend on the order in which partitions are combined.
"""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

RAW_TABLES = ("fato_contratos", "dim_produto", "dim_localidade", "bank_aliases", "sql_requests")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the raw tables registered as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.5g}"))
        else:
            key.append((2, repr(v)))
    return key


def _same(a, b, rel: float, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def mismatches(spark_rows, ref_rows, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[tuple]:
    """Pairs of rows that differ once both sides are sorted; empty when equal."""
    a = sorted((tuple(_plain(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_plain(v) for v in r) for r in ref_rows), key=_sort_key)
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    return [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_same(p, q, rel, abs_tol) for p, q in zip(x, y))]
