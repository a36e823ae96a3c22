"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("fact_sales", "dim_customers", "dim_products", "landing_lines")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return int(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, ordered: bool = False):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(folder, sql)
    assert scols == dcols, (scols, dcols)
    if ordered:
        assert srows == drows
    else:
        missing = Counter(drows) - Counter(srows)
        extra = Counter(srows) - Counter(drows)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
