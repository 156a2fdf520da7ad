"""Compare a job's result with its DuckDB DuckDB SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

PROJECT_TABLES = (
    "array_moves",
    "feol_moves",
    "beol_moves",
    "panel_master",
    "defect_feed",
    "defect_legacy",
    "test_feed",
    "qa_feed",
    "fma_feed",
    "material_feed",
    "scrap_feed",
    "pcc_code_feed",
    "panel_master_legacy",
    "site_settings",
)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v == v.to_integral() else str(v))
    if isinstance(v, float):
        return ("n", str(decimal.Decimal(repr(v)).normalize()))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", str(decimal.Decimal(v).normalize()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    """(equal, message): same columns in the same order and the same multiset of rows."""
    cols, expected = duckdb_rows(folder, sql)
    if list(spark_df.columns) != cols:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    got = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    if got == want:
        return True, f"{sum(want.values())} rows equal"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"spark {sum(got.values())} rows, duckdb {sum(want.values())}; extra {extra}; missing {missing}"
