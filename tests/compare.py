"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["requests", "upload_lines", "term_counts", "df_snapshot", "cloud_files", "documents", "benchmark"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").value // 1000 if v.tzinfo else v.value // 1000
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, limit: int = 5) -> str | None:
    """None when both hold the same multiset of rows; otherwise a short description."""
    cols = list(spark_pdf.columns)
    if sorted(cols) != sorted(duck_pdf.columns):
        return f"columns differ: {cols} vs {list(duck_pdf.columns)}"
    a, b = rows(spark_pdf, cols), rows(duck_pdf, cols)
    if a == b:
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only sql: {only_b}"
