"""Compare a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["crawl_targets", "listing_pages", "listing_cards", "raw_listings", "interim_listings", "processed_listings"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(records, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def compare(spark_df, con, sql: str, digits: int = 9):
    """Assert equal multisets of rows (floats to ``digits`` significant digits)."""
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    res = con.execute(sql)
    want = rows_of(res.fetchall(), digits)
    cols = [d[0] for d in res.description]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:5]
