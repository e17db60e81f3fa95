"""Dashboard, status and payload queries against their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest
from lodgeflow.plans import dashboard as D
from lodgeflow.plans import extraction as X
from lodgeflow.plans import status as S


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "isoformat"):
        return str(value)[:19]
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def rows(seq):
    return sorted((tuple(normal(v) for v in r) for r in seq), key=repr)


def test_pages_of_offers_by_the_last_row_seen(spark, mid_dir):
    pages, after = [], None
    for _ in range(3):
        pages.append(D.run_browse_offers(spark, mid_dir, limit=7, offset=0, after=after).collect())
        after = (pages[-1][-1].scraped_at, pages[-1][-1].id)
    assert [r for page in pages for r in page] == D.run_browse_offers(spark, mid_dir, limit=21, offset=0).collect()
