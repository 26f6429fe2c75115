"""Test data folders and comparison of DataFrames with SQL over the same tables."""

from __future__ import annotations

import math
import os

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


def sf_dir(scale: str = "sf0.01") -> str:
    return f"{data_root()}/{scale}"


TABLES = [
    "listing_snapshots", "landing_lines", "api_responses", "index_pages",
    "property_details", "property_changes", "room_items", "room_changes",
]


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, sql: str, data_dir: str):
    """The DataFrame's rows equal the SQL's rows as multisets (floats to 1e-6)."""
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(duckdb_rows(sql, data_dir))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, f"first differences: {mismatched[:3]}"
