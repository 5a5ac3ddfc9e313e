"""Every job that has a SQL statement of its result matches it (DuckDB over the same tables)."""

from __future__ import annotations

import os
from functools import partial

import pytest

from postflow.plans import  slices, sql
from tests.conftest import data_root, duck, duck_rows, spark_rows
ARGUMENTS = {"scheduled_run_replay": {"min_rows": 1}}


def folders() -> list[str]:
    out = ["sf0.01"]
    if os.path.isdir(f"{data_root()}/odd"):
        out.append("odd")
    return out


def test_slice_extract_lands_latest_slice(spark):
    data_dir = f"{data_root()}/sf0.01"
    run = partial(slices.slice_extract_land, min_rows=1)
    columns, got = spark_rows(run(spark, data_dir))
    want_sql = """
        WITH p AS (SELECT DISTINCT hash, fid, ts, text, parent_hash, parent_url, root_parent_url FROM posts),
        l AS (SELECT date_trunc('hour', max(ts)) - to_hours(hour(max(ts)) % 2) AS s FROM posts)
        SELECT strftime(l.s, '%Y-%m-%d-%H') AS slice, hash, fid, ts, NULLIF(text, '<nil>') AS text,
               NULLIF(parent_hash, '<nil>') AS parent_hash, NULLIF(parent_url, '<nil>') AS parent_url,
               NULLIF(root_parent_url, '<nil>') AS root_parent_url
        FROM p, l WHERE ts >= l.s AND ts < l.s + INTERVAL 2 HOUR
    """
    assert got == duck_rows(duck(data_dir), want_sql, columns)


def test_slice_extract_refuses_small_slice(spark):
    with pytest.raises(slices.SliceTooSmall):
        slices.slice_extract_land(spark, f"{data_root()}/sf0.01", min_rows=1000)


DUCKDB_TYPE = {
    "bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMP WITH TIME ZONE", "date": "DATE", "double": "DOUBLE", "boolean": "BOOLEAN",
    "array<string>": "VARCHAR[]",
}
