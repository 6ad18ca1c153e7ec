"""Helpers shared by the tests: DuckDB views over the tables, row comparison."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

from lakeferry.session import build_session

TABLES = ["log_records", "log_landings", "checkpoint_lines", "consumer_commits", "offset_snapshots", "feeds", "topic_partitions"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_session():
    s = build_session("local[8]", app_name="lakeferry-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    return s


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def assert_same_rows(got, want, columns=None):
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    if g != w:
        gs, ws = set(g), set(w)
        extra = [r for r in g if r not in ws][:5]
        missing = [r for r in w if r not in gs][:5]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; columns {columns}\n"
                             f"unexpected: {extra}\nmissing: {missing}")
