"""Compare a Spark result with the DuckDB answer of a reference statement."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("catalog_snapshot", "raw_games", "listing_pages", "detail_responses", "data_contract")


def duckdb_answer(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _cell(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if math.isinf(value):
            return value
        return round(value, digits) + 0.0
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_cell(v, digits) for v in value)
    if isinstance(value, (pd.Timestamp, datetime.datetime)):
        value = pd.Timestamp(value)
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        if value == value.normalize():
            return value.date().isoformat()
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _cell(value.item(), digits)
    return value


def normalise(frame: pd.DataFrame, digits: int) -> list[tuple]:
    frame = frame.astype(object).where(frame.notna(), None)
    rows = [tuple(_cell(v, digits) for v in row) for row in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, sql: str, folder: str, digits: int = 6) -> None:
    expected = duckdb_answer(sql, folder)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    got, want = normalise(actual, digits), normalise(expected, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w, digits)]
    assert not mismatches, f"{len(mismatches)} differing rows, first: {mismatches[:3]}"


def _close(a, b, digits: int) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=10 ** -digits)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=10 ** -digits)
    return a == b
