"""Comparable rows of DataFrames and of SQL results."""

from __future__ import annotations

import datetime as dt
import math
import os


def normalise(value, digits: int = 6):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def rows_of(df, digits: int = 6) -> list[tuple]:
    return sorted((tuple(normalise(v, digits) for v in row) for row in df.collect()), key=repr)


def sql_rows(folder: str, sql: str, digits: int = 6) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    result = con.execute(sql).fetchall()
    return sorted((tuple(normalise(v, digits) for v in row) for row in result), key=repr)


def assert_same_rows(df, folder: str, sql: str, digits: int = 6) -> None:
    got = rows_of(df, digits)
    want = sql_rows(folder, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
