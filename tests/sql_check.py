"""Run a job and the SQL form of its result (DuckDB over the same Parquet tables) and compare."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("movies", "ratings", "title_searches", "user_requests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, digits: int = 6) -> list:
    return sorted((tuple(_norm(x, digits) for x in r) for r in records), key=repr)


def compare(df, con, sql: str, digits: int = 6) -> tuple[list, list]:
    return rows_of(df.collect(), digits), rows_of(con.execute(sql).fetchall(), digits)
