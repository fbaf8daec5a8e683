"""Runs a report's reference SQL in DuckDB over the same Parquet tables and compares rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["order_rows", "order_rows_ext", "user_profiles", "weather_replies", "weather_history", "products"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (datetime.datetime, datetime.date, str, int, bool)):
        return value
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def rows(records) -> list:
    return sorted((tuple(canon(v) for v in r) for r in records), key=repr)


def mismatch(spark_rows, sql_rows) -> str:
    a, b = rows(spark_rows), rows(sql_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    return f"{len(a)} vs {len(b)} rows; only in Spark {list(sa - sb)[:3]}; only in SQL {list(sb - sa)[:3]}"
