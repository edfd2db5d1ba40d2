"""Comparison helpers: Spark results against DuckDB results, order-insensitive."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["request_log", "server_log", "message_stream", "labelled_messages", "libsvm_points",
          "prose_lines", "stop_words", "job_settings"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("nan",)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("n",)
    return ("v", v)


def rows_of(values) -> list:
    """Normalised, sorted rows for order-insensitive comparison."""
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def assert_same_rows(spark_rows, duck_rows, columns=None):
    a = rows_of(spark_rows)
    b = rows_of(duck_rows)
    if a != b:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark {extra}; only in SQL {missing}")
