"""Helpers shared by the tests: sessions, DuckDB views over the tables, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import duckdb

TABLES = (
    "log_lines",
    "log_messages",
    "archived_requests",
    "endpoint_view_batches",
    "run_host_days",
    "run_status_hours",
    "run_endpoints",
    "run_parse_totals",
    "log_file_lines",
)


def data_dir(scale: str) -> str:
    """The folder of one scale (sf0.001, sf0.01, sf0.1, odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def utc_process() -> None:
    """Collected TIMESTAMP values are rendered in the process time zone; make it UTC."""
    os.environ["TZ"] = "UTC"
    time.tzset()


def spark_session():
    from pyspark.sql import SparkSession

    utc_process()
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("weblens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return spark


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return normalized(df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """A short description of how two sorted row lists differ ('' when equal)."""
    if left == right:
        return ""
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return f"{len(left)} vs {len(right)} rows; only first: {only_left}; only second: {only_right}"
