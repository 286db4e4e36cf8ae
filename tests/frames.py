"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TRIP_TABLES = ("yellow_trips", "yellow_trips_legacy", "green_trips", "live_trips", "taxi_zones")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views."""
    con = duckdb.connect()
    for name in TRIP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        if math.isnan(value):
            return (1, 0)
        return (2, float(f"{value:.8g}"))
    if isinstance(value, bool):
        return (3, int(value))
    if isinstance(value, (int, dt.date, dt.datetime, str)):
        return (4, value)
    return (5, str(value))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, sql_rows, columns, rel: float = 1e-9) -> None:
    """Both row lists hold the same multiset of rows, floats within ``rel``."""
    left = sorted((tuple(r) for r in spark_rows), key=lambda r: tuple(_sort_key(v) for v in r))
    right = sorted((tuple(r) for r in sql_rows), key=lambda r: tuple(_sort_key(v) for v in r))
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    for i, (a, b) in enumerate(zip(left, right)):
        for name, x, y in zip(columns, a, b):
            assert _same(x, y, rel), f"row {i} column {name}: Spark {x!r}, SQL {y!r}\n{a}\n{b}"


def compare_with_sql(df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame equals the SQL result by column names and rows."""
    result = con.execute(sql)
    sql_columns = [d[0] for d in result.description]
    sql_rows = result.fetchall()
    assert df.columns == sql_columns, f"columns {df.columns} != {sql_columns}"
    spark_rows = df.collect()
    assert_same_rows(spark_rows, sql_rows, df.columns, rel)
    return len(spark_rows)
