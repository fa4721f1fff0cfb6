"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["envelopes", "text_files", "kv_lines", "profile_snapshot", "consumer_commits"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        cols.append(c.alias(field.name))
    return [tuple(_norm(v) for v in row) for row in df.select(*cols).collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v - EPOCH
        return d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def diff(spark_side: list[tuple], duck_side: list[tuple], show: int = 5) -> str:
    a, b = Counter(spark_side), Counter(duck_side)
    only_spark, only_duck = a - b, b - a
    if not only_spark and not only_duck:
        return ""
    return (f"spark {len(spark_side)} rows, duckdb {len(duck_side)} rows; "
            f"only in spark: {list(only_spark.items())[:show]}; "
            f"only in duckdb: {list(only_duck.items())[:show]}")
