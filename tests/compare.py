"""Helpers to compare a Spark result with an expected row set."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

JSON_COLUMNS = {"document", "action", "source"}
TABLES = ("behavior_log", "behavior_messages", "consumer_offsets", "index_documents")


def _canon(name: str, value):
    if value is None:
        return None
    if name in JSON_COLUMNS:
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            raise AssertionError("naive datetime in comparison")
        return int(value.timestamp() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df: DataFrame, columns=None) -> Counter:
    columns = columns or df.columns
    exprs = []
    for name in columns:
        field = df.schema[name]
        if isinstance(field.dataType, TimestampType):
            exprs.append(F.unix_micros(F.col(name)).alias(name))
        else:
            exprs.append(F.col(name))
    rows = df.select(*exprs).collect()
    return Counter(tuple(_canon(c, r[c]) for c in columns) for r in rows)


def duckdb_rows(sql: str, tables_dir: str, columns) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(tables_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = Counter()
    for row in rel.fetchall():
        record = dict(zip(names, row))
        out[tuple(_canon(c, record[c]) for c in columns)] += 1
    return out


def assert_same_rows(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual == expected:
        return
    missing = expected - actual
    extra = actual - expected
    raise AssertionError(
        f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected; "
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; extra {sum(extra.values())} e.g. {list(extra)[:3]}"
    )
