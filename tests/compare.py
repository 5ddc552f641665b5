"""Multiset comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "raw_conversion",
    "customer_match",
    "customer_identifier",
    "partition_ledger",
    "landing_file",
    "landing_line",
    "repair_append",
    "file_delivery",
    "delivery_line",
)


def duckdb_rows(tables_dir: str, sql: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, other_cols, other_rows, label=""):
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in other_cols], f"{label}: columns {cols} vs {other_cols}"
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(other_rows)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
        )
