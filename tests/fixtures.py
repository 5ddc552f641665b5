"""Small hand-built tables covering the edge cases of coverage and repair."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


def d(s: str | None) -> dt.date | None:
    return None if s is None else dt.date.fromisoformat(s)


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


EDGE_MATCH = [
    ("k1", "A", "A", "2024-01-05", "2024-01-10"),
    ("k2", "A", "Z", "2024-01-15", None),
    ("k3", "B", "B", "2024-01-01", "2024-01-10"),
    ("k4", "B", "Z", "2024-01-08", None),
    ("k5", "C", "C", None, None),
]

# (n, conversion_id, customer_id, file, demand_utc, shipped_utc, demand_local, shipped_local)
EDGE_CONVERSION = [
    (1, "c01", "A", "f1", "2024-01-05 00:00:00", None, None, None),
    (2, "c02", "A", "f1", "2024-01-10 23:59:59", "2024-01-12 00:00:00", None, None),
    (3, "c03", "A", "f2", "2024-01-12 08:00:00", None, None, None),
    (4, "c04", "A", "f2", "2024-01-12 09:00:00", None, None, None),
    (5, "c04", "A", "f2", "2024-01-12 10:00:00", None, None, None),
    (6, "c05", "A", "f1", "2024-02-01 00:00:00", None, None, None),
    (7, "c06", "B", "f1", "2024-01-09 00:00:00", None, None, None),
    (8, "c07", "A", "f3", None, "2024-01-06 00:00:00", "2024-01-02 00:00:00", None),
    (9, "c08", "D", "f4", None, None, "2024-01-03 00:00:00", "2024-01-07 00:00:00"),
    (10, "c09", "D", "f4", None, None, None, None),
    (11, None, "D", "f5", "2024-01-03 00:00:00", None, None, None),
    (12, "qa_order", "D", "f5", "2024-01-03 00:00:00", None, None, None),
    (13, "c10", None, "f5", "2024-01-03 00:00:00", None, None, None),
    (14, "c11", "", "f6", "2024-01-03 00:00:00", None, None, None),
    (15, "c12", "E", None, "2024-01-04 00:00:00", None, None, None),
    (16, "c13", "C", "f7", "2024-01-04 00:00:00", None, None, None),
    (17, "c14", "A", "f8", "3000-01-02 00:00:00", None, None, None),
    (18, "c15", "A", "f3", None, None, None, "2024-01-07 00:00:00"),
]


def edge_match(spark: SparkSession) -> DataFrame:
    rows = [(k, c, og, d(s), d(e)) for k, c, og, s, e in EDGE_MATCH]
    return spark.createDataFrame(rows, schemas.CUSTOMER_MATCH)


def edge_conversion(spark: SparkSession) -> DataFrame:
    """The edge conversions as raw rows: ingest_seq = n, all on one partition day, unique
    keys equal to n."""
    rows = [
        (n, cid, cust, f, ts(a), ts(b), ts(c), ts(e), dt.date(2024, 2, 2), f"u{n}")
        for n, cid, cust, f, a, b, c, e in EDGE_CONVERSION
    ]
    return spark.createDataFrame(rows, schemas.RAW_CONVERSION)
