"""Schema validation of scans, and coverage on a table where one customer holds a third of
all rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from tidemark import schemas
from tidemark.plans import reports
from tidemark.sources import SchemaMismatch, Tables


def test_scan_rejects_missing_or_mistyped_columns(spark, scratch_dir):
    good = [(1, "c", "C", "f", None, None, None, None, dt.date(2024, 3, 1), "k")]
    df = spark.createDataFrame(good, schemas.RAW_CONVERSION)
    df.drop("unique_key").write.parquet(os.path.join(scratch_dir, "missing", "raw_conversion.parquet"))
    df.withColumn("ingest_seq", F.col("ingest_seq").cast("string")).write.parquet(
        os.path.join(scratch_dir, "mistyped", "raw_conversion.parquet")
    )
    with pytest.raises(SchemaMismatch, match="missing column unique_key"):
        Tables(spark, os.path.join(scratch_dir, "missing")).raw_conversion
    with pytest.raises(SchemaMismatch, match="ingest_seq is string"):
        Tables(spark, os.path.join(scratch_dir, "mistyped")).raw_conversion


def test_scan_keeps_wall_clock_in_any_time_zone(spark, scratch_dir):
    ts = dt.datetime(2024, 3, 10, 2, 30)  # a local time that does not exist in US daylight saving
    rows = [(1, "c", "C", "f", ts, None, None, None, dt.date(2024, 3, 10), "k")]
    spark.createDataFrame(rows, schemas.RAW_CONVERSION).write.parquet(os.path.join(scratch_dir, "raw_conversion.parquet"))
    tz = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = Tables(spark, scratch_dir).raw_conversion.first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
    assert got.demand_date_utc == ts


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Made-up tables: the shared guest account holds a third of all rows, and one customer
    has many one-day match rows."""
    root = str(tmp_path_factory.mktemp("skew"))
    rows = []
    for i in range(3000):
        cust = "GUEST" if i % 3 == 0 else ("" if i % 17 == 0 else f"C{i % 97:03d}")
        day = dt.date(2024, 3, 1) + dt.timedelta(days=i % 40)
        stamp = None if i % 29 == 0 else dt.datetime.combine(day - dt.timedelta(days=i % 3), dt.time(10))
        rows.append((i, f"O{i % 1500}", cust, f"f{i % 11}" if i % 31 else None, stamp, None, stamp, None, day, f"k{i % 2500}"))
    spark.createDataFrame(rows, schemas.RAW_CONVERSION).write.parquet(os.path.join(root, "raw_conversion.parquet"))
    match = [("mg", "GUEST", "GUEST", dt.date(2024, 1, 1), None)]
    match += [(f"m{j}", "C001", "C001", dt.date(2024, 2, 1) + dt.timedelta(days=j), dt.date(2024, 2, 1) + dt.timedelta(days=j)) for j in range(60)]
    match += [(f"n{j}", f"C{j:03d}", f"C{j:03d}", dt.date(2024, 3, 5), dt.date(2024, 3, 25)) for j in range(2, 97)]
    spark.createDataFrame(match, schemas.CUSTOMER_MATCH).write.parquet(os.path.join(root, "customer_match.parquet"))
    return root


@pytest.mark.parametrize(
    "name",
    ["lookup_identity", "uncovered_conversions", "coverage_gaps_fallback", "failing_files", "gaps_per_day",
     "quality_report", "surplus_duplicate_rows", "conversions_by_resolved_customer"],
)
def test_reports_on_skewed_tables(spark, skewed_dir, name):
    cols, rows = duckdb_rows(skewed_dir, reports.EXACT_SQL[name], tables=("raw_conversion", "customer_match"))
    assert_same_rows(getattr(reports, name)(spark, skewed_dir), cols, rows, name)
