"""Jobs that set right what earlier loads left behind: details that only re-sent copies carry, missing
order dates, and a match table grown out of many repairs.

Merge re-sent rows first: settling order dates works on the conversions as they stand.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import coverage, dedupe
from tidemark.operators import repair as repair_ops
from tidemark.operators.identity_history import resolved_history
from tidemark.operators.order_dates import order_dates, settled_time
from tidemark.plans import defaults
from tidemark.plans.backfill import (
    CONVERSION_COLUMNS,
    DROPPED,
    MATCH_TABLE_COLUMNS,
    PARTITION,
    RAW_COLUMNS,
    REPLACED,
    _all_days,
    as_tables,
    build_conversion_partitions,
    match_version,
)
from tidemark.session import scratch_path
from tidemark.sources.days import DAY_WRITE, write_days
from tidemark.sources.scans import scan_if_present, scan_table
from tidemark.sources.sinks import append_rows, write_new
from tidemark.sources.tables import Tables

LOG = logging.getLogger(__name__)


def merge_resent_rows(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Fills each kept row with the latest details among its re-sent copies, and rebuilds the
    conversions of the days on which that changes a row. Returns all kept rows so merged.

    Copies that de-duplication removed before count too, unless their file was replaced since.
    """
    t = as_tables(spark, tables_dir)
    known = t.raw_conversion
    dropped = scan_if_present(spark, t.path(DROPPED), schemas.RAW_CONVERSION, DROPPED)
    if dropped is not None:
        replaced = scan_if_present(spark, t.path(REPLACED), schemas.FILE_CONTENT, REPLACED)
        if replaced is not None:
            dropped = dropped.join(replaced, "source_file_name", "left_anti")
        known = known.unionByName(dropped)
    # The rows are read for the days, the rebuild and the result: they are merged once and kept.
    path = scratch_path(spark, "merged-rows")
    write_new(dedupe.merged_rows(known), path)
    merged = spark.read.parquet(path)
    days = _all_days(merged.where("is_changed"))
    rebuilt = merged.where(F.col(PARTITION).isin(days)).select(*CONVERSION_COLUMNS)
    write_days(rebuilt.hint("rebalance", PARTITION), t.path("conversion"), days)
    return merged.select(*RAW_COLUMNS)


def settle_conversions(
    spark: SparkSession, tables_dir: str | Tables, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    """Writes derived UTC order times into the conversions that lack one, covers the purchases on their
    settled dates, and returns the files that still fail the strict coverage test.

    Only days with such conversions are rewritten; the table is built first where there is none.
    """
    t = as_tables(spark, tables_dir)
    if scan_if_present(spark, f"{t.path('conversion')}.log", DAY_WRITE) is None:
        build_conversion_partitions(spark, t)
    before = t.conversion
    days = _all_days(before.where(F.col("demand_date_utc").isNull() & settled_time().isNotNull()))
    if days:
        settled = before.where(F.col(PARTITION).isin(days)).withColumn("demand_date_utc", F.coalesce("demand_date_utc", settled_time()))
        write_days(settled.hint("rebalance", PARTITION), t.path("conversion"), days)
    rows = repair_ops.converge_repair(t.conversion, t.customer_match, exclude_ids).checkpoint()
    append_rows(rows.select(*MATCH_TABLE_COLUMNS), t.path("customer_match"))
    return coverage.failing_files(t.conversion, t.customer_match, exclude_ids)


def settle_order_dates(
    spark: SparkSession, tables_dir: str | Tables, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    """Runs :func:`settle_conversions`, logs how many files still fail, and returns the settled date of
    every raw row without a UTC order time, with its coverage before the repair."""
    t = as_tables(spark, tables_dir)
    dates = order_dates(t.raw_conversion, t.customer_match).checkpoint()
    LOG.info("%d files fail the coverage test on settled dates", settle_conversions(spark, t, exclude_ids).count())
    return dates


def rebuild_match_history(
    spark: SparkSession,
    tables_dir: str | Tables,
    refresh_date: dt.date = defaults.REFRESH,
    end: dt.date = defaults.END,
    exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS,
) -> DataFrame:
    """Builds the match table anew: every customer's resolved ids from ``refresh_date`` to ``end``, and
    one-day self-matches for purchases that these leave uncovered. Nothing of the old table is used.

    The result is a new version, current only once it is complete. Keys are made of customer and day,
    so a second run gives the same rows.
    """
    t = as_tables(spark, tables_dir)
    file_name = match_version("history")
    path = f"{t.root}/{file_name}"
    key = F.sha2(F.concat(F.lit("history|"), "customer_id", F.date_format("effective_start_date", "|yyyy-MM-dd")), 256)
    history = resolved_history(t.customer_identifier, refresh_date, end).withColumn("unique_customer_key", key)
    write_new(history.select(*MATCH_TABLE_COLUMNS), path)
    written = scan_table(spark, path, schemas.CUSTOMER_MATCH, "customer_match")
    rows = repair_ops.converge_repair(t.raw_conversion, written, exclude_ids)
    append_rows(rows.select(*MATCH_TABLE_COLUMNS), path)
    t.make_current("customer_match", file_name)
    return t.customer_match


MERGE_RESENT_ROWS_SQL = """
WITH m AS (
  SELECT unique_key AS k, CASE WHEN unique_key IS NULL THEN ingest_seq END AS own,
         arg_min(ingest_seq, (partition_date, ingest_seq)) AS ingest_seq,
         arg_max(conversion_id, (partition_date, ingest_seq)) FILTER (WHERE conversion_id IS NOT NULL) AS conversion_id,
         arg_max(customer_id, (partition_date, ingest_seq)) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
         arg_max(demand_date_utc, (partition_date, ingest_seq)) FILTER (WHERE demand_date_utc IS NOT NULL) AS demand_date_utc,
         arg_max(shipped_date_utc, (partition_date, ingest_seq)) FILTER (WHERE shipped_date_utc IS NOT NULL) AS shipped_date_utc,
         arg_max(demand_date, (partition_date, ingest_seq)) FILTER (WHERE demand_date IS NOT NULL) AS demand_date,
         arg_max(shipped_date, (partition_date, ingest_seq)) FILTER (WHERE shipped_date IS NOT NULL) AS shipped_date
  FROM raw_conversion GROUP BY 1, 2)
SELECT m.ingest_seq, m.conversion_id, m.customer_id, r.source_file_name, m.demand_date_utc, m.shipped_date_utc,
       m.demand_date, m.shipped_date, r.partition_date, r.unique_key
FROM m JOIN raw_conversion r USING (ingest_seq)
"""

SETTLE_ORDER_DATES_SQL = """
WITH r AS (
  SELECT ingest_seq, customer_id, demand_date AS t, shipped_date_utc - shipped_date AS own,
         CAST(demand_date + INTERVAL 4 HOUR AS DATE) AS d4, CAST(demand_date + INTERVAL 5 HOUR AS DATE) AS d5
  FROM raw_conversion WHERE demand_date_utc IS NULL),
s AS (
  SELECT *, CASE WHEN t IS NULL THEN 'no_time' WHEN own IN (INTERVAL 4 HOUR, INTERVAL 5 HOUR) THEN 'own_offset'
                 WHEN d4 = d5 THEN 'any_offset' ELSE 'unclear' END AS basis FROM r),
o AS (
  SELECT ingest_seq, customer_id, basis,
         CASE basis WHEN 'own_offset' THEN CAST(t + own AS DATE) WHEN 'any_offset' THEN d4 END AS order_date FROM s)
SELECT ingest_seq, customer_id, order_date, basis, EXISTS (
  SELECT 1 FROM customer_match m WHERE m.customer_id = o.customer_id AND m.effective_start_date <= o.order_date
  AND o.order_date <= COALESCE(m.effective_end_date, DATE '3000-01-01')) AS is_covered
FROM o
"""
