"""Reports for reviewing changes to the tables: identity merges, repairs, extract formats, and what a
backfill would do. The source tables are only read."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import identity
from tidemark.operators.repair import repair_key
from tidemark.plans import backfill, defaults
from tidemark.plans.reports import LANDING_LINES_SQL
from tidemark.session import scratch_path
from tidemark.sources.landing import BAD_TIMESTAMP, DATA, FIELD_COUNT, REJECTED, classify_landing_lines, select_landing_files
from tidemark.sources.tables import Tables


def identity_merge_paths(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """For each account resolved to another, the first link of the shortest chain between them."""
    return identity.merge_paths(Tables(spark, tables_dir).customer_identifier, as_of)


def identity_merge_impact(
    spark: SparkSession, tables_dir: str, from_day: dt.date = dt.date(2024, 4, 1), to_day: dt.date = defaults.AS_OF
) -> DataFrame:
    """Accounts whose resolved id changes between two days, with the match rows that would end."""
    t = Tables(spark, tables_dir)
    return identity.merge_impact(t.customer_identifier, t.customer_match, from_day, to_day)


def repair_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repair run, mode and day: match rows appended, and how many the match table still holds.
    Rows whose key is the hash of their customer and day come from converge-mode repairs."""
    t = Tables(spark, tables_dir)
    converge = F.col("unique_customer_key") == repair_key(F.col("customer_id"), F.col("effective_date"))
    mode = F.when(converge, "converge").otherwise("exact").alias("mode")
    group = ["run_id", "mode", "effective_date"]
    keys = t.read("repair_append").select(*group[::2], mode, "appended_at", "unique_customer_key").groupBy(*group, "unique_customer_key")
    held = t.customer_match.select("unique_customer_key", F.lit(1).alias("_held")).distinct()
    return (
        keys.agg(F.min("appended_at").alias("appended_at"))
        .join(held, "unique_customer_key", "left")
        .groupBy(*group)
        .agg(F.min("appended_at").alias("first_appended_at"), F.count(F.lit(1)).alias("n_appended"), F.count("_held").alias("n_remaining"))
    )


def reject_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and reason, the share of data lines set aside, next to that of the day before."""
    t = Tables(spark, tables_dir)
    lines = classify_landing_lines(t.landing_line, select_landing_files(t.landing_file)).where(F.col("kind").isin(DATA, REJECTED))
    reasons = [FIELD_COUNT, BAD_TIMESTAMP]
    per_day = lines.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("n_data_lines"), *[F.count_if(F.col("reason") == r).alias(r) for r in reasons]
    )
    rows = per_day.unpivot(["partition_date", "n_data_lines"], reasons, "reason", "n_rejected")
    share = F.col("n_rejected") / F.col("n_data_lines")
    before = F.lag("reject_share").over(Window.partitionBy("reason").orderBy("partition_date"))
    return rows.withColumn("reject_share", share).select(
        "partition_date", "reason", "n_rejected", "n_data_lines", "reject_share", before.alias("previous_share")
    )


def backfill_dry_run(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = defaults.START,
    end: dt.date = defaults.END,
    exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS,
) -> DataFrame:
    """Runs the backfill on a copy in the checkpoint folder and counts, per table and day, the rows
    that the copy has in excess (n_added) and those that only the source has (n_removed).

    Conversions are the raw rows that de-duplication keeps. Days of match rows are their start days.
    """
    source, copy = Tables(spark, tables_dir), Tables(spark, scratch_path(spark, "dry-run"))
    backfill.clone_dataset(spark, tables_dir, copy.root, tables=("raw_conversion", "customer_match", "partition_ledger", "landing_file", "landing_line"))
    backfill.drop_duplicate_keys(spark, copy)
    # The copy holds no surplus rows from here on, and the files read here stay when days are rewritten.
    kept = copy.raw_conversion
    backfill.backfill_range(spark, copy, start, end, exclude_ids)
    tables = [
        ("conversion", "partition_date", kept.drop("ingest_seq"), copy.raw_conversion.drop("ingest_seq")),
        ("customer_match", "effective_start_date", source.customer_match, copy.customer_match),
        ("partition_ledger", "partition_date", source.partition_ledger, copy.partition_ledger),
    ]
    return reduce(DataFrame.unionByName, [difference(old, new, name, day) for name, day, old, new in tables])


def difference(old: DataFrame, new: DataFrame, table_name: str, day: str) -> DataFrame:
    """Rows per ``day`` that ``new`` has in excess of ``old`` and the reverse, as multisets. Equal
    rows cancel out in one aggregation of signed counts."""
    both = new.withColumn("_sign", F.lit(1)).unionByName(old.withColumn("_sign", F.lit(-1)))
    excess = both.groupBy(*old.columns).agg(F.sum("_sign").alias("_n")).where("_n <> 0").groupBy(F.col(day).alias("day"))
    return excess.agg(
        F.sum(F.greatest("_n", F.lit(0))).alias("n_added"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("n_removed")
    ).select(F.lit(table_name).alias("table_name"), "day", "n_added", "n_removed")


REPAIR_HISTORY_SQL = """
WITH a AS (
  SELECT *, CASE WHEN unique_customer_key = sha256(customer_id || '|' || strftime(effective_date, '%Y-%m-%d'))
                 THEN 'converge' ELSE 'exact' END AS mode
  FROM repair_append)
SELECT run_id, mode, effective_date, MIN(appended_at) AS first_appended_at,
       COUNT(DISTINCT unique_customer_key) AS n_appended,
       COUNT(DISTINCT unique_customer_key) FILTER (
         WHERE unique_customer_key IN (SELECT unique_customer_key FROM customer_match)) AS n_remaining
FROM a GROUP BY 1, 2, 3
"""

REJECT_TREND_SQL = f"""
WITH l AS (SELECT * FROM ({LANDING_LINES_SQL}) c WHERE kind IN ('data', 'rejected')),
d AS (
  SELECT partition_date, r.reason, COUNT(*) FILTER (WHERE l.reason = r.reason) AS n_rejected, COUNT(*) AS n_data_lines
  FROM l, (VALUES ('field_count'), ('bad_timestamp')) r(reason) GROUP BY 1, 2)
SELECT *, n_rejected / n_data_lines AS reject_share,
       lag(n_rejected / n_data_lines) OVER (PARTITION BY reason ORDER BY partition_date) AS previous_share
FROM d
"""

_PENDING_DAYS = """(SELECT CAST(d AS DATE) AS partition_date
  FROM generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-05-29', INTERVAL 1 DAY) t(d)
  WHERE CAST(d AS DATE) NOT IN (SELECT partition_date FROM partition_ledger WHERE partition_date IS NOT NULL))"""

BACKFILL_DRY_RUN_SQL = f"""
WITH pending AS {_PENDING_DAYS},
arrival AS (SELECT source_file_name, MIN(arrived_at) AS arrived FROM landing_file GROUP BY 1),
rows_after AS (
  SELECT *, false AS landed, NULL::TIMESTAMP AS arrived, NULL AS line_no FROM raw_conversion
  UNION ALL BY NAME
  SELECT 0 AS ingest_seq, conversion_id, customer_id, source_file_name, demand_date_utc, shipped_date_utc, demand_date,
         shipped_date, partition_date, unique_key, true AS landed, arrived, line_no
  FROM ({LANDING_LINES_SQL}) l JOIN arrival USING (source_file_name)
  WHERE kind = 'data' AND partition_date IN (SELECT partition_date FROM pending)),
new AS (
  SELECT * EXCLUDE (ingest_seq, landed, arrived, line_no) FROM rows_after
  QUALIFY unique_key IS NULL OR row_number() OVER (
    PARTITION BY unique_key ORDER BY partition_date, landed, ingest_seq, arrived, source_file_name, line_no) = 1),
old AS (
  SELECT * EXCLUDE (ingest_seq) FROM raw_conversion
  QUALIFY unique_key IS NULL OR row_number() OVER (PARTITION BY unique_key ORDER BY partition_date, ingest_seq) = 1),
gap AS (
  SELECT DISTINCT customer_id, CAST(COALESCE(demand_date_utc, shipped_date_utc, demand_date, shipped_date) AS DATE) AS day
  FROM new WHERE customer_id IS NOT NULL AND conversion_id <> 'qa_order'
  AND COALESCE(demand_date_utc, shipped_date_utc, demand_date, shipped_date) IS NOT NULL)
SELECT 'conversion' AS table_name, partition_date AS day, SUM(added) AS n_added, SUM(removed) AS n_removed FROM (
  SELECT partition_date, 1 AS added, 0 AS removed FROM (SELECT * FROM new EXCEPT ALL SELECT * FROM old)
  UNION ALL SELECT partition_date, 0, 1 FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM new)) GROUP BY 2
UNION ALL
SELECT 'customer_match', day, COUNT(*), 0 FROM gap WHERE NOT EXISTS (
  SELECT 1 FROM customer_match m WHERE m.customer_id = gap.customer_id AND m.effective_start_date <= gap.day
  AND gap.day <= COALESCE(m.effective_end_date, DATE '3000-01-01')) GROUP BY 2
UNION ALL
SELECT 'partition_ledger', partition_date, 1, 0 FROM pending WHERE partition_date IN (SELECT partition_date FROM rows_after)
"""
