"""Read-only reports and checks over a folder of backfill tables.

Every function takes a SparkSession and the folder holding the tables and returns a lazy
DataFrame; nothing is written. Module-level ``*_SQL`` constants state the same results in
plain SQL over views named after the tables; the test suite runs them on DuckDB as an
independent statement of what each report returns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import fallback_date, strict_date
from tidemark.operators import approx, coverage, dedupe, identity, ledger, matches, quality
from tidemark.operators.repair import converge_repair, repair_coverage as _repair
from tidemark.plans import defaults
from tidemark.sources.landing import classify_landing_lines, landed_rows, select_landing_files
from tidemark.sources.tables import Tables
from tidemark.operators.ordering import with_row_numbers


def scan_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw conversion table read with its declared schema; a mismatch raises before any
    data is read."""
    return Tables(spark, tables_dir).raw_conversion


def lookup_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage.lookup_identity(t.raw_conversion, t.customer_match)


def uncovered_conversions(
    spark: SparkSession, tables_dir: str, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage.uncovered_conversions(t.raw_conversion, t.customer_match, exclude_ids)


def coverage_gaps_fallback(
    spark: SparkSession, tables_dir: str, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage.coverage_gaps(t.raw_conversion, t.customer_match, fallback_date(), exclude_ids)


def coverage_gaps_strict(
    spark: SparkSession, tables_dir: str, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage.coverage_gaps(t.raw_conversion, t.customer_match, strict_date(), exclude_ids)


def failing_files(
    spark: SparkSession, tables_dir: str, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage.failing_files(t.raw_conversion, t.customer_match, exclude_ids)


def conversion_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.conversion_total(Tables(spark, tables_dir).raw_conversion)


def gap_report(
    spark: SparkSession, tables_dir: str, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    """Fallback-date gaps numbered in order of customer, date, conversion and file (NULLs
    first), for people fixing the data."""
    gaps = coverage_gaps_fallback(spark, tables_dir, exclude_ids)
    order = [
        F.col("old_customer_id").asc_nulls_first(),
        F.col("effective_date").asc_nulls_first(),
        F.col("conversion_id").asc_nulls_first(),
        F.col("source_file_name").asc_nulls_first(),
    ]
    return with_row_numbers(gaps, order, "row_no").select(
        "row_no", "source_file_name", "old_customer_id", "conversion_id", "effective_date"
    )


def gaps_per_file(
    spark: SparkSession, tables_dir: str, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage.gaps_per_file(t.raw_conversion, t.customer_match, exclude_ids)


def gaps_per_day(
    spark: SparkSession, tables_dir: str, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage.gaps_per_day(t.raw_conversion, t.customer_match, exclude_ids)


def unrepairable_conversions(
    spark: SparkSession, tables_dir: str, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage.unrepairable_conversions(t.raw_conversion, t.customer_match, exclude_ids)


def conversions_by_resolved_customer(
    spark: SparkSession, tables_dir: str, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage.conversions_by_resolved_customer(t.raw_conversion, t.customer_match, exclude_ids)


def quality_report(
    spark: SparkSession, tables_dir: str, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.quality_report(t.raw_conversion, t.customer_match, exclude_ids)


def repair_coverage_preview(
    spark: SparkSession, tables_dir: str, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS, mode: str = "exact"
) -> DataFrame:
    """The match rows a repair would insert, without inserting them."""
    t = Tables(spark, tables_dir)
    return _repair(t.raw_conversion, t.customer_match, exclude_ids, mode)


def converge_repair_preview(
    spark: SparkSession, tables_dir: str, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return converge_repair(t.raw_conversion, t.customer_match, exclude_ids)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.duplicate_keys(Tables(spark, tables_dir).raw_conversion)


def surplus_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.surplus_rows(Tables(spark, tables_dir).raw_conversion)


def conflicting_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.conflicting_duplicate_keys(Tables(spark, tables_dir).raw_conversion)


def top_customers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return quality.top_customers(Tables(spark, tables_dir).raw_conversion, k)


def suspicious_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.suspicious_customer_ids(Tables(spark, tables_dir).raw_conversion)


def implausible_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.implausible_dates(Tables(spark, tables_dir).raw_conversion)


def arrival_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.arrival_lag_histogram(Tables(spark, tables_dir).raw_conversion)


def customers_without_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return matches.customers_without_match(t.raw_conversion, t.customer_match)


def identity_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    return matches.identity_as_of(Tables(spark, tables_dir).customer_match, as_of)


def open_row_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.open_row_conflicts(Tables(spark, tables_dir).customer_match)


def overlapping_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.overlapping_matches(Tables(spark, tables_dir).customer_match)


def invalid_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.invalid_intervals(Tables(spark, tables_dir).customer_match)


def duplicate_repair_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.duplicate_repair_rows(Tables(spark, tables_dir).customer_match)


def identity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.identity_changes(Tables(spark, tables_dir).customer_match)


def shared_identifiers(spark: SparkSession, tables_dir: str, min_customers: int = 2) -> DataFrame:
    return identity.shared_identifiers(Tables(spark, tables_dir).customer_identifier, min_customers)


def resolve_identities(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Resolved customer of every customer (needs a checkpoint directory on the session)."""
    return identity.resolve_identities(Tables(spark, tables_dir).customer_identifier, as_of)


def identity_group_sizes(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    return identity.identity_group_sizes(resolve_identities(spark, tables_dir, as_of))


def next_partition(spark: SparkSession, tables_dir: str, start: dt.date = defaults.START) -> DataFrame:
    return ledger.next_partition(Tables(spark, tables_dir).partition_ledger, start)


def pending_partitions(
    spark: SparkSession, tables_dir: str, start: dt.date = defaults.START, end: dt.date = defaults.END
) -> DataFrame:
    return ledger.pending_partitions(spark, Tables(spark, tables_dir).partition_ledger, start, end)


def ledger_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_audit(Tables(spark, tables_dir).partition_ledger)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.late_files(t.landing_file, t.partition_ledger)


def restart_after_stop(
    spark: SparkSession, tables_dir: str, start: dt.date = defaults.START, end: dt.date = defaults.END
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.restart_actions(spark, t.partition_ledger, t.raw_conversion, t.landing_file, start, end)


def _classified(t: Tables, days=None) -> DataFrame:
    return classify_landing_lines(t.landing_line, select_landing_files(t.landing_file, days))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined landing lines per file and reason."""
    c = _classified(Tables(spark, tables_dir))
    return (
        c.where(F.col("kind") == "rejected")
        .groupBy("source_file_name", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def file_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per announced landing file: lines by kind and distinct keys among data rows."""
    t = Tables(spark, tables_dir)
    files = select_landing_files(t.landing_file)
    c = classify_landing_lines(t.landing_line, files)
    kind = F.col("kind")
    per_file = c.groupBy("source_file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == "blank").alias("n_blank"),
        F.count_if(kind == "rejected").alias("n_rejected"),
        F.count_if(kind == "data").alias("n_data_rows"),
        F.count_distinct(F.when(kind == "data", F.col("unique_key"))).alias("n_distinct_keys"),
    )
    out = files.join(per_file, "source_file_name", "left")
    return out.select(
        "source_file_name",
        "partition_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_lines", "n_blank", "n_rejected", "n_data_rows", "n_distinct_keys")],
    )


def landing_keys_already_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: data rows, rows whose key is already in the raw table, NULL keys."""
    t = Tables(spark, tables_dir)
    per_key = landed_rows(_classified(t)).groupBy("source_file_name", "partition_date", "unique_key").agg(
        F.count(F.lit(1)).alias("_n")
    )
    known = t.raw_conversion.select("unique_key").where(F.col("unique_key").isNotNull()).distinct()
    flagged = per_key.join(known.withColumn("_known", F.lit(True)), "unique_key", "left")
    n = F.col("_n")
    return flagged.groupBy("source_file_name", "partition_date").agg(
        F.sum(n).alias("n_rows"),
        F.sum(F.when(F.col("_known"), n).otherwise(0)).alias("n_known"),
        F.sum(F.when(F.col("unique_key").isNull(), n).otherwise(0)).alias("n_null_key"),
    )


def late_file_rebuild_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed days to rebuild after late files: days with a late file ('late_file'),
    and other committed days holding a raw row whose key a late row of an earlier day
    repeats ('displaced'), because that late row now ranks first."""
    t = Tables(spark, tables_dir)
    committed = ledger.committed_days(t.partition_ledger)
    late = select_landing_files(t.landing_file).join(committed, "partition_date", "left_semi")
    late_rows = landed_rows(classify_landing_lines(t.landing_line, late))
    late_days = late.select("partition_date", F.lit("late_file").alias("reason")).distinct()
    late_keys = (
        late_rows.where(F.col("unique_key").isNotNull())
        .groupBy("unique_key")
        .agg(F.min("partition_date").alias("_late_day"))
    )
    raw = t.raw_conversion.where(F.col("unique_key").isNotNull()).select("unique_key", "partition_date").distinct()
    displaced = (
        raw.join(late_keys, "unique_key", "inner")
        .where(F.col("_late_day") < F.col("partition_date"))
        .select("partition_date")
        .distinct()
        .join(committed, "partition_date", "left_semi")
        .join(late_days, "partition_date", "left_anti")
        .select("partition_date", F.lit("displaced").alias("reason"))
    )
    return late_days.unionByName(displaced)


def approx_distinct_customers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_per_day(Tables(spark, tables_dir).raw_conversion)


def approx_conversion_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_conversion_total(Tables(spark, tables_dir).raw_conversion)


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_lag_quantiles(Tables(spark, tables_dir).raw_conversion)


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_customers(Tables(spark, tables_dir).raw_conversion)


# ---------------------------------------------------------------------------------------
# Plain SQL (DuckDB dialect) over views named after the tables. Each constant states in
# plain SQL what the report of the same name returns, with default parameters.
# ---------------------------------------------------------------------------------------

# Shared pieces: the fallback and strict purchase dates and the coverage predicate.
_FALLBACK = "CAST(COALESCE(demand_date_utc, shipped_date_utc, demand_date, shipped_date) AS DATE)"
_STRICT = "CAST(demand_date_utc AS DATE)"
_ELIGIBLE = "customer_id IS NOT NULL AND conversion_id IS NOT NULL AND conversion_id NOT IN ('qa_order')"


def _covered(day: str, alias: str = "r") -> str:
    return (
        f"EXISTS (SELECT 1 FROM customer_match m WHERE m.customer_id = {alias}.customer_id "
        f"AND m.effective_start_date <= {day} AND {day} <= COALESCE(m.effective_end_date, DATE '3000-01-01'))"
    )


SCAN_CONVERSIONS_SQL = """
SELECT ingest_seq, conversion_id, customer_id, source_file_name, demand_date_utc, shipped_date_utc,
       demand_date, shipped_date, partition_date, unique_key
FROM raw_conversion
"""

LOOKUP_IDENTITY_SQL = f"""
WITH r AS (SELECT ingest_seq, customer_id, {_FALLBACK} AS fallback_date FROM raw_conversion)
SELECT r.ingest_seq, r.customer_id, r.fallback_date, m.og_customer_id, m.unique_customer_key
FROM r LEFT JOIN customer_match m
  ON m.customer_id = r.customer_id AND m.effective_start_date <= r.fallback_date
 AND r.fallback_date <= COALESCE(m.effective_end_date, DATE '3000-01-01')
"""

UNCOVERED_CONVERSIONS_SQL = f"""
WITH r AS (SELECT ingest_seq, conversion_id, customer_id, source_file_name, {_FALLBACK} AS fallback_date
           FROM raw_conversion WHERE {_ELIGIBLE})
SELECT * FROM r WHERE NOT {_covered('r.fallback_date')}
"""

COVERAGE_GAPS_FALLBACK_SQL = f"""
WITH r AS (SELECT source_file_name, customer_id, conversion_id, {_FALLBACK} AS d
           FROM raw_conversion WHERE {_ELIGIBLE})
SELECT DISTINCT source_file_name, customer_id AS old_customer_id, conversion_id, d AS effective_date
FROM r WHERE NOT {_covered('r.d')}
"""

COVERAGE_GAPS_STRICT_SQL = f"""
WITH r AS (SELECT source_file_name, customer_id, conversion_id, {_STRICT} AS d
           FROM raw_conversion WHERE {_ELIGIBLE})
SELECT DISTINCT source_file_name, customer_id AS old_customer_id, conversion_id, d AS effective_date
FROM r WHERE NOT {_covered('r.d')}
"""

FAILING_FILES_SQL = f"""
WITH r AS (SELECT source_file_name, customer_id, {_STRICT} AS d FROM raw_conversion WHERE {_ELIGIBLE})
SELECT DISTINCT source_file_name FROM r WHERE NOT {_covered('r.d')}
"""

CONVERSION_TOTAL_SQL = """
SELECT COUNT(DISTINCT conversion_id || customer_id || strftime(CAST(demand_date_utc AS DATE), '%Y-%m-%d'))
       AS total_count
FROM raw_conversion WHERE COALESCE(customer_id, '') <> ''
"""

GAP_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY old_customer_id NULLS FIRST, effective_date NULLS FIRST,
                                   conversion_id NULLS FIRST, source_file_name NULLS FIRST) AS row_no,
       source_file_name, old_customer_id, conversion_id, effective_date
FROM ({COVERAGE_GAPS_FALLBACK_SQL}) g
"""

_GAP_COUNTS = f"""
SELECT *, {_ELIGIBLE} AS elig,
       ({_ELIGIBLE}) AND NOT {_covered(_STRICT, 'raw_conversion')} AS strict_gap,
       ({_ELIGIBLE}) AND NOT {_covered(_FALLBACK, 'raw_conversion')} AS fallback_gap,
       ({_ELIGIBLE}) AND {_FALLBACK} IS NULL AS undated
FROM raw_conversion
"""

GAPS_PER_FILE_SQL = f"""
SELECT source_file_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE elig) AS n_eligible,
       COUNT(*) FILTER (WHERE strict_gap) AS n_strict_gaps, COUNT(*) FILTER (WHERE fallback_gap) AS n_fallback_gaps
FROM ({_GAP_COUNTS}) g GROUP BY source_file_name
"""

GAPS_PER_DAY_SQL = f"""
SELECT partition_date, COUNT(*) FILTER (WHERE elig) AS n_eligible,
       COUNT(*) FILTER (WHERE strict_gap) AS n_strict_gaps, COUNT(*) FILTER (WHERE fallback_gap) AS n_fallback_gaps,
       COUNT(*) FILTER (WHERE undated) AS n_undated
FROM ({_GAP_COUNTS}) g GROUP BY partition_date
"""

UNREPAIRABLE_CONVERSIONS_SQL = f"""
WITH r AS (SELECT ingest_seq, customer_id, conversion_id, source_file_name, {_FALLBACK} AS d
           FROM raw_conversion WHERE {_ELIGIBLE})
SELECT ingest_seq, customer_id, conversion_id, CASE WHEN d IS NULL THEN 'undated' ELSE 'no_file' END AS reason
FROM r WHERE NOT {_covered('r.d')} AND (d IS NULL OR source_file_name IS NULL)
"""

CONVERSIONS_BY_RESOLVED_CUSTOMER_SQL = f"""
WITH r AS (SELECT ingest_seq, customer_id, conversion_id, {_FALLBACK} AS d FROM raw_conversion WHERE {_ELIGIBLE}),
a AS (SELECT DISTINCT r.ingest_seq, r.customer_id, r.conversion_id, r.d, m.og_customer_id
      FROM r JOIN customer_match m ON m.customer_id = r.customer_id AND m.effective_start_date <= r.d
       AND r.d <= COALESCE(m.effective_end_date, DATE '3000-01-01'))
SELECT og_customer_id, COUNT(*) AS n_rows, COUNT(DISTINCT conversion_id) AS n_conversions,
       COUNT(DISTINCT customer_id) AS n_accounts, MIN(d) AS first_date, MAX(d) AS last_date
FROM a GROUP BY og_customer_id
"""

QUALITY_REPORT_SQL = f"""
WITH ranked AS (
  SELECT *, CASE WHEN unique_key IS NULL THEN 1
                 ELSE row_number() OVER (PARTITION BY unique_key ORDER BY partition_date, ingest_seq) END AS rn
  FROM raw_conversion),
per_day AS (
  SELECT partition_date, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE rn > 1) AS n_duplicate_rows,
         COUNT(*) FILTER (WHERE ({_ELIGIBLE}) AND NOT {_covered(_STRICT, 'ranked')}) AS n_gaps
  FROM ranked GROUP BY partition_date)
SELECT partition_date, n_rows, n_duplicate_rows, n_gaps,
       CASE WHEN n_duplicate_rows > 0 THEN 'error_conversion_unique_key'
            WHEN n_gaps > 0 THEN 'error_conversion_ids_are_present' ELSE 'ok' END AS status
FROM per_day
"""

REPAIR_COVERAGE_CONVERGE_SQL = f"""
WITH r AS (SELECT DISTINCT customer_id, {_FALLBACK} AS d FROM raw_conversion WHERE {_ELIGIBLE}),
g AS (SELECT * FROM r WHERE d IS NOT NULL AND NOT {_covered('r.d')})
SELECT customer_id, customer_id AS og_customer_id,
       sha256(customer_id || '|' || strftime(d, '%Y-%m-%d')) AS unique_customer_key,
       d AS effective_start_date, d AS effective_end_date
FROM g
"""

DUPLICATE_KEYS_SQL = """
SELECT unique_key, COUNT(*) AS n, MIN(partition_date) AS first_partition_date, MAX(partition_date) AS last_partition_date
FROM raw_conversion WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING COUNT(*) > 1
"""

SURPLUS_DUPLICATE_ROWS_SQL = """
WITH ranked AS (
  SELECT ingest_seq, unique_key, partition_date,
         row_number() OVER (PARTITION BY unique_key ORDER BY partition_date, ingest_seq) AS rn,
         first_value(ingest_seq) OVER (PARTITION BY unique_key ORDER BY partition_date, ingest_seq) AS kept_ingest_seq,
         first_value(partition_date) OVER (PARTITION BY unique_key ORDER BY partition_date, ingest_seq) AS kept_partition_date
  FROM raw_conversion WHERE unique_key IS NOT NULL)
SELECT ingest_seq, unique_key, partition_date, kept_ingest_seq, kept_partition_date FROM ranked WHERE rn > 1
"""

CONFLICTING_DUPLICATE_KEYS_SQL = """
SELECT unique_key, COUNT(*) AS n_rows,
       COUNT(DISTINCT (conversion_id, customer_id, demand_date_utc, shipped_date_utc, demand_date, shipped_date)) AS n_versions
FROM raw_conversion WHERE unique_key IS NOT NULL GROUP BY unique_key
HAVING COUNT(DISTINCT (conversion_id, customer_id, demand_date_utc, shipped_date_utc, demand_date, shipped_date)) >= 2
"""

TOP_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, COUNT(*) AS n_rows FROM raw_conversion WHERE customer_id IS NOT NULL GROUP BY customer_id),
t AS (SELECT COUNT(*) AS n FROM raw_conversion),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, customer_id ASC) AS INTEGER) AS rank, customer_id, n_rows FROM c)
SELECT rank, customer_id, n_rows, n_rows / t.n AS share FROM r, t WHERE rank <= 20
"""

SUSPICIOUS_CUSTOMER_IDS_SQL = """
WITH c AS (SELECT customer_id, COUNT(*) AS n_rows FROM raw_conversion WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id,
       CASE WHEN customer_id = '' THEN 'empty'
            WHEN regexp_replace(customer_id, '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g') <> customer_id THEN 'padded'
            WHEN length(customer_id) > 64 THEN 'too_long' END AS issue,
       n_rows
FROM c WHERE customer_id = '' OR regexp_replace(customer_id, '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g') <> customer_id
   OR length(customer_id) > 64
"""

IMPLAUSIBLE_DATES_SQL = """
WITH v AS (
  SELECT partition_date, 'demand_date_utc' AS column_name, demand_date_utc AS value FROM raw_conversion
  UNION ALL SELECT partition_date, 'shipped_date_utc', shipped_date_utc FROM raw_conversion
  UNION ALL SELECT partition_date, 'demand_date', demand_date FROM raw_conversion
  UNION ALL SELECT partition_date, 'shipped_date', shipped_date FROM raw_conversion)
SELECT partition_date, column_name, COUNT(*) AS n_rows, MIN(value) AS min_value, MAX(value) AS max_value
FROM v WHERE value < TIMESTAMP '2000-01-01 00:00:00' OR value >= TIMESTAMP '2100-01-01 00:00:00'
GROUP BY partition_date, column_name
"""

ARRIVAL_LAG_HISTOGRAM_SQL = f"""
WITH l AS (SELECT partition_date, partition_date - {_FALLBACK} AS lag FROM raw_conversion)
SELECT partition_date,
       CASE WHEN lag IS NULL THEN 'undated' WHEN lag < 0 THEN 'negative' WHEN lag = 0 THEN '0'
            WHEN lag = 1 THEN '1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' ELSE 'over_30' END AS lag_bucket,
       COUNT(*) AS n_rows
FROM l GROUP BY 1, 2
"""

CUSTOMERS_WITHOUT_MATCH_SQL = """
SELECT customer_id, COUNT(*) AS n_rows, MIN(partition_date) AS first_partition_date, MAX(partition_date) AS last_partition_date
FROM raw_conversion r
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_match m WHERE m.customer_id = r.customer_id)
GROUP BY customer_id
"""

IDENTITY_AS_OF_SQL = """
SELECT unique_customer_key, customer_id, og_customer_id FROM customer_match
WHERE effective_start_date <= DATE '2024-04-15' AND DATE '2024-04-15' <= COALESCE(effective_end_date, DATE '3000-01-01')
"""

OPEN_ROW_CONFLICTS_SQL = """
SELECT customer_id, COUNT(*) AS n_open, COUNT(DISTINCT og_customer_id) AS n_distinct_og
FROM customer_match WHERE effective_end_date IS NULL GROUP BY customer_id HAVING COUNT(*) >= 2
"""

OVERLAPPING_MATCHES_SQL = """
WITH v AS (SELECT unique_customer_key AS k, customer_id, og_customer_id AS og, effective_start_date AS s,
                  COALESCE(effective_end_date, DATE '3000-01-01') AS e, effective_end_date AS raw_e
           FROM customer_match
           WHERE effective_start_date IS NOT NULL AND effective_start_date <= COALESCE(effective_end_date, DATE '3000-01-01'))
SELECT a.k AS key_a, b.k AS key_b, a.customer_id, greatest(a.s, b.s) AS overlap_start,
       CASE WHEN a.raw_e IS NULL AND b.raw_e IS NULL THEN NULL ELSE least(a.e, b.e) END AS overlap_end,
       a.og IS NOT DISTINCT FROM b.og AS same_og
FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.k < b.k AND greatest(a.s, b.s) <= least(a.e, b.e)
"""

INVALID_INTERVALS_SQL = """
SELECT unique_customer_key, customer_id,
       CASE WHEN effective_start_date IS NULL THEN 'null_start'
            WHEN effective_end_date IS NOT NULL AND effective_end_date < effective_start_date THEN 'inverted'
            ELSE 'after_sentinel' END AS reason
FROM customer_match
WHERE effective_start_date IS NULL
   OR (effective_end_date IS NOT NULL AND effective_end_date < effective_start_date)
   OR (effective_end_date IS NULL AND effective_start_date > DATE '3000-01-01')
"""

DUPLICATE_REPAIR_ROWS_SQL = """
SELECT customer_id, og_customer_id, effective_start_date, effective_end_date, COUNT(*) AS n
FROM customer_match GROUP BY ALL HAVING COUNT(*) >= 2
"""

IDENTITY_CHANGES_SQL = """
WITH o AS (
  SELECT unique_customer_key, customer_id, effective_start_date, og_customer_id,
         lag(og_customer_id) OVER w AS previous_og_customer_id, row_number() OVER w AS rn
  FROM customer_match WHERE effective_start_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_start_date,
               COALESCE(effective_end_date, DATE '3000-01-01'), unique_customer_key))
SELECT unique_customer_key, customer_id, effective_start_date, previous_og_customer_id, og_customer_id
FROM o WHERE rn > 1 AND previous_og_customer_id IS DISTINCT FROM og_customer_id
"""

_NORMALISED_ID = "NULLIF(lower(regexp_replace(id_value, '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g')), '')"

SHARED_IDENTIFIERS_SQL = f"""
WITH n AS (SELECT customer_id, id_type, {_NORMALISED_ID} AS v, first_seen FROM customer_identifier)
SELECT id_type, v AS id_value, COUNT(DISTINCT customer_id) AS n_customers, COUNT(*) AS n_rows, MIN(first_seen) AS first_seen
FROM n WHERE v IS NOT NULL GROUP BY id_type, v HAVING COUNT(DISTINCT customer_id) >= 2
"""


def resolve_identities_sql(as_of: dt.date) -> str:
    return f"""
WITH RECURSIVE u AS (
  SELECT DISTINCT customer_id, id_type, {_NORMALISED_ID} AS v FROM customer_identifier
  WHERE first_seen IS NOT NULL AND first_seen <= DATE '{as_of}'),
star AS (SELECT u.customer_id, r.root FROM u JOIN (SELECT id_type, v, MIN(customer_id) AS root FROM u
         WHERE v IS NOT NULL GROUP BY 1, 2) r USING (id_type, v)),
edge AS (SELECT customer_id AS a, root AS b FROM star UNION SELECT root, customer_id FROM star),
reach(c, x) AS (
  SELECT DISTINCT customer_id, customer_id FROM customer_identifier
  UNION SELECT reach.c, edge.b FROM reach JOIN edge ON reach.x = edge.a)
SELECT c AS customer_id, MIN(x) AS og_customer_id FROM reach GROUP BY c
"""


RESOLVE_IDENTITIES_SQL = resolve_identities_sql(defaults.AS_OF)

IDENTITY_GROUP_SIZES_SQL = f"""
WITH g AS (SELECT og_customer_id, COUNT(*) AS group_size FROM ({RESOLVE_IDENTITIES_SQL}) r GROUP BY 1)
SELECT group_size, COUNT(*) AS n_groups, group_size * COUNT(*) AS n_customers FROM g GROUP BY group_size
"""

NEXT_PARTITION_SQL = """
SELECT COALESCE(MAX(partition_date) + 1, DATE '2024-03-01') AS partition_date FROM partition_ledger
"""

_CALENDAR = """(SELECT CAST(d AS DATE) AS partition_date
  FROM generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-05-29', INTERVAL 1 DAY) t(d))"""

PENDING_PARTITIONS_SQL = f"""
SELECT partition_date FROM {_CALENDAR} c
WHERE partition_date NOT IN (SELECT partition_date FROM partition_ledger WHERE partition_date IS NOT NULL)
"""

LEDGER_AUDIT_SQL = """
WITH d AS (SELECT partition_date FROM partition_ledger WHERE partition_date IS NOT NULL),
span AS (SELECT MIN(partition_date) AS lo, MAX(partition_date) AS hi FROM d),
cal AS (SELECT CAST(x AS DATE) AS partition_date FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(x))
SELECT partition_date, 'hole' AS kind, 0 AS n_lines FROM cal
WHERE partition_date NOT IN (SELECT partition_date FROM d)
UNION ALL
SELECT partition_date, 'repeat', COUNT(*) FROM d GROUP BY partition_date HAVING COUNT(*) >= 2
"""

LATE_FILES_SQL = f"""
SELECT source_file_name, first(partition_date ORDER BY arrived_at, partition_date) AS partition_date,
       MIN(arrived_at) AS first_arrived_at, COUNT(*) AS n_announcements
FROM landing_file GROUP BY source_file_name
HAVING first(partition_date ORDER BY arrived_at, partition_date)
       IN (SELECT partition_date FROM partition_ledger WHERE partition_date IS NOT NULL)
"""

RESTART_AFTER_STOP_SQL = f"""
WITH c AS {_CALENDAR},
k AS (SELECT DISTINCT partition_date FROM partition_ledger WHERE partition_date IS NOT NULL),
f AS (SELECT partition_date, COUNT(DISTINCT source_file_name) AS n FROM landing_file GROUP BY 1),
r AS (SELECT DISTINCT partition_date FROM raw_conversion),
j AS (SELECT c.partition_date, k.partition_date IS NOT NULL AS committed, COALESCE(f.n, 0) AS n_landing_files,
             r.partition_date IS NOT NULL AS has_raw_rows
      FROM c LEFT JOIN k USING (partition_date) LEFT JOIN f USING (partition_date) LEFT JOIN r USING (partition_date))
SELECT partition_date, n_landing_files, has_raw_rows,
       CASE WHEN committed THEN 'reload_late' WHEN n_landing_files > 0 THEN 'load'
            WHEN has_raw_rows THEN 'rebuild' ELSE 'wait' END AS action
FROM j WHERE NOT committed OR n_landing_files > 0
"""

# Landing-file parsing in SQL: classify every line of every announced file.
_WS = "[ \\t\\r\\n\\f\\v]"
_CLEAN = (
    "NULLIF(regexp_replace(regexp_replace(FIELD, '^{ws}+|{ws}+$', '', 'g'), "
    "'^\"{ws}*(.*?){ws}*\"$', '\\1'), '')"
).format(ws=_WS)


def _clean(i: int) -> str:
    return _CLEAN.replace("FIELD", f"p[{i}]")


def _ts_bad(i: int) -> str:
    c = _clean(i)
    return (
        f"({c} IS NOT NULL AND (NOT regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
        f" OR try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NULL))"
    )


# A file announced twice counts once, under the day of its earliest announcement.
ANNOUNCED_FILES_SQL = """
SELECT source_file_name, first(partition_date ORDER BY arrived_at, partition_date) AS partition_date
FROM landing_file GROUP BY source_file_name
"""

def landing_lines_sql(lines: str) -> str:
    """Each line of ``lines`` (with its file's day, and its fields ``p``) with kind, reason and values."""
    return f"""
SELECT source_file_name, line_no, partition_date,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') = '' THEN 'blank'
            WHEN len(p) <> 7 THEN 'rejected'
            WHEN {_ts_bad(3)} OR {_ts_bad(4)} OR {_ts_bad(5)} OR {_ts_bad(6)} THEN 'rejected'
            ELSE 'data' END AS kind,
       CASE WHEN line_no = 1 THEN NULL
            WHEN regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') = '' THEN NULL
            WHEN len(p) <> 7 THEN 'field_count'
            WHEN {_ts_bad(3)} OR {_ts_bad(4)} OR {_ts_bad(5)} OR {_ts_bad(6)} THEN 'bad_timestamp' END AS reason,
       CASE WHEN len(p) = 7 THEN {_clean(1)} END AS conversion_id,
       CASE WHEN len(p) = 7 THEN {_clean(2)} END AS customer_id,
       CASE WHEN len(p) = 7 THEN try_strptime({_clean(3)}, '%Y-%m-%d %H:%M:%S') END AS demand_date_utc,
       CASE WHEN len(p) = 7 THEN try_strptime({_clean(4)}, '%Y-%m-%d %H:%M:%S') END AS shipped_date_utc,
       CASE WHEN len(p) = 7 THEN try_strptime({_clean(5)}, '%Y-%m-%d %H:%M:%S') END AS demand_date,
       CASE WHEN len(p) = 7 THEN try_strptime({_clean(6)}, '%Y-%m-%d %H:%M:%S') END AS shipped_date,
       CASE WHEN len(p) = 7 THEN {_clean(7)} END AS unique_key
FROM {lines}
"""


LANDING_LINES_SQL = f"""
WITH f AS ({ANNOUNCED_FILES_SQL}),
l AS (SELECT l.source_file_name, l.line_no, l.line, f.partition_date, string_split(l.line, ',') AS p
      FROM landing_line l JOIN f USING (source_file_name))
{landing_lines_sql("l")}"""

REJECT_SUMMARY_SQL = f"""
SELECT source_file_name, reason, COUNT(*) AS n_lines FROM ({LANDING_LINES_SQL}) c
WHERE kind = 'rejected' GROUP BY 1, 2
"""

FILE_LINE_COUNTS_SQL = f"""
WITH f AS ({ANNOUNCED_FILES_SQL}),
c AS ({LANDING_LINES_SQL}),
g AS (SELECT source_file_name, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE kind = 'blank') AS n_blank,
             COUNT(*) FILTER (WHERE kind = 'rejected') AS n_rejected, COUNT(*) FILTER (WHERE kind = 'data') AS n_data_rows,
             COUNT(DISTINCT unique_key) FILTER (WHERE kind = 'data') AS n_distinct_keys
      FROM c GROUP BY 1)
SELECT f.source_file_name, f.partition_date, COALESCE(n_lines, 0) AS n_lines, COALESCE(n_blank, 0) AS n_blank,
       COALESCE(n_rejected, 0) AS n_rejected, COALESCE(n_data_rows, 0) AS n_data_rows,
       COALESCE(n_distinct_keys, 0) AS n_distinct_keys
FROM f LEFT JOIN g USING (source_file_name)
"""

LANDING_KEYS_ALREADY_LOADED_SQL = f"""
WITH d AS (SELECT * FROM ({LANDING_LINES_SQL}) c WHERE kind = 'data'),
k AS (SELECT DISTINCT unique_key FROM raw_conversion WHERE unique_key IS NOT NULL)
SELECT source_file_name, partition_date, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE d.unique_key IN (SELECT unique_key FROM k)) AS n_known,
       COUNT(*) FILTER (WHERE d.unique_key IS NULL) AS n_null_key
FROM d GROUP BY 1, 2
"""

LATE_FILE_REBUILD_DAYS_SQL = f"""
WITH k AS (SELECT DISTINCT partition_date FROM partition_ledger WHERE partition_date IS NOT NULL),
c AS ({LANDING_LINES_SQL}),
late AS (SELECT * FROM c WHERE kind = 'data' AND partition_date IN (SELECT partition_date FROM k)),
lf AS (SELECT DISTINCT partition_date FROM ({ANNOUNCED_FILES_SQL}) a WHERE partition_date IN (SELECT partition_date FROM k)),
disp AS (SELECT DISTINCT r.partition_date FROM raw_conversion r JOIN late ON r.unique_key = late.unique_key
         AND late.partition_date < r.partition_date
         WHERE r.partition_date IN (SELECT partition_date FROM k))
SELECT partition_date, 'late_file' AS reason FROM lf
UNION ALL
SELECT partition_date, 'displaced' FROM disp WHERE partition_date NOT IN (SELECT partition_date FROM lf)
"""

EXACT_SQL = {
    "scan_conversions": SCAN_CONVERSIONS_SQL,
    "lookup_identity": LOOKUP_IDENTITY_SQL,
    "uncovered_conversions": UNCOVERED_CONVERSIONS_SQL,
    "coverage_gaps_fallback": COVERAGE_GAPS_FALLBACK_SQL,
    "coverage_gaps_strict": COVERAGE_GAPS_STRICT_SQL,
    "failing_files": FAILING_FILES_SQL,
    "conversion_total": CONVERSION_TOTAL_SQL,
    "gap_report": GAP_REPORT_SQL,
    "gaps_per_file": GAPS_PER_FILE_SQL,
    "gaps_per_day": GAPS_PER_DAY_SQL,
    "unrepairable_conversions": UNREPAIRABLE_CONVERSIONS_SQL,
    "conversions_by_resolved_customer": CONVERSIONS_BY_RESOLVED_CUSTOMER_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "converge_repair_preview": REPAIR_COVERAGE_CONVERGE_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "surplus_duplicate_rows": SURPLUS_DUPLICATE_ROWS_SQL,
    "conflicting_duplicate_keys": CONFLICTING_DUPLICATE_KEYS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "suspicious_customer_ids": SUSPICIOUS_CUSTOMER_IDS_SQL,
    "implausible_dates": IMPLAUSIBLE_DATES_SQL,
    "arrival_lag_histogram": ARRIVAL_LAG_HISTOGRAM_SQL,
    "customers_without_match": CUSTOMERS_WITHOUT_MATCH_SQL,
    "identity_as_of": IDENTITY_AS_OF_SQL,
    "open_row_conflicts": OPEN_ROW_CONFLICTS_SQL,
    "overlapping_matches": OVERLAPPING_MATCHES_SQL,
    "invalid_intervals": INVALID_INTERVALS_SQL,
    "duplicate_repair_rows": DUPLICATE_REPAIR_ROWS_SQL,
    "identity_changes": IDENTITY_CHANGES_SQL,
    "shared_identifiers": SHARED_IDENTIFIERS_SQL,
    "resolve_identities": RESOLVE_IDENTITIES_SQL,
    "identity_group_sizes": IDENTITY_GROUP_SIZES_SQL,
    "next_partition": NEXT_PARTITION_SQL,
    "pending_partitions": PENDING_PARTITIONS_SQL,
    "ledger_audit": LEDGER_AUDIT_SQL,
    "late_files": LATE_FILES_SQL,
    "restart_after_stop": RESTART_AFTER_STOP_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
    "file_line_counts": FILE_LINE_COUNTS_SQL,
    "landing_keys_already_loaded": LANDING_KEYS_ALREADY_LOADED_SQL,
    "late_file_rebuild_days": LATE_FILE_REBUILD_DAYS_SQL,
}


def learned_identity_linkage(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Scored pairs of customer accounts that are likely the same person (see
    :mod:`tidemark.operators.linkage`)."""
    from tidemark.operators.linkage import learned_identity_linkage as link

    return link(Tables(spark, tables_dir).customer_identifier, threshold)
