"""How many customers come back: weekly cohorts of resolved customers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import fallback_date
from tidemark.functions.predicates import eligible, non_blank_customer
from tidemark.operators import dedupe, identity
from tidemark.plans import defaults
from tidemark.plans.reports import resolve_identities_sql
from tidemark.sources.tables import Tables

# Purchase dates outside these years are taken for errors.
PLAUSIBLE = (dt.date(2000, 1, 1), dt.date(2099, 12, 31))


def weekly_retention(active: DataFrame) -> DataFrame:
    """Per week of first purchase and number of weeks since: the cohort's size and how many of it
    bought. ``active`` holds each (person, week) once."""
    first = F.min("week").over(Window.partitionBy("person"))
    weeks = (F.datediff("week", "cohort_week") / 7).cast("long").alias("weeks_since")
    counts = active.withColumn("cohort_week", first).groupBy("cohort_week", weeks).agg(F.count(F.lit(1)).alias("n_active"))
    # Everyone of a cohort bought in its own week.
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("n_customers", size).select(
        "cohort_week", "weeks_since", "n_customers", "n_active", (F.col("n_active") / F.col("n_customers")).alias("retention")
    )


def customer_retention(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = defaults.LAST_LOADED,
    exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS,
) -> DataFrame:
    """Of the customers who first bought in one week, how many bought again in each later week.

    Accounts count as one customer when they resolve to the same id as of ``as_of``; accounts unknown
    to resolution stand for themselves. Purchases are reduced to one row per account and week before
    accounts are resolved, so a busy shared account costs as little as any other.
    """
    t = Tables(spark, tables_dir)
    day = fallback_date()
    bought = dedupe.kept_rows(t.raw_conversion).where(non_blank_customer() & eligible(exclude_ids) & day.between(*map(F.lit, PLAUSIBLE)))
    weeks = bought.select("customer_id", F.trunc(day, "week").alias("week")).distinct()
    person = F.coalesce("og_customer_id", "customer_id").alias("person")
    resolved = identity.resolve_identities(t.customer_identifier, as_of)
    return weekly_retention(weeks.join(resolved, "customer_id", "left").select(person, "week").distinct())


CUSTOMER_RETENTION_SQL = f"""
WITH kept AS (
  SELECT *, CAST(COALESCE(demand_date_utc, shipped_date_utc, demand_date, shipped_date) AS DATE) AS day FROM raw_conversion
  QUALIFY unique_key IS NULL OR row_number() OVER (PARTITION BY unique_key ORDER BY partition_date, ingest_seq) = 1),
p AS (
  SELECT DISTINCT COALESCE(r.og_customer_id, k.customer_id) AS person, CAST(date_trunc('week', day) AS DATE) AS week
  FROM kept k LEFT JOIN ({resolve_identities_sql(defaults.LAST_LOADED)}) r USING (customer_id)
  WHERE k.customer_id <> '' AND conversion_id <> 'qa_order' AND day BETWEEN DATE '2000-01-01' AND DATE '2099-12-31'),
c AS (SELECT *, MIN(week) OVER (PARTITION BY person) AS cohort_week FROM p),
n AS (SELECT cohort_week, COUNT(DISTINCT person) AS n_customers FROM c GROUP BY 1)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_since, n_customers, COUNT(*) AS n_active, COUNT(*) / n_customers AS retention
FROM c JOIN n USING (cohort_week) GROUP BY 1, 2, 3
"""
