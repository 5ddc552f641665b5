"""Per-day quality report and validation reports on the raw table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import fallback_date
from tidemark.functions.predicates import DEFAULT_EXCLUDE_IDS
from tidemark.functions.text import strip_white
from tidemark.operators.coverage import gap_counts
from tidemark.operators.dedupe import surplus_per_day
from tidemark.schemas import PURCHASE_TIMESTAMPS

# Failure labels of the workflow steps, in the order they are checked.
STATUS_DUPLICATE_KEYS = "error_conversion_unique_key"
STATUS_UNCOVERED = "error_conversion_ids_are_present"
STATUS_OK = "ok"

# Customer ids longer than this many characters are reported as implausible.
MAX_CUSTOMER_ID_LENGTH = 64

# Purchase timestamps outside [2000-01-01, 2100-01-01) are implausible.
PLAUSIBLE_FROM = "2000-01-01 00:00:00"
PLAUSIBLE_UNTIL = "2100-01-01 00:00:00"


def quality_report(
    raw: DataFrame, match: DataFrame, exclude_ids: Iterable[str] = DEFAULT_EXCLUDE_IDS, days: Iterable | None = None
) -> DataFrame:
    """Per partition day of ``days`` (all if None): rows, surplus duplicate rows, strict-date coverage
    gaps, status. Copies of a key count on all days, but coverage is tested for ``days`` only."""
    dups, rows = surplus_per_day(raw), raw
    if days is not None:
        on_days = F.col("partition_date").isin(list(days))
        dups, rows = dups.where(on_days), raw.where(on_days)
    gaps = gap_counts(rows, match, ["partition_date"], exclude_ids).select(
        "partition_date", F.col("n_strict_gaps").alias("n_gaps")
    )
    j = dups.join(gaps, "partition_date", "left")
    status = (
        F.when(F.col("n_duplicate_rows") > 0, F.lit(STATUS_DUPLICATE_KEYS))
        .when(F.col("n_gaps") > 0, F.lit(STATUS_UNCOVERED))
        .otherwise(F.lit(STATUS_OK))
    )
    return j.select(
        "partition_date",
        "n_rows",
        "n_duplicate_rows",
        F.coalesce(F.col("n_gaps"), F.lit(0)).cast("bigint").alias("n_gaps"),
        status.alias("status"),
    )


def top_customers(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customer ids with most rows (NULL left out), with their share of all rows.

    Counting is a map-side-combined aggregation and the top ``k`` is taken per partition
    before merging, so only ``k`` rows per task reach the final step.
    """
    total = raw.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_rows").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "customer_id",
        "n_rows",
        (F.col("n_rows") / F.lit(float(total) if total else None)).alias("share"),
    )


def suspicious_customer_ids(raw: DataFrame) -> DataFrame:
    """Distinct customer ids that are empty, padded with white space, or too long."""
    c = F.col("customer_id")
    issue = (
        F.when(c == "", F.lit("empty"))
        .when(strip_white(c) != c, F.lit("padded"))
        .when(F.char_length(c) > MAX_CUSTOMER_ID_LENGTH, F.lit("too_long"))
    )
    counts = raw.where(c.isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("customer_id", issue.alias("issue"), "n_rows").where(F.col("issue").isNotNull())


def implausible_dates(raw: DataFrame) -> DataFrame:
    """Per (partition day, timestamp column): implausible values, their count and range."""
    lo = F.lit(PLAUSIBLE_FROM).cast("timestamp_ntz")
    hi = F.lit(PLAUSIBLE_UNTIL).cast("timestamp_ntz")
    stacked = raw.select(
        "partition_date",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in PURCHASE_TIMESTAMPS])
        ).alias("_v"),
    ).select("partition_date", "_v.column_name", "_v.value")
    bad = stacked.where((F.col("value") < lo) | (F.col("value") >= hi))
    return bad.groupBy("partition_date", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )


def arrival_lag(raw: DataFrame) -> DataFrame:
    """Rows with their lag: days from the fallback (purchase) date to the partition day."""
    return raw.select(
        "partition_date", F.date_diff(F.col("partition_date"), fallback_date()).alias("lag")
    )


def arrival_lag_histogram(raw: DataFrame) -> DataFrame:
    """Rows per (partition day, lag bucket)."""
    lag = F.col("lag")
    bucket = (
        F.when(lag.isNull(), F.lit("undated"))
        .when(lag < 0, F.lit("negative"))
        .when(lag == 0, F.lit("0"))
        .when(lag == 1, F.lit("1"))
        .when(lag <= 7, F.lit("2-7"))
        .when(lag <= 30, F.lit("8-30"))
        .otherwise(F.lit("over_30"))
    )
    return (
        arrival_lag(raw)
        .select("partition_date", bucket.alias("lag_bucket"))
        .groupBy("partition_date", "lag_bucket")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
