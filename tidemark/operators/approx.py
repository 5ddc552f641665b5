"""Approximate reports: sketches that answer in one pass with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.coverage import conversion_total_text
from tidemark.operators.quality import arrival_lag

# Relative standard deviation of the HyperLogLog++ distinct counts (1%, well inside a 5%
# error budget).
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error at most 1/accuracy of the rows (0.1%).
QUANTILE_ACCURACY = 1000

# Share of all rows from which a customer counts as heavy.
HEAVY_SHARE = 0.01


def approx_distinct_customers_per_day(raw: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL customer ids per partition day ('' counts as an id)."""
    return raw.groupBy("partition_date").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("est_customers")
    )


def approx_conversion_total(raw: DataFrame) -> DataFrame:
    """Estimated distinct count of the text the exact conversion total counts."""
    return raw.select(
        F.approx_count_distinct(conversion_total_text(), DISTINCT_RSD).cast("double").alias("est_total_count")
    )


def approx_lag_quantiles(raw: DataFrame) -> DataFrame:
    """Per partition day: dated rows and approximate median and 95th percentile of the lag."""
    q = F.percentile_approx("lag", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        arrival_lag(raw)
        .where(F.col("lag").isNotNull())
        .groupBy("partition_date")
        .agg(F.count(F.lit(1)).alias("n_dated"), q.alias("_q"))
        .select(
            "partition_date",
            "n_dated",
            F.col("_q")[0].cast("int").alias("lag_p50"),
            F.col("_q")[1].cast("int").alias("lag_p95"),
        )
    )


def approx_heavy_customers(raw: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Customer ids holding at least ``share`` of all rows, with their row count and share.

    Counts come from one map-side-combined aggregation (each task sends one partial count
    per customer it saw), so the estimate is in fact exact; only ids at or above the
    threshold are kept.
    """
    total = raw.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if not total:
        return raw.select(
            F.col("customer_id"), F.lit(0.0).alias("est_rows"), F.lit(0.0).alias("share")
        ).limit(0)
    counts = raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("est_rows")
    )
    return counts.where(F.col("est_rows") >= F.lit(share * total)).select(
        "customer_id", "est_rows", (F.col("est_rows") / F.lit(float(total))).alias("share")
    )
