"""Checks on the effective-dated match table (customer -> resolved customer over time)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import OPEN_END, covers, interval_end
from tidemark.operators.ordering import with_previous

# Width, in days, of the buckets used to find overlapping intervals without comparing every
# pair of rows of a customer.
OVERLAP_BUCKET_DAYS = 32


def identity_as_of(match: DataFrame, as_of: dt.date) -> DataFrame:
    """Match rows in force on ``as_of`` (a NULL start is never in force)."""
    return match.where(covers(F.lit(as_of))).select("unique_customer_key", "customer_id", "og_customer_id")


def open_row_conflicts(match: DataFrame) -> DataFrame:
    """Customers with two or more open rows (NULL end), with the distinct resolved ids."""
    return (
        match.where(F.col("effective_end_date").isNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_open"), F.count_distinct("og_customer_id").alias("n_distinct_og"))
        .where(F.col("n_open") >= 2)
    )


def invalid_intervals(match: DataFrame) -> DataFrame:
    """Rows that can never cover any day, with the reason."""
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    reason = (
        F.when(start.isNull(), F.lit("null_start"))
        .when(end.isNotNull() & (end < start), F.lit("inverted"))
        .when(end.isNull() & (start > F.lit(OPEN_END)), F.lit("after_sentinel"))
    )
    return match.select("unique_customer_key", "customer_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def duplicate_repair_rows(match: DataFrame) -> DataFrame:
    """Groups of rows equal in everything but their key (NULL bounds group together)."""
    cols = ["customer_id", "og_customer_id", "effective_start_date", "effective_end_date"]
    return match.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)


def identity_changes(match: DataFrame) -> DataFrame:
    """Rows whose resolved id differs from that of the customer's previous row, ordered by
    start, inclusive end (open = 3000-01-01) and key. Rows with a NULL start are ignored.

    The previous row comes from :func:`with_previous`, which spreads a customer with very
    many rows over several tasks instead of one window partition.
    """
    rows = match.where(F.col("effective_start_date").isNotNull()).select(
        "unique_customer_key", "customer_id", "og_customer_id", "effective_start_date",
        interval_end().alias("_end"),
    )
    with_prev = with_previous(
        rows, ["customer_id"], ["effective_start_date", "_end", "unique_customer_key"], ["og_customer_id"]
    )
    return with_prev.where(
        F.col("_has_previous") & ~F.col("previous_og_customer_id").eqNullSafe(F.col("og_customer_id"))
    ).select(
        "unique_customer_key", "customer_id", "effective_start_date", "previous_og_customer_id", "og_customer_id"
    )


def _day_bucket(day) -> F.Column:
    return F.floor(F.unix_date(day) / F.lit(OVERLAP_BUCKET_DAYS)).cast("int")


def overlapping_matches(match: DataFrame) -> DataFrame:
    """Unordered pairs of rows of one customer whose intervals share a day.

    For a pair, call ``b`` the row with the later start (ties broken by the larger key) and
    ``a`` the other: they overlap exactly when ``a.start <= b.start <= a.end``. Each row is
    placed in the bucket of its start as ``b`` and replicated over the buckets its interval
    spans as ``a`` (only up to the customer's own latest start), so the join
    on (customer, bucket) compares only rows that can overlap instead of all pairs of a
    customer, and finds every overlapping pair exactly once.
    """
    start, end = F.col("effective_start_date"), interval_end()
    valid = match.where(start.isNotNull() & (start <= end)).select(
        "unique_customer_key", "customer_id", "og_customer_id",
        start.alias("_start"), end.alias("_end"), F.col("effective_end_date").alias("_raw_end"),
    )
    latest = valid.groupBy("customer_id").agg(F.max("_start").alias("_last_start"))
    a = valid.join(latest, "customer_id").select(
        *[F.col(c).alias(f"a_{c}") for c in valid.columns],
        F.explode(
            F.sequence(_day_bucket(F.col("_start")), _day_bucket(F.least(F.col("_end"), F.col("_last_start"))))
        ).alias("_bucket"),
    )
    b = valid.select(*[F.col(c).alias(f"b_{c}") for c in valid.columns], _day_bucket(F.col("_start")).alias("_bucket"))
    later = (F.col("a__start") < F.col("b__start")) | (
        (F.col("a__start") == F.col("b__start")) & (F.col("a_unique_customer_key") < F.col("b_unique_customer_key"))
    )
    pairs = a.join(
        b,
        (a["a_customer_id"] == b["b_customer_id"])
        & (a["_bucket"] == b["_bucket"])
        & later
        & (F.col("b__start") <= F.col("a__end")),
        "inner",
    )
    ka, kb = F.col("a_unique_customer_key"), F.col("b_unique_customer_key")
    return pairs.select(
        F.least(ka, kb).alias("key_a"),
        F.greatest(ka, kb).alias("key_b"),
        F.col("a_customer_id").alias("customer_id"),
        F.col("b__start").alias("overlap_start"),
        F.least(F.col("a__raw_end"), F.col("b__raw_end")).alias("overlap_end"),
        F.col("a_og_customer_id").eqNullSafe(F.col("b_og_customer_id")).alias("same_og"),
    )


def customers_without_match(raw: DataFrame, match: DataFrame) -> DataFrame:
    """Customers seen in conversions with no match row at all, whatever the dates."""
    per_customer = (
        raw.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("partition_date").alias("first_partition_date"),
            F.max("partition_date").alias("last_partition_date"),
        )
    )
    known = match.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return per_customer.join(known, "customer_id", "left_anti")


def compact_matches(match: DataFrame) -> DataFrame:
    """The match table with as few rows as keep every customer's resolved ids on every day.

    Rows of a customer and resolved id (NULL equals NULL) that overlap or follow each other without a
    gap become one, under the key of the row that starts first (ties: the smallest key). An end of
    3000-01-01 is written as open. Rows that cover no day or have no customer are left out.

    Repairs repeat a day many times, so rows are first reduced to one per start day.
    """
    owner = ["customer_id", "og_customer_id"]
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    by_day = (
        match.select("unique_customer_key", *owner, "effective_start_date", interval_end("effective_end_date").alias("effective_end_date"))
        .where(F.col("customer_id").isNotNull() & (start <= end))
        .groupBy(*owner, "effective_start_date")
        .agg(F.max(end).alias("effective_end_date"), F.min("unique_customer_key").alias("unique_customer_key"))
    )
    by_start = Window.partitionBy(*owner).orderBy("effective_start_date")
    reach = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(start <= F.date_add("_reach", 1), 0).otherwise(1)
    merged = (
        by_day.withColumn("_reach", reach)
        .withColumn("_run", F.sum(opens).over(by_start))
        .groupBy(*owner, "_run")
        .agg(F.min_by("unique_customer_key", "effective_start_date").alias("unique_customer_key"), F.min(start).alias("effective_start_date"), F.max(end).alias("effective_end_date"))
    )
    return merged.select("unique_customer_key", *owner, "effective_start_date", F.nullif(end, F.lit(OPEN_END)).alias("effective_end_date"))
