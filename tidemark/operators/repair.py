"""Coverage repair: match rows that make uncovered conversions resolve.

Two modes:

- ``exact`` inserts one self-match per distinct (file, customer, conversion, fallback date)
  gap of a file that fails the coverage test, with a random UUID key, and NULL bounds for
  undated rows. Rerunning it keeps inserting rows for undated conversions and for several
  conversions of one customer on one day; it is kept for parity with earlier repairs.
- ``converge`` inserts one self-match per distinct (customer, dated fallback day) with a
  deterministic SHA-256 key, so a rerun (also after a crash) inserts nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import fallback_date
from tidemark.functions.predicates import DEFAULT_EXCLUDE_IDS
from tidemark.operators.coverage import coverage_gaps, day_keys, covered_keys, eligible_conversions, DAY

MATCH_COLUMNS = (
    "customer_id",
    "og_customer_id",
    "unique_customer_key",
    "effective_start_date",
    "effective_end_date",
)


def repair_key(customer: Column, day: Column) -> Column:
    """Deterministic match key: lowercase hex SHA-256 of customer_id, '|' and yyyy-MM-dd."""
    return F.sha2(F.concat(customer, F.lit("|"), F.date_format(day, "yyyy-MM-dd")), 256)


def self_matches(gaps: DataFrame, key: str = "uuid") -> DataFrame:
    """Turns each gap (old_customer_id, effective_date) into a match of the customer to
    itself valid for that one day. ``key`` is 'uuid' (random) or 'hash' (deterministic)."""
    cust = F.col("old_customer_id")
    day = F.col("effective_date")
    k = F.expr("uuid()") if key == "uuid" else repair_key(cust, day)
    return gaps.select(
        cust.alias("customer_id"),
        cust.alias("og_customer_id"),
        k.alias("unique_customer_key"),
        day.alias("effective_start_date"),
        day.alias("effective_end_date"),
    )


def repair_coverage(
    conv: DataFrame,
    match: DataFrame,
    exclude_ids: Iterable[str] = DEFAULT_EXCLUDE_IDS,
    mode: str = "exact",
) -> DataFrame:
    """Match rows to insert so that uncovered eligible conversions resolve.

    In ``exact`` mode, gaps are kept when their file is among the files failing the strict
    coverage test. Every fallback gap is also a strict gap (its strict date is either its
    fallback date or NULL, which never covers), so that file filter reduces exactly to
    ``source_file_name IS NOT NULL`` and needs no second scan or join.
    """
    if mode == "converge":
        return converge_repair(conv, match, exclude_ids)
    if mode != "exact":
        raise ValueError(f"unknown repair mode {mode!r}")
    gaps = coverage_gaps(conv, match, fallback_date(), exclude_ids)
    listed = gaps.where(F.col("source_file_name").isNotNull())
    return self_matches(listed, key="uuid").select(*MATCH_COLUMNS)


def converge_repair(
    conv: DataFrame, match: DataFrame, exclude_ids: Iterable[str] = DEFAULT_EXCLUDE_IDS
) -> DataFrame:
    """One self-match per distinct (customer_id, fallback day) of eligible dated rows that no
    match row covers; the key is :func:`repair_key`. Undated rows produce nothing."""
    rows = eligible_conversions(conv, exclude_ids)
    keys = day_keys(rows, fallback_date())
    covered = covered_keys(keys, match)
    missing = keys.join(covered, ["customer_id", DAY], "left_anti")
    return self_matches(
        missing.select(F.col("customer_id").alias("old_customer_id"), F.col(DAY).alias("effective_date")),
        key="hash",
    ).select(*MATCH_COLUMNS)
