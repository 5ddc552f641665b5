"""Row filters of the coverage test."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion ids written by an upstream unit-test harness, excluded from coverage checks.
DEFAULT_EXCLUDE_IDS = ("qa_order",)


def eligible(exclude_ids: Iterable[str] = DEFAULT_EXCLUDE_IDS) -> Column:
    """A conversion takes part in the coverage test when it has a customer and a conversion
    id, and the id is not an excluded test id. An empty customer id is eligible."""
    ids = list(exclude_ids)
    cond = F.col("customer_id").isNotNull() & F.col("conversion_id").isNotNull()
    if ids:
        cond = cond & ~F.col("conversion_id").isin(ids)
    return cond


def non_blank_customer() -> Column:
    """Drops NULL and empty customer ids."""
    return F.coalesce(F.col("customer_id"), F.lit("")) != F.lit("")
