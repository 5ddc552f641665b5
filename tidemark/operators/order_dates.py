"""UTC order dates for purchases that only carry store-local times.

Stores are four or five hours behind UTC. A purchase's own ship times, given in both clocks, tell
which; without them the date is still certain where both differences lead to the same day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.coverage import add_coverage_flags

# Hours that store-local times can be behind UTC.
STORE_OFFSETS = (4, 5)


def _offsets() -> tuple[Column, Column, Column]:
    """The purchase's own difference to UTC, whether it is a possible one, and whether every possible
    one leads to the same day."""
    hours = [F.expr(f"INTERVAL '{h}' HOUR") for h in STORE_OFFSETS]
    own = F.col("shipped_date_utc") - F.col("shipped_date")
    days = [F.to_date(F.col("demand_date") + h) for h in hours]
    return own, (own == hours[0]) | (own == hours[1]), days[0] == days[1]


def settled_time() -> Column:
    """UTC order time derived from the local one: exact by the purchase's own difference, the start of
    the day where only the day is certain, else NULL."""
    own, possible, certain = _offsets()
    local = F.col("demand_date")
    day = F.to_date(local + F.expr(f"INTERVAL '{STORE_OFFSETS[0]}' HOUR")).cast("timestamp_ntz")
    return F.when(possible, local + own).when(certain, day)


def order_dates(raw: DataFrame, match: DataFrame) -> DataFrame:
    """Every row without a UTC order time: its settled order_date, the rule behind it (``basis``), and
    whether a match row covers its customer on that date."""
    _, possible, certain = _offsets()
    basis = (
        F.when(F.col("demand_date").isNull(), "no_time")
        .when(possible, "own_offset")
        .when(certain, "any_offset")
        .otherwise("unclear")
    )
    rows = raw.where(F.col("demand_date_utc").isNull()).select(
        "ingest_seq", "customer_id", F.to_date(settled_time()).alias("order_date"), basis.alias("basis")
    )
    return add_coverage_flags(rows, match, {"is_covered": "order_date"})
