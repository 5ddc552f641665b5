"""Purchase dates and effective-date intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import PURCHASE_TIMESTAMPS

# An open interval (NULL end) is treated as ending on this day, inclusive.
OPEN_END = dt.date(3000, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fallback_date(*cols: str | Column) -> Column:
    """Calendar date of the first non-NULL purchase timestamp.

    The default order is demand time (UTC), ship time (UTC), demand time (local) and ship
    time (local). Timestamps have no time zone, so the date is the one written.
    """
    names = cols or PURCHASE_TIMESTAMPS
    return F.to_date(F.coalesce(*[_col(c) for c in names]))


def strict_date(col: str | Column = "demand_date_utc") -> Column:
    """Calendar date of the UTC demand time alone, the date the coverage test uses."""
    return F.to_date(_col(col))


def interval_end(end: str | Column = "effective_end_date") -> Column:
    """Inclusive last day of a match row; an open row ends on ``OPEN_END``."""
    return F.coalesce(_col(end), F.lit(OPEN_END))


def covers(
    day: str | Column,
    start: str | Column = "effective_start_date",
    end: str | Column = "effective_end_date",
) -> Column:
    """True when ``day`` lies in ``[start, coalesce(end, OPEN_END)]``.

    A NULL day or a NULL start yields NULL, which a filter or join treats as not covered.
    """
    return (_col(start) <= _col(day)) & (_col(day) <= interval_end(end))
