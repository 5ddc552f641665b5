"""Default parameters of the jobs: the backfill window of the current extract history."""

import datetime as dt

# Conversion ids written by an upstream unit-test harness.
EXCLUDE_IDS = ("qa_order",)

# First and last partition day of the backfill window.
START = dt.date(2024, 3, 1)
END = dt.date(2024, 5, 29)

# Day on which identity resolution takes effect.
AS_OF = dt.date(2024, 4, 15)

# Last day whose files are in the raw table, and the first day that a rebuilt match table covers.
LAST_LOADED = dt.date(2024, 4, 29)
REFRESH = dt.date(2020, 1, 1)
