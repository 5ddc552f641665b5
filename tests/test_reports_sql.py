"""Every read-only report equals its plain-SQL statement, run on DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir
from tidemark.plans import reports

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(reports.EXACT_SQL))
def test_report_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    df = getattr(reports, name)(spark, tables)
    cols, rows = duckdb_rows(tables, reports.EXACT_SQL[name])
    assert_same_rows(df, cols, rows, f"{name}@{scale}")
