"""Plan shape of the core jobs: built-in expressions only, equi-joins on the customer,
filters and column pruning reaching the Parquet scan, partition pruning by day."""

import datetime as dt
import os

import pytest

from tests.conftest import data_dir
from tidemark.operators import dedupe
from tidemark.plans import backfill, reports
from tidemark.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["lookup_identity", "uncovered_conversions", "failing_files", "coverage_gaps_fallback", "quality_report", "gaps_per_day"]
)
def test_coverage_plans_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.01")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_eligibility_filter_reaches_the_scan(spark):
    plan = _plan(reports.failing_files(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(conversion_id), Not(EqualTo(conversion_id,qa_order))]" in plan
    # Only the columns the test needs are read: no load order, no ship or local times.
    for unread in ("ingest_seq", "shipped_date_utc", "demand_date:", "unique_key", "og_customer_id"):
        assert unread not in plan


def test_day_filter_prunes_partitions(spark, scratch_dir):
    dst = os.path.join(scratch_dir, "dev")
    backfill.clone_dataset(spark, data_dir("sf0.001"), dst, dt.date(2024, 3, 1), dt.date(2024, 3, 10))
    raw = Tables(spark, dst).raw_conversion
    plan = _plan(raw.where("partition_date = DATE'2024-03-05'"))
    assert "PartitionFilters: [isnotnull(partition_date" in plan and "2024-03-05" in plan


def test_first_row_per_key_limits_before_the_shuffle(spark):
    plan = _plan(dedupe.kept_rows(Tables(spark, data_dir("sf0.01")).raw_conversion))
    assert "WindowGroupLimit" in plan and "Partial" in plan
