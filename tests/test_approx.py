"""Approximate reports stay within their stated error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.functions.dates import fallback_date
from tidemark.operators import approx, coverage
from tidemark.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, spark):
    df = Tables(spark, data_dir(request.param)).raw_conversion.cache()
    yield df
    df.unpersist()


def test_distinct_customers_within_5_percent(raw):
    exact = {r[0]: r[1] for r in raw.groupBy("partition_date").agg(F.count_distinct("customer_id")).collect()}
    est = {r.partition_date: r.est_customers for r in approx.approx_distinct_customers_per_day(raw).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_conversion_total_within_5_percent(raw):
    exact = coverage.conversion_total(raw).first()[0]
    est = approx.approx_conversion_total(raw).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_lag_quantiles_within_rank_bounds(raw):
    lags = raw.select("partition_date", F.date_diff("partition_date", fallback_date()).alias("lag")).where("lag IS NOT NULL")
    per_day = {}
    for r in lags.collect():
        per_day.setdefault(r.partition_date, []).append(r.lag)
    for r in approx.approx_lag_quantiles(raw).collect():
        values = per_day[r.partition_date]
        n = len(values)
        assert r.n_dated == n
        for q, v in ((0.5, r.lag_p50), (0.95, r.lag_p95)):
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n


def test_heavy_customers_thresholds(raw):
    n = raw.count()
    counts = {r[0]: r[1] for r in raw.where("customer_id IS NOT NULL").groupBy("customer_id").count().collect()}
    got = {r.customer_id: r for r in approx.approx_heavy_customers(raw).collect()}
    for c, k in counts.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.009 * n:
            assert c not in got
    for c, r in got.items():
        assert abs(r.est_rows - counts[c]) <= 0.001 * n
        assert abs(r.share - r.est_rows / n) < 1e-12
