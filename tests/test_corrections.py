"""Merged copies, settled order dates, the rebuilt match history and weekly cohorts, against plain SQL
or plain Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir
from tests.test_daily import resolved_by_hand
from tidemark import schemas
from tidemark.operators import coverage, identity, identity_history
from tidemark.operators.identity_history import resolved_history
from tidemark.operators.repair import converge_repair
from tidemark.plans import backfill, cohorts, corrections
from tidemark.sources.tables import Tables

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retention_matches_sql(spark, scale):
    cols, rows = duckdb_rows(data_dir(scale), cohorts.CUSTOMER_RETENTION_SQL)
    assert_same_rows(cohorts.customer_retention(spark, data_dir(scale)), cols, rows)


@pytest.mark.parametrize("name", ["merge_resent_rows", "settle_order_dates"])
def test_correction_matches_sql(spark, scratch_dir, name):
    backfill.clone_dataset(spark, data_dir("odd"), scratch_dir)
    cols, rows = duckdb_rows(data_dir("odd"), getattr(corrections, f"{name.upper()}_SQL"))
    assert_same_rows(getattr(corrections, name)(spark, scratch_dir).select(cols), cols, rows, name)


def test_merged_copies_survive_their_removal_and_change_only_their_days(spark, scratch_dir):
    backfill.clone_dataset(spark, data_dir("sf0.001"), scratch_dir)
    t = Tables(spark, scratch_dir)
    backfill.drop_duplicate_keys(spark, t)
    backfill.build_conversion_partitions(spark, t)
    before = t.conversion.checkpoint()
    cols, rows = duckdb_rows(data_dir("sf0.001"), corrections.MERGE_RESENT_ROWS_SQL)
    merged = corrections.merge_resent_rows(spark, t)
    assert_same_rows(merged.select(cols), cols, rows)
    after = t.conversion
    assert_same_rows(after, after.columns, merged.select(after.columns).collect())
    changed = {r[0] for r in before.exceptAll(after).select("partition_date").distinct().collect()}
    files = {f.split("partition_date=")[1][:10] for f in after.inputFiles() if "partition_date=" in f and f not in set(before.inputFiles())}
    assert changed and changed <= {dt.date.fromisoformat(f) for f in files}


def test_copies_are_merged_once(spark, scratch_dir):
    backfill.clone_dataset(spark, data_dir("sf0.001"), scratch_dir, tables=("raw_conversion",))
    merged = corrections.merge_resent_rows(spark, scratch_dir)
    assert "Aggregate" not in merged._jdf.queryExecution().optimizedPlan().toString()


def test_settled_conversions_fail_only_for_want_of_a_date(spark, scratch_dir):
    backfill.clone_dataset(spark, data_dir("sf0.001"), scratch_dir)
    t = Tables(spark, scratch_dir)
    failing = {r[0] for r in corrections.settle_conversions(spark, t).collect()}
    undated = coverage.eligible_conversions(t.conversion).where("demand_date_utc is null")
    assert failing == {r[0] for r in undated.select("source_file_name").distinct().collect()}
    unclear = corrections.order_dates(t.raw_conversion, t.customer_match).where("order_date is null").count()
    assert 0 < undated.count() <= unclear
    matches = t.customer_match.count()
    corrections.settle_conversions(spark, t)
    assert t.customer_match.count() == matches


def history_by_hand(identifiers, first, last):
    days = sorted({first} | {r.first_seen for r in identifiers if r.first_seen and first < r.first_seen <= last})
    open_runs, out = {}, set()
    for day in days:
        for customer, og in resolved_by_hand(identifiers, day).items():
            run = open_runs.get(customer)
            if run and run[0] != og:
                out.add((customer, *run, day - DAY))
            if not run or run[0] != og:
                open_runs[customer] = (og, day)
    return out | {(c, *run, None) for c, run in open_runs.items()}


@pytest.mark.parametrize("scale, first, last", [
    ("sf0.001", dt.date(2020, 1, 1), dt.date(2024, 5, 29)),
    ("odd", dt.date(2024, 2, 1), dt.date(2024, 4, 30)),
    ("odd", dt.date(2024, 4, 15), dt.date(2024, 4, 15)),
])
def test_history_equals_a_resolution_a_day(spark, scale, first, last):
    identifiers = Tables(spark, data_dir(scale)).customer_identifier
    found = [tuple(r) for r in resolved_history(identifiers, first, last).collect()]
    assert len(found) == len(set(found))
    assert set(found) == history_by_hand(identifiers.where("customer_id is not null").collect(), first, last)


def test_history_of_a_chain_that_grows_from_its_far_end(spark):
    first = dt.date(2024, 1, 1)
    rows = [(f"c{i:02d}", "email", f"v{j}", first + DAY * (40 - i)) for i in range(40) for j in (i, i + 1)]
    identifiers = spark.createDataFrame([*rows, ("alone", "email", " ", first), ("null", "phone", None, None)], schemas.CUSTOMER_IDENTIFIER)
    found = [tuple(r) for r in resolved_history(identifiers, first, first + DAY * 60).collect()]
    assert len(found) == len(set(found)) > 40 * 39 / 2
    assert set(found) == history_by_hand(identifiers.collect(), first, first + DAY * 60)
    with pytest.raises(identity.IterationLimitReached):
        resolved_history(identifiers, first, first + DAY * 60, max_rounds=1)


def test_rebuilt_history_covers_every_dated_purchase_and_repeats(spark, scratch_dir):
    backfill.clone_dataset(spark, data_dir("odd"), scratch_dir)
    t = Tables(spark, scratch_dir)
    first = corrections.rebuild_match_history(spark, t)
    assert converge_repair(t.raw_conversion, t.customer_match).count() == 0
    keys = first.agg(F.count_distinct("unique_customer_key"), F.count(F.lit(1))).first()
    assert keys[0] == keys[1]
    second = corrections.rebuild_match_history(spark, t)
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0


def test_history_is_the_same_however_links_are_settled(spark, monkeypatch):
    # Made-up accounts: two chains that join at the top and grow downwards, and an identifier of everyone.
    first, n = dt.date(2024, 1, 1), 30
    rows = [(f"c{2 * i + side:02d}", "email", f"{side}-{j}", first + DAY * (2 * n - 2 * i - side)) for i in range(n) for side in (0, 1) for j in (i, i + 1)]
    rows += [(f"c{2 * n - 2 + side}", "phone", "top", first) for side in (0, 1)]
    rows += [(f"p{i:02d}", "phone", "000", first + DAY * (i * 7 % 40)) for i in range(50)]
    identifiers = spark.createDataFrame(rows, schemas.CUSTOMER_IDENTIFIER)
    expected = history_by_hand(identifiers.collect(), first, first + DAY * 70)
    for rounds in (identity_history.SETTLE_ROUNDS, 2, 0):
        monkeypatch.setattr(identity_history, "SETTLE_ROUNDS", rounds)
        found = [tuple(r) for r in resolved_history(identifiers, first, first + DAY * 70).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_links_are_not_repeated_for_parts_of_the_range(spark, monkeypatch):
    # Searching components of every part of a long range took most of the time.
    monkeypatch.setattr(identity_history, "connected_components", None)
    identifiers = Tables(spark, data_dir("sf0.01")).customer_identifier
    history = resolved_history(identifiers, dt.date(2020, 1, 1), dt.date(2024, 5, 29))
    assert history.where("effective_end_date is null").count() == identifiers.select("customer_id").distinct().count()
