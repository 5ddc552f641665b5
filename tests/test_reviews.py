"""Reports for reviewing changes, and jobs that replace files or compact the match table, against
plain SQL or plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir
from tests.test_daily import applied_by_hand, content, resolved_by_hand
from tidemark.operators import dedupe, identity, quality
from tidemark.plans import backfill, redelivery, reviews
from tidemark.sources.tables import Tables

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["repair_history", "reject_trend"])
def test_report_matches_sql(spark, name, scale):
    cols, rows = duckdb_rows(data_dir(scale), getattr(reviews, f"{name.upper()}_SQL"))
    assert_same_rows(getattr(reviews, name)(spark, data_dir(scale)), cols, rows, name)


def test_dry_run_matches_sql_and_leaves_nothing_after_the_real_run(spark, scratch_dir):
    cols, rows = duckdb_rows(data_dir("sf0.001"), reviews.BACKFILL_DRY_RUN_SQL)
    assert_same_rows(reviews.backfill_dry_run(spark, data_dir("sf0.001")), cols, rows)
    backfill.clone_dataset(spark, data_dir("sf0.001"), scratch_dir)
    backfill.backfill_range(spark, scratch_dir)
    again = reviews.backfill_dry_run(spark, scratch_dir)
    assert again.count() == 0
    # The copy was cleaned by the run; its rows are not ranked again to compare them.
    assert "Window" not in again._jdf.queryExecution().optimizedPlan().toString()


def paths_by_hand(identifiers, as_of):
    held, holders = defaultdict(set), defaultdict(set)
    for r in identifiers:
        value = (r.id_value or "").strip().lower()
        if r.first_seen and r.first_seen <= as_of and value:
            held[r.customer_id].add((r.id_type, value))
            holders[r.id_type, value].add(r.customer_id)
    resolved, out = resolved_by_hand(identifiers, as_of), []
    far = {c: 0 for c in resolved.values()}
    last, used = list(far), set()
    while last:
        new = {c for x in last for i in held[x] - used for c in holders[i] if c not in far}
        used |= {i for x in last for i in held[x]}
        for c in new:
            via = min(x for i in held[c] for x in holders[i] if x in far)
            out.append((c, resolved[c], far[via] + 1, via, *min(held[c] & held[via])))
        far |= {c: far[next(o[3] for o in out if o[0] == c)] + 1 for c in new}
        last = list(new)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_paths_equal_plain_search(spark, scale):
    identifiers = Tables(spark, data_dir(scale)).customer_identifier.collect()
    found = reviews.identity_merge_paths(spark, data_dir(scale)).collect()
    assert content(found) == content(paths_by_hand(identifiers, dt.date(2024, 4, 15)))


def test_merge_paths_fail_at_the_limit(spark):
    identifiers = Tables(spark, data_dir("sf0.001")).customer_identifier
    with pytest.raises(identity.IterationLimitReached):
        identity.merge_paths(identifiers, dt.date(2024, 4, 15), max_links=2)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_impact_names_the_rows_that_resolution_ends(spark, scale):
    t, old_day, new_day = Tables(spark, data_dir(scale)), dt.date(2024, 3, 20), dt.date(2024, 4, 15)
    identifiers = t.customer_identifier.collect()
    old, new = resolved_by_hand(identifiers, old_day), resolved_by_hand(identifiers, new_day)
    changed, expected = {c for c in old if old[c] != new[c]}, []
    for m in t.customer_match.collect():
        row = (m.customer_id, m.og_customer_id, m.effective_start_date, m.effective_end_date)
        if m.customer_id in changed and m.effective_end_date is None and m.og_customer_id != new[m.customer_id]:
            left = applied_by_hand([row], {m.customer_id: new[m.customer_id]}, new_day)
            closed = (*row[:3], new_day - dt.timedelta(days=1)) in left
            expected.append((m.customer_id, old[m.customer_id], new[m.customer_id], m.unique_customer_key, row[2], "close" if closed else "remove"))
    expected += [(c, old[c], new[c], None, None, "none") for c in changed - {e[0] for e in expected}]
    assert content(reviews.identity_merge_impact(spark, data_dir(scale), old_day, new_day).collect()) == content(expected)
    assert reviews.identity_merge_impact(spark, data_dir(scale), new_day, new_day).count() == 0


@pytest.mark.parametrize("module, name", [(redelivery, "replace_resent_files"), (backfill, "compact_customer_match")])
def test_job_matches_sql_twice(spark, scratch_dir, module, name):
    backfill.clone_dataset(spark, data_dir("odd"), scratch_dir)
    cols, rows = duckdb_rows(data_dir("odd"), getattr(module, f"{name.upper()}_SQL"))
    for _ in range(2):
        assert_same_rows(getattr(module, name)(spark, scratch_dir).select(cols), cols, rows, name)


def test_compact_table_resolves_every_day_alike(spark, scratch_dir):
    backfill.clone_dataset(spark, data_dir("sf0.001"), scratch_dir)
    t = Tables(spark, scratch_dir)

    def in_force():
        day = F.explode(F.expr("sequence(DATE'2024-01-01', DATE'2024-06-30')")).alias("day")
        rows = t.customer_match.where("customer_id is not null").select("*", day)
        covers = "effective_start_date <= day and day <= coalesce(effective_end_date, DATE'3000-01-01')"
        return content(rows.where(covers).select("customer_id", "og_customer_id", "day").distinct().collect())

    before = in_force()
    backfill.compact_customer_match(spark, scratch_dir)
    assert in_force() == before


def test_replacement_stopped_midway_changes_nothing_and_frees_dropped_copies(spark, scratch_dir, monkeypatch):
    backfill.clone_dataset(spark, data_dir("sf0.001"), scratch_dir)
    t = Tables(spark, scratch_dir)
    backfill.drop_duplicate_keys(spark, t)
    before = content(t.raw_conversion.collect())
    with monkeypatch.context() as m:
        m.setattr("tidemark.sources.days.append_rows", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            redelivery.replace_resent_files(spark, t)
    assert content(t.raw_conversion.collect()) == before
    redelivery.replace_resent_files(spark, t)
    # As if the files had been replaced before any copy was dropped.
    other = f"{scratch_dir}/other"
    backfill.clone_dataset(spark, data_dir("sf0.001"), other)
    redelivery.replace_resent_files(spark, other)
    kept = [dedupe.kept_rows(x.raw_conversion).drop("ingest_seq") for x in (t, Tables(spark, other))]
    assert content(kept[0].collect()) == content(kept[1].collect())


def test_quality_of_chosen_days_tests_the_coverage_of_these_only(spark, monkeypatch):
    t, days = Tables(spark, data_dir("sf0.001")), [dt.date(2024, 4, 2), dt.date(2024, 4, 3)]
    whole = quality.quality_report(t.raw_conversion, t.customer_match).where(F.col("partition_date").isin(days)).collect()
    tested, counts = [], quality.gap_counts
    monkeypatch.setattr(quality, "gap_counts", lambda rows, *args: tested.append(rows) or counts(rows, *args))
    chosen = quality.quality_report(t.raw_conversion, t.customer_match, days=days).collect()
    assert sorted(chosen) == sorted(whole) and len(chosen) == 2
    assert {r[0] for r in tested[0].select("partition_date").distinct().collect()} == set(days)
