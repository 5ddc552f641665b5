"""The daily job with identity resolution against a plain loop over its days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark import schemas
from tidemark.operators import identity
from tidemark.plans import backfill, daily, defaults
from tidemark.sources.landing import parse_landing_lines
from tidemark.sources.tables import Tables

TABLES = ("raw_conversion", "customer_match", "customer_identifier", "partition_ledger", "landing_file", "landing_line")
FAR = dt.date(3000, 1, 1)
DAY = dt.timedelta(days=1)


def area(spark, folder):
    backfill.clone_dataset(spark, data_dir("sf0.001"), folder, tables=TABLES)
    return Tables(spark, folder)


def resolved_by_hand(identifiers, as_of):
    root = {r.customer_id: r.customer_id for r in identifiers}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    holder = {}
    for r in identifiers:
        value = (r.id_value or "").strip().lower()
        if r.first_seen and r.first_seen <= as_of and value:
            other = find(holder.setdefault((r.id_type, value), r.customer_id))
            own = find(r.customer_id)
            root[max(own, other)] = min(own, other)
    return {c: find(c) for c in root}


def applied_by_hand(match, resolved, day):
    by_customer = {}
    for m in match:
        by_customer.setdefault(m[0], []).append(m)
    out = [m for m in match if m[0] not in resolved]
    for customer, og in resolved.items():
        rows = []
        for c, o, start, end in by_customer.get(customer, []):
            if end is None and o != og:
                if start is None or start >= day:
                    continue
                end = day - DAY
            rows.append((c, o, start, end))
        if not any(o == og and end is None for _, o, _, end in rows):
            rows = [m for m in rows if not (m[0] == m[1] and m[2] and m[2] == m[3] and m[2] >= day)]
            rows.append((customer, og, day, None))
        out += rows
    return out


def kept_by_hand(rows):
    first = {}
    for r in rows:
        if r["unique_key"] is not None:
            at = (r["partition_date"], r["at"])
            first[r["unique_key"]] = min(first.get(r["unique_key"], at), at)
    return [r for r in rows if r["unique_key"] is None or first[r["unique_key"]] == (r["partition_date"], r["at"])]


def in_force(match, customer, day):
    return {o for o, start, end in match.get(customer, ()) if start and day and start <= day <= (end or FAR)}


def run_by_hand(t, start, end):
    """(rows of the days run with their resolved customers, the match table without keys)."""
    done = {r.partition_date for r in t.partition_ledger.collect()}
    date = F.to_date(F.coalesce("demand_date_utc", "shipped_date_utc", "demand_date", "shipped_date")).alias("fallback_date")
    columns = ["partition_date", "source_file_name", "unique_key", "conversion_id", "customer_id", date]
    raw = [r.asDict() | {"at": (0, r.ingest_seq)} for r in t.raw_conversion.select("ingest_seq", *columns).collect()]
    arrived = {r[0]: r[1] for r in t.landing_file.groupBy("source_file_name").agg(F.min("arrived_at")).collect()}
    landed, _ = parse_landing_lines(t.landing_line, t.landing_file)
    landed = [r.asDict() | {"at": (1, arrived[r.source_file_name], r.source_file_name, r.line_no)} for r in landed.select("line_no", *columns).collect()]
    identifiers = t.customer_identifier.collect()
    match = [(m.customer_id, m.og_customer_id, m.effective_start_date, m.effective_end_date) for m in t.customer_match.collect()]
    run, day = [], start
    while day <= end:
        new = [r for r in landed if r["partition_date"] == day]
        if day not in done and (new or any(r["partition_date"] == day for r in raw)):
            raw = kept_by_hand(raw + new)
            match = applied_by_hand(match, resolved_by_hand(identifiers, day), day)
            by_customer = {}
            for c, o, first, last in match:
                by_customer.setdefault(c, []).append((o, first, last))
            eligible = {
                (r["customer_id"], r["fallback_date"]) for r in raw
                if r["customer_id"] is not None and r["fallback_date"] and r["conversion_id"] not in (None, *defaults.EXCLUDE_IDS)
            }
            match += [(c, c, d, d) for c, d in eligible if not in_force(by_customer, c, d)]
            run.append(day)
        day += DAY
    by_customer = {}
    for c, o, first, last in match:
        by_customer.setdefault(c, []).append((o, first, last))
    found = []
    for r in raw:
        if r["partition_date"] in run:
            row = tuple(r[c] for c in ("partition_date", "source_file_name", "unique_key", "conversion_id", "customer_id", "fallback_date"))
            found += [(*row, og) for og in in_force(by_customer, r["customer_id"], r["fallback_date"]) or {None}]
    return found, match


def content(rows):
    return sorted(map(repr, map(tuple, rows)))


def match_rows(t):
    return content(t.customer_match.select("customer_id", "og_customer_id", "effective_start_date", "effective_end_date").collect())


@pytest.fixture(scope="module")
def expected(spark):
    return run_by_hand(Tables(spark, data_dir("sf0.001")), defaults.START, defaults.END)


def test_range_equals_days_by_hand(spark, scratch_dir, expected):
    t = area(spark, scratch_dir)
    found = daily.backfill_with_identities(spark, t)
    assert content(found.collect()) == content(expected[0])
    assert match_rows(t) == content(expected[1])
    assert daily.backfill_with_identities(spark, t).count() == 0


def test_surplus_rows_are_looked_for_once(spark, scratch_dir, monkeypatch):
    searches, found = [], backfill.dedupe.drop_duplicate_keys
    monkeypatch.setattr(backfill.dedupe, "drop_duplicate_keys", lambda raw, days: searches.append(days) or found(raw, days))
    daily.backfill_with_identities(spark, area(spark, scratch_dir), dt.date(2024, 4, 29), dt.date(2024, 4, 30))
    assert searches == [None]


def test_single_days_and_stopped_runs_give_the_same_tables(spark, scratch_dir, monkeypatch):
    start, end = dt.date(2024, 4, 29), dt.date(2024, 4, 30)
    whole = area(spark, f"{scratch_dir}/whole")
    daily.backfill_with_identities(spark, whole, start, end)

    days = area(spark, f"{scratch_dir}/days")
    for i in range((end - start).days + 1):
        daily.backfill_with_identities(spark, days, start + i * DAY, start + i * DAY)

    def stop(*args):
        raise KeyboardInterrupt

    stopped = area(spark, f"{scratch_dir}/stopped")
    for step in ("clean_days", "commit_partitions"):
        with monkeypatch.context() as m:
            m.setattr(daily, step, stop)
            with pytest.raises(KeyboardInterrupt):
                daily.backfill_with_identities(spark, stopped, start, end)
    daily.backfill_with_identities(spark, stopped, start, end)

    for t in (days, stopped):
        assert match_rows(t) == match_rows(whole)
        for name in ("raw_conversion", "conversion"):
            assert content(t.read(name).drop("ingest_seq").collect()) == content(whole.read(name).drop("ingest_seq").collect())
        assert {r.partition_date for r in t.partition_ledger.collect()} == {r.partition_date for r in whole.partition_ledger.collect()}


def test_groups_over_days_equal_single_resolutions(spark):
    identifiers = Tables(spark, data_dir("sf0.001")).customer_identifier
    days = [dt.date(2024, 3, 10) + 9 * i * DAY for i in range(6)]
    resolved, changes = identity.resolve_over_days(identifiers, days)
    now = {r.customer_id: r.og_customer_id for r in resolved.collect()}
    changes, rows = changes.collect(), identifiers.collect()
    assert changes
    for day in days:
        now |= {r.customer_id: r.og_customer_id for r in changes if r.day == day}
        assert now == resolved_by_hand(rows, day)


def test_exact_repairs_of_all_days_equal_a_loop_over_the_days(spark, scratch_dir, monkeypatch):
    # Made-up purchases: shared customer dates across days, an undated one, a file without a name.
    first, second, third = dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)
    bought = dt.datetime(2024, 4, 30, 12)
    purchases = [
        ("o1", "a", "f1", bought, first), ("o2", "a", "f1", bought, first), ("o3", "a", "f2", bought, second),
        ("o4", "b", None, bought, first), ("o5", "b", "f2", bought, second), ("o6", "c", "f2", None, second),
        ("o7", "a", "f3", bought, third), ("o8", "c", "f3", None, third), ("o9", "d", "f3", bought, third),
    ]
    rows = [(i, o, c, f, at, None, None, None, day, o) for i, (o, c, f, at, day) in enumerate(purchases)]
    spark.createDataFrame(rows, schemas.RAW_CONVERSION).write.parquet(f"{scratch_dir}/raw_conversion.parquet")
    match = spark.createDataFrame([("k", "d", "d", dt.date(2024, 1, 1), None)], schemas.CUSTOMER_MATCH)
    match.write.parquet(f"{scratch_dir}/customer_match.parquet")
    for name in ("partition_ledger", "landing_file", "landing_line"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    commits = []
    record = daily.commit_partitions
    monkeypatch.setattr(daily, "commit_partitions", lambda spark, t, days: commits.append(days) or record(spark, t, days))
    got = daily.backfill_day_by_day(spark, scratch_dir, first, third, resolve=False)
    assert [tuple(r) for r in got.orderBy("partition_date").collect()] == [
        (first, 3, 2, 1, 2, 1, "ok", True), (second, 3, 1, 1, 2, 1, "ok", True), (third, 3, 1, 0, 0, 1, "ok", True),
    ]
    assert commits == [[first, second, third]]
    added = Tables(spark, scratch_dir).customer_match.where("unique_customer_key <> 'k'")
    assert sorted((r.customer_id, str(r.effective_start_date)) for r in added.collect()) == [
        ("a", "2024-04-30"), ("a", "2024-04-30"), ("b", "2024-04-30"), ("c", "None"),
    ]
