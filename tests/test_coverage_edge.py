"""Coverage, gaps and repairs on the edge-case fixture: both interval ends inclusive, open
ends, overlaps, holes, fallback dates, undated rows, NULL and excluded ids, empty customer
ids, NULL files, NULL starts and dates past the open-end sentinel."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_conversion, edge_match
from tidemark.functions.dates import fallback_date, strict_date
from tidemark.operators import coverage, repair


@pytest.fixture(scope="module")
def conv(spark):
    return edge_conversion(spark).cache()


@pytest.fixture(scope="module")
def match(spark):
    return edge_match(spark).cache()


def test_eligible_rows(conv):
    assert coverage.eligible_conversions(conv).count() == 15


def test_lookup_returns_every_match_in_force(conv, match):
    rows = coverage.lookup_identity(conv, match)
    assert rows.count() == 19
    # The overlap (row 7, customer B on 01-09) returns both rows.
    assert sorted(r.unique_customer_key for r in rows.where("ingest_seq = 7").collect()) == ["k3", "k4"]
    # No date at all: one row with NULL match columns.
    assert [tuple(r) for r in rows.where("ingest_seq = 10").collect()] == [(10, "D", None, None, None)]


def test_strict_and_fallback_gaps(conv, match):
    assert coverage.coverage_gaps(conv, match, strict_date()).count() == 10
    assert coverage.coverage_gaps(conv, match, fallback_date()).count() == 8


def test_failing_files_count_null_as_one(conv, match):
    files = [r.source_file_name for r in coverage.failing_files(conv, match).collect()]
    assert len(files) == 7 and None in files


def test_every_fallback_gap_is_a_strict_gap(conv, match):
    fb = coverage.coverage_gaps(conv, match, fallback_date()).select("source_file_name", "old_customer_id", "conversion_id")
    st = coverage.coverage_gaps(conv, match, strict_date()).select("source_file_name", "old_customer_id", "conversion_id")
    same = [fb[c].eqNullSafe(st[c]) for c in fb.columns]
    assert fb.join(st, same[0] & same[1] & same[2], "left_anti").count() == 0


def test_conversion_total_skips_blank_customers_and_keeps_test_ids(conv):
    # Brute force over the fixture rows: skip NULL or '' customers, drop texts with a NULL
    # part, count distinct texts. Rows 1-4, 6, 7, 12 (the test id), 15, 16 and 17 count;
    # row 5 repeats row 4's text.
    texts = set()
    for r in conv.collect():
        if r.customer_id in (None, "") or r.conversion_id is None or r.demand_date_utc is None:
            continue
        texts.add(r.conversion_id + r.customer_id + r.demand_date_utc.date().isoformat())
    assert len(texts) == 10
    assert coverage.conversion_total(conv).first()["total_count"] == len(texts)


def test_conversion_total_has_no_separator(spark):
    # ('1', '23') and ('12', '3') on one day make the same text and count once.
    raw = edge_conversion(spark).limit(2)
    raw = raw.withColumn("conversion_id", F.when(F.col("ingest_seq") == 1, "1").otherwise("12"))
    raw = raw.withColumn("customer_id", F.when(F.col("ingest_seq") == 1, "23").otherwise("3"))
    raw = raw.withColumn("demand_date_utc", F.lit(dt.datetime(2024, 1, 5)).cast("timestamp_ntz"))
    assert coverage.conversion_total(raw).first()["total_count"] == 1


def _expected_exact():
    return sorted(
        [
            ("A", "A", dt.date(2024, 1, 12)),
            ("A", "A", dt.date(2024, 1, 12)),
            ("D", "D", dt.date(2024, 1, 3)),
            ("D", "D", None),
            ("", "", dt.date(2024, 1, 3)),
            ("C", "C", dt.date(2024, 1, 4)),
            ("A", "A", dt.date(3000, 1, 2)),
        ],
        key=repr,
    )


def test_exact_repair_rows(conv, match):
    rows = repair.repair_coverage(conv, match, mode="exact").collect()
    got = sorted(((r.customer_id, r.og_customer_id, r.effective_start_date) for r in rows), key=repr)
    assert got == _expected_exact()
    assert all(r.effective_start_date == r.effective_end_date for r in rows)
    assert len({r.unique_customer_key for r in rows}) == 7


def test_exact_repair_equals_file_semijoin_form(conv, match):
    gaps = coverage.coverage_gaps(conv, match, fallback_date())
    listed = coverage.restrict_to_files(gaps, coverage.failing_files(conv, match))
    assert listed.count() == repair.repair_coverage(conv, match, mode="exact").count()


def test_exact_repair_keeps_inserting_undated_rows(conv, match):
    once = repair.repair_coverage(conv, match, mode="exact").cache()
    enlarged = match.unionByName(once.select(*match.columns))
    again = repair.repair_coverage(conv, enlarged, mode="exact")
    assert again.count() == 1
    assert coverage.coverage_gaps(conv, enlarged, strict_date()).count() == 5
    assert coverage.coverage_gaps(conv, enlarged, fallback_date()).count() == 2


def test_converge_repair_is_idempotent(conv, match):
    once = repair.converge_repair(conv, match).cache()
    assert once.count() == 6
    enlarged = match.unionByName(once.select(*match.columns))
    assert repair.converge_repair(conv, enlarged).count() == 0
    assert coverage.coverage_gaps(conv, enlarged, strict_date()).count() == 4
    assert coverage.coverage_gaps(conv, enlarged, fallback_date()).count() == 1


def test_converge_key_is_sha256_of_customer_and_day(conv, match):
    import hashlib

    for r in repair.converge_repair(conv, match).collect():
        text = f"{r.customer_id}|{r.effective_start_date.isoformat()}"
        assert r.unique_customer_key == hashlib.sha256(text.encode()).hexdigest()


def test_empty_inputs(spark, conv, match):
    empty_conv = conv.limit(0)
    empty_match = match.limit(0)
    assert repair.repair_coverage(empty_conv, match).count() == 0
    assert coverage.failing_files(empty_conv, match).count() == 0
    # With no match rows every distinct (customer, day) of eligible dated rows needs one.
    need = set()
    for r in conv.collect():
        if r.customer_id is None or r.conversion_id in (None, "qa_order"):
            continue
        first = next((t for t in (r.demand_date_utc, r.shipped_date_utc, r.demand_date, r.shipped_date) if t), None)
        if first is not None:
            need.add((r.customer_id, first.date()))
    got = {(r.customer_id, r.effective_start_date) for r in repair.converge_repair(conv, empty_match).collect()}
    assert got == need and len(need) == 12


def test_coverage_ignores_session_time_zone(spark, conv, match):
    before = sorted(repr(tuple(r)) for r in coverage.coverage_gaps(conv, match, fallback_date()).collect())
    tz = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(repr(tuple(r)) for r in coverage.coverage_gaps(conv, match, fallback_date()).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
    assert before == after
