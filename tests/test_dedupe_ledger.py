"""De-duplication of extract keys and ledger logic on small tables."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import dedupe, ledger

D = dt.date


def _raw(spark, rows):
    full = [(seq, f"c{seq}", "C", "f", None, None, None, None, day, key) for seq, day, key in rows]
    return spark.createDataFrame(full, schemas.RAW_CONVERSION)


ROWS = [
    (1, D(2024, 3, 2), "a"),
    (2, D(2024, 3, 1), "a"),   # earlier day wins over smaller ingest_seq
    (3, D(2024, 3, 2), "a"),
    (4, D(2024, 3, 2), None),
    (5, D(2024, 3, 2), None),
    (6, D(2024, 3, 3), "b"),
    (7, D(2024, 3, 3), "b "),  # keys compare exactly
    (8, D(2024, 3, 4), "b"),
    (9, D(2024, 3, 4), "c"),
] + [(100 + i, D(2024, 3, 5), "hot") for i in range(50)]  # one key holding many rows


def test_kept_and_surplus(spark):
    raw = _raw(spark, ROWS)
    kept = {r.ingest_seq for r in dedupe.kept_rows(raw).collect()}
    assert kept == {2, 4, 5, 6, 7, 9, 100}
    surplus = {r.ingest_seq: (r.kept_ingest_seq, r.kept_partition_date) for r in dedupe.surplus_rows(raw).collect()}
    assert surplus[1] == (2, D(2024, 3, 1)) and surplus[3] == (2, D(2024, 3, 1)) and surplus[8] == (6, D(2024, 3, 3))
    assert len(surplus) == 3 + 49
    n_dups = sum(r.n - 1 for r in dedupe.duplicate_keys(raw).collect())
    assert n_dups == len(surplus)


def test_dates_limit_output_not_ranking(spark):
    raw = _raw(spark, ROWS)
    kept, dropped = dedupe.drop_duplicate_keys(raw, [D(2024, 3, 2)])
    assert {r.ingest_seq for r in kept.collect()} == {4, 5}
    assert {r.ingest_seq for r in dropped.collect()} == {1, 3}


def test_dedupe_is_idempotent(spark):
    raw = _raw(spark, ROWS)
    once = dedupe.kept_rows(raw)
    twice = dedupe.kept_rows(once)
    assert sorted(r.ingest_seq for r in once.collect()) == sorted(r.ingest_seq for r in twice.collect())
    assert dedupe.duplicate_keys(once).count() == 0


def test_surplus_per_day_equals_row_ranking(spark):
    raw = _raw(spark, ROWS)
    per_day = {r.partition_date: r.n_duplicate_rows for r in dedupe.surplus_per_day(raw).collect()}
    by_rank = {}
    for r in dedupe.surplus_rows(raw).collect():
        by_rank[r.partition_date] = by_rank.get(r.partition_date, 0) + 1
    assert {k: v for k, v in per_day.items() if v} == by_rank


def test_conflicting_keys(spark):
    raw = _raw(spark, ROWS).withColumn(
        "customer_id", F.when(F.col("ingest_seq") == 3, "OTHER").otherwise(F.col("customer_id"))
    ).withColumn("conversion_id", F.lit("same"))
    got = {r.unique_key: (r.n_rows, r.n_versions) for r in dedupe.conflicting_duplicate_keys(raw).collect()}
    assert got == {"a": (3, 2)}


def _ledger(spark, days):
    return spark.createDataFrame([(i + 1, d) for i, d in enumerate(days)], schemas.PARTITION_LEDGER)


def test_ledger_reads_as_a_set(spark):
    lg = _ledger(spark, [D(2024, 3, 1), None, D(2024, 3, 2), D(2024, 3, 2), D(2024, 3, 5), D(2024, 3, 3)])
    assert ledger.next_partition(lg, D(2024, 1, 1)).first()[0] == D(2024, 3, 6)
    pending = [r[0] for r in ledger.pending_partitions(spark, lg, D(2024, 2, 28), D(2024, 3, 6)).orderBy("partition_date").collect()]
    assert pending == [D(2024, 2, 28), D(2024, 2, 29), D(2024, 3, 4), D(2024, 3, 6)]
    assert ledger.pending_partitions(spark, lg, D(2024, 3, 6), D(2024, 3, 1)).count() == 0
    audit = {(r.partition_date, r.kind, r.n_lines) for r in ledger.ledger_audit(lg).collect()}
    assert audit == {(D(2024, 3, 4), "hole", 0), (D(2024, 3, 2), "repeat", 2)}


def test_empty_ledger(spark):
    lg = spark.createDataFrame([], schemas.PARTITION_LEDGER)
    assert ledger.next_partition(lg, D(2024, 3, 1)).first()[0] == D(2024, 3, 1)
    assert ledger.ledger_audit(lg).count() == 0
    lines = ledger.new_ledger_lines(lg, spark.createDataFrame([(D(2024, 3, 2),), (D(2024, 3, 1),)], "partition_date date"))
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [(1, D(2024, 3, 1)), (2, D(2024, 3, 2))]


def test_new_ledger_lines_skip_recorded_days(spark):
    lg = _ledger(spark, [D(2024, 3, 1), None, D(2024, 3, 3)])
    dates = spark.createDataFrame([(D(2024, 3, 3),), (D(2024, 3, 2),), (None,), (D(2024, 3, 4),)], "partition_date date")
    lines = ledger.new_ledger_lines(lg, dates)
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [(4, D(2024, 3, 2)), (5, D(2024, 3, 4))]
