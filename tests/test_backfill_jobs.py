"""Writing jobs on a development copy of the small test tables: the copy is faithful, reruns
change nothing, a crash between the data writes and the ledger write is recovered, and a
range run, a streaming run and a restarted streaming run agree."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import coverage, dedupe, ledger
from tidemark.plans import backfill, defaults
from tidemark.sources.tables import Tables
from tidemark.streaming import backfill_stream as bs
from tidemark.streaming import landing_stream as ls

SF = "sf0.001"


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def _copy(spark, scratch, name="dev"):
    dst = os.path.join(scratch, name)
    backfill.clone_dataset(spark, data_dir(SF), dst)
    return dst


def test_clone_is_faithful_and_range_limited(spark, scratch_dir):
    src = Tables(spark, data_dir(SF))
    dst = _copy(spark, scratch_dir)
    for name in ("raw_conversion", "customer_match", "partition_ledger"):
        assert _rows(Tables(spark, dst).read(name)) == _rows(src.read(name))
    part = backfill.clone_dataset(
        spark, data_dir(SF), os.path.join(scratch_dir, "part"), dt.date(2024, 4, 1), dt.date(2024, 4, 3)
    )
    want = src.raw_conversion.where("partition_date BETWEEN '2024-04-01' AND '2024-04-03'")
    assert _rows(part) == _rows(want)


def test_ingest_twice_loads_once(spark, scratch_dir):
    dst = _copy(spark, scratch_dir)
    before = Tables(spark, dst).raw_conversion.count()
    rows = backfill.ingest_landing_files(spark, dst).count()
    after = Tables(spark, dst).raw_conversion
    assert after.count() == before + rows
    assert after.select("ingest_seq").distinct().count() == after.count()
    backfill.ingest_landing_files(spark, dst)
    assert Tables(spark, dst).raw_conversion.count() == before + rows


def test_dedupe_and_build_are_idempotent(spark, scratch_dir):
    dst = _copy(spark, scratch_dir)
    first = _rows(backfill.drop_duplicate_keys(spark, dst))
    assert dedupe.duplicate_keys(Tables(spark, dst).raw_conversion).count() == 0
    assert _rows(backfill.drop_duplicate_keys(spark, dst)) == first
    built = _rows(backfill.build_conversion_partitions(spark, dst))
    assert _rows(backfill.build_conversion_partitions(spark, dst)) == built


def test_build_clears_emptied_day(spark, scratch_dir):
    dst = _copy(spark, scratch_dir)
    backfill.build_conversion_partitions(spark, dst)
    day = Tables(spark, dst).raw_conversion.agg(F.min("partition_date")).first()[0]
    backfill.build_conversion_partitions(spark, dst, [day], transform=lambda df: df.limit(0))
    conv = Tables(spark, dst).conversion
    assert conv.where(F.col("partition_date") == day).count() == 0
    assert conv.count() > 0


def test_converge_repair_appends_nothing_twice(spark, scratch_dir):
    dst = _copy(spark, scratch_dir)
    n = backfill.repair_coverage_converge(spark, dst).count()
    assert n > 0
    assert backfill.repair_coverage_converge(spark, dst).count() == 0
    match = Tables(spark, dst).customer_match
    assert match.select("unique_customer_key").distinct().count() == match.count()


def test_commit_twice_adds_no_line(spark, scratch_dir):
    dst = _copy(spark, scratch_dir)
    once = _rows(backfill.commit_partitions(spark, dst))
    assert _rows(backfill.commit_partitions(spark, dst)) == once


def _tables_state(spark, root):
    t = Tables(spark, root)
    return {
        "raw": _rows(t.raw_conversion.drop("ingest_seq")),
        "conversion": _rows(t.conversion),
        "match": _rows(t.customer_match),
        "ledger": _rows(t.partition_ledger.select("partition_date").distinct()),
    }


def test_backfill_rerun_and_crash_recovery(spark, scratch_dir):
    clean = _copy(spark, scratch_dir, "clean")
    report = backfill.backfill_range(spark, clean)
    assert report.count() > 0
    state = _tables_state(spark, clean)
    # A rerun finds nothing pending and changes nothing.
    assert backfill.backfill_range(spark, clean).count() == 0
    assert _tables_state(spark, clean) == state

    # A crash after the data writes but before the ledger write: the rerun completes it.
    crashed = _copy(spark, scratch_dir, "crashed")
    t = Tables(spark, crashed)
    pending = [r[0] for r in ledger.pending_partitions(spark, t.partition_ledger, defaults.START, defaults.END).collect()]
    backfill.ingest_landing_files(spark, crashed, pending)
    loaded = [r[0] for r in Tables(spark, crashed).raw_conversion.where(F.col("partition_date").isin(pending)).select("partition_date").distinct().collect()]
    backfill.drop_duplicate_keys(spark, crashed, loaded)
    backfill.build_conversion_partitions(spark, crashed, loaded)
    backfill.repair_coverage_converge(spark, crashed)
    backfill.backfill_range(spark, crashed)
    assert _tables_state(spark, crashed) == state
    assert _tables_state(spark, crashed)["ledger"] == state["ledger"]
    assert _tables_state(spark, crashed)["match"] == state["match"]


def _announce(spark, sf_dir, folder, batches):
    lf = Tables(spark, sf_dir).landing_file.orderBy("arrived_at", "source_file_name").collect()
    size = max(1, -(-len(lf) // batches))
    paths = []
    for i in range(0, len(lf), size):
        p = os.path.join(folder, f"chunk{i:05d}")
        spark.createDataFrame(lf[i:i + size], Tables(spark, sf_dir).landing_file.schema).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_stream_ingest_restart_equals_batch(spark, scratch_dir):
    sf = data_dir(SF)
    lines = Tables(spark, sf).landing_line
    folder = os.path.join(scratch_dir, "announce")
    _announce(spark, sf, folder, 4)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    # First run sees only the first chunks, the restart sees all of them.
    ls.stream_ingest(spark, ls.announcements(spark, os.path.join(folder, "chunk0000*"), 1), lines, out, ckpt)
    rows, _ = ls.stream_ingest(spark, ls.announcements(spark, os.path.join(folder, "chunk*"), 1), lines, out, ckpt)
    from tidemark.sources.landing import parse_landing_lines

    batch_rows, _ = parse_landing_lines(lines, Tables(spark, sf).landing_file)
    assert _rows(rows) == _rows(batch_rows)


def test_stream_backfill_equals_range_backfill(spark, scratch_dir):
    sf = data_dir(SF)
    ranged = _copy(spark, scratch_dir, "ranged")
    streamed = _copy(spark, scratch_dir, "streamed")
    folder = os.path.join(scratch_dir, "announce")
    _announce(spark, sf, folder, 3)
    result = bs.backfill_stream(
        spark, streamed, ls.announcements(spark, os.path.join(folder, "chunk*"), 1), os.path.join(scratch_dir, "bs")
    )
    # The streaming result equals de-duplicating the range-loaded rows of the same days.
    backfill.ingest_landing_files(spark, ranged)
    days = [r[0] for r in Tables(spark, sf).landing_file.select("partition_date").distinct().collect()]
    want = dedupe.kept_rows(Tables(spark, ranged).raw_conversion, days).drop("ingest_seq")
    assert _rows(result) == _rows(want)


def test_repair_rounds_read_only_purchases_without_identity(spark, scratch_dir, monkeypatch):
    backfill.clone_dataset(spark, data_dir("sf0.001"), scratch_dir, tables=("raw_conversion", "customer_match"))
    t = Tables(spark, scratch_dir)
    n_open = coverage.uncovered(
        coverage.eligible_conversions(t.raw_conversion).withColumn("_day", F.to_date("demand_date_utc")), t.customer_match, "_day"
    ).count()
    read, gaps = [], coverage.coverage_gaps
    monkeypatch.setattr(coverage, "coverage_gaps", lambda conv, *rest: read.append(conv.count()) or gaps(conv, *rest))
    backfill.exact_repair_rounds(spark, scratch_dir, rounds=1)
    assert read and set(read) == {n_open}
