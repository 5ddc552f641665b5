"""Streaming jobs resume after a stop and end with the same result as the batch versions,
whatever the batching."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark import schemas
from tidemark.operators import coverage
from tidemark.operators.repair import converge_repair
from tidemark.plans import backfill
from tidemark.sources.landing import classify_landing_lines, select_landing_files
from tidemark.sources.tables import Tables
from tidemark.streaming import landing_stream as ls
from tidemark.streaming.backfill_stream import backfill_stream

SF = "sf0.001"


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def _write_chunks(df, key, folder, n):
    """Writes ``df`` as ``n`` files in order of ``key`` (made-up arrival batches)."""
    rows = df.orderBy(key).collect()
    size = max(1, -(-len(rows) // n))
    for i in range(0, len(rows), size):
        df.sparkSession.createDataFrame(rows[i:i + size], df.schema).coalesce(1).write.parquet(
            os.path.join(folder, f"chunk{i:06d}")
        )


def test_first_keys_restart_equals_batch(spark, scratch_dir):
    raw = Tables(spark, data_dir(SF)).raw_conversion
    folder = os.path.join(scratch_dir, "raw")
    _write_chunks(raw, "ingest_seq", folder, 4)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    chunks = sorted(os.listdir(folder))
    first = os.path.join(folder, chunks[0])
    ls.stream_first_keys(spark, ls.raw_row_stream(spark, first, 1), out, ckpt)
    got = ls.stream_first_keys(spark, ls.raw_row_stream(spark, os.path.join(folder, "chunk*"), 1), out, ckpt)
    want = (
        raw.where(F.col("unique_key").isNotNull())
        .groupBy("unique_key")
        .agg(F.min(F.struct("ingest_seq", "partition_date")).alias("f"))
        .select("f.ingest_seq", "unique_key", "f.partition_date")
    )
    assert _rows(got) == _rows(want)


def test_first_keys_needs_no_python_call_per_key(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "raw")
    rows = [(i, None, None, None, None, None, None, None, dt.date(2024, 5, 1), key) for i, key in enumerate("abacab")]
    _write_chunks(spark.createDataFrame(rows, schemas.RAW_CONVERSION), "ingest_seq", folder, 2)
    stream = ls.raw_row_stream(spark, os.path.join(folder, "chunk*"), 1)
    assert "Pandas" not in ls.first_keys(stream)._jdf.queryExecution().analyzed().toString()
    got = ls.stream_first_keys(spark, stream, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt"), 2)
    assert sorted((r.ingest_seq, r.unique_key) for r in got.collect()) == [(0, "a"), (1, "b"), (3, "c")]


def test_daily_counts_and_coverage_check_equal_batch(spark, scratch_dir):
    t = Tables(spark, data_dir(SF))
    folder = os.path.join(scratch_dir, "announce")
    _write_chunks(t.landing_file, "arrived_at", folder, 3)
    pattern = os.path.join(folder, "chunk*")
    counts = ls.stream_daily_counts(
        spark, ls.announcements(spark, pattern, 1), t.landing_line,
        os.path.join(scratch_dir, "c_out"), os.path.join(scratch_dir, "c_ckpt"),
    )
    files = select_landing_files(t.landing_file)
    c = classify_landing_lines(t.landing_line, files)
    per_day = c.groupBy("partition_date").agg(
        F.count_if(F.col("kind") == "data").alias("n_rows"), F.count_if(F.col("kind") == "rejected").alias("n_rejected")
    )
    want = files.groupBy("partition_date").agg(F.count(F.lit(1)).alias("n_files")).join(per_day, "partition_date", "left")
    want = want.select("partition_date", "n_files", F.coalesce("n_rows", F.lit(0)), F.coalesce("n_rejected", F.lit(0)))
    assert _rows(counts.select("partition_date", "n_files", "n_rows", "n_rejected")) == _rows(want)

    checked = ls.stream_coverage_check(
        spark, ls.announcements(spark, pattern, 1), t.landing_line, t.customer_match,
        os.path.join(scratch_dir, "k_out"), os.path.join(scratch_dir, "k_ckpt"),
    )
    rows = c.where(F.col("kind") == "data")
    gaps = coverage.uncovered(
        rows.where(coverage.eligible()).withColumn("_d", F.to_date("demand_date_utc")), t.customer_match, "_d"
    )
    n_gaps = {r[0]: r[1] for r in gaps.groupBy("source_file_name").count().collect()}
    for r in checked.collect():
        assert r.n_strict_gaps == n_gaps.get(r.source_file_name, 0)
        assert r.passed == (r.n_strict_gaps == 0)
    assert checked.count() == files.count()


def test_daily_counts_without_broadcast(spark, scratch_dir):
    # Landing lines too large to broadcast; the files are made up for the test.
    header = "conversion_id,customer_id,demand_date_utc,shipped_date_utc,demand_date,shipped_date,unique_key"
    lines = [("a", 1, header), ("a", 2, "1,c,,,,,k1"), ("a", 3, "1,c,,,,,k1"), ("b", 1, header), ("b", 2, "broken")]
    lines = spark.createDataFrame(lines, "source_file_name string, line_no bigint, line string")
    lines.write.parquet(os.path.join(scratch_dir, "lines"))
    day, later = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    announced = [("a", day, dt.datetime(2024, 5, 1, 1)), ("b", day, dt.datetime(2024, 5, 2, 1)), ("a", day, dt.datetime(2024, 5, 2, 2)), ("none", later, dt.datetime(2024, 5, 3, 1))]
    folder = os.path.join(scratch_dir, "announce")
    _write_chunks(spark.createDataFrame(announced, schemas.LANDING_FILE), "arrived_at", folder, 2)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = ls.stream_daily_counts(
            spark, ls.announcements(spark, os.path.join(folder, "chunk*"), 1), spark.read.parquet(os.path.join(scratch_dir, "lines")),
            os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt"),
        )
        assert _rows(counts) == _rows(spark.createDataFrame([(day, 2, 2, 1), (later, 1, 0, 0)], ls.DAILY_COUNT_SCHEMA))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_replayed_batch_writes_nothing(spark, scratch_dir):
    from tidemark.streaming.epochs import EpochLog

    log = EpochLog(spark, os.path.join(scratch_dir, "log"))
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    log.append(batch, 0)
    log.append(batch, 0)  # a replay of batch 0 after a restart
    log.append(spark.createDataFrame([(1, "c")], "k int, v string"), 1)
    assert log.all_rows().count() == 3
    assert sorted(tuple(r) for r in log.latest(["k"]).collect()) == [(1, "c"), (2, "b")]


def test_empty_log_has_its_shape(spark, scratch_dir):
    from tidemark.streaming.epochs import EpochLog

    log = EpochLog(spark, os.path.join(scratch_dir, "never"), schema=ls.DAILY_COUNT_SCHEMA)
    assert log.all_rows().count() == 0
    assert log.latest(["partition_date"]).columns == ["partition_date", "n_files", "n_rows", "n_rejected"]


def test_backfill_stream_repairs_all_purchases_once(spark, scratch_dir, monkeypatch):
    source = Tables(spark, data_dir(SF))
    folder, area = os.path.join(scratch_dir, "announce"), os.path.join(scratch_dir, "area")
    _write_chunks(source.landing_file, "arrived_at", folder, 2)
    tables = ("raw_conversion", "customer_match", "partition_ledger", "landing_file", "landing_line")
    backfill.clone_dataset(spark, data_dir(SF), area, tables=tables)
    asked, repair = [], backfill.repair_coverage

    def noted(*args, days=None, **kwargs):
        asked.append(days)
        return repair(*args, days=days, **kwargs)

    monkeypatch.setattr(backfill, "repair_coverage", noted)
    announced = ls.announcements(spark, os.path.join(folder, "chunk*"), 1)
    backfill_stream(spark, area, announced, os.path.join(scratch_dir, "ckpt"), state_partitions=2)
    assert len(asked) == 2 and asked[0] is None and asked[1]
    t = Tables(spark, area)
    assert converge_repair(t.raw_conversion, t.customer_match).count() == 0
