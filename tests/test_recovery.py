"""Jobs after a stop, over empty ranges, and over several days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import dedupe, identity
from tidemark.plans import backfill, daily
from tidemark.sources import days
from tidemark.sources.tables import Tables
from tidemark.streaming.backfill_stream import backfill_batch


def area(spark, scratch_dir):
    backfill.clone_dataset(spark, data_dir("sf0.001"), scratch_dir)
    return Tables(spark, scratch_dir)


def content(df):
    return sorted(map(str, df.drop("ingest_seq").collect()))


def stop(*args):
    raise KeyboardInterrupt


def test_stopped_load_is_invisible_and_completed(spark, scratch_dir, monkeypatch):
    t = area(spark, f"{scratch_dir}/whole")
    day = dt.date(2024, 5, 2)
    before = content(t.raw_conversion)
    backfill.ingest_landing_files(spark, t, [day])
    whole = content(t.raw_conversion)
    assert len(whole) > len(before)

    stopped = area(spark, f"{scratch_dir}/stopped")
    with monkeypatch.context() as m:
        # The rows are written, but not yet named in the table's log.
        m.setattr(days, "append_rows", stop)
        with pytest.raises(KeyboardInterrupt):
            backfill.ingest_landing_files(spark, stopped, [day])
    assert content(stopped.raw_conversion) == before
    for _ in range(2):
        backfill.ingest_landing_files(spark, stopped, [day])
        assert content(stopped.raw_conversion) == whole
    assert stopped.read("raw_conversion").select("ingest_seq").distinct().count() == len(whole)


def test_file_of_dropped_duplicates_is_not_loaded_again(spark, scratch_dir):
    t = area(spark, scratch_dir)
    late = [dt.date(2024, 3, 6), dt.date(2024, 3, 21)]
    backfill.ingest_landing_files(spark, t, late)
    backfill.drop_duplicate_keys(spark, t, late)
    before = t.raw_conversion.count()
    backfill.ingest_landing_files(spark, t, late)
    assert t.raw_conversion.count() == before


def test_clone_of_a_range_without_rows_is_empty(spark, scratch_dir):
    copy = backfill.clone_dataset(spark, data_dir("sf0.001"), scratch_dir, dt.date(1999, 1, 1), dt.date(1999, 1, 2))
    assert copy.count() == 0


def test_days_are_run_one_after_another(spark, scratch_dir):
    t = area(spark, scratch_dir)
    end = dt.date(2024, 4, 29)
    report = {r.partition_date: r for r in daily.backfill_day_by_day(spark, t, dt.date(2024, 4, 1), end, resolve=False).collect()}
    # Holes in the ledger and the days after its last entry.
    assert {dt.date(2024, 4, 1), dt.date(2024, 4, 28), end} <= set(report)
    done = {r.partition_date for r in t.partition_ledger.collect()}
    assert all(r.committed == (day in done) for day, r in report.items())
    assert report[end].committed


def test_stop_inside_a_day_rewrite_loses_nothing(spark, scratch_dir, monkeypatch):
    t = area(spark, scratch_dir)
    before, kept = content(t.raw_conversion), content(dedupe.kept_rows(t.raw_conversion))
    reader = t.raw_conversion
    with monkeypatch.context() as m:
        m.setattr(days, "append_rows", stop)
        with pytest.raises(KeyboardInterrupt):
            backfill.drop_duplicate_keys(spark, t)
    assert content(t.raw_conversion) == before
    backfill.drop_duplicate_keys(spark, t)
    assert content(t.raw_conversion) == kept
    # A reader that started before the rewrite still finds its files.
    assert content(reader) == before


def test_filled_hole_takes_the_place_of_a_later_copy(spark, scratch_dir):
    t = area(spark, scratch_dir)
    hole = dt.date(2024, 4, 1)
    backfill.build_conversion_partitions(spark, t)
    # Made up: a row of a later finished day turns up in the hole too.
    later = dedupe.kept_rows(t.raw_conversion).where("partition_date > DATE'2024-04-05' and unique_key is not null").limit(1)
    copy = later.withColumn("partition_date", F.lit(hole)).withColumn("ingest_seq", F.lit(10**9).cast("long"))
    copy.write.mode("append").partitionBy("partition_date").parquet(t.path("raw_conversion"))
    backfill.backfill_range(spark, t, hole, hole, resolver=identity.resolve_identities)
    want = dedupe.kept_rows(t.raw_conversion).select(*backfill.CONVERSION_COLUMNS)
    assert content(t.conversion) == content(want)
    # The resolved match table is the one that other jobs read.
    assert "as_of_2024-04-01" in Tables(spark, scratch_dir).path("customer_match")


def test_stream_batch_stopped_after_deduplication_is_completed(spark, scratch_dir, monkeypatch):
    t = area(spark, scratch_dir)
    backfill.build_conversion_partitions(spark, t)
    # Made up: a late file repeats a key that a later finished day holds.
    later = dedupe.kept_rows(t.raw_conversion).where("partition_date > DATE'2024-04-05' and unique_key is not null").first()
    name, day = "late/2024-03-06.csv", dt.date(2024, 3, 6)
    line = f"c1,x1,2024-03-05 10:00:00,,,,{later.unique_key}"
    spark.createDataFrame([(name, 1, "header"), (name, 2, line)], t.landing_line.schema).write.mode("append").parquet(t.path("landing_line"))
    spark.createDataFrame([(name, day, dt.datetime(2024, 5, 30))], t.landing_file.schema).write.mode("append").parquet(t.path("landing_file"))
    files = spark.createDataFrame([(name, day)], "source_file_name string, partition_date date")

    def stop_at_build(df, path, replaces=()):
        if path.endswith("/conversion.parquet"):
            raise KeyboardInterrupt
        days.write_days(df, path, replaces)

    with monkeypatch.context() as m:
        m.setattr(backfill, "write_days", stop_at_build)
        with pytest.raises(KeyboardInterrupt):
            backfill_batch(spark, scratch_dir, files)
    backfill_batch(spark, scratch_dir, files)
    found = t.conversion.where(F.col("partition_date").isin(day, later.partition_date))
    kept = dedupe.kept_rows(t.raw_conversion, [day, later.partition_date]).select(*backfill.CONVERSION_COLUMNS)
    assert content(found) == content(kept)
    assert found.where(F.col("source_file_name") == name).count() == 1
