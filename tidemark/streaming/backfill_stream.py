"""Incremental backfill: landing files are processed as their announcements arrive.

Each micro-batch runs the batch backfill steps on its newly announced files: load them
(ranked after all existing rows), de-duplicate and rebuild their days plus any later day
whose kept row a late row displaces, repair coverage in converge mode and record the days
in the ledger. Every step is idempotent, so a micro-batch replayed after a restart changes
nothing further, and the checkpoint's file de-duplication state means no file is loaded
twice. All state lives in the tables and the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dedupe
from tidemark.plans import backfill, defaults
from tidemark.sources.tables import Tables
from tidemark.streaming.epochs import EpochLog
from tidemark.streaming.landing_stream import ANNOUNCED_FILE_SCHEMA, _run, new_files

RAW_COLUMNS_WITHOUT_SEQ = [c for c in backfill.RAW_COLUMNS if c != "ingest_seq"]


def backfill_batch(
    spark: SparkSession,
    tables_dir: str,
    files: DataFrame,
    exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS,
    repair_all: bool = True,
) -> list:
    """Runs the backfill steps for the landing files in ``files``; returns their days
    that have rows. Without ``repair_all`` only purchases loaded on those days are repaired."""
    t = Tables(spark, tables_dir)
    files = files.select("source_file_name", "partition_date").distinct()
    backfill.ingest_files(spark, t, files)
    file_days = backfill._all_days(files)
    days = backfill._all_days(t.raw_conversion.where(F.col("partition_date").isin(file_days)))
    if days:
        backfill.clean_days(spark, t, days)
        backfill.repair_coverage(spark, t, exclude_ids, mode="converge", days=None if repair_all else days)
        backfill.commit_partitions(spark, t, days)
    return days


def backfill_stream(
    spark: SparkSession,
    tables_dir: str,
    announced: DataFrame,
    checkpoint: str,
    exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS,
    state_partitions: int | None = None,
) -> DataFrame:
    """Runs the incremental backfill over the announcements available now and returns the
    de-duplicated rows (raw columns without ingest_seq) of every day that received a file."""
    processed = EpochLog(spark, f"{checkpoint}/processed_files", schema=ANNOUNCED_FILE_SCHEMA)
    repaired = False

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # Repairs only add match rows: once all purchases are covered, later batches of the run can
        # only leave gaps on their own days.
        nonlocal repaired
        files = batch.select("source_file_name", "partition_date").checkpoint()
        repaired |= bool(backfill_batch(spark, tables_dir, files, exclude_ids, repair_all=not repaired))
        processed.append(files, batch_id)

    _run(new_files(announced).writeStream.foreachBatch(run_batch), f"{checkpoint}/stream", spark, state_partitions)
    days = backfill._all_days(processed.all_rows())
    raw = Tables(spark, tables_dir).raw_conversion
    return dedupe.kept_rows(raw, days).select(*RAW_COLUMNS_WITHOUT_SEQ)
