"""The completion ledger: which partition days are finished, and what to run next.

The ledger is append-only: one line per finished day, numbered by ``line_no``. It may hold
NULL lines, repeats and out-of-order lines; all logic here reads it as a set of days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def committed_days(ledger: DataFrame) -> DataFrame:
    """Distinct non-NULL days the ledger records."""
    return ledger.select("partition_date").where(F.col("partition_date").isNotNull()).distinct()


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of ``[start, end]`` (none when start > end)."""
    if start > end:
        return spark.createDataFrame([], T.StructType([T.StructField("partition_date", T.DateType())]))
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("partition_date"))


def next_partition(ledger: DataFrame, start: dt.date) -> DataFrame:
    """One row: the latest recorded day plus one, or ``start`` for an empty ledger."""
    return ledger.agg(
        F.coalesce(F.date_add(F.max("partition_date"), 1), F.lit(start)).alias("partition_date")
    )


def pending_partitions(spark: SparkSession, ledger: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days of ``[start, end]`` no ledger line records, holes included."""
    return calendar(spark, start, end).join(committed_days(ledger), "partition_date", "left_anti")


def ledger_audit(ledger: DataFrame) -> DataFrame:
    """Holes (days strictly between the first and last recorded day that no line holds) and
    repeats (days held by two or more lines)."""
    days = ledger.where(F.col("partition_date").isNotNull())
    span = days.agg(F.min("partition_date").alias("_lo"), F.max("partition_date").alias("_hi"))
    inner_days = span.where(F.col("_lo").isNotNull() & (F.date_add("_lo", 1) <= F.date_sub("_hi", 1))).select(
        F.explode(F.sequence(F.date_add("_lo", 1), F.date_sub("_hi", 1))).alias("partition_date")
    )
    holes = inner_days.join(committed_days(ledger), "partition_date", "left_anti").select(
        "partition_date", F.lit("hole").alias("kind"), F.lit(0).cast("bigint").alias("n_lines")
    )
    repeats = (
        days.groupBy("partition_date")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_lines") >= 2)
        .select("partition_date", F.lit("repeat").alias("kind"), "n_lines")
    )
    return holes.unionByName(repeats)


def late_files(landing_file: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landing files announced for days the ledger already records as finished. A file's
    day is that of its earliest announcement."""
    first = F.min_by(F.col("partition_date"), F.struct("arrived_at", "partition_date"))
    per_file = landing_file.groupBy("source_file_name").agg(
        first.alias("partition_date"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("n_announcements"),
    )
    return per_file.join(committed_days(ledger), "partition_date", "left_semi").select(
        "source_file_name", "partition_date", "first_arrived_at", "n_announcements"
    )


def restart_actions(
    spark: SparkSession,
    ledger: DataFrame,
    raw: DataFrame,
    landing_file: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Per day of ``[start, end]`` that is uncommitted, or committed with a landing file:
    'reload_late' for a committed day; else 'load' when files wait; else 'rebuild' when raw
    rows exist (written but never committed); else 'wait'."""
    days = calendar(spark, start, end)
    committed = committed_days(ledger).withColumn("_committed", F.lit(True))
    files = landing_file.groupBy("partition_date").agg(F.count_distinct("source_file_name").alias("n_landing_files"))
    raw_days = raw.select("partition_date").distinct().withColumn("has_raw_rows", F.lit(True))
    j = (
        days.join(committed, "partition_date", "left")
        .join(files, "partition_date", "left")
        .join(raw_days, "partition_date", "left")
        .select(
            "partition_date",
            F.coalesce("_committed", F.lit(False)).alias("_committed"),
            F.coalesce("n_landing_files", F.lit(0)).cast("bigint").alias("n_landing_files"),
            F.coalesce("has_raw_rows", F.lit(False)).alias("has_raw_rows"),
        )
    )
    action = (
        F.when(F.col("_committed"), F.lit("reload_late"))
        .when(F.col("n_landing_files") > 0, F.lit("load"))
        .when(F.col("has_raw_rows"), F.lit("rebuild"))
        .otherwise(F.lit("wait"))
    )
    return j.where(~F.col("_committed") | (F.col("n_landing_files") > 0)).select(
        "partition_date", "n_landing_files", "has_raw_rows", action.alias("action")
    )


def new_ledger_lines(ledger: DataFrame, dates: DataFrame) -> DataFrame:
    """Ledger lines to append for ``dates`` (a DataFrame of partition_date): days no line
    holds yet, ascending, numbered from the largest existing line_no plus one.

    The number of new days is bounded by the calendar, so numbering them with a global
    window touches only that small set.
    """
    new_days = (
        dates.select("partition_date")
        .where(F.col("partition_date").isNotNull())
        .distinct()
        .join(committed_days(ledger), "partition_date", "left_anti")
    )
    base = ledger.agg(F.coalesce(F.max("line_no"), F.lit(0)).alias("_base")).first()["_base"]
    w = Window.orderBy("partition_date")
    return new_days.select(
        (F.lit(base) + F.row_number().over(w)).cast("bigint").alias("line_no"), "partition_date"
    )


def as_date_list(values: Iterable) -> list[dt.date]:
    return [v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v)) for v in values]


def day_filter(days: Iterable | None) -> Column:
    if days is None:
        return F.lit(True)
    return F.col("partition_date").isin(as_date_list(days))
