"""The whole workflow with identity resolution, over a range of days that build on each other.

Resolution changes the match table as of a day, so each day starts from the table that the day before
left. Still no day needs a pass of its own: the days' files are loaded and cleaned together, one search
finds how identity groups grow from day to day, and a customer's match rows follow from the days on
which its resolved id changed. Running the days one by one gives the same tables.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.functions.dates import fallback_date, strict_date
from tidemark.functions.predicates import eligible
from tidemark.operators import coverage, dedupe, identity, ledger, quality
from tidemark.operators import repair as repair_ops
from tidemark.plans import defaults
from tidemark.plans.backfill import (
    MATCH_TABLE_COLUMNS,
    PARTITION,
    as_tables,
    clean_days,
    commit_partitions,
    drop_duplicate_keys,
    ingest_landing_files,
    match_version,
)
from tidemark.sources.landing import select_landing_files
from tidemark.sources.scans import scan_table
from tidemark.sources.sinks import append_rows, write_new
from tidemark.sources.tables import Tables


def _load_pending(spark: SparkSession, t: Tables, start: dt.date, end: dt.date) -> list[dt.date]:
    """Loads the files of the pending days of ``[start, end]`` and returns those that have rows."""
    pending = sorted(r[PARTITION] for r in ledger.pending_partitions(spark, t.partition_ledger, start, end).collect())
    ingest_landing_files(spark, t, pending)
    held = t.raw_conversion.where(F.col(PARTITION).isin(pending)).select(PARTITION).distinct()
    return sorted(r[PARTITION] for r in held.collect())


def _match_run(t: Tables, days: list[dt.date], exclude_ids: Iterable[str] | None) -> None:
    """Resolves identities as of each of ``days``, brings the match table up to the last one and,
    unless ``exclude_ids`` is None, covers the purchases loaded so far. The result becomes current as
    a whole, under a name made of the days: a run that stopped after this step does not repeat it."""
    label = f"run_{zlib.crc32(' '.join(map(str, days)).encode()):08x}"
    if f"/customer_match.{label}_" in t.path("customer_match"):
        return
    resolved, changes = identity.resolve_over_days(t.customer_identifier, days)
    file_name = match_version(label)
    path = f"{t.root}/{file_name}"
    write_new(identity.apply_over_days(t.customer_match, resolved, changes, days[0]).select(*MATCH_TABLE_COLUMNS), path)
    if exclude_ids is not None:
        match = scan_table(t.spark, path, schemas.CUSTOMER_MATCH, "customer_match")
        # A later day's file can displace a copy that its own day had kept and covered.
        later = select_landing_files(t.landing_file, days[1:]).select("source_file_name", F.lit(True).alias("_later"))
        rows = dedupe.kept_at_any_time(t.raw_conversion.join(later, "source_file_name", "left"), F.col("_later").isNotNull())
        append_rows(repair_ops.converge_repair(rows, match, exclude_ids).select(*MATCH_TABLE_COLUMNS), path)
    t.make_current("customer_match", file_name)


def backfill_with_identities(
    spark: SparkSession,
    tables_dir: str | Tables,
    start: dt.date = defaults.START,
    end: dt.date = defaults.END,
    exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS,
) -> DataFrame:
    """The whole daily job for every pending day of ``[start, end]`` that has rows: load, resolve
    identities as of the day, repair coverage, remove surplus rows, build, record the day.

    Days are recorded after all writes. A run that stopped is completed by running the same range
    again, and gives the same tables; so do runs of one day each.

    Returns the purchases of the days run with the customers they resolve to: one row per row and
    distinct og_customer_id in force on its fallback date, NULL if there is none.
    """
    t = as_tables(spark, tables_dir)
    days = _load_pending(spark, t, start, end)
    if days:
        _match_run(t, days, exclude_ids)
        drop_duplicate_keys(spark, t)
        clean_days(spark, t, days, False)
        commit_partitions(spark, t, days)
    return resolved_purchases(t.raw_conversion.where(F.col(PARTITION).isin(days)), t.customer_match)


def resolved_purchases(rows: DataFrame, match: DataFrame) -> DataFrame:
    """Each of ``rows`` with every distinct resolved customer in force on its fallback date."""
    found = coverage.lookup_identity(rows, match).select("ingest_seq", "fallback_date", "og_customer_id").distinct()
    return rows.join(found, "ingest_seq").select(
        PARTITION, "source_file_name", "unique_key", "conversion_id", "customer_id", "fallback_date", "og_customer_id"
    )


DAY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("partition_date", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_failing_files_before", T.LongType()),
        T.StructField("n_repair_rounds", T.IntegerType()),
        T.StructField("n_inserted", T.LongType()),
        T.StructField("n_failing_files_after", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("committed", T.BooleanType()),
    ]
)


def backfill_day_by_day(
    spark: SparkSession,
    tables_dir: str | Tables,
    start: dt.date = defaults.START,
    end: dt.date = defaults.END,
    exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS,
    resolve: bool = True,
    stop_on_failure: bool = False,
) -> DataFrame:
    """The workflow with exact repairs, for every pending day of ``[start, end]`` that has rows. The
    result is that of a loop over the days, each repaired exactly on top of the repairs of the days
    before it. As a repair only covers its own customer and date, the day on which each gap would be
    closed is known beforehand, so all days are repaired and checked again together.

    A day is recorded when no purchase of it that has a date and a file lacks an identity on its
    fallback date. The coverage test also counts purchases without a UTC demand date, which no repair
    can cover; the files that fail it are reported but hold no day back. A day that stays uncovered
    is not recorded; with ``stop_on_failure`` neither is any day after it. Returns one row per day handled.
    For one pass with converging repairs, use :func:`tidemark.plans.backfill.backfill_range`.
    """
    t = as_tables(spark, tables_dir)
    days, out = _load_pending(spark, t, start, end), []
    if not days:
        return spark.createDataFrame(out, DAY_REPORT_SCHEMA)
    clean_days(spark, t, days)
    if resolve:
        _match_run(t, days, None)
    rows = t.raw_conversion.where(F.col(PARTITION).isin(days))
    n_rows = dict(rows.groupBy(PARTITION).count().collect())
    found = exact_gaps(rows, t.customer_match, exclude_ids).checkpoint()
    counts = {r[PARTITION]: r for r in _gap_counts(found).collect()}
    repaired = [day for day, r in counts.items() if r["n_gaps"]]
    left = set()
    if repaired:
        # A repair also inserts the undated purchases of its day.
        undated = F.col("effective_date").isNull() & F.col(PARTITION).isin(repaired)
        listed = found.where(F.col("source_file_name").isNotNull() & (F.col("is_gap") | undated))
        append_rows(repair_ops.self_matches(listed).select(*MATCH_TABLE_COLUMNS), t.path("customer_match"))
        gaps = found.where("is_gap").withColumnRenamed("old_customer_id", "customer_id")
        again = coverage.uncovered(gaps, t.customer_match, "effective_date").select(PARTITION).distinct()
        left = {r[PARTITION] for r in again.collect()}
    for day in days:
        n = counts[day].asDict() if day in counts else {"n_gaps": 0, "n_undated": 0, "n_before": 0, "n_after": 0}
        inserted = n["n_gaps"] + n["n_undated"] if n["n_gaps"] else 0
        status = quality.STATUS_UNCOVERED if day in left else quality.STATUS_OK
        out.append((day, n_rows[day], n["n_before"], int(n["n_gaps"] > 0), inserted, n["n_after"], status, day not in left))
        if day in left and stop_on_failure:
            break
    commit_partitions(spark, t, [r[0] for r in out if r[-1]])
    return spark.createDataFrame(out, DAY_REPORT_SCHEMA)


def exact_gaps(rows: DataFrame, match: DataFrame, exclude_ids: Iterable[str]) -> DataFrame:
    """What exact repairs of the days of ``rows``, one after another, find uncovered.

    One row per day and distinct (source_file_name, old_customer_id, conversion_id, effective_date)
    that lacks an identity or a UTC demand date. ``is_gap``: the repair of this day closes it.
    ``fails_before`` and ``fails_after``: it fails the coverage test before and after that repair.
    """
    key = [PARTITION, "source_file_name", "customer_id", "conversion_id", "effective_date"]
    purchases = (
        rows.where(eligible(exclude_ids))
        .select(*key[:-1], fallback_date().alias(key[-1]), strict_date().isNull().alias("_no_utc"))
        .groupBy(*key)
        .agg(F.bool_or("_no_utc").alias("_no_utc"))
    )
    flagged = coverage.add_coverage_flags(purchases, match, {"_covered": "effective_date"})
    found = flagged.where(~F.col("_covered") | F.col("_no_utc")).checkpoint()
    # The first day with such a gap in a named file covers the customer on that date for all later ones.
    repairable = ~F.col("_covered") & F.col("source_file_name").isNotNull() & F.col("effective_date").isNotNull()
    repairs = found.where(repairable).groupBy("customer_id", "effective_date").agg(F.min(PARTITION).alias("_repaired"))
    closed = lambda done: F.col("_covered") | F.coalesce(done, F.lit(False))
    return found.join(repairs, ["customer_id", "effective_date"], "left").select(
        PARTITION,
        "source_file_name",
        F.col("customer_id").alias("old_customer_id"),
        "conversion_id",
        "effective_date",
        (repairable & (F.col("_repaired") == F.col(PARTITION))).alias("is_gap"),
        (F.col("_no_utc") | ~closed(F.col("_repaired") < F.col(PARTITION))).alias("fails_before"),
        (F.col("_no_utc") | ~closed(F.col("_repaired") <= F.col(PARTITION))).alias("fails_after"),
    )


def _gap_counts(found: DataFrame) -> DataFrame:
    """Per day of :func:`exact_gaps`: gaps, undated purchases of named files, and failing files."""
    undated = F.col("effective_date").isNull() & F.col("source_file_name").isNotNull()
    per_file = found.groupBy(PARTITION, "source_file_name").agg(
        F.count_if("is_gap").alias("n_gaps"),
        F.count_if(undated).alias("n_undated"),
        F.bool_or("fails_before").alias("_before"),
        F.bool_or("fails_after").alias("_after"),
    )
    return per_file.groupBy(PARTITION).agg(
        F.sum("n_gaps").alias("n_gaps"),
        F.sum("n_undated").alias("n_undated"),
        F.count_if("_before").alias("n_before"),
        F.count_if("_after").alias("n_after"),
    )
