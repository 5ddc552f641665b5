"""Jobs that change tables: clone, ingest, de-duplicate, build, repair, resolve identities,
commit, and the whole backfill over a range of days.

Each job takes the folder of a writable backfill area (see :class:`Tables`). The raw,
modelled and match tables, the ledger and the quarantine are Parquet datasets in that
folder; partitioned tables are directories partitioned by ``partition_date``.

Every job is safe to rerun after a crash: a load or a rewrite of days takes effect as a whole or
not at all, ingestion skips files already loaded, repairs in converge mode only add what is still
missing, a new version of the match table becomes current only when it is whole, and the ledger
records a day only once and only after that day's data is written. Results that must not change while their own inputs are rewritten
are materialised with a reliable checkpoint first.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.functions.dates import fallback_date, strict_date
from tidemark.functions.predicates import eligible
from tidemark.operators import coverage, dedupe, identity, ledger, matches, quality
from tidemark.operators import repair as repair_ops
from tidemark.plans import defaults
from tidemark.operators.ordering import with_running_total
from tidemark.sources.days import write_days
from tidemark.sources.landing import DATA, REJECTED, classify_landing_lines, landed_rows, rejected_lines, select_landing_files
from tidemark.sources.scans import scan_if_present, scan_table
from tidemark.sources.sinks import append_rows, write_new
from tidemark.sources.tables import Tables

PARTITION = "partition_date"
REJECTS = "landing_reject"
DROPPED = "dropped_duplicate"
REPLACED = "replaced_file"
MATCH_TABLE_COLUMNS = [f.name for f in schemas.CUSTOMER_MATCH.fields]
RAW_COLUMNS = [f.name for f in schemas.RAW_CONVERSION.fields]
CONVERSION_COLUMNS = [f.name for f in schemas.CONVERSION.fields]
# From identifiers and a day to (customer_id, og_customer_id).
Resolver = Callable[[DataFrame, dt.date], DataFrame]


def as_tables(spark: SparkSession, tables: str | Tables) -> Tables:
    """A :class:`Tables` for a folder, or the given one (which may point a table at a newer
    version, such as a match table written by identity resolution)."""
    return tables if isinstance(tables, Tables) else Tables(spark, tables)


def _days(values: Iterable) -> list[dt.date]:
    return ledger.as_date_list(values)


def _all_days(df: DataFrame) -> list[dt.date]:
    return sorted(r[PARTITION] for r in df.select(PARTITION).distinct().collect() if r[PARTITION] is not None)


def _for_partitioned_write(df: DataFrame) -> DataFrame:
    """Groups rows by partition day before a partitioned write, so each task writes few day
    directories. The rebalance hint lets adaptive execution split a very large day over
    several tasks and merge small ones, without the sampling pass a range partitioning
    needs."""
    return df.hint("rebalance", PARTITION)


# --------------------------------------------------------------------------- clone

def clone_dataset(
    spark: SparkSession,
    src_dir: str,
    dst_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    tables: Iterable[str] = tuple(schemas.TABLES),
) -> DataFrame:
    """Copies the backfill tables into a new area ``dst_dir``, raw conversions limited to
    ``[start, end]`` (unbounded by default) and partitioned by day; other tables whole.

    The source is only read. Returns the raw copy as read back from ``dst_dir``.
    """
    src = Tables(spark, src_dir)
    dst = Tables(spark, dst_dir)
    for name in tables:
        if name == "conversion":
            continue
        if name in ("raw_conversion", "customer_match", "partition_ledger"):
            df = src.read(name)
        else:
            df = scan_if_present(spark, src.path(name), schemas.TABLES[name], name)
            if df is None:
                continue
        if name == "raw_conversion":
            # No shuffle: the source files already hold one day each, so each task writes
            # the day it reads.
            if start is not None:
                df = df.where(F.col(PARTITION) >= F.lit(start))
            if end is not None:
                df = df.where(F.col(PARTITION) <= F.lit(end))
            write_new(df, dst.path(name), partition_by=PARTITION)
        else:
            write_new(df, dst.path(name))
    return dst.raw_conversion


# --------------------------------------------------------------------------- ingest

def ingest_landing_files(spark: SparkSession, tables_dir: str | Tables, days: Iterable | None = None) -> DataFrame:
    """Loads the landing files of ``days`` (all announced days if None) into raw_conversion.

    Malformed lines go to the quarantine table with file, line number and reason. Rows of
    files not loaded before are appended to their days' partitions with ingest_seq values
    above all existing ones, in order of the file's first arrival, then file name, then line
    number. Returns the typed rows parsed from those files.
    """
    t = as_tables(spark, tables_dir)
    return ingest_files(spark, tables_dir, select_landing_files(t.landing_file, days))


def ingest_files(spark: SparkSession, tables_dir: str | Tables, files: DataFrame) -> DataFrame:
    """Loads the landing files listed in ``files`` (source_file_name, partition_date); see
    :func:`ingest_landing_files`. All rows of a load appear at once, so files that have rows in
    the raw table, or had some that de-duplication dropped, were loaded before and are skipped."""
    t = as_tables(spark, tables_dir)
    known = _loaded_files(t, _all_days(files)).withColumn("_loaded", F.lit(True))
    files = files.select("source_file_name", PARTITION).join(known, "source_file_name", "left").checkpoint()
    lines = classify_landing_lines(t.landing_line, files.where("_loaded is null").drop("_loaded"))
    lines = lines.where(F.col("kind").isin(DATA, REJECTED)).checkpoint()

    rejects = rejected_lines(lines)
    seen = scan_if_present(spark, t.path(REJECTS), schemas.REJECTED_LINE, REJECTS)
    if seen is not None:
        rejects = rejects.join(seen.select("source_file_name", "line_no"), ["source_file_name", "line_no"], "left_anti")
    append_rows(rejects.select(*[f.name for f in schemas.REJECTED_LINE.fields]), t.path(REJECTS), PARTITION)

    rows = landed_rows(lines)
    write_days(_for_partitioned_write(rank_after(t.raw_conversion, rows, t.landing_file)), t.path("raw_conversion"))
    again = classify_landing_lines(t.landing_line, files.where("_loaded").drop("_loaded"))
    return rows.unionByName(landed_rows(again))


def _loaded_files(t: Tables, days: list[dt.date]) -> DataFrame:
    """Names of the files loaded for ``days``; a file's rows all belong to its own day."""
    names = t.raw_conversion.where(F.col(PARTITION).isin(days)).select("source_file_name")
    dropped = scan_if_present(t.spark, t.path(DROPPED), schemas.TABLES["raw_conversion"], DROPPED)
    if dropped is not None:
        names = names.unionByName(dropped.where(F.col(PARTITION).isin(days)).select("source_file_name"))
    replaced = scan_if_present(t.spark, t.path(REPLACED), schemas.FILE_CONTENT, REPLACED)
    if replaced is not None:
        names = names.unionByName(replaced.select("source_file_name"))
    return names.where(F.col("source_file_name").isNotNull()).distinct()


def rank_after(raw: DataFrame, new_rows: DataFrame, landing_file: DataFrame) -> DataFrame:
    """Gives landed rows ingest_seq values above every value in ``raw``, in order of their
    file's first arrival, then file name, then line number; returns raw-table columns. Numbers
    of lines that hold no row stay unused."""
    arrivals = landing_file.groupBy("source_file_name").agg(F.min("arrived_at").alias("_arrived"))
    base = raw.agg(F.coalesce(F.max("ingest_seq"), F.lit(-1)).alias("b")).first()["b"]
    lines = new_rows.groupBy("source_file_name").agg(F.max("line_no").alias("_lines")).join(arrivals, "source_file_name")
    order = [F.col("_arrived").asc(), F.col("source_file_name").asc()]
    files = with_running_total(lines, order, F.col("_lines"), "_last").drop("_arrived")
    seq = F.lit(base) + F.col("_last") - F.col("_lines") + F.col("line_no")
    return new_rows.join(files, "source_file_name").select(seq.cast("bigint").alias("ingest_seq"), *RAW_COLUMNS[1:])


def displaced_days(raw: DataFrame, new_rows: DataFrame) -> list[dt.date]:
    """Days holding a row whose unique_key a new row of an earlier day repeats: the new row
    now ranks first, so those days must be de-duplicated again."""
    first_new = (
        new_rows.where(F.col("unique_key").isNotNull())
        .groupBy("unique_key")
        .agg(F.min(PARTITION).alias("_new_day"))
    )
    earliest = first_new.agg(F.min("_new_day")).first()[0]
    if earliest is None:
        return []
    # Only rows on later days can be displaced: earlier partitions are pruned.
    hit = (
        raw.where((F.col(PARTITION) > F.lit(earliest)) & F.col("unique_key").isNotNull())
        .select("unique_key", PARTITION)
        .join(first_new, "unique_key", "inner")
        .where(F.col(PARTITION) > F.col("_new_day"))
    )
    return _all_days(hit)


# --------------------------------------------------------------------------- de-duplicate

def drop_duplicate_keys(spark: SparkSession, tables_dir: str | Tables, dates: Iterable | None = None) -> DataFrame:
    """Removes surplus rows of repeated unique keys from the raw partitions of ``dates``
    (all days if None), keeping each key's earliest loaded row across the whole table.

    The uniqueness check comes first: the surplus rows of ``dates`` are found and frozen,
    and only days holding some are rewritten. Dropped rows are appended to the
    ``dropped_duplicate`` side table. Returns the raw rows of ``dates`` afterwards.
    """
    t = as_tables(spark, tables_dir)
    raw = t.raw_conversion
    days = _all_days(raw) if dates is None else _days(dates)
    if days:
        # For all days, the keys held on chosen days need not be looked up first.
        _, dropped = dedupe.drop_duplicate_keys(raw, None if dates is None else days)
        dropped = dropped.checkpoint()
        rewrite = _all_days(dropped)
        if rewrite:
            side = t.path(DROPPED)
            seen = scan_if_present(spark, side, schemas.TABLES["raw_conversion"], DROPPED)
            new_dropped = dropped if seen is None else dropped.join(seen.select("ingest_seq"), "ingest_seq", "left_anti")
            append_rows(new_dropped.select(*RAW_COLUMNS), side, PARTITION)
            kept = raw.where(F.col(PARTITION).isin(rewrite)).join(dropped.select("ingest_seq"), "ingest_seq", "left_anti")
            write_days(_for_partitioned_write(kept), t.path("raw_conversion"), rewrite)
    return as_tables(spark, tables_dir).raw_conversion.where(F.col(PARTITION).isin(days))


# --------------------------------------------------------------------------- build

def build_conversion_partitions(
    spark: SparkSession,
    tables_dir: str | Tables,
    dates: Iterable | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Rebuilds the modelled ``conversion`` table for ``dates`` (all days if None) from the
    raw rows de-duplication keeps, replacing only those partitions; a day without kept rows
    ends up empty. ``transform`` may reshape the projected rows. Returns the rebuilt days."""
    t = as_tables(spark, tables_dir)
    raw = t.raw_conversion
    days = _all_days(raw) if dates is None else _days(dates)
    kept = dedupe.kept_rows(raw, days)
    built = kept.select(*CONVERSION_COLUMNS)
    if transform is not None:
        built = transform(built).select(*CONVERSION_COLUMNS)
    write_days(_for_partitioned_write(built), t.path("conversion"), days)
    return as_tables(spark, tables_dir).conversion.where(F.col(PARTITION).isin(days))


# --------------------------------------------------------------------------- repair

def _append_matches(spark: SparkSession, t: Tables, rows: DataFrame) -> None:
    append_rows(rows.select(*MATCH_TABLE_COLUMNS), t.path("customer_match"))


def repair_coverage(
    spark: SparkSession,
    tables_dir: str | Tables,
    exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS,
    mode: str = "exact",
    days: Iterable | None = None,
) -> DataFrame:
    """Computes the coverage repair for the purchases loaded on ``days`` (all if None), appends it
    to the match table and returns the rows appended. Existing match rows never change."""
    t = as_tables(spark, tables_dir)
    raw = t.raw_conversion if days is None else t.raw_conversion.where(F.col(PARTITION).isin(_days(days)))
    rows = repair_ops.repair_coverage(raw, t.customer_match, exclude_ids, mode).checkpoint()
    _append_matches(spark, t, rows)
    return rows


def repair_coverage_converge(
    spark: SparkSession, tables_dir: str | Tables, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    """Converge-mode repair appended to the match table; a rerun appends nothing."""
    return repair_coverage(spark, tables_dir, exclude_ids, mode="converge")


def append_matches(
    spark: SparkSession, tables_dir: str | Tables, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    """Appends the converge repair and returns the whole match table, read again."""
    repair_coverage(spark, tables_dir, exclude_ids, mode="converge")
    return as_tables(spark, tables_dir).customer_match


def strict_gaps_with_fallback(conv: DataFrame, match: DataFrame, exclude_ids: Iterable[str]) -> DataFrame:
    """Distinct strict-date gaps, each telling whether any of its rows has a fallback date."""
    rows = conv.where(eligible(exclude_ids)).select(
        "source_file_name",
        "customer_id",
        "conversion_id",
        strict_date().alias("effective_date"),
        fallback_date().isNotNull().alias("_dated"),
    )
    pre = rows.groupBy("source_file_name", "customer_id", "conversion_id", "effective_date").agg(
        F.bool_or("_dated").alias("has_fallback_date")
    )
    return coverage.uncovered(pre, match, "effective_date").select(
        "source_file_name",
        F.col("customer_id").alias("old_customer_id"),
        "conversion_id",
        "effective_date",
        "has_fallback_date",
    )


def repair_and_recheck(
    spark: SparkSession, tables_dir: str | Tables, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    """Checks coverage, appends the converge repair, reads the match table again and
    returns the strict-date gaps that remain (undated and strict-only gaps)."""
    t = as_tables(spark, tables_dir)
    coverage.failing_files(t.raw_conversion, t.customer_match, exclude_ids).count()
    repair_coverage(spark, tables_dir, exclude_ids, mode="converge")
    t = as_tables(spark, tables_dir)
    return strict_gaps_with_fallback(t.raw_conversion, t.customer_match, exclude_ids)


ROUND_SCHEMA = T.StructType(
    [
        T.StructField("round", T.IntegerType()),
        T.StructField("n_inserted", T.LongType()),
        T.StructField("n_strict_gaps_left", T.LongType()),
        T.StructField("n_fallback_gaps_left", T.LongType()),
    ]
)


def exact_repair_rounds(
    spark: SparkSession, tables_dir: str | Tables, rounds: int = 3, exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS
) -> DataFrame:
    """Runs the exact repair ``rounds`` times, each followed by a coverage re-check against
    the enlarged match table, and reports per round what was inserted and what is left."""
    t, out = as_tables(spark, tables_dir), []
    # Repairs only add match rows, so purchases covered at the start stay covered. A fallback gap is a
    # strict gap too.
    rows = t.raw_conversion.where(eligible(exclude_ids)).select(
        "source_file_name", "customer_id", "conversion_id", *schemas.PURCHASE_TIMESTAMPS, strict_date().alias("_strict")
    )
    left = coverage.uncovered(rows, t.customer_match, "_strict").checkpoint()
    for r in range(1, rounds + 1):
        inserted = repair_ops.repair_coverage(left, t.customer_match, exclude_ids, mode="exact").checkpoint()
        _append_matches(spark, t, inserted)
        match = t.customer_match
        n_strict = coverage.coverage_gaps(left, match, strict_date(), exclude_ids).count()
        n_fallback = coverage.coverage_gaps(left, match, fallback_date(), exclude_ids).count()
        out.append((r, inserted.count(), n_strict, n_fallback))
    return spark.createDataFrame(out, ROUND_SCHEMA)


# --------------------------------------------------------------------------- identities

def match_version(label: str) -> str:
    """File name for a new version of the match table."""
    return f"customer_match.{label}_{uuid.uuid4().hex}.parquet"


def apply_identities(
    spark: SparkSession,
    tables_dir: str | Tables,
    as_of: dt.date = defaults.AS_OF,
    out_path: str | None = None,
    resolver: Resolver = identity.resolve_identities,
) -> DataFrame:
    """Resolves identities as of ``as_of`` and merges them into the match table, written as a
    new version beside the one being read and then made current: later jobs read it. With
    ``out_path`` it is written there for review and changes nothing. Returns the new version."""
    t = as_tables(spark, tables_dir)
    resolved = resolver(t.customer_identifier, as_of)
    merged = identity.apply_identities(t.customer_match, resolved, as_of)
    file_name = match_version(f"as_of_{as_of.isoformat()}")
    out = out_path or f"{t.root}/{file_name}"
    write_new(merged.select(*MATCH_TABLE_COLUMNS), out)
    if out_path is None:
        t.make_current("customer_match", file_name)
    return scan_table(spark, out, schemas.CUSTOMER_MATCH, "customer_match")


def compact_customer_match(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Merges the match rows that repairs piled up (see :func:`matches.compact_matches`) into a new
    version of the match table, makes it current once it is complete, and returns it."""
    t = as_tables(spark, tables_dir)
    file_name = match_version("compact")
    write_new(matches.compact_matches(t.customer_match).select(*MATCH_TABLE_COLUMNS), f"{t.root}/{file_name}")
    t.make_current("customer_match", file_name)
    return t.customer_match


# --------------------------------------------------------------------------- ledger

def commit_partitions(spark: SparkSession, tables_dir: str | Tables, dates: Iterable | None = None) -> DataFrame:
    """Records ``dates`` (every raw partition day if None) in the ledger, each day once.
    Returns the whole ledger afterwards."""
    t = as_tables(spark, tables_dir)
    if dates is None:
        chosen = t.raw_conversion.select(PARTITION).distinct()
    else:
        chosen = spark.createDataFrame([(d,) for d in _days(dates)], "partition_date date")
    lines = ledger.new_ledger_lines(t.partition_ledger, chosen).checkpoint()
    append_rows(lines, t.path("partition_ledger"))
    return as_tables(spark, tables_dir).partition_ledger


# --------------------------------------------------------------------------- backfill

def backfill_range(
    spark: SparkSession,
    tables_dir: str | Tables,
    start: dt.date = defaults.START,
    end: dt.date = defaults.END,
    exclude_ids: Iterable[str] = defaults.EXCLUDE_IDS,
    resolver: Resolver | None = None,
) -> DataFrame:
    """Runs every pending day of ``[start, end]`` through ingest, de-duplication, build,
    coverage repair and ledger commit, in one set-based pass over all pending days.

    With a ``resolver`` (such as :func:`identity.resolve_identities`) identities are resolved
    as of each day before its repair. Each day then needs the match table that the day before
    left, so the days run one after another.

    Returns, per pending day that has rows, the quality report (rows, surplus duplicates,
    strict gaps, status) of the combined raw and newly landed rows against the match table
    as it was before any repair. Pending days without rows stay pending.

    One pass over the range equals ascending daily runs: de-duplication ranks over the
    whole table, and a converge repair covers exactly the uncovered (customer, day) pairs
    whichever day they are loaded on.
    """
    t = as_tables(spark, tables_dir)
    pending = [r[PARTITION] for r in ledger.pending_partitions(spark, t.partition_ledger, start, end).collect()]
    report = spark.createDataFrame([], quality_schema())
    for days in [pending] if resolver is None and pending else [[day] for day in sorted(pending)]:
        report = report.unionByName(_run_days(spark, t, days, exclude_ids, resolver))
    return report


def _run_days(
    spark: SparkSession, t: Tables, pending: list[dt.date], exclude_ids: Iterable[str], resolver: Resolver | None
) -> DataFrame:
    # Load the pending days' files; the loaded rows rank after all existing ones, so the
    # raw table now holds exactly the combined rows.
    ingest_landing_files(spark, t, pending)

    # Quality of the combined rows against the match table before any repair, frozen
    # before the rewrites below.
    report = quality.quality_report(t.raw_conversion, t.customer_match, exclude_ids, pending).checkpoint()
    days_with_rows = [r[PARTITION] for r in report.select(PARTITION).collect()]

    if not days_with_rows:
        return report

    clean_days(spark, t, days_with_rows)
    if resolver is not None:
        apply_identities(spark, t, days_with_rows[-1], resolver=resolver)
    repair_coverage(spark, t, exclude_ids, mode="converge")

    # The ledger last: only days that have rows.
    commit_partitions(spark, t, days_with_rows)
    return report


def clean_days(spark: SparkSession, t: Tables, days: list[dt.date], has_surplus: bool = True) -> None:
    """Removes the surplus rows of newly loaded ``days``, unless the table has none any more, and rebuilds
    their conversions.

    A row of such a day can take the place of a copy kept on a later, finished day, which is then
    cleaned and rebuilt too. Copies dropped before count as well: a run may have stopped between
    the two steps."""
    raw = t.raw_conversion
    dropped = scan_if_present(spark, t.path(DROPPED), schemas.TABLES["raw_conversion"], DROPPED)
    known = raw if dropped is None else raw.unionByName(dropped)
    rebuilt = sorted({*days, *displaced_days(known, raw.where(F.col(PARTITION).isin(days)))})
    if has_surplus:
        drop_duplicate_keys(spark, t, rebuilt)
    # Nothing is surplus on these days any more. Each raw file holds one day, so each task writes the
    # days it reads.
    clean = t.raw_conversion.where(F.col(PARTITION).isin(rebuilt)).select(*CONVERSION_COLUMNS)
    write_days(clean, t.path("conversion"), rebuilt)


def quality_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("partition_date", T.DateType()),
            T.StructField("n_rows", T.LongType()),
            T.StructField("n_duplicate_rows", T.LongType()),
            T.StructField("n_gaps", T.LongType()),
            T.StructField("status", T.StringType()),
        ]
    )


COMPACT_CUSTOMER_MATCH_SQL = """
WITH m AS (
  SELECT unique_customer_key AS k, customer_id AS c, og_customer_id AS o, effective_start_date AS s,
         COALESCE(effective_end_date, DATE '3000-01-01') AS e FROM customer_match
  WHERE customer_id IS NOT NULL AND effective_start_date <= COALESCE(effective_end_date, DATE '3000-01-01')),
n AS (SELECT *, CASE WHEN s <= MAX(e) OVER (PARTITION BY c, o ORDER BY s, k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1
                     THEN 0 ELSE 1 END AS opens FROM m),
g AS (SELECT *, SUM(opens) OVER (PARTITION BY c, o ORDER BY s, k ROWS UNBOUNDED PRECEDING) AS run FROM n)
SELECT arg_min(k, (s, k)) AS unique_customer_key, c AS customer_id, o AS og_customer_id, MIN(s) AS effective_start_date,
       NULLIF(MAX(e), DATE '3000-01-01') AS effective_end_date
FROM g GROUP BY c, o, run
"""
