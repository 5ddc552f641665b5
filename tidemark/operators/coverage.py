"""Identity coverage: which conversions resolve to a customer on their purchase date.

A conversion is *covered* on day ``d`` when a match row of the same customer_id (exact
text) has ``effective_start_date <= d <= coalesce(effective_end_date, 3000-01-01)``. A NULL
day, customer or start covers nothing.

Scale design: the interval test is never evaluated per conversion row. Rows are first
reduced to distinct (customer_id, day) keys with a map-side-combined aggregation, so a hot
customer (a shared guest account can hold a large share of all rows) collapses to at most
one key per day before any shuffle. A customer's match rows are merged into disjoint
intervals, at most one per start day however many repairs repeat them. The two are joined on
the customer with the interval as a residual condition, so no customer can be hot on either
side. Per-row results join back on (customer_id, day); adaptive skew-join splitting handles a
hot key on that side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import covers, fallback_date, interval_end, strict_date
from tidemark.functions.predicates import DEFAULT_EXCLUDE_IDS, eligible, non_blank_customer

DAY = "_day"


def usable_matches(match: DataFrame) -> DataFrame:
    """Match rows that can cover some day, reduced to the columns the interval test reads."""
    return match.select(
        F.col("customer_id").alias("_m_customer_id"),
        F.col("effective_start_date").alias("_m_start"),
        F.col("effective_end_date").alias("_m_end"),
        F.col("og_customer_id").alias("_m_og_customer_id"),
        F.col("unique_customer_key").alias("_m_key"),
    ).where(F.col("_m_customer_id").isNotNull() & F.col("_m_start").isNotNull())


def _interval_join_condition(keys: DataFrame, m: DataFrame) -> Column:
    return (keys["customer_id"] == m["_m_customer_id"]) & covers(keys[DAY], m["_m_start"], m["_m_end"])


def covered_intervals(match: DataFrame) -> DataFrame:
    """The days that match rows cover, as disjoint intervals (_m_customer_id, _m_start, _m_end)."""
    longest = (
        usable_matches(match)
        .groupBy("_m_customer_id", "_m_start")
        .agg(F.max(interval_end("_m_end")).alias("_m_end"))
        .where(F.col("_m_end") >= F.col("_m_start"))
    )
    by_start = Window.partitionBy("_m_customer_id").orderBy("_m_start")
    reach = F.max("_m_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("_m_start") <= F.col("_reach"), 0).otherwise(1)
    return (
        longest.withColumn("_reach", reach)
        .withColumn("_run", F.sum(opens).over(by_start))
        .groupBy("_m_customer_id", "_run")
        .agg(F.min("_m_start").alias("_m_start"), F.max("_m_end").alias("_m_end"))
        .drop("_run")
    )


def covered_keys(keys: DataFrame, match: DataFrame) -> DataFrame:
    """The (customer_id, _day) keys that some match row covers.

    ``keys`` must be distinct; NULL customers or days never come out. Intervals of a customer
    are disjoint, so an inner join returns each covered key once. A semi join would be pushed
    below the caller's distinct aggregation and test every conversion row.
    """
    m = covered_intervals(match)
    return keys.join(m, _interval_join_condition(keys, m), "inner").select("customer_id", DAY)


def day_keys(rows: DataFrame, day: Column) -> DataFrame:
    """Distinct (customer_id, _day) of ``rows`` for the given day expression."""
    return (
        rows.select("customer_id", day.alias(DAY))
        .where(F.col("customer_id").isNotNull() & F.col(DAY).isNotNull())
        .distinct()
    )


def add_coverage_flags(rows: DataFrame, match: DataFrame, days: dict[str, str]) -> DataFrame:
    """Adds one boolean column per entry of ``days`` (flag name -> day column of ``rows``):
    True when the row's customer is covered on that day.

    The covered key set is computed once over the union of all day columns and joined back
    on (customer_id, day) for each flag.
    """
    keys = day_keys(rows, F.explode(F.array(*days.values())))
    covered = covered_keys(keys, match).withColumn("_covered", F.lit(True))
    out = rows
    for flag, day_col in days.items():
        c = covered.select(
            F.col("customer_id").alias("_c_customer_id"),
            F.col(DAY).alias("_c_day"),
            F.col("_covered").alias(flag),
        )
        out = out.join(
            c,
            (out["customer_id"] == c["_c_customer_id"]) & (out[day_col] == c["_c_day"]),
            "left",
        ).drop("_c_customer_id", "_c_day")
        out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out


def uncovered(rows: DataFrame, match: DataFrame, day_col: str) -> DataFrame:
    """Rows of ``rows`` that no match row covers on ``day_col`` (NULL days included)."""
    covered = covered_keys(day_keys(rows, F.col(day_col)), match).select(
        F.col("customer_id").alias("_c_customer_id"), F.col(DAY).alias("_c_day")
    )
    return rows.join(
        covered,
        (rows["customer_id"] == covered["_c_customer_id"]) & (rows[day_col] == covered["_c_day"]),
        "left_anti",
    )


def eligible_conversions(conv: DataFrame, exclude_ids: Iterable[str] = DEFAULT_EXCLUDE_IDS) -> DataFrame:
    """Rows with a customer and a conversion id that is not an excluded test id."""
    return conv.where(eligible(exclude_ids))


def lookup_identity(conv: DataFrame, match: DataFrame) -> DataFrame:
    """Point-in-time lookup: every match row in force for each conversion on its fallback
    date, or one row with NULL match columns when none is.

    Out: ingest_seq, customer_id, fallback_date, og_customer_id, unique_customer_key.
    """
    rows = conv.select("ingest_seq", "customer_id", fallback_date().alias("fallback_date"))
    keys = day_keys(rows, F.col("fallback_date"))
    m = usable_matches(match)
    in_force = keys.join(m, _interval_join_condition(keys, m), "inner").select(
        F.col("customer_id").alias("_k_customer_id"),
        F.col(DAY).alias("_k_day"),
        F.col("_m_og_customer_id").alias("og_customer_id"),
        F.col("_m_key").alias("unique_customer_key"),
    )
    joined = rows.join(
        in_force,
        (rows["customer_id"] == in_force["_k_customer_id"])
        & (rows["fallback_date"] == in_force["_k_day"]),
        "left",
    )
    return joined.select("ingest_seq", "customer_id", "fallback_date", "og_customer_id", "unique_customer_key")


def uncovered_conversions(
    conv: DataFrame, match: DataFrame, exclude_ids: Iterable[str] = DEFAULT_EXCLUDE_IDS
) -> DataFrame:
    """Eligible conversion rows not covered on their fallback date, one per raw row."""
    rows = eligible_conversions(conv, exclude_ids).select(
        "ingest_seq", "conversion_id", "customer_id", "source_file_name", fallback_date().alias("fallback_date")
    )
    return uncovered(rows, match, "fallback_date")


def coverage_gaps(
    conv: DataFrame,
    match: DataFrame,
    day: Column,
    exclude_ids: Iterable[str] = DEFAULT_EXCLUDE_IDS,
) -> DataFrame:
    """Distinct (source_file_name, old_customer_id, conversion_id, effective_date) of
    eligible conversions not covered on ``day``; NULLs group together.

    Use ``fallback_date()`` for the rows a repair works from and ``strict_date()`` for the
    coverage test's measure.
    """
    candidates = (
        eligible_conversions(conv, exclude_ids)
        .select("source_file_name", "customer_id", "conversion_id", day.alias("effective_date"))
        .distinct()
    )
    return uncovered(candidates, match, "effective_date").select(
        "source_file_name",
        F.col("customer_id").alias("old_customer_id"),
        "conversion_id",
        "effective_date",
    )


def failing_files(
    conv: DataFrame, match: DataFrame, exclude_ids: Iterable[str] = DEFAULT_EXCLUDE_IDS
) -> DataFrame:
    """The coverage test: distinct files holding an eligible conversion whose strict date no
    identity covers. NULL file names form one row. No rows means the test passes."""
    candidates = (
        eligible_conversions(conv, exclude_ids)
        .select("source_file_name", "customer_id", strict_date().alias("effective_date"))
        .distinct()
    )
    return uncovered(candidates, match, "effective_date").select("source_file_name").distinct()


def restrict_to_files(gaps: DataFrame, files: DataFrame) -> DataFrame:
    """Keeps gaps whose file is among ``files``; a NULL file name never matches."""
    return gaps.join(files.where(F.col("source_file_name").isNotNull()), "source_file_name", "left_semi")


def conversion_total(conv: DataFrame) -> DataFrame:
    """Exact count of distinct text conversion_id || customer_id || strict date
    (yyyy-MM-dd), over rows with a non-blank customer. Parts are joined with no separator,
    so ('1', '23') and ('12', '3') on one day count once, and a NULL part drops the row."""
    return conv.where(non_blank_customer()).select(F.count_distinct(conversion_total_text()).alias("total_count"))


def conversion_total_text() -> Column:
    """The text counted by :func:`conversion_total` (NULL when not counted)."""
    return F.when(
        non_blank_customer(),
        F.concat(F.col("conversion_id"), F.col("customer_id"), F.date_format(strict_date(), "yyyy-MM-dd")),
    )


def gap_counts(
    conv: DataFrame, match: DataFrame, dims: list[str], exclude_ids: Iterable[str]
) -> DataFrame:
    """Per ``dims``: total rows, eligible rows, strict and fallback gaps and undated rows.

    Rows are pre-aggregated to (dims, customer, strict date, fallback date), so a hot customer
    collapses to a handful of rows per day before any shuffle; coverage is tested on distinct
    (customer, day) keys and joined back.
    """
    elig = eligible(exclude_ids)
    keys = [*dims, "_eligible", "customer_id", "_strict", "_fallback"]
    pre = conv.select(
        *dims,
        elig.alias("_eligible"),
        F.when(elig, F.col("customer_id")).alias("customer_id"),
        F.when(elig, strict_date()).alias("_strict"),
        F.when(elig, fallback_date()).alias("_fallback"),
    ).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    flagged = add_coverage_flags(pre, match, {"_strict_ok": "_strict", "_fallback_ok": "_fallback"})
    n = F.col("_n")
    e = F.col("_eligible")
    return flagged.groupBy(*dims).agg(
        F.sum(n).alias("n_rows"),
        F.coalesce(F.sum(F.when(e, n)), F.lit(0)).cast("bigint").alias("n_eligible"),
        F.coalesce(F.sum(F.when(e & ~F.col("_strict_ok"), n)), F.lit(0)).cast("bigint").alias("n_strict_gaps"),
        F.coalesce(F.sum(F.when(e & ~F.col("_fallback_ok"), n)), F.lit(0)).cast("bigint").alias("n_fallback_gaps"),
        F.coalesce(F.sum(F.when(e & F.col("_fallback").isNull(), n)), F.lit(0)).cast("bigint").alias("n_undated"),
    )


def gaps_per_file(
    conv: DataFrame, match: DataFrame, exclude_ids: Iterable[str] = DEFAULT_EXCLUDE_IDS
) -> DataFrame:
    """Per source file (NULL as one row): rows, eligible rows, strict and fallback gaps."""
    return gap_counts(conv, match, ["source_file_name"], exclude_ids).select(
        "source_file_name", "n_rows", "n_eligible", "n_strict_gaps", "n_fallback_gaps"
    )


def gaps_per_day(
    conv: DataFrame, match: DataFrame, exclude_ids: Iterable[str] = DEFAULT_EXCLUDE_IDS
) -> DataFrame:
    """Per partition day: eligible rows and those uncovered by strict date, by fallback date,
    or undated."""
    return gap_counts(conv, match, ["partition_date"], exclude_ids).select(
        "partition_date", "n_eligible", "n_strict_gaps", "n_fallback_gaps", "n_undated"
    )


def unrepairable_conversions(
    conv: DataFrame, match: DataFrame, exclude_ids: Iterable[str] = DEFAULT_EXCLUDE_IDS
) -> DataFrame:
    """Eligible rows uncovered on their fallback date that the exact repair can never cover:
    'undated' (no purchase timestamp) or 'no_file' (NULL source file)."""
    rows = eligible_conversions(conv, exclude_ids).select(
        "ingest_seq", "customer_id", "conversion_id", "source_file_name", fallback_date().alias("fallback_date")
    )
    hard = rows.where(F.col("fallback_date").isNull() | F.col("source_file_name").isNull())
    reason = F.when(F.col("fallback_date").isNull(), F.lit("undated")).otherwise(F.lit("no_file"))
    return uncovered(hard, match, "fallback_date").select(
        "ingest_seq", "customer_id", "conversion_id", reason.alias("reason")
    )


def conversions_by_resolved_customer(
    conv: DataFrame, match: DataFrame, exclude_ids: Iterable[str] = DEFAULT_EXCLUDE_IDS
) -> DataFrame:
    """Attributes each eligible conversion to every distinct resolved customer in force on
    its fallback date and summarises per resolved customer."""
    rows = eligible_conversions(conv, exclude_ids).select(
        "customer_id", "conversion_id", fallback_date().alias("fallback_date")
    )
    pre = rows.groupBy("customer_id", "conversion_id", "fallback_date").agg(F.count(F.lit(1)).alias("_n"))
    keys = day_keys(pre, F.col("fallback_date"))
    m = usable_matches(match)
    og = (
        keys.join(m, _interval_join_condition(keys, m), "inner")
        .select(
            F.col("customer_id").alias("_k_customer_id"),
            F.col(DAY).alias("_k_day"),
            F.col("_m_og_customer_id").alias("og_customer_id"),
        )
        .distinct()
    )
    attributed = pre.join(
        og, (pre["customer_id"] == og["_k_customer_id"]) & (pre["fallback_date"] == og["_k_day"]), "inner"
    )
    return attributed.groupBy("og_customer_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count_distinct("conversion_id").alias("n_conversions"),
        F.count_distinct("customer_id").alias("n_accounts"),
        F.min("fallback_date").alias("first_date"),
        F.max("fallback_date").alias("last_date"),
    )
