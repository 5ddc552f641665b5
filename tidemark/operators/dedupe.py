"""Duplicate extract keys in the raw table.

Rows sharing a non-NULL ``unique_key`` (exact text) are ranked over the whole table by
``partition_date`` then ``ingest_seq``; the first is kept and the others are surplus. Rows
with a NULL key are always kept.

Scale design: the kept row of each key is found with ``row_number() = 1`` over a window
partitioned by key, which Spark plans with a partial ``WindowGroupLimit`` before the
shuffle, so a key with very many copies sends at most one row per map task. A row with a
NULL key is its own window partition, so NULL keys never form one giant partition. Counts per
day come from aggregations alone (no join): surplus rows of a day are its keyed rows minus
the keys whose first row falls on that day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTENT_COLUMNS = (
    "conversion_id",
    "customer_id",
    "demand_date_utc",
    "shipped_date_utc",
    "demand_date",
    "shipped_date",
)


def duplicate_keys(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """The uniqueness test: keys on more than one row, with count and first/last day."""
    return (
        raw.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("partition_date").alias("first_partition_date"),
            F.max("partition_date").alias("last_partition_date"),
        )
        .where(F.col("n") > 1)
    )


def first_rows(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """The kept (first) row of every non-NULL key, all columns."""
    w = Window.partitionBy(key).orderBy("partition_date", "ingest_seq")
    return (
        raw.where(F.col(key).isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def first_seqs(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """(key, partition_date, ingest_seq) of the first row of every non-NULL key: a narrow
    aggregation, combined map-side, however many copies a key has."""
    first = F.min(F.struct("partition_date", "ingest_seq")).alias("_first")
    return raw.where(F.col(key).isNotNull()).groupBy(key).agg(first).select(
        key, F.col("_first.partition_date").alias("partition_date"), F.col("_first.ingest_seq").alias("ingest_seq")
    )


def first_seqs_on(raw: DataFrame, days: list, key: str = "unique_key") -> DataFrame:
    """ingest_seq of the first rows that fall on ``days``. Only keys held on those days are
    followed through the table, and partitions after the last of them are not read."""
    keyed = raw.where(F.col(key).isNotNull())
    held = keyed.where(F.col("partition_date").isin(days)).select(key).distinct()
    last = F.lit(max(days, default=None)).cast("date")
    history = keyed.where(F.col("partition_date").isNull() | (F.col("partition_date") <= last))
    firsts = first_seqs(history.select(key, "partition_date", "ingest_seq").join(held, key, "left_semi"), key)
    return firsts.where(F.col("partition_date").isin(days)).select("ingest_seq")


def kept_rows(raw: DataFrame, dates: Iterable | None = None, key: str = "unique_key") -> DataFrame:
    """Rows that de-duplication keeps, restricted to ``dates`` (all days if None).

    Ranking always spans the whole table, so a copy on a later day is dropped even when the
    earlier day is outside ``dates``.

    For chosen days only the first row of each of their keys is needed from the rest of the
    table; the days' rows are matched to those firsts on the unique ingest_seq (no wide
    shuffle, no hot key).
    For the whole table one window ranks every key instead; a row with a NULL key forms its
    own window partition, so NULL keys are all kept and spread over all tasks.
    """
    if dates is not None:
        days = list(dates)
        on_days = raw.where(F.col("partition_date").isin(days))
        keyed = on_days.where(F.col(key).isNotNull()).join(first_seqs_on(raw, days, key), "ingest_seq", "left_semi")
        return keyed.unionByName(on_days.where(F.col(key).isNull()))
    own = F.when(F.col(key).isNull(), F.col("ingest_seq"))
    w = Window.partitionBy(F.col(key), own).orderBy("partition_date", "ingest_seq")
    return raw.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def kept_at_any_time(raw: DataFrame, is_later: Column, key: str = "unique_key") -> DataFrame:
    """The rows that de-duplication keeps before or after the rows marked ``is_later`` came in, without key
    and file. A row kept both times comes twice. One aggregation, combined before the shuffle."""
    own = F.when(F.col(key).isNull(), F.col("ingest_seq")).alias("_own")
    row = F.struct("partition_date", "ingest_seq", *CONTENT_COLUMNS)
    kept = raw.groupBy(key, own).agg(F.min(row).alias("_after"), F.min(F.when(~is_later, row)).alias("_before"))
    return kept.select(F.explode(F.array("_after", "_before")).alias("_row")).where("_row is not null").select("_row.*")


def merged_rows(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """The rows that de-duplication keeps, each content column filled with the last non-NULL value among
    all copies, and ``is_changed``: whether that differs from the row as loaded.

    One aggregation, combined before the shuffle, so a key with very many copies costs a row a task.
    Repeated input rows change nothing. A row with a NULL key has no copies.
    """
    order = ("partition_date", "ingest_seq")
    own = F.when(F.col(key).isNull(), F.col("ingest_seq")).alias("_own")
    first = F.min(F.struct(*order, "source_file_name", *CONTENT_COLUMNS)).alias("_first")
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct(*order, c)))[c].alias(c) for c in CONTENT_COLUMNS]
    merged = raw.groupBy(key, own).agg(first, *last)
    same = [F.col(c).eqNullSafe(F.col(f"_first.{c}")) for c in CONTENT_COLUMNS]
    kept = [F.col(f"_first.{c}").alias(c) for c in (*order, "source_file_name")]
    return merged.select(*kept, key, *CONTENT_COLUMNS, (~F.forall(F.array(*same), lambda s: s)).alias("is_changed"))


def surplus_rows(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """Every surplus row with the ingest_seq and partition_date of the row kept in its place.

    Out: ingest_seq, unique_key, partition_date, kept_ingest_seq, kept_partition_date.
    """
    keyed = raw.where(F.col(key).isNotNull()).select("ingest_seq", key, "partition_date")
    first = keyed.groupBy(key).agg(F.min(F.struct("partition_date", "ingest_seq")).alias("_first"))
    # The hint gives the aggregated side a shuffle of its own, so that adaptive execution can
    # split a key with very many copies.
    joined = keyed.join(first.hint("rebalance"), key, "inner")
    return joined.where(F.col("ingest_seq") != F.col("_first.ingest_seq")).select(
        "ingest_seq",
        key,
        "partition_date",
        F.col("_first.ingest_seq").alias("kept_ingest_seq"),
        F.col("_first.partition_date").alias("kept_partition_date"),
    )


def drop_duplicate_keys(
    raw: DataFrame, dates: Iterable | None = None, key: str = "unique_key"
) -> tuple[DataFrame, DataFrame]:
    """(kept rows of ``dates``, dropped surplus rows of ``dates``), all raw columns."""
    kept = kept_rows(raw, dates, key)
    keyed = raw.where(F.col(key).isNotNull())
    if dates is None:
        firsts = first_seqs(raw, key).select("ingest_seq")
    else:
        days = list(dates)
        keyed = keyed.where(F.col("partition_date").isin(days))
        firsts = first_seqs_on(raw, days, key)
    dropped = keyed.join(firsts, "ingest_seq", "left_anti")
    return kept, dropped


def surplus_per_day(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """(partition_date, n_duplicate_rows) for every day of ``raw``, by aggregation only."""
    keyed_per_day = raw.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(key).alias("_n_keyed")
    )
    firsts_per_day = (
        raw.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("partition_date").alias("partition_date"))
        .groupBy("partition_date")
        .agg(F.count(F.lit(1)).alias("_n_first"))
    )
    return keyed_per_day.join(firsts_per_day, "partition_date", "left").select(
        "partition_date",
        "n_rows",
        (F.col("_n_keyed") - F.coalesce(F.col("_n_first"), F.lit(0))).alias("n_duplicate_rows"),
    )


def conflicting_duplicate_keys(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """Repeated keys whose copies differ in content (NULL equals NULL), with counts."""
    content = F.struct(*CONTENT_COLUMNS)
    per_version = raw.where(F.col(key).isNotNull()).groupBy(key, content.alias("_content")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_version.groupBy(key)
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )
