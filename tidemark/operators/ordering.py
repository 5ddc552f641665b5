"""Consecutive row numbers in a total order without sending all rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir


def with_row_numbers(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Adds ``name`` = 1, 2, ... following ``order``, which must be a total order."""
    return with_running_total(df, order, F.lit(1), name)


def with_running_total(df: DataFrame, order: Sequence[Column], amount: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over all rows up to and including the row, following
    ``order``, which must be a total order.

    A global window would move every row into a single task. Instead rows are range-partitioned
    on the order, summed within each range, and shifted by the total of all earlier ranges. The
    range id is frozen with a reliable checkpoint before it is read twice (for the sums and for
    the totals): range bounds come from sampling and partitions may be coalesced at run time, so
    recomputing it could disagree. The offsets table has one row per range, a size bounded by the
    partition count, so broadcasting it is safe. Needs a checkpoint directory.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum(amount).alias("_n"))
    offsets = totals.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        ranged.withColumn("_local", F.sum(amount).over(inside))
        .join(F.broadcast(offsets), "_range", "inner")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_range", "_local", "_offset")
    )


def with_previous(
    df: DataFrame, group: Sequence[str], order: Sequence[str], cols: Sequence[str], prefix: str = "previous_"
) -> DataFrame:
    """Adds, for each row, the values of ``cols`` in the row just before it within its
    ``group`` when rows are sorted by ``order`` (a total order within the group), as
    ``<prefix><col>``, and ``_has_previous``.

    A window partitioned by ``group`` would put a very large group into one task. Instead the
    rows are range-partitioned on (group, order), so a large group spans several ranges; the
    previous row is taken within each range, and the first row of a range gets the last row
    of the preceding non-empty range, from a table with one row per range (a size bounded by
    the partition count, so it is broadcast). ``order`` columns must not be NULL.
    """
    checkpoint_dir(df.sparkSession)
    keys = [*group, *order]
    ranged = df.repartitionByRange(*[F.col(k) for k in keys]).withColumn("_range", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_range").orderBy(*keys)
    local = ranged.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        *[F.lag(F.col(g)).over(w).alias(f"_lag_g_{g}") for g in group],
        *[F.lag(F.col(c)).over(w).alias(f"_lag_c_{c}") for c in cols],
    )
    last = ranged.groupBy("_range").agg(
        F.max_by(F.struct(*[F.col(c) for c in [*group, *cols]]), F.struct(*keys)).alias("_last")
    )
    before = last.select(
        "_range", F.lag("_last").over(Window.orderBy("_range")).alias("_edge")
    )
    joined = local.join(F.broadcast(before), "_range", "left")
    first = F.col("_pos") == 1
    prev_group = [F.when(first, F.col(f"_edge.{g}")).otherwise(F.col(f"_lag_g_{g}")) for g in group]
    same = F.lit(True)
    for g, pg in zip(group, prev_group):
        same = same & pg.eqNullSafe(F.col(g))
    has_prev = (first & F.col("_edge").isNotNull() & same) | (~first & same)
    out = joined.select(
        *df.columns,
        *[F.when(has_prev, F.when(first, F.col(f"_edge.{c}")).otherwise(F.col(f"_lag_c_{c}"))).alias(f"{prefix}{c}") for c in cols],
        has_prev.alias("_has_previous"),
    )
    return out
