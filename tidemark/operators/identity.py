"""Identity resolution: customers that share an identifier belong to one resolved customer.

Usable identifier rows were first seen on or before ``as_of`` and have a value that is not
blank. Two rows match when their type is equal and their values are equal after trimming
and lower-casing. Links are transitive, and a group is named by its smallest customer_id
in binary string order.

Scale design:

- Links never enumerate pairs. Each identifier links every customer holding it to the
  identifier's smallest customer (a star), so a placeholder value shared by a huge number
  of customers costs one aggregation plus one join, not a quadratic pair list.
- Groups are the connected components of that link graph, found with the alternating
  large-star / small-star algorithm (Kiveris et al., "Connected Components in MapReduce and
  Beyond", SoCC 2014), which converges in O(log^2 n) rounds even along long chains. Each
  round is a few aggregations and joins; the edge set is checkpointed every round to cut
  lineage, and a round limit raises rather than return partial groups.
- A hub customer's links all join on the hub. The smallest neighbours are rebalanced before
  that join, which gives each side a shuffle of its own: adaptive execution can then split
  the hub over several tasks.
- A search takes many rounds. Its joins are merge joins: a broadcast in every round would send
  tables through Spark's driver again and again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import normalised_identifier
from tidemark.session import checkpoint_dir, scratch_path

# Rounds of large-star + small-star before giving up.
MAX_ROUNDS = 60
# Longest chain of shared identifiers that is followed.
MAX_LINKS = 10_000


class IterationLimitReached(RuntimeError):
    """Connected components did not converge within the round limit."""


def usable_identifiers(identifiers: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Distinct (customer_id, id_type, id_value) with normalised, non-blank values, first
    seen on or before ``as_of`` (any time if None)."""
    rows = identifiers
    if as_of is not None:
        rows = rows.where(F.col("first_seen").isNotNull() & (F.col("first_seen") <= F.lit(as_of)))
    return (
        rows.select("customer_id", "id_type", normalised_identifier(F.col("id_value")).alias("id_value"))
        .where(F.col("id_value").isNotNull() & F.col("customer_id").isNotNull() & F.col("id_type").isNotNull())
        .distinct()
    )


def shared_identifiers(identifiers: DataFrame, min_customers: int = 2) -> DataFrame:
    """Normalised identifiers held by at least ``min_customers`` distinct customers."""
    rows = identifiers.select(
        "customer_id", "id_type", normalised_identifier(F.col("id_value")).alias("id_value"), "first_seen"
    ).where(F.col("id_value").isNotNull())
    return (
        rows.groupBy("id_type", "id_value")
        .agg(
            F.count_distinct("customer_id").alias("n_customers"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("first_seen").alias("first_seen"),
        )
        .where(F.col("n_customers") >= min_customers)
    )


def identifier_links(identifiers: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Edges (src, dst) with src > dst: each customer to its identifiers' smallest holder."""
    usable = usable_identifiers(identifiers, as_of)
    roots = usable.groupBy("id_type", "id_value").agg(F.min("customer_id").alias("dst"))
    return (
        usable.hint("merge").join(roots, ["id_type", "id_value"], "inner")
        .where(F.col("customer_id") != F.col("dst"))
        .select(F.col("customer_id").alias("src"), "dst")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("_m"))
    return (
        both.hint("merge").join(smallest.hint("rebalance"), "src", "inner")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.least(F.col("src"), F.col("_m")).alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    to_min = (
        edges.hint("merge").join(smallest.hint("rebalance"), "src", "inner")
        .select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
    )
    self_to_min = smallest.select("src", F.col("_m").alias("dst"))
    return to_min.unionByName(self_to_min).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every node points to at most one node and no pointed-to node points further."""
    multi = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1).select("src")
    chained = edges.hint("merge").join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src")
    return multi.unionByName(chained).limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, root) for every node on an edge; root is the smallest node of its component.

    ``edges`` holds (src, dst) string pairs with src > dst. Needs a checkpoint directory.
    """
    checkpoint_dir(edges.sparkSession)
    current = edges.select("src", "dst").checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            nodes = current.select(F.col("src").alias("node"), F.col("dst").alias("root"))
            centers = current.select(F.col("dst").alias("node"), F.col("dst").alias("root"))
            return nodes.unionByName(centers).distinct()
    raise IterationLimitReached(f"connected components did not converge in {max_rounds} rounds")


def resolve_identities(identifiers: DataFrame, as_of: dt.date, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """One row per distinct customer_id of ``identifiers``: (customer_id, og_customer_id)."""
    components = connected_components(identifier_links(identifiers, as_of), max_rounds)
    customers = identifiers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.hint("merge").join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select("customer_id", F.coalesce(F.col("root"), F.col("customer_id")).alias("og_customer_id"))


def resolve_over_days(
    identifiers: DataFrame, days: list[dt.date], max_rounds: int = MAX_ROUNDS
) -> tuple[DataFrame, DataFrame]:
    """What :func:`resolve_identities` gives for the first of the ascending ``days``, and every
    change on a later one: (customer_id, day, og_customer_id).

    An identifier counts from the first of ``days`` on which it was known, so that the history of the
    whole range changes on these days only.
    """
    from tidemark.operators.identity_history import resolved_history

    run = F.array(*[F.lit(d) for d in days])
    known = F.get(F.filter(run, lambda d: d >= F.col("first_seen")), F.lit(0))
    history = resolved_history(identifiers.withColumn("first_seen", known), days[0], days[-1], max_rounds).checkpoint()
    begins = F.col("effective_start_date") == F.lit(days[0])
    changes = history.where(~begins).select("customer_id", F.col("effective_start_date").alias("day"), "og_customer_id")
    return history.where(begins).select("customer_id", "og_customer_id"), changes


def apply_over_days(match: DataFrame, resolved: DataFrame, changes: DataFrame, first: dt.date) -> DataFrame:
    """The match table after :func:`apply_identities` for every day of a run, from what
    :func:`resolve_over_days` gives.

    After the first day all open rows of a customer hold its resolved id. They end with its first
    change; each change opens a row that lasts until the next. One-day self-matches from that day on
    have no use any more.
    """
    begun = apply_identities(match, resolved, first)
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    changed = begun.join(changes.groupBy("customer_id").agg(F.min("day").alias("_first")), "customer_id", "left")
    repair = (F.col("customer_id") == F.col("og_customer_id")) & (start == end)
    gone = F.col("_first").isNotNull() & F.when(end.isNull(), start.isNull() | (start >= F.col("_first"))).otherwise(
        F.coalesce(repair & (start >= F.col("_first")), F.lit(False))
    )
    kept = changed.where(~gone).withColumn("effective_end_date", F.coalesce(end, F.date_sub("_first", 1)))
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    opened = changes.select(
        open_row_key(F.col("customer_id"), F.col("og_customer_id"), F.col("day")).alias("unique_customer_key"),
        "customer_id",
        "og_customer_id",
        F.col("day").alias("effective_start_date"),
        F.date_sub(following, 1).alias("effective_end_date"),
    )
    return kept.select(opened.columns).unionByName(opened)


def merge_paths(identifiers: DataFrame, as_of: dt.date, max_links: int = MAX_LINKS) -> DataFrame:
    """For every customer resolved to another, the first step of its shortest chain of shared
    identifiers there: (customer_id, og_customer_id, n_links, via_customer_id, via_id_type,
    via_id_value). Ties go to the smallest neighbour, then type, then value.

    A search in rounds, from all groups' smallest customers at once. Each round passes every
    identifier of the customers found last to its other holders, as one row however many share it.
    The customers found are appended to a table in the checkpoint folder, so plans stay small.
    """
    spark = identifiers.sparkSession
    resolved = resolve_identities(identifiers, as_of).checkpoint()
    merged = resolved.where("customer_id <> og_customer_id")
    members = merged.select("customer_id").unionByName(merged.select(F.col("og_customer_id").alias("customer_id"))).distinct()
    held = usable_identifiers(identifiers, as_of).hint("merge").join(members, "customer_id", "left_semi").checkpoint()
    found = scratch_path(spark, "merge-paths")
    step = "customer_id string, via struct<via_customer_id: string, id_type: string, id_value: string>"
    read = lambda path: spark.read.schema(f"{step}, n_links long").parquet(path)
    roots = merged.select(F.col("og_customer_id").alias("customer_id")).distinct()
    roots.withColumn("via", F.lit(None).cast(step.split(" ", 3)[3])).write.parquet(f"{found}/n_links=0")
    for n in range(max_links + 1):
        last = spark.read.schema(step).parquet(f"{found}/n_links={n}")
        if last.isEmpty():
            paths = read(found).where("n_links > 0").hint("merge").join(merged, "customer_id")
            return paths.select(
                "customer_id", "og_customer_id", "n_links", "via.via_customer_id",
                F.col("via.id_type").alias("via_id_type"), F.col("via.id_value").alias("via_id_value"),
            )
        passed = held.hint("merge").join(last, "customer_id", "left_semi").groupBy("id_type", "id_value").agg(F.min("customer_id").alias("via_customer_id"))
        rest = held.hint("merge").join(read(found), "customer_id", "left_anti")
        via = F.min(F.struct("via_customer_id", "id_type", "id_value")).alias("via")
        rest.hint("merge").join(passed.hint("rebalance"), ["id_type", "id_value"]).groupBy("customer_id").agg(via).write.parquet(f"{found}/n_links={n + 1}")
    raise IterationLimitReached(f"chains of more than {max_links} identifiers")


def merge_impact(identifiers: DataFrame, match: DataFrame, from_day: dt.date, to_day: dt.date) -> DataFrame:
    """Customers whose resolved id changes between two days, with every match row that
    :func:`apply_identities` as of ``to_day`` would close or remove, or one row with action 'none'."""
    if from_day > to_day:
        raise ValueError(f"{from_day} is after {to_day}")
    resolved, changes = resolve_over_days(identifiers, sorted({from_day, to_day}))
    changed = changes.select("customer_id", F.col("og_customer_id").alias("new_og_customer_id")).join(
        resolved.withColumnRenamed("og_customer_id", "old_og_customer_id"), "customer_id"
    )
    open_rows = match.where(F.col("effective_end_date").isNull()).select(
        F.col("customer_id").alias("_customer"), "og_customer_id", "unique_customer_key", "effective_start_date"
    )
    ends = (F.col("customer_id") == F.col("_customer")) & ~F.col("og_customer_id").eqNullSafe(F.col("new_og_customer_id"))
    start = F.col("effective_start_date")
    action = F.when(F.col("_customer").isNull(), "none").when(start.isNull() | (start >= F.lit(to_day)), "remove").otherwise("close")
    return changed.join(open_rows, ends, "left").select(
        "customer_id", "old_og_customer_id", "new_og_customer_id", "unique_customer_key", "effective_start_date", action.alias("action")
    )


def identity_group_sizes(resolved: DataFrame) -> DataFrame:
    """Distribution of group sizes: (group_size, n_groups, n_customers)."""
    sizes = resolved.groupBy("og_customer_id").agg(F.count(F.lit(1)).alias("group_size"))
    return sizes.groupBy("group_size").agg(F.count(F.lit(1)).alias("n_groups")).select(
        "group_size", "n_groups", (F.col("group_size") * F.col("n_groups")).alias("n_customers")
    )


def open_row_key(customer: F.Column, og: F.Column, as_of: F.Column) -> F.Column:
    """Deterministic key of a match row opened by identity resolution, so a rerun after a
    crash produces the same row."""
    return F.sha2(F.concat_ws("|", F.lit("open"), customer, og, F.date_format(as_of, "yyyy-MM-dd")), 256)


def apply_identities(match: DataFrame, resolved: DataFrame, as_of: dt.date) -> DataFrame:
    """The whole new match table after merging resolved ids effective ``as_of``.

    For a resolved customer, an open row whose resolved id differs is closed the day before
    ``as_of``, or removed when it starts on or after ``as_of`` (or has no start). When no
    open row with the resolved id remains, one is added from ``as_of``, and the customer's
    one-day self-matches dated on or after ``as_of`` (left by earlier repairs) are removed,
    since the new open row covers those days. Other rows are kept with their keys.
    """
    res = resolved.select("customer_id", F.col("og_customer_id").alias("_resolved"))
    day = F.lit(as_of)
    open_row = F.col("effective_end_date").isNull()
    has_open = (
        match.where(open_row)
        .join(res, (match["customer_id"] == res["customer_id"]) & (match["og_customer_id"] == res["_resolved"]), "left_semi")
        .select("customer_id")
        .distinct()
    )
    added = res.join(has_open, "customer_id", "left_anti")
    new_rows = added.select(
        open_row_key(F.col("customer_id"), F.col("_resolved"), day).alias("unique_customer_key"),
        "customer_id",
        F.col("_resolved").alias("og_customer_id"),
        day.alias("effective_start_date"),
        F.lit(None).cast("date").alias("effective_end_date"),
    )
    flagged = match.join(res, "customer_id", "left").join(
        added.select("customer_id", F.lit(True).alias("_added")), "customer_id", "left"
    )
    start = F.col("effective_start_date")
    changed = open_row & F.col("_resolved").isNotNull() & ~F.col("og_customer_id").eqNullSafe(F.col("_resolved"))
    late_start = start.isNull() | (start >= day)
    superseded_repair = (
        F.col("_added").isNotNull()
        & (F.col("customer_id") == F.col("og_customer_id"))
        & (start == F.col("effective_end_date"))
        & (start >= day)
    )
    kept = flagged.where(~(changed & late_start) & ~F.coalesce(superseded_repair, F.lit(False)))
    closed = kept.select(
        "unique_customer_key",
        "customer_id",
        "og_customer_id",
        "effective_start_date",
        F.when(changed, F.date_sub(day, 1)).otherwise(F.col("effective_end_date")).alias("effective_end_date"),
    )
    return closed.unionByName(new_rows)
