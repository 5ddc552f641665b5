"""Every customer's resolved id over a range of days, in one pass instead of one resolution a day.

A group of linked customers is named by its smallest member, so as days pass a name only ever ends:
on the day its group is linked to one with a smaller name. These endings are all there is to know. A
customer's history is the chain that starts at its own id and follows each name to the one that took
its place.

Scale design: every link connects a name to a smaller one from some day on. In each round a name keeps
its earliest link and passes the others down to the names it is connected to by then, and links skip
names that have ended by their day. Neither changes who is connected on any day, and links never grow
in number. When each name has one link left that skips nothing, that link is its ending. Links that do
not settle soon are narrowed down in time instead, which takes few rounds for any links. Chains are
joined to the chains behind them, so their length doubles with every round.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import normalised_identifier
from tidemark.operators.identity import MAX_ROUNDS, IterationLimitReached, connected_components

# Rounds of passing links down before the rest is narrowed down in time.
SETTLE_ROUNDS = 16
# Parts that a stretch of days is cut into at each level.
PARTS = 12
# Digits of a part's number in front of a customer's name.
WIDTH = 9


def dated_links(identifiers: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Links (src, dst, day), src > dst, between holders of one identifier; ``day`` counts from ``first``,
    on which everything seen before takes effect. Each holder is linked to the smallest one of its day, and
    that one to the smallest before it. Only the smallest holders of each day are put in order, so an
    identifier that everybody shares is no large group."""
    held = (
        identifiers.where(F.col("first_seen") <= F.lit(last))
        .select("customer_id", "id_type", normalised_identifier(F.col("id_value")).alias("id_value"), "first_seen")
        .where("customer_id is not null and id_type is not null and id_value is not null")
        .withColumn("day", F.greatest(F.datediff("first_seen", F.lit(first)), F.lit(0)))
        .drop("first_seen")
    )
    identifier = ["id_type", "id_value"]
    per_day = held.groupBy(*identifier, "day").agg(F.min("customer_id").alias("_low"), F.max("customer_id").alias("_high"))
    everyone = Window.partitionBy(*identifier)
    by_day = everyone.orderBy("day")
    smallest = per_day.select(
        *identifier,
        "day",
        F.min("_low").over(by_day).alias("_low"),
        F.min("_low").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        (F.min("_low").over(everyone) < F.max("_high").over(everyone)).alias("_shared"),
    ).where("_shared")
    own = F.col("customer_id") == F.col("_low")
    links = held.join(smallest.hint("rebalance"), [*identifier, "day"])
    return _distinct_links(links.select(F.when(own, F.col("_before")).otherwise(F.col("customer_id")).alias("src"), F.col("_low").alias("dst"), "day"))


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where("src <> dst").groupBy("src", "dst").agg(F.min("day").alias("day"))


def _passed_down(links: DataFrame) -> DataFrame:
    """The links with all but the earliest of each name moved to smaller names, and ``_moved``. A name is
    connected to everything it was linked to before, so a later link can start from any of that."""
    by_day = Window.partitionBy("src").orderBy("day")
    low = F.min("dst").over(by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.min("dst").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    found = links.select("src", "dst", "day", low.alias("_low"), before.alias("_before"))
    own = F.col("dst") == F.col("_low")
    start = F.when(own, F.coalesce("_before", "src")).otherwise(F.col("dst"))
    moved = found.select(start.alias("src"), F.col("_low").alias("dst"), "day", (start != F.col("src")).alias("_moved"))
    return moved.where("src <> dst").groupBy("src", "dst").agg(F.min("day").alias("day"), F.bool_or("_moved").alias("_moved"))


def _skipped_ahead(links: DataFrame) -> DataFrame:
    """The links with names that have ended by a link's day replaced by what they were linked to."""
    ended = links.groupBy(F.col("src").alias("_name")).agg(F.min(F.struct("day", "dst")).alias("_end"))
    skips = F.coalesce(F.col("_end.day") <= F.col("day"), F.lit(False))
    found = links.hint("merge").join(ended.hint("rebalance"), F.col("dst") == F.col("_name"), "left")
    return found.select(
        "src", F.when(skips, F.col("_end.dst")).otherwise(F.col("dst")).alias("dst"), "day", (F.col("_moved") | skips).alias("_moved")
    )


def name_endings(links: DataFrame, n_days: int, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(name, day, successor) for every group name that ends within ``n_days``, from links as
    :func:`dated_links` gives them."""
    links = links.checkpoint()
    for _ in range(SETTLE_ROUNDS):
        links = _skipped_ahead(_passed_down(links)).checkpoint()
        if links.where("_moved").isEmpty():
            return links.select(F.col("src").alias("name"), "day", F.col("dst").alias("successor"))
    return _narrowed_endings(_distinct_links(links), n_days, max_rounds)


def _narrowed_endings(links: DataFrame, n_days: int, max_rounds: int) -> DataFrame:
    """The same as :func:`name_endings`, for any links. The range is cut into a few parts, one search for
    components answers the end of every part, and links are then rewritten to the names in force when
    their part begins. Links inside a group disappear, and the rest go on into smaller parts down to
    single days. A link is repeated at most ``PARTS`` times a level, whatever the length of the range."""
    span = PARTS
    while span < n_days:
        span *= PARTS
    while True:
        width = span // PARTS
        # A link holds from its own part to the last one of its stretch.
        part, last = F.floor(F.col("day") / width), (F.floor(F.col("day") / span) + 1) * PARTS - 1
        held = links.select("src", "dst", F.explode(F.sequence(part, last)).alias("_part"))
        named = [F.concat(F.lpad(F.col("_part").cast("string"), WIDTH, "0"), F.col(c)) for c in ("src", "dst")]
        edges = held.select(F.greatest(*named).alias("src"), F.least(*named).alias("dst")).distinct()
        groups = connected_components(edges, max_rounds).select(
            F.substring("node", 1, WIDTH).cast("long").alias("_part"),
            F.substring("node", WIDTH + 1, 2**31 - 1).alias("_node"),
            F.substring("root", WIDTH + 1, 2**31 - 1).alias("_root"),
        ).where("_node <> _root")
        if width == 1:
            first = F.min(F.struct("_part", "_root")).alias("_end")
            ends = groups.groupBy(F.col("_node").alias("name")).agg(first)
            return ends.select("name", F.col("_end._part").cast("int").alias("day"), F.col("_end._root").alias("successor"))
        # Names in force when a link's part begins are those at the end of the part before.
        before = groups.withColumn("_part", F.col("_part") + 1).checkpoint()
        for end in ("src", "dst"):
            renamed = before.select("_part", F.col("_node").alias(end), "_root")
            links = links.withColumn("_part", part).join(renamed, ["_part", end], "left").withColumn(end, F.coalesce("_root", end))
            links = links.select("src", "dst", "day")
        links, span = _distinct_links(links).checkpoint(), width


def resolved_history(
    identifiers: DataFrame, first: dt.date, last: dt.date, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """One row per customer and unbroken run of days from ``first`` to ``last`` with one resolved id:
    (customer_id, og_customer_id, effective_start_date, effective_end_date), the end NULL where the run
    reaches ``last``. On each day the ids are those of :func:`identity.resolve_identities` as of it.

    Customers without a usable identifier resolve to themselves throughout. Needs a checkpoint
    directory; raises when a round limit is reached.
    """
    if first > last:
        raise ValueError(f"{first} is after {last}")
    ends = name_endings(dated_links(identifiers, first, last), (last - first).days + 1, max_rounds)
    step = F.struct(F.date_add(F.lit(first), F.col("day")).alias("day"), F.col("successor").alias("name"))
    chains = ends.select("name", F.array(step).alias("steps")).checkpoint()
    for _ in range(max_rounds):
        behind = chains.select(F.col("name").alias("_name"), F.col("steps").alias("_more")).hint("rebalance")
        longer = chains.join(behind, F.element_at("steps", -1)["name"] == F.col("_name"), "left").checkpoint()
        if longer.where("_name is not null").isEmpty():
            break
        chains = longer.select("name", F.when(F.col("_name").isNull(), F.col("steps")).otherwise(F.concat("steps", "_more")).alias("steps"))
    else:
        raise IterationLimitReached(f"histories did not end in {max_rounds} rounds")

    customers = identifiers.select("customer_id").where("customer_id is not null").distinct()
    own = F.array(F.struct(F.lit(first).alias("day"), F.col("customer_id").alias("name")))
    steps = F.when(F.col("steps").isNull(), own).otherwise(F.concat(own, "steps"))
    runs = customers.join(chains, F.col("customer_id") == F.col("name"), "left").select("customer_id", steps.alias("steps"))
    run = F.transform(
        "steps",
        lambda s, i: F.struct(
            s["name"].alias("og_customer_id"),
            s["day"].alias("effective_start_date"),
            F.date_sub(F.get("steps", i + 1)["day"], 1).alias("effective_end_date"),
        ),
    )
    # A name that ends on the first day never was in force.
    return runs.select("customer_id", F.inline(run)).where("effective_end_date is null or effective_end_date >= effective_start_date")
