"""Scored linkage of customer accounts from their identifiers, beyond exact shared values.

Each customer becomes a set of tokens: every normalised identifier value (type and value),
plus its alphanumeric pieces with digit runs stripped of leading zeros, so an account
number inside an email address meets the same number on a loyalty card, and differently
formatted phone numbers share their digit groups. Token weights are learned from the data
as inverse document frequency over customers, ``ln(N / customers holding the token)``: a
placeholder shared by many accounts carries almost no evidence, a rare token a lot.

Two accounts are scored by weighted Jaccard similarity of their token sets. Pairs reaching
``threshold`` are found exactly without comparing all pairs, by prefix filtering (Bayardo,
Ma and Srikant, "Scaling Up All Pairs Similarity Search", WWW 2007): tokens are ordered
rarest first, each account indexes only the shortest prefix of its tokens whose remaining
weight is below ``threshold`` times its total, and any pair reaching the threshold must
share a token in both prefixes. Candidate pairs then get their exact overlap by joins.

Accounts with equal token sets, such as all those that hold nothing but one placeholder, are
one class: only its smallest customer is compared with others, and every other member is
linked to that customer. Output therefore grows with the accounts, not with their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import normalised_identifier

DEFAULT_THRESHOLD = 0.5


def identifier_tokens(identifiers: DataFrame) -> DataFrame:
    """Distinct (customer_id, token) of every customer with a usable identifier."""
    rows = identifiers.select(
        "customer_id", "id_type", normalised_identifier(F.col("id_value")).alias("v")
    ).where(F.col("v").isNotNull() & F.col("customer_id").isNotNull())
    whole = rows.select("customer_id", F.concat_ws("=", "id_type", "v").alias("token"))
    piece = F.explode(F.split(F.col("v"), r"[^\p{L}\p{N}]+")).alias("p")
    pieces = rows.select("customer_id", piece).select(
        "customer_id",
        F.when(F.col("p").rlike("^[0-9]+$"), F.regexp_replace("p", "^0+(?=[0-9])", "")).otherwise(F.col("p")).alias("token"),
    ).where(F.length("token") > 0)
    return whole.unionByName(pieces).distinct()


def weighted_tokens(tokens: DataFrame) -> DataFrame:
    """(customer_id, token, df, w): tokens with their customer count and learned weight.
    Tokens every customer holds carry no evidence and are left out."""
    n = tokens.select("customer_id").distinct().count()
    df = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    return (
        tokens.join(df, "token", "inner")
        .withColumn("w", F.log(F.lit(float(max(n, 1))) / F.col("df")))
        .where(F.col("w") > 0)
    )


def learned_identity_linkage(identifiers: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs (customer_a < customer_b) whose weighted Jaccard similarity reaches
    ``threshold``, with the similarity, the shared weight, the number of shared tokens and
    whether they share an exact identifier value. Of accounts with equal tokens the smallest
    stands for all: the others are paired with it alone."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    weighted = weighted_tokens(identifier_tokens(identifiers))
    sets = weighted.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("token")).alias("tokens"),
        F.sum("w").alias("total"),
        F.max(F.col("token").contains("=")).alias("exact_shared"),
    )
    classes = sets.groupBy("tokens").agg(F.min("customer_id").alias("customer_a"))
    twins = (
        sets.join(classes.hint("rebalance"), "tokens")
        .where(F.col("customer_id") > F.col("customer_a"))
        .select(
            "customer_a",
            F.col("customer_id").alias("customer_b"),
            F.lit(1.0).alias("similarity"),
            F.col("total").alias("shared_weight"),
            F.size("tokens").cast("bigint").alias("n_shared_tokens"),
            "exact_shared",
        )
    )
    tw = weighted.join(classes.select(F.col("customer_a").alias("customer_id")), "customer_id", "left_semi")
    per_customer = Window.partitionBy("customer_id")
    rarest_first = per_customer.orderBy(F.col("df").asc(), F.col("token").asc())
    ranked = tw.select(
        "customer_id",
        "token",
        "w",
        F.sum("w").over(per_customer).alias("total"),
        F.coalesce(
            F.sum("w").over(rarest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        ).alias("before"),
    )
    totals = ranked.select("customer_id", "total").distinct()
    # A token is in the prefix while the weight from it onwards reaches threshold * total.
    prefix = ranked.where(F.col("total") - F.col("before") >= F.lit(threshold) * F.col("total") - F.lit(1e-12))
    a = prefix.select(F.col("customer_id").alias("customer_a"), "token")
    b = prefix.select(F.col("customer_id").alias("customer_b"), "token")
    candidates = a.join(b, "token", "inner").where(F.col("customer_a") < F.col("customer_b")).select(
        "customer_a", "customer_b"
    ).distinct()
    ta = tw.select(F.col("customer_id").alias("customer_a"), "token", "w")
    tb = tw.select(F.col("customer_id").alias("customer_b"), "token")
    shared = (
        candidates.join(ta, "customer_a", "inner")
        .join(tb, ["customer_b", "token"], "inner")
        .groupBy("customer_a", "customer_b")
        .agg(
            F.sum("w").alias("shared_weight"),
            F.count(F.lit(1)).alias("n_shared_tokens"),
            F.max(F.col("token").contains("=")).alias("exact_shared"),
        )
    )
    wa = totals.select(F.col("customer_id").alias("customer_a"), F.col("total").alias("_wa"))
    wb = totals.select(F.col("customer_id").alias("customer_b"), F.col("total").alias("_wb"))
    scored = shared.join(wa, "customer_a").join(wb, "customer_b").withColumn(
        "similarity", F.col("shared_weight") / (F.col("_wa") + F.col("_wb") - F.col("shared_weight"))
    )
    return scored.where(F.col("similarity") >= F.lit(threshold) - F.lit(1e-12)).select(
        "customer_a", "customer_b", "similarity", "shared_weight", "n_shared_tokens", "exact_shared"
    ).unionByName(twins)
