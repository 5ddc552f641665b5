"""Document quality by weak supervision: rules vote or abstain, and their votes are weighed.

No rule decides alone. Each votes for or against a text or abstains; expectation maximisation
estimates from the votes of the whole corpus how often each rule is right, and a text is judged
by the posterior probability that it is good (Dawid and Skene, 1979). Everything runs as column
expressions and aggregations: the corpus is read once, and the estimation reads only the table
of vote patterns, of which there are at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import staged

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Rounds of estimation, and the change of the log odds below which it ends earlier.
ROUNDS = 40
SETTLED = 1e-3
# Where estimation starts: the share of good texts, and the chance that a rule votes for a good
# one and against a bad one. Bad texts are bad in different ways, so each rule misses most of them.
PRIOR, ACCURACY = 0.8, (0.995, 0.2)

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in a is that it for on with as was be are der die das und ist von den zu ein eine mit nicht im "
    "le la les des et est un une que qui dans pour du el los las y en de es por con para no se"
).split()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """Words inside a window of three words that the text holds twice or more.

    Windows are compared by 64-bit hash. Sorting puts equal ones side by side; the places of
    those then cover at most three words each, less where they overlap.
    """

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(s: Column) -> Column:
            beside = lambda i: F.get(s, i)["h"]
            return F.array_sort(
                F.transform(
                    F.filter(s, lambda x, i: F.coalesce(x["h"] == beside(i - 1), F.lit(False)) | F.coalesce(x["h"] == beside(i + 1), F.lit(False))),
                    lambda x: x["i"],
                )
            )

        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        step = lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"))
        return F.aggregate(let(placed, again), start, step, lambda acc: acc["n"])

    n = F.size(words)
    triples = F.arrays_zip(F.slice(words, 1, n - 2), F.slice(words, 2, n - 2), F.slice(words, 3, n - 2))
    hashes = F.transform(triples, lambda t: F.xxhash64(t["0"], t["1"], t["2"]))
    count = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(n < 4, 0).otherwise(count)


def measures(documents: DataFrame) -> DataFrame:
    """Counts per document that the rules read. A null text has none of anything."""
    text = F.coalesce("text", F.lit(""))
    without = lambda signs: F.length(F.translate(text, signs, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
    about_words = let(
        split_words(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(FUNCTION_WORDS))).alias("n_function"),
        ),
    )
    about_lines = let(
        lines,
        lambda l: F.struct(
            F.size(l).alias("n_lines"),
            (F.size(l) - F.size(F.array_distinct(l))).alias("n_dup_lines"),
        ),
    )
    return documents.select(
        "doc_id",
        about_words.alias("w"),
        about_lines.alias("l"),
        without(" \t\n\x0b\f\r").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).alias("n_symbols"),
        (F.length(text) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("n_capitals"),
        (F.length(text) - without("!?")).alias("n_shouts"),
    ).select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_capitals", "n_shouts")


def vote(good: Column, bad: Column) -> Column:
    """1 for, 0 against, null to abstain."""
    return F.when(bad, 0).when(good, 1)


def rules() -> dict[str, Column]:
    """The voting rules over the columns of ``measures``."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    share = lambda column, of: F.col(column) / of
    length = F.col("word_chars") / words
    return {
        "symbols": vote(share("n_symbols", chars) < 0.005, share("n_symbols", chars) > 0.05),
        "repeats": vote(share("n_repeat_words", words) < 0.1, share("n_repeat_words", words) > 0.3),
        "lines": vote((F.col("n_dup_lines") == 0) & (F.col("n_lines") > 1), share("n_dup_lines", F.greatest("n_lines", F.lit(1))) > 0.25),
        "capitals": vote(share("n_capitals", chars) < 0.08, share("n_capitals", chars) > 0.3),
        "shouts": vote(share("n_shouts", words) < 0.02, share("n_shouts", words) > 0.2),
        "word_length": vote(length.between(3.5, 8.5), ~length.between(2.5, 12)),
        "function_words": vote(share("n_function", words) > 0.12, share("n_function", words) < 0.03),
        "size": vote(F.col("n_words") >= 2 * MIN_WORDS, F.col("n_words") < MIN_WORDS),
    }


def log_odds(names: list[str], prior: float, right: dict[str, tuple[float, float]]) -> Column:
    """Log odds that a text is good. ``right``: per rule, the chance of a vote for good texts and
    of a vote against bad ones, among those it votes on."""
    total = F.lit(math.log(prior / (1 - prior)))
    for name in names:
        up, down = right[name]
        weight = F.when(F.col(name) == 1, math.log(up / (1 - down))).when(F.col(name) == 0, math.log((1 - up) / down))
        total = total + F.coalesce(weight, F.lit(0.0))
    return total


def probability(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def estimate(patterns: DataFrame, names: list[str]) -> tuple[float, dict[str, tuple[float, float]]]:
    """Prior and rule accuracies that best explain ``patterns`` (votes and their count n)."""
    prior, right = PRIOR, {name: ACCURACY for name in names}
    # Few votes leave a rate near where it started.
    bounded = lambda part, whole, start: min(0.999, max(0.001, (part + 2 * start) / (whole + 2)))
    for _ in range(ROUNDS):
        good = F.col("n") * F.col("p")
        bad = F.col("n") * (1 - F.col("p"))
        sums = [F.sum(good).alias("good"), F.sum("n").alias("all")]
        for name in names:
            for vote_, kind, mass in ((1, "up", good), (0, "down", bad)):
                sums.append(F.sum(F.when(F.col(name) == vote_, mass)).alias(f"{name}_{kind}"))
                sums.append(F.sum(F.when(F.col(name).isNotNull(), mass)).alias(f"{name}_{kind}_of"))
        found = patterns.withColumn("p", probability(log_odds(names, prior, right))).agg(*sums).first().asDict()
        if not found["all"]:
            break
        old = [prior, *(x for pair in right.values() for x in pair)]
        prior = bounded(found["good"], found["all"], PRIOR)
        rates = {
            name: [bounded(found[f"{name}_{k}"] or 0, found[f"{name}_{k}_of"] or 0, start) for k, start in zip(("up", "down"), ACCURACY)]
            for name in names
        }
        # No rule votes against good texts more often than against bad ones, which keeps "good"
        # the good side.
        right = {name: (max(0.5, up), max(down, 1 - max(0.5, up))) for name, (up, down) in rates.items()}
        new = [prior, *(x for pair in right.values() for x in pair)]
        if max(abs(math.log(a / (1 - a)) - math.log(b / (1 - b))) for a, b in zip(old, new)) < SETTLED:
            break
    return prior, right


def judged(documents: DataFrame) -> DataFrame:
    """Measures, votes, posterior ``quality`` and the verdict ``kept`` for every document.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of the words in
    repeated windows; they are never kept. An empty or null text fails. Rows repeating a doc_id
    are judged one by one. Other columns are ignored.
    """
    votes = rules()
    names = list(votes)
    rows = staged(measures(documents).withColumns({name: v.cast("tinyint") for name, v in votes.items()}), "votes")
    patterns = staged(rows.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "patterns")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    quality = probability(log_odds(names, *estimate(patterns, names)))
    return rows.withColumns({"base_failed": failed, "quality": quality}).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every row of ``documents``."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", *[F.col(c).cast("long").alias(c) for c in counts], "base_failed", "kept", "quality"
    )
