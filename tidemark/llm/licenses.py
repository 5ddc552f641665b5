"""Licence notices in texts, by an exact containment join with notice templates.

A window of a text matches a template when it holds at least 90 % of the template's distinct
words. The join is exact and compares few windows: words are ordered by how many documents hold
them, rarest first, and a match must share one of the template's first words (prefix filter), be
long enough (length filter), and have enough words left from there on both sides (positional
filter). Everything runs as column expressions, joins and aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.quality import let
from tidemark.llm.staging import staged

# Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices as they are usually written, as words.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3"),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc0", "released under the cc0 1 0 universal public domain dedication"),
    ("public-domain", "free and unencumbered software released into the public domain"),
    ("proprietary", "all rights reserved no part may be reproduced without permission"),
]

CONTAINED_PERCENT = 90
# Words in a window; windows overlap by half, so every notice up to that half lies in one.
WINDOW = 48
# Words by which a notice may be longer than its template where two templates claim one window.
EXTRA_WORDS = (0, 1, 2, 4, 8, 16, 32)

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def needed(n: int) -> int:
    return -(-CONTAINED_PERCENT * n // 100)


def split_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _BETWEEN), "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Indexes of the words at which ``phrase`` starts. Texts that lack one of its words skip the
    search."""
    terms = phrase.split()
    here = lambda i: reduce(lambda a, b: a & b, [F.get(words, i + k) == t for k, t in enumerate(terms)])
    at = F.filter(F.transform(words, lambda w, i: F.when(w == terms[0], i)), lambda i: i.isNotNull())
    found = F.filter(at, lambda i: F.coalesce(here(i), F.lit(False)))
    all_there = reduce(lambda a, b: a & b, [F.array_contains(words, t) for t in terms])
    return F.when(all_there, found).otherwise(F.array().cast("array<int>"))


def scanned(documents: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """One row per document: word count, phrase places, template words held, and the text's
    windows if those words could fill a template."""
    text = F.coalesce("text", F.lit(""))
    vocabulary = sorted({w for _, t in templates for w in t.split()})
    sets = [sorted(set(t.split())) for _, t in templates]
    literal = lambda terms: F.array(*[F.lit(t) for t in terms])

    def windows(words: Column, held: Column) -> Column:
        enough = reduce(lambda a, b: a | b, [F.size(F.array_intersect(held, literal(s))) >= needed(len(s)) for s in sets])
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW // 2 - 1, F.lit(0)), F.lit(WINDOW // 2))
        cut = F.transform(starts, lambda i: F.slice(words, i + 1, WINDOW))
        return F.when(enough, cut)

    row = let(
        split_words(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            *[phrase_places(w, p).alias(f"places_{k}") for k, p in enumerate(PHRASES)],
            let(F.array_intersect(w, literal(vocabulary)), lambda held: F.struct(held.alias("held"), windows(w, held).alias("windows"))).alias("h"),
        ),
    )
    return documents.select("doc_id", F.xxhash64("doc_id", text).alias("row"), row.alias("r")).select("doc_id", "row", "r.*").select("*", "h.*").drop("h")


def matches(spark: SparkSession, scan: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """(row, label, share) of every window and template where the window holds enough of the
    template, except where another template explains the same words better: it shares more words
    with the window, or as many and lacks fewer. A template that has a place of its own in the
    window, where no other explains the words better, is kept."""
    counts = scan.select(F.explode("held").alias("word")).groupBy("word").count().orderBy("count", "word").collect()
    order = [r["word"] for r in counts]
    order += sorted({w for _, t in templates for w in t.split()} - set(order))
    rank = {w: k for k, w in enumerate(order)}
    by_rank = lambda words: sorted(set(words.split()), key=rank.get)
    listed = [(k, label, by_rank(t), needed(len(set(t.split())))) for k, (label, t) in enumerate(templates)]
    known = spark.createDataFrame(listed, "template int, label string, terms array<string>, need int")
    prefixes = known.select("*", F.posexplode(F.slice("terms", F.lit(1), F.size("terms") - F.col("need") + 1)).alias("i", "word"))

    ordered = F.array(*[F.lit(w) for w in order])
    blocks = (
        scan.where("windows is not null")
        .select("row", F.posexplode("windows").alias("block", "words"))
        .withColumn("held", F.array_intersect("words", ordered))
        .withColumn("held", F.transform(F.array_sort(F.transform("held", lambda w: F.array_position(ordered, w))), lambda k: F.get(ordered, k - 1)))
    )
    common = F.array_intersect("held", "terms")
    found = (
        blocks.select("*", F.size("held").alias("m"), F.posexplode("held").alias("j", "word"))
        .join(F.broadcast(prefixes), "word")
        .where("m >= need and size(terms) - i >= need and m - j >= need")
        .select("row", "block", "template", "label", "need", "terms", "words", common.alias("common"))
        .where(F.size("common") >= F.col("need"))
        .distinct()
    )
    best = found.groupBy("row", "block", "words").agg(F.collect_set(F.struct("label", "common", "terms", "need", F.size("terms").alias("size"))).alias("all"))
    shared = lambda words, x: F.size(F.array_intersect(words, x["terms"]))
    better = lambda x: lambda y: (F.size(F.array_except(x["common"], y["common"])) == 0) & ((F.size(y["common"]) > F.size(x["common"])) | (y["size"] < x["size"]))

    def better_at(x: Column, start: Column, length: Column) -> Column:
        """Whether a template explains the words from ``start`` on better than x, with as many words
        on both sides as it is longer."""

        def check(y: Column) -> Column:
            more = F.greatest(y["size"] - x["size"], F.lit(0))
            begin = F.greatest(start - more, F.lit(0))
            near = F.slice("words", begin + 1, start + length + more - begin)
            return (shared(near, y) > shared(near, x)) | ((shared(near, y) == shared(near, x)) & (y["size"] < x["size"]))

        return F.exists(F.filter("all", better(x)), check)

    def own_place(x: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains(x["terms"], F.get("words", i)))
        holds = lambda i, n: shared(F.slice("words", i + 1, n), x) >= x["need"]
        lengths = F.transform(F.array(*map(F.lit, EXTRA_WORDS)), lambda n: n + x["size"])
        return F.exists(starts, lambda i: F.exists(lengths, lambda n: holds(i, n) & ~better_at(x, i, n)))

    kept = F.filter("all", lambda x: ~F.exists("all", better(x)) | own_place(x))
    return best.select("row", F.explode(kept).alias("x")).select("row", "x.label", (F.size("x.common") / F.col("x.size")).alias("share"))


def licence_notices(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Word count, phrase places and licence labels of every document.

    ``n_base`` counts the places of ``PHRASES``, ``first_word`` and ``last_word`` are the smallest
    and largest word index at which one starts (null without any). ``labels`` adds the templates'
    labels to those of the phrases; ``score`` is the largest share of a template that a window
    holds, 1 where a phrase stands and 0 where nothing does. A null text is empty. Rows repeating
    both doc_id and text have equal results. Other columns are ignored.
    """
    scan = staged(scanned(documents, templates), "scan")
    labelled = matches(documents.sparkSession, scan, templates).groupBy("row").agg(F.collect_set("label").alias("found"), F.max("share").alias("share"))
    places = [F.col(f"places_{k}") for k in range(len(PHRASES))]
    every = F.concat(*places)
    base = F.array_compact(F.array(*[F.when(F.size(p) > 0, F.lit(label)) for p, label in zip(places, PHRASES.values())]))
    none = F.array().cast("array<string>")
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return scan.join(labelled, "row", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"),
        F.array_max(every).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.coalesce("found", none))).alias("labels"),
        F.when(F.size(every) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in every row of ``documents``."""
    return licence_notices(spark.read.parquet(f"{tables}/documents.parquet"))
