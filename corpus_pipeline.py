"""From raw documents to padded training batches.

Each stage works on what the one before it kept: toxic documents go, one document of each
near-duplicate class stays, repeated passages are cut out of the texts, documents that give
away benchmark items go, and the rest is packed into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.ngram_join import near_duplicates
from tidemark.llm.packing import packed, token_lengths
from tidemark.llm.repeats import cut_text, repeated_spans
from tidemark.llm.staging import staged
from tidemark.llm.templates import leaked_items
from tidemark.llm.toxicity import THRESHOLD, held_out, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scores = score_toxicity(docs, labels, ~held_out())
    return docs.join(scores.where(F.col("score") >= THRESHOLD).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates (five-word shingles,
    similarity 0.8), and every document without a duplicate. Rows repeating a doc_id are one
    document and stay together."""
    classes = near_duplicates(docs, size=5, percent=80)
    return docs.join(classes.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus; a document of which
    nothing is left goes."""
    found = docs.alias("d").join(repeated_spans(docs).alias("r"), "doc_id", "left")
    whole = F.col("r.span").isNull()
    # The document's own columns stay apart from the new ones, whatever their names.
    cut = found.select(
        F.struct("d.*").alias("document"),
        whole.alias("whole"),
        F.when(whole, F.col("d.text")).otherwise(cut_text("d.text", "r.span")).alias("text"),
    ).where("whole or trim(text) <> ''")
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return cut.select([new.get(f.name, F.col("document")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that give no benchmark item away."""
    leaks = leaked_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Bucket, batch and place of each document."""
    return packed(staged(token_lengths(docs), "lengths"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name)
    return docs
