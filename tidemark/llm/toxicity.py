"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities, not words: how many words belong to an insult lexicon, how close
those stand to a second-person pronoun, and the rates of capitals, punctuation and obfuscated
words. The lexicon is learned from the labelled rows: words that toxic texts hold far more
often. Boosted trees rank the texts, and isotonic regression on rows that the trees did not see
turns ranks into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bytewords import ALNUM, UPPER, Block, blocks, words
from tidemark.llm.staging import discard, staged

# Labelled rows that the model is fitted on, and share of them kept for calibration.
LABELLED_ROWS = 20_000
CALIBRATION_SHARE = 0.3
# A lexicon word occurs in toxic texts this many times as often as in others.
LIFT = 5.0
# Standard deviations by which its toxic texts exceed what chance would give.
SURPRISE = 4.0
LEXICON_WORDS = 500
THRESHOLD = 0.3

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
# Words this near to a pronoun count as addressed to the reader.
NEAR = 5

FEATURES = ["hits", "density", "addressed", "capitals", "punctuation", "symbols", "obfuscated", "words"]

_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Signs that stand in for letters inside a word.
_MASKS = np.isin(np.arange(256), np.frombuffer(b"*@$!#%_.", np.uint8))


def _hashes(terms: list[str]) -> np.ndarray:
    batch = next(blocks(pa.array([" ".join(terms) or "-"])))
    return np.unique(words(batch, ALNUM).hash)


def block_features(block: Block, lexicon: np.ndarray, pronouns: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text has zeros."""
    n_texts = len(block.bounds) - 1
    data = block.data
    w = words(block, ALNUM)
    per_text = lambda mask, text: np.bincount(text[mask], minlength=n_texts).astype(float)
    n_words = np.maximum(np.bincount(w.text, minlength=n_texts), 1).astype(float)

    hit = np.isin(w.hash, lexicon)
    spoken = np.flatnonzero(np.isin(w.hash, pronouns))
    near = np.zeros(len(hit), bool)
    if len(spoken):
        at = np.flatnonzero(hit)
        after = np.searchsorted(spoken, at)
        for side in (np.minimum(after, len(spoken) - 1), np.maximum(after - 1, 0)):
            near[at] |= (np.abs(spoken[side] - at) <= NEAR) & (w.text[spoken[side]] == w.text[at])

    def rate(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return (total[block.bounds[1:]] - total[block.bounds[:-1]]) / np.maximum(np.diff(block.bounds), 1)

    sign = ~(ALNUM | _SPACE)[data]
    # Letters, then a sign or digit, then letters again, without a space: "id1ot", "i*iot".
    letter = (ALNUM & ~_DIGIT)[data]
    inner = np.zeros(len(data), bool)
    if len(data) > 2:
        inner[1:-1] = (_DIGIT | _MASKS)[data[1:-1]] & letter[:-2] & letter[2:]
    hits = per_text(hit, w.text)
    return np.column_stack(
        [np.log1p(hits), hits / n_words, per_text(near, w.text) / n_words, rate(UPPER[data]), rate(sign),
         rate(sign & ~np.isin(data, np.frombuffer(b".,", np.uint8))), rate(inner), np.log(n_words)]
    )


def with_features(documents: DataFrame, lexicon: list[str]) -> DataFrame:
    """(doc_id, features array<double>) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pronouns = _hashes(lexicon), _hashes(SECOND_PERSON)
        for batch in batches:
            rows = [block_features(b, known, pronouns) for b in blocks(batch.column(1))]
            values = np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "features"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<double>")


def learned_lexicon(labelled: DataFrame, lift: float = LIFT, most: int = LEXICON_WORDS) -> list[str]:
    """Words that toxic texts of ``labelled`` (text, toxic) hold at least ``lift`` times as often
    as other texts, too often for chance, and in one of 200 of them at least."""
    n = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad"), F.count(F.lit(1)).alias("all")).first()
    bad, good = n["bad"], n["all"] - n["bad"]
    terms = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    counts = (
        labelled.select("toxic", F.explode(terms).alias("word"))
        .where("length(word) > 2")
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
        .where(F.col("bad") >= max(3, bad / 200))
    )
    ratio = (F.col("bad") / max(bad, 1)) / ((F.col("n") - F.col("bad") + 1) / (good + 1))
    expected = F.col("n") * (bad / max(n["all"], 1))
    counts = counts.where((ratio >= lift) & (F.col("bad") - expected >= SURPRISE * F.sqrt(expected)))
    return [r["word"] for r in counts.orderBy(F.desc(ratio), "word").limit(most).collect()]


def score_toxicity(documents: DataFrame, labels: DataFrame, training: Column, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """(doc_id, score double) for every row of ``documents`` (doc_id, text): the probability that
    the text is labelled toxic.

    The model learns from ``labels`` (doc_id, toxic) of at most ``labelled_rows`` documents for
    which ``training`` holds, chosen by hash. Rows with a null label are not used; a null text
    counts as empty and gets the score of one. Where the labels hold only one class, or none,
    every score is the share of toxic labels (0 without labels). Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.where(training).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    labelled = staged(docs.join(chosen, "doc_id"), "labelled")
    lexicon = learned_lexicon(labelled)
    sample = with_features(labelled, lexicon).join(chosen, "doc_id")
    sample = sample.select(
        array_to_vector("features").alias("features"),
        F.col("toxic").cast("double").alias("label"),
        (F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(100)) < 100 * CALIBRATION_SHARE).alias("aside"),
    )
    sample = staged(sample.coalesce(4), "features")
    discard(labelled)
    seen = {(r["aside"], r["label"]) for r in sample.select("aside", "label").distinct().collect()}
    if len(seen) < 4:
        share = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        return docs.select("doc_id", F.lit(float(share)).alias("score"))
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, maxBins=64, minInstancesPerNode=10, seed=7).fit(sample.where("not aside"))

    def ranked(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("rank", vector_to_array("probability")[1])

    steps = IsotonicRegression(featuresCol="rank", labelCol="label", predictionCol="score").fit(ranked(sample.where("aside")).select("rank", "label"))
    discard(sample)
    vectors = with_features(docs, lexicon).select("doc_id", array_to_vector("features").alias("features"))
    return steps.transform(ranked(vectors).select("doc_id", "rank")).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by the checksum of their id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every row of ``documents``; ``held_out`` rows took no part in learning."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_toxicity(documents, labels, ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
