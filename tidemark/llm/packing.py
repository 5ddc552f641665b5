"""Batches of texts of similar length, with the least padding that a number of buckets allows.

Every text in a batch is padded to its bucket's length. Dynamic programming over the histogram
of all lengths chooses the bucket boundaries that minimise total padding. Inside a bucket, texts
form batches whose padded size stays within a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.staging import staged

BUCKETS = 16
BATCH_TOKENS = 65_536
# Lengths are rounded up to a multiple that suits the hardware; it also bounds the histogram.
MULTIPLE = 8
# Texts that are put into batches by one sort.
ROWS_TOGETHER = 20_000


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bucket lengths, ascending, that pad ``counts`` texts of ``lengths`` least.

    ``lengths`` are distinct and ascending. With prefix sums C of counts and S of tokens, a
    bucket over (i, j] pads ``L[j] * (C[j] - C[i]) - (S[j] - S[i])``, so the best start i of each
    bucket comes from a lower envelope of lines with slope -C[i], which only moves forward.
    """
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    c = [0, *np.cumsum(counts).tolist()]
    s = [0, *np.cumsum(lengths * counts).tolist()]
    size = [0, *lengths.tolist()]
    cost = [size[j] * c[j] - s[j] for j in range(n + 1)]
    starts = []
    for k in range(1, buckets):
        hull: list[int] = []
        best, start, head = [0] * (n + 1), [0] * (n + 1), 0
        level = [cost[i] + s[i] for i in range(n + 1)]
        for j in range(k + 1, n + 1):
            i = j - 1
            while len(hull) - head >= 2:
                a, b = hull[-2], hull[-1]
                if (level[b] - level[a]) * (c[i] - c[b]) < (level[i] - level[b]) * (c[b] - c[a]):
                    break
                hull.pop()
            hull.append(i)
            x = size[j]
            while len(hull) - head >= 2 and level[hull[head + 1]] - x * c[hull[head + 1]] <= level[hull[head]] - x * c[hull[head]]:
                head += 1
            start[j] = hull[head]
            best[j] = level[hull[head]] - x * c[hull[head]] + x * c[j] - s[j]
        cost = best
        starts.append(start)
    ends, j = [], n
    for start in reversed(starts):
        ends.append(size[j])
        j = start[j]
    return [int(x) for x in [*ends, size[j]][::-1] if x]


def packed(lengths: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, multiple: int = MULTIPLE) -> DataFrame:
    """(doc_id, n_tokens, bucket, padded_length, batch, place) for every row of ``lengths``
    (doc_id, n_tokens).

    A batch is named by its bucket, part and number, and holds the most texts whose padded sizes
    fit ``batch_tokens``; one text that is longer than that is a batch of its own. A null length
    counts as 0, and empty texts are padded like others. Large buckets are split into parts by
    hash, each with at most one batch that is not full. Rows repeating a doc_id are placed one by
    one. Other columns are ignored.
    """
    spark = lengths.sparkSession
    rows = lengths.select("doc_id", F.greatest(F.coalesce("n_tokens", F.lit(0)), F.lit(0)).cast("long").alias("n_tokens"))
    rounded = F.greatest(F.ceil(F.col("n_tokens") / multiple), F.lit(1)) * multiple
    histogram = rows.groupBy(rounded.alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy("length").toPandas()
    if histogram.empty:
        histogram.loc[0] = [multiple, 0]
    length, n = histogram["length"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64)
    ends = best_boundaries(length, n, buckets)
    held = np.add.reduceat(n, np.searchsorted(length, [0, *ends[:-1]], "right"))
    table = spark.createDataFrame(
        [(k, end, max(1, batch_tokens // end), int(-(-m // ROWS_TOGETHER)) or 1) for k, (end, m) in enumerate(zip(ends, held))],
        "bucket int, padded_length long, per_batch long, parts int",
    )
    bucket = F.lit(0)
    for end in ends[:-1]:
        bucket = bucket + (F.col("n_tokens") > end).cast("int")
    placed = rows.withColumn("bucket", bucket).join(F.broadcast(table), "bucket")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.col("parts")))
    order = Window.partitionBy("bucket", "part").orderBy("n_tokens", F.xxhash64("doc_id"), "doc_id")
    at = F.row_number().over(order) - 1
    return placed.withColumn("at", at).select(
        "doc_id",
        "n_tokens",
        "bucket",
        "padded_length",
        F.concat_ws("-", "bucket", "part", F.floor(F.col("at") / F.col("per_batch"))).alias("batch"),
        (F.col("at") % F.col("per_batch")).cast("int").alias("place"),
    )


def token_lengths(documents: DataFrame) -> DataFrame:
    """(doc_id, n_tokens): words and signs of each text, a measure that needs no vocabulary."""
    n = F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))
    return documents.select("doc_id", F.coalesce(n, F.lit(0)).alias("n_tokens"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Bucket, batch and place of every row of ``documents``."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return packed(staged(token_lengths(documents), "lengths"))
