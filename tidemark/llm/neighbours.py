"""Nearest neighbours by cosine, found with randomly rotated one-bit codes.

Every vector is scaled to length one, rotated at random into a longer space and stored as the signs
of its coordinates, with one correction scalar: the cosine between the rotated vector and its signs.
The inner product of a query with the signs, divided by that scalar, estimates the cosine of query
and vector without bias. Its error has a known spread, so a vector is compared exactly only if its
estimate and ``ERROR_WIDTH`` times that spread could still reach the query's best matches so far.

Every code is compared with every query: neither codes nor queries are left out. Queries go to the
tasks in passes of bounded size, and the vectors never leave the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import staged
from tidemark.llm.vectors import finite, matrix

# Signs stored for a vector of up to as many dimensions; more signs estimate more closely.
CODE_BITS = 256
# Standard deviations by which an estimate may miss: 0.1 % of all neighbours lie beyond three.
ERROR_WIDTH = 3.0
# Bytes of query vectors that one pass sends to every task.
PASS_BYTES = 16 << 20
# Queries that a task compares with a batch of codes at once.
QUERY_CHUNK = 1024
SEED = 20240301

NEIGHBOURS = "query_id long, vec_id long, score double"


def rotation(dims: int) -> np.ndarray:
    """Random matrix with orthonormal columns from ``dims`` to the code's space."""
    bits = -(-max(dims, CODE_BITS) // 8) * 8
    square, triangle = np.linalg.qr(np.random.default_rng(SEED).standard_normal((bits, dims)))
    return square * np.sign(np.diag(triangle))


def _encode(dims: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dims)
        for batch in batches:
            x = matrix(batch.column("embedding"), dims)
            turned = x / np.linalg.norm(x, axis=1, keepdims=True) @ turn.T
            codes = np.packbits(turned >= 0, axis=1)
            aligned = np.abs(turned).sum(1) / np.sqrt(turned.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(aligned)],
                [*batch.schema.names, "code", "aligned"],
            )

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) with an id and a finite vector other than zero; of rows that repeat
    an id, the one with the smallest vector."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0)
    )
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def encoded(vectors: DataFrame, dims: int, k: int) -> DataFrame:
    """The index: (vec_id, embedding, code, aligned). Of equal vectors only the first k + 1 ids can
    be among anyone's ``k`` nearest, because ties go to the smaller id; the others are no rows."""
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = vectors.withColumn("_place", place).where(F.col("_place") <= k + 1).drop("_place")
    schema = f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, code binary, aligned double"
    return staged(first.mapInArrow(_encode(dims), schema), "codes")


class Search:
    """The best matches so far of one pass of queries, in one task."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.sqrt((vectors * vectors).sum(1))
        turn = rotation(vectors.shape[1])
        self.turned = (vectors / self.norms[:, None] @ turn.T).astype(np.float32)
        self.found = np.full((len(ids), k), -1, np.int64)
        self.scores = np.full((len(ids), k), -np.inf)

    def compare(self, rows: slice, at: np.ndarray, to: np.ndarray, ids: np.ndarray, x: np.ndarray, norms: np.ndarray) -> None:
        """Exact cosines of the queries ``at`` of ``rows`` with the vectors ``to``."""
        q = at + rows.start
        other = self.ids[q] != ids[to]
        q, to = q[other], to[other]
        score = np.empty(len(q))
        for i in range(0, len(q), 1 << 16):
            part = slice(i, i + (1 << 16))
            score[part] = (self.vectors[q[part]] * x[to[part]]).sum(1) / (self.norms[q[part]] * norms[to[part]])
        changed = np.unique(q)
        q = np.concatenate([q, np.repeat(changed, self.k)])
        found = np.concatenate([ids[to], self.found[changed].ravel()])
        score = np.concatenate([score, self.scores[changed].ravel()])
        order = np.lexsort((found, -score, q))
        q, found, score = q[order], found[order], score[order]
        again = np.zeros(len(q), bool)
        again[1:] = (q[1:] == q[:-1]) & (found[1:] == found[:-1]) & (found[1:] >= 0)
        q, found, score = q[~again], found[~again], score[~again]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        best = rank < self.k
        self.found[q[best], rank[best]] = found[best]
        self.scores[q[best], rank[best]] = score[best]

    def see(self, ids: np.ndarray, x: np.ndarray, codes: np.ndarray, aligned: np.ndarray) -> None:
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        bits = signs.shape[1]
        signs /= (np.sqrt(bits) * aligned)[:, None].astype(np.float32)
        slack = (ERROR_WIDTH * np.sqrt(np.maximum(1 - aligned**2, 0) / (bits - 1)) / aligned).astype(np.float32)
        norms = np.sqrt((x * x).sum(1))
        for start in range(0, len(self.ids), QUERY_CHUNK):
            rows = slice(start, min(start + QUERY_CHUNK, len(self.ids)))
            estimate = self.turned[rows] @ signs.T
            if np.isinf(self.scores[rows, -1]).any():
                # No bound yet: the vectors that look nearest give one.
                few = min(self.k + 1, len(ids))
                near = np.argpartition(-estimate, few - 1, axis=1)[:, :few]
                self.compare(rows, np.repeat(np.arange(len(near)), few), near.ravel(), ids, x, norms)
            bound = np.maximum(self.scores[rows, -1], -2).astype(np.float32)[:, None]
            self.compare(rows, *np.nonzero(estimate + slack >= bound - 1e-5), ids, x, norms)


def _search(queries: Broadcast, dims: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*queries.value, k)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            search.see(batch.column("vec_id").to_numpy(), matrix(batch.column("embedding"), dims), codes, batch.column("aligned").to_numpy())
        at, rank = np.nonzero(search.found >= 0)
        columns = [search.ids[at], search.found[at, rank], search.scores[at, rank]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``is_query`` names: (query_id, rank, vec_id,
    score), by falling cosine, ties by vec_id.

    ``vectors`` holds vec_id and embedding. Rows without an id and vectors that are null, zero or
    not finite take no part; shorter vectors count as if zeros followed. Codes may miss a neighbour
    with a chance of about 0.1 %; every score is exact.
    """
    spark = vectors.sparkSession
    rows = staged(usable(vectors), "vectors")
    queries = rows.where(is_query)
    dims = rows.agg(F.max(F.size("embedding"))).first()[0]
    if dims is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = encoded(rows, dims, k)
    passes = -(-queries.count() * dims * 8 // PASS_BYTES)
    found = spark.createDataFrame([], NEIGHBOURS)
    for i in range(passes):
        chosen = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow()
        if chosen.num_rows:
            ids = chosen.column("vec_id").to_numpy()
            sent = spark.sparkContext.broadcast((ids, matrix(chosen.column("embedding").combine_chunks(), dims)))
            found = found.unionByName(index.mapInArrow(_search(sent, dims, k), NEIGHBOURS))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every fiftieth vector."""
    return nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
