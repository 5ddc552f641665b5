"""Whitening of embeddings: their leading principal components, each scaled to variance one.

The work on rows is two passes of sums over the distinct vectors; what comes back is one matrix of
dimensions by dimensions. Its leading eigenvectors are found with the FEAST method: solves with the
covariance, shifted to points on a circle around the wanted eigenvalues, add up to a projector onto
their eigenvectors, and a small eigenproblem inside that space separates them. How many eigenvalues
lie above a bound is counted from the signs of the pivots of a factorisation. The count chooses the
circle, and afterwards proves that no component was missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import staged
from tidemark.llm.vectors import finite, matrix

# Entries are counted in steps of 1/256.
STEPS = 256
COMPONENTS = 4
# Points on the upper half of the circle, and rounds of projection before giving up.
POINTS = 8
MAX_ROUNDS = 50
SEED = 20240301
# Tasks that add up the partial sums of all others.
ADDING_TASKS = 16


class ComponentsNotFound(RuntimeError):
    """The eigenvalues found are not as many as the interval holds."""


# ------------------------------------------------------------------- eigenvectors

def count_above(matrix: np.ndarray, bound: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``bound``: the positive pivots of the
    shifted matrix, eliminated by the largest remaining entry (a pair of rows where that entry
    lies beside the diagonal; such a pair holds one positive and one negative eigenvalue)."""
    rest, positive = matrix - bound * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        i = int(size.diagonal().argmax())
        r, c = np.unravel_index(size.argmax(), size.shape)
        if not size[r, c]:
            break
        at = [i] if size[i, i] >= 0.64 * size[r, c] else [r, c]
        positive += 1 if len(at) == 2 else int(rest[i, i] > 0)
        others = np.delete(np.arange(len(rest)), at)
        side = rest[np.ix_(others, at)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(at, at)], side.T)
    return positive


def _bound_above(matrix: np.ndarray, k: int, low: float, high: float, precision: float) -> float:
    """A bound between ``low`` and ``high`` with exactly ``k`` eigenvalues above it; where equal
    ones prevent that, the highest with more (for no eigenvalue: the lowest with none)."""
    while high - low > precision:
        middle = (low + high) / 2
        n = count_above(matrix, middle)
        if n == k and k:
            return middle
        low, high = (middle, high) if n > k else (low, middle)
    # A little off the eigenvalues that lie on it, so that rounding does not decide their side.
    return low * (1 - 1e-6) if k else high


def leading_components(covariance: np.ndarray, k: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero within rounding are left out, so there can be fewer. Of equal
    eigenvalues any orthonormal eigenvectors are given.
    """
    dims = len(covariance)
    scale = np.abs(covariance).sum(1).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((dims, 0))
    v = covariance / scale
    zero = dims * np.finfo(float).eps
    k = min(k, count_above(v, zero))
    top = _bound_above(v, 0, zero, 1 + zero, 1e-3)
    low = _bound_above(v, k, zero, top, zero)
    inside = count_above(v, low)
    centre, radius = (low + top) / 2, (top - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi / 2 * (nodes + 1))
    space = np.random.default_rng(SEED).standard_normal((dims, min(dims, 2 * inside + 8)))
    for _ in range(MAX_ROUNDS):
        projected = np.zeros_like(space)
        for turn, weight in zip(turns, weights):
            shifted = (centre + radius * turn) * np.eye(dims) - v
            projected += weight / 2 * (radius * turn * np.linalg.solve(shifted, space)).real
        basis, _ = np.linalg.qr(projected)
        values, inner = np.linalg.eigh(basis.T @ v @ basis)
        values, space = values[::-1], basis @ inner[:, ::-1]
        errors = np.linalg.norm(v @ space - space * values, axis=0)
        if (errors[:inside] < 4 * zero).all():
            if (values > low).sum() != inside:
                raise ComponentsNotFound(f"{(values > low).sum()} eigenvalues found, {inside} expected")
            return values[:k] * scale, space[:, :k]
    raise ComponentsNotFound(f"no convergence in {MAX_ROUNDS} rounds")


# ------------------------------------------------------------------- sums over rows

def _total(rows: DataFrame, dims: int, of_batch: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``of_batch`` over all batches of the vectors ``x``: an array of bounded size, added up
    in each task, then in a few tasks, then here."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [of_batch(matrix(b.column("x"), dims)) for b in batches if b.num_rows]
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array([sum(sums).tobytes()], pa.binary())], ["sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for raw in batch.column("sums"):
                part = np.frombuffer(raw.as_py(), kind)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    empty = of_batch(np.zeros((0, dims)))
    kind = empty.dtype
    parts = rows.mapInArrow(partial, "sums binary").repartition(ADDING_TASKS).mapInArrow(added, "sums binary")
    return sum((np.frombuffer(r["sums"], kind).reshape(empty.shape) for r in parts.collect()), empty)


def _count_and_sums(x: np.ndarray) -> np.ndarray:
    return np.append(x.sum(0), len(x)).astype(np.int64)


def _projected(dims: int, n: int, sums: np.ndarray, scaled: np.ndarray):
    """Per row the exact squared distance from the mean, times n squared, and the components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), dims)
            largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
            # Python integers where 64 bits could overflow; what does not fit a long is null.
            whole = np.int64 if dims * largest**2 < 2**63 else object
            off = x.astype(np.int64).astype(whole) * n - sums.astype(whole)
            deviation = [d if d < 2**63 else None for d in (off * off).sum(1).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(deviation, pa.int64()), pa.array(list((x - sums / n) @ scaled), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    return run


def whitened(vectors: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """Up to ``k`` whitened components of each row of ``vectors`` (vec_id, embedding).

    Vectors that are null or hold null or non-finite entries are left out; shorter ones count as if
    zeros followed. The components are those of the distinct vectors in steps of 1/256, each once
    however often it repeats. Returns a row for each vector and component, numbered from 1: vec_id,
    component, n (distinct vectors), deviation, whitened, explained (share of the total variance)
    and identity_error, the largest error of the whitened covariance. Directions without variance
    give no component, so equal vectors alone give no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.where(finite("embedding")).select("vec_id", "embedding")
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    dims = usable.agg(F.max(F.size("embedding"))).first()[0]
    if not dims:
        return spark.createDataFrame([], schema)
    step = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("embedding"))
    rows = usable.select("vec_id", F.concat(step, zeros).alias("x"))
    fitted = staged(rows.select("x").distinct(), "distinct")
    *sums, n = _total(fitted, dims, _count_and_sums).tolist()
    sums = np.array(sums, np.int64)
    mean = sums / n
    covariance = _total(fitted, dims, lambda x: (x - mean).T @ (x - mean)) / n
    values, components = leading_components(covariance, k)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = components / np.sqrt(values)
    # The projections are centred already, so their products are their covariance.
    products = _total(fitted, dims, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled)) / n
    error = float(np.abs(products - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(s)) for s in values / covariance.trace()])
    found = rows.mapInArrow(_projected(dims, n, sums, scaled), f"{schema.split(',')[0]}, deviation long, whitened array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id",
        (F.col("_at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(shares, F.col("_at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The four leading components of all ``embeddings``, whitened."""
    return whitened(spark.read.parquet(f"{tables}/embeddings.parquet"))
