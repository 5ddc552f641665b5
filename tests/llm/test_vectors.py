"""Neighbour search and whitening against brute force, on vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import neighbours, whitening

SCHEMA = "vec_id long, embedding array<float>, code string, x int, label int"
NAN, INF = float("nan"), float("inf")


def table(spark, rows):
    return spark.createDataFrame([(i, v, "c", 1, 2) for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.standard_normal(16)]) for i in range(600)]
    same = rows[10][1]
    # Many copies of one vector, some of them queries; a longer copy with the same direction.
    rows += [(i, same) for i in range(600, 700)] + [(700, [2 * x for x in same])]
    odd = [None, [], [0.0] * 16, [NAN] + [1.0] * 15, [INF] + [1.0] * 15, [None] + [1.0] * 15]
    return rows + [(800 + i, v) for i, v in enumerate(odd)], rows


def test_nearest_equals_all_pairs(spark, vectors):
    rows, usable = vectors
    ids, x = np.array([i for i, _ in usable]), np.array([v for _, v in usable])
    norms = np.sqrt((x * x).sum(1))
    expected = []
    for at in np.flatnonzero(ids % 50 == 0):
        score = (x * x[at]).sum(1) / (norms * norms[at])
        order = [j for j in np.lexsort((ids, -score)) if j != at][:5]
        expected += [(ids[at], rank, ids[j], score[j]) for rank, j in enumerate(order, 1)]
    found = neighbours.nearest(table(spark, rows + rows[:50]), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == expected


def test_passes_give_the_same_neighbours(spark, vectors, monkeypatch):
    whole = neighbours.nearest(table(spark, vectors[0]), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(neighbours, "PASS_BYTES", 600)
    assert neighbours.nearest(table(spark, vectors[0]), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect() == whole


@pytest.mark.parametrize("rows, expected", [([], []), ([(0, [1.0, 0.0])], []), ([(0, [1.0, 0.0]), (3, [1.0])], [(0, 1, 3, 1.0)])])
def test_fewer_vectors_than_neighbours(spark, rows, expected):
    assert [tuple(r) for r in neighbours.nearest(table(spark, rows), F.col("vec_id") % 50 == 0).collect()] == expected


def test_whitening_equals_dense_eigenvectors(spark, vectors):
    rows, usable = vectors
    found = {(r.vec_id, r.component): r for r in whitening.whitened(table(spark, rows)).collect()}
    usable = usable + [(801, [0.0] * 16), (802, [0.0] * 16)]
    x = np.floor(256 * np.array([v for _, v in usable]))
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * len(usable)
    for k in range(4):
        expected = (x - sums / n) @ components[:, -1 - k] / np.sqrt(values[-1 - k])
        got = np.array([found[i, k + 1].whitened for i, _ in usable])
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-10)
    for (i, _), row in zip(usable, x):
        r = found[i, 1]
        assert (r.n, r.deviation) == (n, int(((n * row - sums) ** 2).sum()))
        assert r.explained == pytest.approx(values[-1] / values.sum(), rel=1e-10) and r.identity_error < 1e-10


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_no_variance_gives_no_component(spark, rows):
    assert whitening.whitened(table(spark, rows)).collect() == []


def test_fewer_directions_than_components(spark):
    found = whitening.whitened(table(spark, [(1, [0.0, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (None, [3.0])])).collect()
    assert sorted({r.component for r in found}) == [1, 2] and len(found) == 8


@pytest.mark.parametrize("dims", [1, 3, 12, 70])
@pytest.mark.parametrize("kind", ["plain", "equal", "flat", "tied"])
def test_leading_components(dims, kind):
    a = np.random.default_rng(dims).standard_normal((dims, dims))
    tied = np.diag(np.concatenate([[5.0] * 6, np.ones(dims)])[:dims])
    v = {"plain": a @ a.T, "equal": 3 * np.eye(dims), "flat": a[:, :2] @ a[:, :2].T, "tied": tied}[kind]
    true = np.linalg.eigvalsh(v)[::-1]
    values, components = whitening.leading_components(v)
    assert len(values) == min(4, (true > 1e-10 * true[0]).sum())
    assert np.allclose(values, true[: len(values)], rtol=1e-12)
    assert np.allclose(v @ components, components * values, atol=1e-11 * true[0])
    assert np.allclose(components.T @ components, np.eye(len(values)), atol=1e-12)
    assert whitening.count_above(v, true[0] / 2) == (true > true[0] / 2).sum()
