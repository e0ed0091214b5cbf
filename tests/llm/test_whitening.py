"""Whitening against numpy in double precision, and its eigenvectors against
matrices made from known ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.llm import whitening


def rotation(size, seed=0):
    axes = np.random.default_rng(seed).normal(size=(size, size)).astype(np.longdouble)
    for k in range(size):
        for _ in range(2):
            axes[:, k] -= axes[:, :k] @ (axes[:, :k].T @ axes[:, k])
        axes[:, k] /= np.sqrt(axes[:, k] @ axes[:, k])
    return axes


@pytest.mark.parametrize(
    "values",
    [
        [9, 7, 4, 2, 1],
        [5, 3 + 1e-9, 3, 2, 1],
        list(np.linspace(2, 1, 40)),
        # all in one cluster for single precision
        list(np.linspace(1 + 1e-7, 1, 20)),
    ],
)
def test_eigenvectors_beyond_double_precision(values):
    axes = rotation(len(values))
    matrix = (axes * np.array(values, np.longdouble)) @ axes.T
    found, vectors = whitening.eigen((matrix + matrix.T) / 2)
    assert np.abs(found - np.array(values, np.longdouble)).max() < 1e-17 * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-17
    assert np.abs(np.abs(np.diag(vectors.T @ axes)) - 1).max() < 1e-12


def test_repeated_eigenvalues_still_give_an_orthonormal_basis():
    axes = rotation(8)
    matrix = (axes * np.array([5, 5, 5, 3, 3, 1, 0, 0], np.longdouble)) @ axes.T
    found, vectors = whitening.eigen((matrix + matrix.T) / 2)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-17
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-17


def whitened_rows(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation string, `a.b` string").repartition(3)
    model = whitening.fitted(df, components=4)
    return model, {r["vec_id"]: r for r in whitening.with_whitening(df, model).collect()}


def test_whitened_values_equal_numpy(spark):
    r = np.random.default_rng(3)
    vectors = (r.normal(size=(300, 6)) * [1, 2, 3, 4, 5, 6]).astype(np.float32)
    # repeated vectors count each; those that can't be used are left out
    rows = [(i, v.tolist(), "clash", "kept") for i, v in enumerate([*vectors, *vectors[:50]])]
    odd = [None, [], [1.0, None] + [0.0] * 4, [1.0, float("nan")] + [0.0] * 4, [1.0, float("-inf")] + [0.0] * 4, [1.0, 2.0]]
    model, found = whitened_rows(spark, rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)])
    assert sorted(found) == list(range(350))

    x = np.floor(64 * np.array([v for _, v, _, _ in rows])).astype(np.int64) + 1_000_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    got = np.array([found[i]["whitened"] for i in range(350)])
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-10
    assert [found[i]["deviation"] for i in range(350)] == ((350 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert model.n == 350 and model.identity_error < 1e-12
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert found[0]["a.b"] == "kept"


def test_vectors_without_variance(spark):
    model, found = whitened_rows(spark, [(i, [1.0, float(i), 2.0], None, None) for i in range(5)])
    assert all(r["whitened"][0] is not None and r["whitened"][1:] == [None, None] for r in found.values())
    model, found = whitened_rows(spark, [(1, [1.0, 2.0, 3.0], None, None)] * 2)
    assert found[1]["whitened"] == [None] * 3 and found[1]["deviation"] == 0 and model.explained == [0, 0, 0]


def test_no_usable_vector(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.fitted(df) is None and whitening.fitted(df.limit(0)) is None


def test_result_does_not_depend_on_the_tasks(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(5).normal(size=(200, 5)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    one, many = whitening.fitted(df.coalesce(1)), whitening.fitted(df.repartition(7, F.col("vec_id")))
    assert (one.vectors == many.vectors).all() and (one.values == many.values).all()
