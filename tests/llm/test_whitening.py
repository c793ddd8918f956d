import math

import numpy as np
import pytest

from lakelayers.llm import whitening


def symmetric(seed, values):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (q * np.array(values)) @ q.T


@pytest.mark.parametrize("values", [[5, 3, 2, 1e-3, 0, -1], [1] * 4 + [-2] * 3, [0.0] * 3, range(-30, 31), [0, 1], [-1, 1]])
def test_pivots_count_eigenvalues(values):
    a = symmetric(1, [float(v) for v in values])
    for shift in (-0.5, 0.5, 2.5):
        assert whitening.positive_pivots(a - shift * np.eye(len(a))) == sum(v > shift for v in values)


def test_pivots_without_a_diagonal():
    assert whitening.positive_pivots([[0, 1], [1, 0]]) == 1


@pytest.mark.parametrize("values", [[9, 8.999999, 4, 3, 2, 1, 0.5, 0.1, 0.01, 1e-4], [7, 7, 7, 2, 2, 1], [3, 0, 0], [1e-9, 1e-10, 1e-11], np.geomspace(1, 1e-6, 60)])
def test_components_agree_with_a_full_decomposition(values):
    a = symmetric(2, values)
    found, vectors = whitening.leading_components(a, 8)
    expected = np.linalg.eigvalsh(a)[::-1][: len(found)]
    assert len(found) == min(8, sum(v > 1e-13 * max(values) for v in values))
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-14 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.abs(a @ vectors.T - vectors.T * found).max() < 1e-12 * max(values)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) * 1000) + 1e6
    odd = [None, [], [1.0], [1.0] * 11 + [None], [1.0] * 11 + [math.nan], [1.0] * 11 + [math.inf]]
    rows = [(i, v, "x") for i, v in enumerate(x.tolist() + [x[0].tolist()] + odd)]
    df = spark.createDataFrame(rows, "id long, v array<double>, whitened string").repartition(4)
    model = whitening.fit(df, "v", 5)
    found = {r.id: r.whitened for r in whitening.whiten(df, "v", model).collect()}
    x = np.vstack([x, x[:1]])
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([found.pop(i) for i in range(501)])
    assert not found and model.sums == x.sum(axis=0).tolist() and model.count == 501
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert math.isclose(model.total_variance, values.sum(), rel_tol=1e-12)
    assert whitening.identity_error(whitening.whiten(df, "v", model), 5) < 1e-10


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [2.0, 3.0])] * 3])
def test_tables_without_variance_have_no_components(spark, rows):
    df = spark.createDataFrame(rows, "id long, v array<double>")
    model = whitening.fit(df, "v")
    found = whitening.whiten(df, "v", model)
    assert model.components == [] and all(r.whitened == [] for r in found.collect())
    assert whitening.identity_error(found, 0) == 0
