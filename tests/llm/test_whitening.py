import math

import numpy as np
import pytest

from civicpanel.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, n string"


@pytest.mark.parametrize("size", [1, 2, 5, 40])
@pytest.mark.parametrize("spectrum", ["spread", "equal", "double", "low rank"])
def test_leading_eigenpairs(size, spectrum):
    draw = np.random.default_rng(size)
    values = {"spread": draw.exponential(size=size), "equal": np.ones(size), "double": np.repeat([5.0, 3.0, 1.0], size)[::3][:size],
              "low rank": np.append(draw.exponential(size=2), np.zeros(size))[:size]}[spectrum]
    turn = np.linalg.qr(draw.standard_normal((size, size)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 4)
    assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_inertia_counts_eigenvalues():
    draw = np.random.default_rng(4)
    matrix = draw.standard_normal((20, 20))
    matrix += matrix.T
    values, parts = np.linalg.eigvalsh(matrix), whitening.tridiagonal(matrix)
    for shift in np.linspace(-12, 12, 50):
        assert whitening.count_above(*parts, shift) == (values > shift).sum()


def made_up_vectors():
    draw = np.random.default_rng(7)
    turn = draw.standard_normal((12, 12)) * np.linspace(0.2, 1, 12)
    rows = [(i, (draw.standard_normal(12) @ turn).tolist(), 1, "x") for i in range(300)]
    odd = [None, [], [None] + [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0, 2.0]]
    return rows + [(1000 + i, rows[i][1], None, None) for i in range(40)], [(-i - 1, e, 1, None) for i, e in enumerate(odd)]


def test_whitened_components_equal_a_plain_computation(spark):
    usable, odd = made_up_vectors()
    got = whitening.whiten(spark.createDataFrame(usable + odd, SCHEMA)).collect()
    x = {i: np.floor(256 * np.array(e, np.float32).astype(float)).astype(int) for i, e, *_ in usable}
    fitted = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c) for i in x for c in (1, 2, 3, 4))
    signs = {r.component: np.sign(r.whitened * ((x[0] - sums / n) @ vectors[:, r.component - 1])) for r in got if r.vec_id == 0}
    for r in got:
        k = r.component - 1
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert abs(r.whitened - signs[r.component] * (x[r.vec_id] - sums / n) @ vectors[:, k] / math.sqrt(values[k])) < 1e-9
        assert abs(r.explained - values[k] / values.sum()) < 1e-12 and r.identity_error < 1e-12


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([None, []], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [1.0, 3.0]], 1), ([[1.0], [2.0], [5.0]], 1)])
def test_tables_with_little_variance(spark, vectors, components):
    got = whitening.whiten(spark.createDataFrame([(i, v, 1, "") for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert len(got) == components * len(vectors)


def test_deviation_beyond_64_bits_is_null():
    x = np.array([[2**40, 0], [3, 1]])
    assert whitening.deviations(x, 5, np.array([15, 5])) == [None, 0]
