"""Exact characteristic polynomials and whitening against plain numerical versions."""

import random

import numpy as np
import pytest

from turnstile.llm import whitening as W


def test_polynomial_and_roots_of_a_known_matrix(spark):
    """A matrix with the eigenvalues 9, 9, 4, 0 has the polynomial x (x - 4) (x - 9)^2."""
    matrix = np.array([[9, 0, 0, 0], [0, 9, 0, 0], [0, 0, 2, 2], [0, 0, 2, 2]], object)
    assert W.characteristic_polynomial(spark, matrix) == [0, -324, 153, -22, 1]
    assert [r / 2**W.FRACTION_BITS for r in W.largest_roots([0, -324, 153, -22, 1], 4)] == pytest.approx([9, 9, 4, 0])


@pytest.mark.parametrize("p", [7, 2**31 - 1])
def test_polynomial_modulo_a_prime(p):
    """Value at a few points equals the determinant, by elimination over fractions."""
    from fractions import Fraction
    draw = random.Random(p)
    m = [[draw.choice([0, 0, draw.randrange(-50, 50)]) for _ in range(6)] for _ in range(6)]
    poly = W.polynomial_mod(np.array(m, object), p).tolist()
    for x in range(5):
        a = [[Fraction((x if i == j else 0) - m[i][j]) for j in range(6)] for i in range(6)]
        det = Fraction(1)
        for c in range(6):
            at = next((r for r in range(c, 6) if a[r][c]), None)
            if at is None:
                det = Fraction(0)
                break
            if at != c:
                a[c], a[at], det = a[at], a[c], -det
            det *= a[c][c]
            for r in range(c + 1, 6):
                f = a[r][c] / a[c][c]
                a[r] = [u - f * v for u, v in zip(a[r], a[c])]
        assert sum(c * x**i for i, c in enumerate(poly)) % p == det % p


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(5)
    v = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] + [0.0] * 11), (904, []), (905, [1.0])]
    rows = [(i, x.tolist(), "x") for i, x in enumerate(v)] + [(0, v[0].tolist(), "again"), (None, v[1].tolist(), "no id")] + [(*r, "odd") for r in odd]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")
    got = W.whitened_vectors(df).toPandas()
    x = np.floor(1024 * np.vstack([v, v[:2]]).astype(float)) + 100_000
    n, away = len(x), x - x.mean(0)
    values, vectors = np.linalg.eigh(away.T @ away / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    assert got.columns.tolist() == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert len(got) == 8 * n and set(got.n) == {n} and got.vec_id.isna().sum() == 8
    one = got[got.vec_id == 5].sort_values("component")
    assert one.explained.to_numpy() == pytest.approx(values / np.trace(away.T @ away / n), rel=1e-12)
    assert np.abs(one.whitened) .to_numpy() == pytest.approx(np.abs(away[5] @ vectors / np.sqrt(values)), abs=1e-9)
    assert one.deviation.iloc[0] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[5], x.sum(0)))
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_few_vectors_and_large_numbers(spark):
    """Two different vectors have one component; equal ones and an empty table have none."""
    two = spark.createDataFrame([(1, [0.0, 0.0]), (2, [3e9, 4e9])], "vec_id long, embedding array<double>")
    got = sorted((r.vec_id, r.component, round(r.whitened, 6), r.deviation) for r in W.whitened_vectors(two).collect())
    assert got == [(1, 1, -1.0, None), (2, 1, 1.0, None)]
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<float>")
    assert W.whitened_vectors(same).collect() == []
    assert W.whitened_vectors(same.limit(0)).collect() == []
