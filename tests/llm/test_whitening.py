"""Whitening and its eigenpair solver against numpy on small matrices."""

import numpy as np
import pytest

from sitepulse.llm.feast import Inertia, largest_eigenpairs
from sitepulse.llm.whitening import whitened


def matrices():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    for values in (np.arange(40.0), np.arange(-20.0, 20), np.repeat([4.0, 2.0, 1.0, 0.0], 10), 10.0 ** -np.arange(40), np.ones(40)):
        yield (turn * values) @ turn.T
    yield np.zeros((3, 3))
    yield np.array([[2.5]])


@pytest.mark.parametrize("a", list(matrices()))
def test_eigenpairs(a):
    a = (a + a.T) / 2
    expected = np.linalg.eigvalsh(a)[::-1]
    values, vectors = largest_eigenpairs(a, 12)
    scale = max(np.abs(expected).max(), 1e-300)
    assert np.allclose(values, expected[:12], rtol=0, atol=1e-13 * scale)
    assert np.abs(a @ vectors - vectors * values).max() <= 1e-12 * scale
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    for x in (expected[0] + 1, expected[-1] - 1):
        assert Inertia(a).above(x) == (expected > x).sum()


def rows_of(vectors):
    return [(i, v, 3, 0.5) for i, v in enumerate(vectors)]


SCHEMA = "vec_id long, embedding array<float>, n int, whitened double"


def test_whitened_values(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((90, 6)) * [3, 1, 1, .5, .2, .1]).astype(np.float32).tolist()
    odd = [None, [], [None] * 6, [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    df = spark.createDataFrame(rows_of(good + good[:5] + odd), SCHEMA).repartition(3)
    got = whitened(df, components=4).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(64 * np.array(good + good[:5], np.float32).astype(float)) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    assert len(got) == 4 * n and set(got.n) == {n} and got.vec_id.max() == n - 1
    deviations = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert got[got.component == 1].deviation.tolist() == deviations
    parts = got.whitened.to_numpy().reshape(4, n)
    assert np.allclose(parts @ parts.T / n, np.eye(4), atol=1e-9) and got.identity_error.max() < 1e-9
    axes = np.linalg.lstsq(centred, parts.T, rcond=None)[0] * np.sqrt(values[:4])
    assert np.allclose(np.linalg.norm(axes, axis=0), 1)
    assert np.allclose(centred.T @ centred / n @ axes, axes * values[:4])
    assert np.allclose(got.explained.to_numpy().reshape(4, n)[:, 0], values[:4] / values.sum())


def test_tables_without_variance(spark):
    for vectors in ([], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 9):
        got = whitened(spark.createDataFrame(rows_of(vectors), SCHEMA))
        assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        assert got.count() == 0
    line = whitened(spark.createDataFrame(rows_of([[0.0, 1e6], [0.0, -1e6]]), SCHEMA)).collect()
    assert sorted((r.component, r.deviation, round(abs(r.whitened), 9)) for r in line) == [(1, (128 * 10 ** 6) ** 2, 1.0)] * 2
