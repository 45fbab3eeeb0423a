"""Whitened vectors against a dense eigenvalue solution."""

import numpy as np
import pytest

from harvestcast.llm.whitening import leading_eigenpairs, whitened

SCHEMA = "vec_id long, embedding array<float>, x int"


def dense(rows, k, scale):
    """n, exact deviations, eigenvalue shares and |projection| of every usable vector."""
    width = max(len(v) for _, v in rows)
    x = np.array([[int(np.floor(float(np.float32(c)) * scale)) for c in v] + [0] * (width - len(v)) for _, v in rows])
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    return (len(fit), ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1), values / np.cov(fit.T, bias=True).trace(),
            (x - fit.mean(axis=0)) @ axes / np.sqrt(values))


@pytest.mark.parametrize("width, spread", [(1, 1), (3, 1), (40, 1), (120, 5)])
def test_search_equals_dense_solution(width, spread):
    data = np.random.default_rng(width).standard_normal((400, width)) * np.linspace(1, spread, width)
    matrix = data.T @ data / len(data)
    values, axes = leading_eigenpairs(lambda w: matrix @ w, width, 4)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4], rel=1e-13)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-13 * values[0]
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-14


def test_equal_eigenvalues():
    matrix = np.diag([5.0, 5.0, 5.0, 2.0, 2.0, *([1.0] * 30)])
    values, axes = leading_eigenpairs(lambda w: matrix @ w, 35, 4)
    assert values == pytest.approx([5, 5, 5, 2], rel=1e-13)
    assert np.abs(axes.T @ axes - np.eye(4)).max() < 1e-14


def test_whitened_rows_with_repeats_and_odd_vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(c) for c in draw.standard_normal(9) * np.arange(1, 10)]) for i in range(300)]
    rows += [(i, v) for i, v in rows[:40]] + [(1000 + i, v) for i, v in rows[:40]]
    rows += [(2000, [1.0, -2.0]), (2001, []), (2002, [-0.0] * 9)]
    odd = [(3000, None), (3001, [1.0, None]), (3002, [float("nan")] * 9), (3003, [float("inf")])]
    df = spark.createDataFrame([(*r, 7) for r in rows + odd], SCHEMA)
    out = whitened(df.repartition(5), k=3, scale=256).toPandas()
    n, deviation, explained, z = dense(rows, 3, 256)
    assert len(out) == 3 * len(rows) and set(out["n"]) == {n} and out["identity_error"].max() < 1e-10
    wanted = {}
    for (i, _), d, own in zip(rows, deviation, z):
        wanted[i] = (d, own)
    signs = {}
    for r in out.itertuples():
        d, own = wanted[r.vec_id]
        assert int(r.deviation) == d
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        if abs(own[r.component - 1]) > 1e-3:
            signs.setdefault(r.component, round(r.whitened / own[r.component - 1]))
            assert r.whitened == pytest.approx(signs[r.component] * own[r.component - 1], rel=1e-8)


def test_large_numbers_stay_exact(spark):
    rows = [(i, [float(2 ** 40 * i), float(i * i)]) for i in range(6)]
    out = whitened(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), k=1).collect()
    x = [[int(c) * 256 for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in out} == {
        i: sum((6 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0) for i in range(4)], SCHEMA)
    assert whitened(same).collect() == [] and whitened(same.limit(0)).collect() == []
    line = spark.createDataFrame([(i, [float(i), 0.0, 2.0 * i], 0) for i in range(4)], SCHEMA)
    assert {r.component for r in whitened(line).collect()} == {1}  # one direction has variance
