"""Whitening against a direct eigensolver, with repeated, incomplete and constant vectors."""

import numpy as np
import pytest

from quarry.llm.whitening import STEPS, SHIFT, count_above, fit_whitening, main_components, whiten_vectors


def test_components_equal_a_direct_solver():
    rng = np.random.default_rng(1)
    for trial in range(60):
        d = int(rng.integers(1, 70))
        basis, _ = np.linalg.qr(rng.standard_normal((d, d)))
        values = np.sort(rng.choice([rng.random(d), 10.0 ** rng.uniform(-5, 3, d), rng.integers(0, 4, d) * 1.0]))
        matrix = (basis * values) @ basis.T
        matrix = (matrix + matrix.T) / 2
        for cut in rng.uniform(-0.1, values.max() * 1.1 + 0.1, 5):
            assert count_above(matrix, cut, block=4) == count_above(matrix, cut) == (values > cut).sum()
        got, vectors = main_components(matrix, 16)
        want = values[::-1][:16]
        want = want[want > d * 1e-14 * max(values.max(), 1e-300)]
        assert len(got) >= len(want) and np.allclose(got[: len(want)], want, rtol=1e-9, atol=1e-12 * values.max())
        assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-12)
        assert np.abs(matrix @ vectors - vectors * got).max(initial=0) <= 1e-12 * max(values.max(), 1e-300) * d


def test_vectors_are_whitened(spark):
    rng = np.random.default_rng(2)
    base = (rng.standard_normal((300, 20)) * np.geomspace(3, 0.2, 20)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(base)]
    odd = [(900, None, 0), (901, [None] + [0.5] * 19, 0), (902, [float("nan")] * 20, 0), (903, [float("inf")] * 20, 0), (904, [], 0), (905, [1.0], 0)]
    frame = spark.createDataFrame(rows + rows[:40] * 5 + [(None, rows[3][1], 0)] + odd, "vec_id long, embedding array<float>, x int")
    fitted = fit_whitening(frame.repartition(4), components=16)
    got = whiten_vectors(frame, fitted).collect()
    x = np.floor(base.astype(float) * STEPS).astype(int) + SHIFT
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(distinct))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert fitted.n == len(distinct) and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values / np.var(distinct, axis=0).sum())
    assert len(got) == 501 and sorted(r.vec_id for r in got if r.vec_id is not None)[-1] == 299
    for r in got:
        row = x[r.vec_id if r.vec_id is not None else 3]
        assert r.deviation == sum((fitted.n * int(a) - int(s)) ** 2 for a, s in zip(row, distinct.sum(axis=0)))
        assert np.allclose(np.abs(r.whitened), np.abs((row - distinct.mean(axis=0)) @ vectors / np.sqrt(values)), atol=1e-8)


@pytest.mark.parametrize("rows, components", [([], None), ([(1, None)], None), ([(1, [0.5, 2.0])] * 3, 0), ([(1, [0.5, 2.0]), (2, [0.5, 4.0])], 1)])
def test_few_or_equal_vectors(spark, rows, components):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    fitted = fit_whitening(frame)
    assert (fitted and len(fitted.variance)) == components
    got = whiten_vectors(frame, fitted).collect()
    assert len(got) == (0 if components is None else len(rows)) and all(len(r.whitened) == components for r in got)
