"""Whitening against numpy over the distinct vectors.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from fleetpulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, weight string"


def run(spark, rows, **options):
    vectors = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(3)
    stepped = whitening.round_down(vectors, "embedding", 256)
    return whitening.whiten(stepped, "vec_id", "embedding", components=4, **options).collect()


def made_up(seed, n=300, size=6, mean=0.0):
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(n, size)) * np.arange(1, size + 1) + mean).astype(np.float32)


@pytest.mark.parametrize("by_copies", [False, True])
@pytest.mark.parametrize("mean", [0.0, 30_000.0])
def test_equals_numpy(spark, by_copies, mean):
    vectors = made_up(1, mean=mean)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[3].tolist()) for i in range(200)]  # one vector holds many rows
    dropped = [(2000, None), (2001, [1.0] * 5 + [None]), (2002, [math.nan] * 6), (2003, [math.inf] + [0.0] * 5)]
    got = {r.vec_id: r for r in run(spark, rows + dropped, by_copies=by_copies)}
    assert set(got) == {i for i, _ in rows}
    x = np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    fit = x if by_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    wanted = (x - sums / n) @ axes / np.sqrt(values)
    found = np.array([got[i].whitened for i, _ in rows])
    signs = np.sign((wanted * found).sum(0))
    assert np.abs(wanted * signs - found).max() < 1e-8
    assert np.allclose(got[0].explained, values / np.trace(centred.T @ centred / n), rtol=1e-9)
    assert all(r.n == n and r.identity_error < 1e-9 for r in got.values())
    for (i, _), row in zip(rows, x.tolist()):
        assert got[i].deviation == sum((n * a - int(s)) ** 2 for a, s in zip(row, sums))


def test_large_deviations_are_exact_or_null():
    x = np.array([[3_000_000_000, 1], [1, 2], [2 ** 40, 0]])
    assert whitening.squared_deviation(x[:2], 1, [1, 1]) == [(3_000_000_000 - 1) ** 2, 1]
    assert whitening.squared_deviation(x, 3, [0, 0])[2] is None


def test_too_little_variance(spark):
    line = run(spark, [(i, [float(i), 2.0 * i, 0.0]) for i in range(5)] + [(None, [1.0, 2.0])])
    assert len(line) == 6 and all(len(r.whitened) == len(r.explained) == 1 for r in line)
    assert line[0].explained == pytest.approx([1.0])
    same = run(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5])])
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, [])] * 2
    assert run(spark, []) == run(spark, [(1, None)]) == []
