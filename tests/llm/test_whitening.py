"""Whitening against exact fractions and plain numpy."""

from fractions import Fraction

import numpy as np
import pytest

from linesmith.llm.whitening import fit_whitening, identity_error, whiten


def frame(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, components array<bigint>")


def test_components_match_exact_covariances(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * 50).astype(int) + 1_000_000
    rows = frame(spark, [*x.tolist(), None, [1, None, 3, 4, 5], [], [7, 8]]).repartition(5)
    model = fit_whitening(rows, most=4)
    n = len(x)
    means = [Fraction(int(s), n) for s in x.sum(0)]
    exact = [[float(sum((int(r[a]) - means[a]) * (int(r[b]) - means[b]) for r in x) / n) for b in range(5)] for a in range(5)]
    variances, components = np.linalg.eigh(np.array(exact))
    assert np.allclose(model.variances, variances[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs(model.components.T @ components[:, ::-1][:, :4]), np.eye(4), atol=1e-10)
    assert np.allclose(model.explained, variances[::-1][:4] / variances.sum())
    assert identity_error(rows, model) < 1e-9

    found = whiten(rows, model, ["vec_id"]).collect()
    assert len(found) == n * 4
    centred = x - x.mean(0)
    for r in found:
        projected = centred[r.vec_id] @ model.components[:, r.component - 1] / np.sqrt(model.variances[r.component - 1])
        assert r.whitened == pytest.approx(projected, abs=1e-9)
        assert r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[r.vec_id], x.sum(0)))


def test_values_near_64_bits_stay_exact(spark):
    top = 2**62
    rows = frame(spark, [[top, 1], [-top, 2], [top, 3], [-top + 4, 5]])
    model = fit_whitening(rows)
    assert model.sums == (4, 11)
    assert model.variances[0] == pytest.approx(float(top) ** 2)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[3, 4]], [[3, 4], [3, 4]]])
def test_nothing_varies(spark, vectors):
    rows = frame(spark, vectors)
    model = fit_whitening(rows)
    assert whiten(rows, model, ["vec_id"]).collect() == []
    assert identity_error(rows, model) == 0
