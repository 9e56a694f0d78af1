"""Whitened vectors against a plain eigendecomposition of the distinct ones."""

import numpy as np
import pytest

from larder.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, key string, weight int"


def _rows():
    made = np.random.default_rng(4)
    base = made.normal(size=(60, 6)) * [4, 3, 2, 1, 0.5, 0.2]
    rows = [(i, base[i % 60 if i < 90 else 7].astype(np.float32).tolist(), "k", 1) for i in range(200)]
    odd = [(900, None, "k", 1), (901, [], None, 1), (902, [None] * 6, "k", 1), (903, [float("nan")] + [0.0] * 5, "k", 1),
           (904, [float("inf")] * 6, "k", 1), (905, [1.0, 2.0], "k", 1), (None, rows[0][1], None, None)]
    return rows + odd, [r for r in rows if r] + [odd[-1]]


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_equals_plain_algebra(spark, by_copies):
    rows, good = _rows()
    found = whitening.whitened(spark.createDataFrame(rows, SCHEMA), components=4, by_copies=by_copies)
    assert found.columns == ["vec_id", "embedding", "key", "weight", "whitened"]
    found = found.collect()
    grid = np.floor(64 * np.array([r[1] for r in good]))
    fit = grid if by_copies else np.unique(grid, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted(str(r.vec_id) for r in found) == sorted(str(r[0]) for r in good)
    expected = {r[0]: (x - fit.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]) for r, x in zip(good, grid)}
    first = {r.vec_id: r.whitened for r in found}
    signs = np.sign(np.array(first[0].components) * expected[0])
    for key, white in first.items():
        assert np.allclose(signs * white.components, expected[key], atol=1e-9)
        x = np.floor(64 * np.array(dict((r[0], r[1]) for r in good)[key]))
        assert white.deviation == int(((len(fit) * x - fit.sum(axis=0)) ** 2).sum()) and white.n == len(fit)
        assert np.allclose(white.explained, values[::-1][:4] / values.sum()) and white.identity_error < 1e-9


def test_vectors_without_variance(spark):
    for rows in ([], [(1, None, "", 1)], [(1, [1.0, 2.0], "", 1)] * 3):
        found = whitening.whitened(spark.createDataFrame(rows, SCHEMA))
        assert found.count() == 0 and "whitened" in found.columns


def test_far_entries_stay_exact():
    vectors = np.array([[2**60, 1], [-(2**60), 3]])
    found = whitening.Whitening(2, [0, 4], np.eye(2), np.ones(2))
    assert found.deviations(vectors) == [None, None] and found.deviations(np.array([[5, 1]])) == [104]
