"""Whitening against numpy's own decompositions, over made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.bidiagonal import principal_directions
from marquee.llm.whitening import whiten, whole_steps

RNG = np.random.default_rng(3)


def _rotated(values):
    turn = lambda: np.linalg.qr(RNG.standard_normal((len(values), len(values))))[0]
    return turn() @ np.diag(values) @ turn()


@pytest.mark.parametrize("matrix", [
    np.linalg.qr(RNG.standard_normal((300, 40)), mode="r"), np.eye(7), np.diag([3.0, 3, 3, 2, 2, 1, 0, 0]),
    _rotated([5.0] * 6 + [1.0] * 20), _rotated([5 + 1e-9 * i for i in range(6)] + [1.0] * 20), _rotated([5, 1e-3, 1e-6] + [0.0] * 9),
    np.array([[2.0]]), np.outer(np.ones(9), np.arange(9.0)), np.zeros((3, 3)),
])
def test_directions_are_right_singular_vectors(matrix):
    squares, directions = principal_directions(matrix, 16)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    expected = expected[expected > 1e-20 * max(expected[0], 1e-300)][:16]
    np.testing.assert_allclose(squares, expected, rtol=1e-9)
    np.testing.assert_allclose(directions.T @ directions, np.eye(len(squares)), atol=1e-10)
    np.testing.assert_allclose(matrix.T @ matrix @ directions, directions * squares, atol=1e-10 * max([1, *expected]))


def test_whitened_vectors_match_numpy(spark):
    plain = [[float(v) for v in row] for row in RNG.standard_normal((90, 5)) @ RNG.standard_normal((5, 5))]
    odd = [None, [None] * 5, [1.0, math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0], []]
    rows = [(i, v) for i, v in enumerate(plain + plain[:30] * 3 + odd)] + [(0, plain[0]), (None, plain[1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    found = whiten(table.select("vec_id", whole_steps(F.col("embedding")).alias("x")), components=3).collect()
    kept = [(i, np.floor(64 * np.array(v, np.float32).astype(float)) + 1_000_000) for i, v in rows if v and len(v) == 5 and all(x is not None and math.isfinite(x) for x in v)]
    assert len(found) == 3 * len(kept)
    fit = np.unique([x for _, x in kept], axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    by_id = {i: x for i, x in kept}
    for row in found:
        k = row.component - 1
        x = by_id[row.vec_id]
        assert row.n == len(fit) and row.identity_error < 1e-9
        assert row.deviation == sum((len(fit) * int(c) - int(s)) ** 2 for c, s in zip(x, fit.sum(0)))
        assert row.whitened**2 == pytest.approx(((x - fit.mean(0)) @ vectors[:, k]) ** 2 / values[k], abs=1e-7)
        assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)


def test_tables_without_variance_have_no_coordinates(spark):
    kind = "vec_id long, x array<long>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [5, 5]), (2, [5, 5])]):
        assert whiten(spark.createDataFrame(rows, kind)).count() == 0
    assert whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 7])], kind)).count() == 2
