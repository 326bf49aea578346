"""Whitening against numpy's own eigenvectors and exact integers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartflow.llm.whitening import fit_whitening, identity_error, leading_eigenpairs, on_grid, whiten

VECTORS = "vec_id long, vector array<float>, whitened string"


def grid(spark, rows):
    return spark.createDataFrame(rows, VECTORS).withColumn("vector", on_grid(F.col("vector")))


@pytest.mark.parametrize("values", [[5, 3, 3, 3, 1, 0, 0], [1, 1, 1, 1], [7], [0, 0], [4, 4 - 1e-13, 4 - 2e-10, 1],
                                    list(range(60))])
def test_eigenpairs_with_ties_and_zeros(values):
    rotation = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = (rotation * values) @ rotation.T
    found, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 32)
    assert np.allclose(found, sorted((v for v in values if v), reverse=True)[:32], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((700, 6)) @ rng.standard_normal((6, 6)) + 3
    data[5] = data[4]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [float("-inf")] * 6, "x")]
    vectors = grid(spark, rows + odd)
    model = fit_whitening(vectors, components=4)
    found = whiten(vectors, model)
    rows = sorted(found.collect(), key=lambda r: r.doc.vec_id)
    x = np.floor(64 * data.astype(np.float32).astype(float)).astype(int)
    assert [r.deviation for r in rows] == ((700 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 700)
    expected = (centred @ directions / np.sqrt(values))[:, ::-1][:, :4]
    own = np.array([r.whitened for r in rows])
    assert np.allclose(own * np.sign((own * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    assert identity_error(found) < 1e-10


def test_very_large_entries_and_few_directions(spark):
    vectors = grid(spark, [(1, [3e38, 0.0, 1.0], None), (2, [-3e38, 0.0, 1.0], None), (None, [0.0, 0.0, 1.0], None)])
    model = fit_whitening(vectors)
    assert len(model.variances) == 1 and identity_error(whiten(vectors, model)) < 1e-9
    assert sorted(r.deviation for r in whiten(vectors, model).collect()) == [0, 9 << 100, 9 << 100]


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None, "x")], [(1, [2.0, 3.0], "x")] * 3, [(1, [], "x")]):
        vectors = grid(spark, rows)
        model = fit_whitening(vectors)
        found = whiten(vectors, model)
        assert [(r.whitened, r.deviation) for r in found.collect()] == [([], 0)] * sum(v is not None for _, v, _ in rows)
        assert identity_error(found) == 0
    with pytest.raises(Exception, match="differ in length"):
        fit_whitening(grid(spark, [(1, [2.0], "x"), (2, [2.0, 1.0], "x")]))
