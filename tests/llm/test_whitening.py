"""Whitening against numpy's eigenvalues, on small rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordsmith.llm import whitening


def table(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "vec_id long, v array<double>").repartition(5)


def made_vectors(count, size=6):
    rng = np.random.default_rng(7)
    return np.round(rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) * 50) + 100_000


def test_updates_keep_the_eigenvectors_of_the_scatter_matrix():
    rows = made_vectors(400)
    rows[50:90] = rows[50]
    halves = [whitening.Spectrum(6), whitening.Spectrum(6)]
    for i, row in enumerate(rows):
        halves[i % 2].add(row)
    halves[0].merge(halves[1])
    centred = rows - rows.mean(0)
    rebuilt = halves[0].vectors * halves[0].values @ halves[0].vectors.T
    assert np.allclose(rebuilt, centred.T @ centred, rtol=1e-8, atol=1e-3)
    assert np.allclose(halves[0].vectors.T @ halves[0].vectors, np.eye(6), atol=1e-12)


def test_whitened_rows_equal_a_direct_computation(spark):
    good = made_vectors(300)
    odd = [None, [], [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = whitening.usable(table(spark, good.tolist() + odd), "v")
    model = whitening.fit(rows, "v")
    assert model.count == 300 and (model.sums == good.sum(0)).all()
    values, vectors = np.linalg.eigh(np.cov(good.T, bias=True))
    assert np.allclose(model.variances, values[::-1], rtol=1e-12)
    done = rows.select("vec_id", model.whiten(F.col("v"), 3).alias("w"))
    got = np.array([row.w for row in done.orderBy("vec_id").collect()])
    expected = ((good - good.mean(0)) @ vectors / np.sqrt(values))[:, ::-1][:, :3]
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-10)
    assert whitening.identity_error(done, "w", 300, 3) < 1e-10


@pytest.mark.parametrize("rows, components", [
    ([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 5, 0), ([[1.0, 5.0], [2.0, 5.0], [4.0, 5.0]], 1), ([[3.0], [4.0]], 1)])
def test_directions_without_spread_have_no_component(spark, rows, components):
    kept = whitening.usable(table(spark, rows), "v")
    model = whitening.fit(kept, "v")
    assert model.count == len(rows) and len(model.variances) == components
    got = kept.select(model.whiten(F.col("v")).alias("w")).collect()
    assert len(got) == len(rows) and all(len(row.w) == components for row in got)
