"""Whitened vectors against a plain eigenvalue decomposition of all vectors at once."""

import math

import numpy as np
import pytest

from aerolith.llm.whitening import cholesky, fit, identity_error, principal, whiten, whitening_job
from tests.helpers import data_dir


def usable(rows):
    return {i: np.array([math.floor(1024 * c) + 100_000 for c in v]) for i, v in rows
            if v is not None and all(c is not None and math.isfinite(c) for c in v)}


def test_decomposition_of_known_matrices():
    random = np.random.default_rng(3)
    for width, rank in ((1, 1), (5, 5), (12, 4), (33, 33), (6, 0)):
        half = random.normal(size=(width, rank)) * 10.0 ** -np.arange(rank)[None, :] if rank else np.zeros((width, 1))
        matrix = half @ half.T
        factor = cholesky(matrix)
        assert np.allclose(factor @ factor.T, matrix, atol=1e-12)
        values, vectors = principal(matrix)
        wanted = np.linalg.eigvalsh(matrix)[::-1][:len(values)]
        assert np.allclose(values, wanted, atol=1e-13 * max(wanted.max(initial=0), 1))
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_plain_decomposition(spark, scale):
    table = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet")
    grid = usable([(r.vec_id, r.embedding) for r in table.collect()])
    x = np.array(list(grid.values()))
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    rows = whitening_job(spark, data_dir(scale)).collect()
    assert len(rows) == 8 * n and {r.vec_id for r in rows} == set(grid)
    sign = {}
    for r in rows:
        k = -r.component
        wanted = (grid[r.vec_id] - sums / n) @ vectors[:, k] / np.sqrt(values[k])
        if abs(wanted) > 1e-6:
            assert sign.setdefault(k, np.sign(wanted * r.whitened)) == np.sign(wanted * r.whitened)
        assert abs(abs(r.whitened) - abs(wanted)) < 1e-8
        assert r.n == n and r.deviation == sum(int(v) ** 2 for v in n * grid[r.vec_id] - sums)
        assert abs(r.explained / (values[k] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9


def test_odd_vectors(spark):
    # Made-up vectors: missing, broken, of another length, equal ones, and all on one line.
    rows = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, []), (6, [1.0, 2.0, 3.0]),
            (7, [0.0, 1.0]), (7, [0.0, 1.0]), (None, [1.0, 1.0]), (8, [3.0, 1.0]), (9, [2e9, 1.0])]
    table = spark.createDataFrame(rows, "id long, embedding array<double>").selectExpr("*", "1 as whitened")
    some = table.where("id is null or id < 9")
    model = fit(some)
    assert (model.count, len(model.variances)) == (4, 1) and model.explained[0] == pytest.approx(1)
    found = sorted((r.id or 0, r.deviation, round(abs(r.whitened[0]), 6)) for r in whiten(some, model).collect())
    assert found == [(0, 0, 0.0), (7, 4096 ** 2, 0.816497), (7, 4096 ** 2, 0.816497), (8, 8192 ** 2, 1.632993)]
    assert identity_error(some, model) < 1e-12
    assert [r.deviation for r in whiten(table.where("id = 9"), fit(table)).collect()] == [None]
    for few in (some.where("id = 7"), some.where("id = 1"), some.limit(0)):
        model = fit(few)
        assert len(model.variances) == 0 and identity_error(few, model) == 0
        assert whiten(few, model).count() == few.where("id = 7").count()
