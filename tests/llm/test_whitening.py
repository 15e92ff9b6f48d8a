"""Whitened embeddings against plain whole-number arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kosakata.llm import jobs, whitening

SCHEMA = "vec_id bigint, embedding array<double>, whitened string"  # a column named like an output


@pytest.mark.parametrize("largest", [1, 700, 2**20, 2**42])
def test_shared_bits_give_exact_products(largest):
    rng = np.random.default_rng(3)
    codes = rng.integers(-largest, largest, (131, 5))
    codes[:, 2] = 7
    wide = np.column_stack([codes, np.ones(131, np.int64)]).astype(object)
    assert (whitening._cross_products(codes) == wide.T @ wide).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    vectors[:100] = vectors[0]  # a third of all rows are copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, None), (901, [], None), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (903, [1.0, math.nan, 1.0, 1.0, 1.0, 1.0], None),
           (904, [math.inf] * 6, None), (905, [1e30] * 6, None), (906, [1.0, 2.0], None)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    model = whitening.fit_whitening(table, components=4)
    found = sorted(whitening.whiten(table, model).collect())
    assert [r.vec_id for r in found] == list(range(300))

    x = (np.floor(1024 * vectors).astype(np.int64) + 100_000).astype(object)
    deviation = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(r.deviation) for r in found] == deviation.tolist()
    covariance = np.cov(x.astype(float).T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose(model.variances, values[:4]) and np.allclose(model.explained, values[:4] / values.sum())
    white = np.array([r.whitened for r in found])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9 and model.identity_error < 1e-9
    centred = (x - x.sum(axis=0) / 300).astype(float)
    assert np.allclose(white * np.sqrt(model.variances), centred @ model.components.T)


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], None)] * 3, SCHEMA)
    model = whitening.fit_whitening(same)
    assert [(int(r.deviation), r.whitened) for r in whitening.whiten(same, model).collect()] == [(0, [])] * 3
    nothing = whitening.fit_whitening(same.limit(0))
    assert nothing is None and whitening.whiten(same, nothing).count() == 0


def test_query_gives_one_row_for_each_component(spark, sf001):
    rows = jobs.whiten_embeddings(spark, sf001).collect()
    assert len(rows) == 8 * 500 and {r.component for r in rows} == set(range(1, 9)) and {r.n for r in rows} == {500}
    shares = [next(r.explained for r in rows if r.component == c) for c in range(1, 9)]
    assert shares == sorted(shares, reverse=True)
