"""Whitening against numpy and exact fractions, on vectors drawn for the test."""

from __future__ import annotations

from fractions import Fraction
from math import floor

import numpy as np
import pytest

from stmtrecon.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


def draw(n: int, size: int, seed: int = 3) -> list[list[float]]:
    rng = np.random.RandomState(seed)
    return (rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) + rng.normal(size=size)).tolist()


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_whitened_vectors_are_exact_and_uncorrelated(spark, scale):
    good = [[scale * c for c in v] for v in draw(200, 6)]
    good.append(good[0])
    bad = [None, [None] * 6, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0], [float("inf")] * 6, [1.0], []]
    rows = [(k if k != 9 else None, v, "own") for k, v in enumerate(good + bad)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).collect()
    assert len(found) == 4 * len(good)

    x = [[floor(64 * c) + 1_000_000 for c in v] for v in good]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    deviation = {k: sum((n * a - s) ** 2 for a, s in zip(v, sums)) for k, v in enumerate(x)}
    means = [Fraction(s, n) for s in sums]
    centred = np.array([[float(a - m) for a, m in zip(v, means)] for v in x])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    got = np.empty((n, 4))
    for r in found:
        k = 9 if r.vec_id is None else r.vec_id
        assert r.n == n and int(r.deviation) == deviation[k] and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        got[k, r.component - 1] = r.whitened
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got, expected * signs, atol=1e-8)


def test_covariances_come_from_pairs():
    x = np.random.RandomState(1).randint(-50, 50, (30, 5))
    squares = list(whitening._squares(x))
    found = whitening.covariances(len(x), x.sum(axis=0).tolist(), [int(s) for s in squares])
    assert np.allclose(found, np.cov(x.T, bias=True), rtol=1e-13)


def test_flat_directions_single_and_no_vectors(spark):
    flat = [(k, [float(k), 2.0 * k, 5.0], None) for k in range(9)]
    found = whitening.whiten(spark.createDataFrame(flat, SCHEMA)).collect()
    assert {r.component for r in found} == {1} and len(found) == 9
    one = spark.createDataFrame(flat[:1], SCHEMA)
    assert whitening.whiten(one).collect() == []
    assert whitening.whiten(one.limit(0)).collect() == []
