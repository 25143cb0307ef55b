"""Whitening against a direct computation over the distinct vectors."""

import math
import os

import numpy as np
import pytest

from meterwise.llm.whitening import Centre, whiten


def check(rows, got, by_count=False, components=4):
    """``got`` has what NumPy and Python integers find, up to the sign of a component."""
    x = {i: tuple(math.floor(256 * c) for c in v) for i, v in rows}
    fit = list(x.values()) if by_count else sorted(set(x.values()))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array(fit, float) - np.array(sums) / n
    covariance = centred.T @ centred / n
    variances, directions = np.linalg.eigh(covariance)
    assert len(got) == components * len(rows)
    for component in range(1, components + 1):
        mine = {r.vec_id: r for r in got if r.component == component}
        e, direction = variances[-component], directions[:, -component]
        z = np.array([(np.array(v) - np.array(sums) / n) @ direction / math.sqrt(e) for v in x.values()])
        given = np.array([mine[i].whitened for i in x])
        assert min(np.abs(z - given).max(), np.abs(z + given).max()) < 1e-6
        for i, v in x.items():
            assert mine[i].n == n and mine[i].deviation == sum((n * c - s) ** 2 for c, s in zip(v, sums))
            assert mine[i].explained == pytest.approx(e / np.trace(covariance)) and mine[i].identity_error < 1e-6


def test_whole_table(spark, sf001):
    vectors = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    check([(r.vec_id, r.embedding) for r in vectors.collect()], whiten(vectors.repartition(5)).collect())


@pytest.mark.parametrize("by_count", [False, True])
def test_copies_and_odd_vectors(spark, by_count):
    rng = np.random.default_rng(1)
    rows = [(i, v) for i, v in enumerate((rng.normal(size=(1500, 5)) * [9, 5, 3, 2, 1]).tolist())]
    rows += [(10_000 + i, [0.5, -0.5, 200.0, -0.0, 0.0]) for i in range(900)]
    odd = [(1, None), (2, []), (3, [1.0, None, 1.0, 1.0, 1.0]), (4, [math.nan] * 5), (5, [math.inf] * 5), (6, [1.0, 2.0]), (7, [1e300] * 5)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, size string")
    check(rows, whiten(vectors.repartition(4), by_count=by_count).collect(), by_count)


def test_few_directions_and_no_rows(spark):
    make = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whiten(make([])).collect() == []
    assert whiten(make([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    line = whiten(make([(1, [1.0, 2.0, 0.0]), (2, [2.0, 4.0, 0.0]), (None, [3.0, 6.0, 0.0])])).collect()
    assert [r.component for r in line] == [1, 1, 1] and {r.vec_id for r in line} == {1, 2, None}


def test_deviations_beyond_a_machine_word():
    n, sums = 10**9, [7, -(10**9)]
    x = np.array([[0, -1], [1, 3], [3 * 10**9, 0], [3, -1]])
    exact = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    assert Centre(n, sums).deviation(x).tolist() == [min(e, 2**63 - 1) for e in exact]
