"""Embedding links against a comparison of all pairs."""

import numpy as np
import pytest

from meterwise.llm import embedding_links as module
from meterwise.llm.embedding_links import embedding_links

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute_force(rows, threshold):
    """n_links and component of each row."""
    def usable(v, label):
        return label is not None and v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v)

    ids = [r[0] for r in rows]
    links = [[] for _ in rows]
    unit = [np.float64(np.float32(v)) / np.linalg.norm(np.float64(np.float32(v))) if usable(v, label) else None for _, label, v in rows]
    for i, x in enumerate(unit):
        for j, y in enumerate(unit):
            if i != j and x is not None and y is not None and rows[i][1] == rows[j][1] and len(x) == len(y) and x @ y >= threshold:
                links[i].append(j)
    seen = {}
    for i in sorted(range(len(rows)), key=lambda k: ids[k]):
        if i in seen:
            continue
        todo = [i]
        while todo:
            k = todo.pop()
            if k not in seen:
                seen[k] = ids[i]
                todo += links[k]
    return sorted((ids[i], len(links[i]), seen[i]) for i in range(len(rows)))


def sample_rows():
    rng = np.random.default_rng(3)
    rows = []
    for group in range(150):
        centre = rng.standard_normal(24)
        for _ in range(int(rng.choice([1, 1, 2, 3, 12]))):
            rows.append((int(rng.integers(0, 3)) if group % 5 == 0 else group % 3, (centre + rng.standard_normal(24) * rng.choice([0.0, 0.1, 0.25])).tolist()))
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0], [1e-30] * 24]
    rows += [(1, v) for v in odd] + [(None, [1.0] * 24)] * 2 + [rows[0]] * 4
    return [(i, label, v) for i, (label, v) in enumerate(rows)]


@pytest.mark.parametrize("unit", [module.UNIT_VECTORS, 6])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, unit):
    monkeypatch.setattr(module, "UNIT_VECTORS", unit)
    rows = sample_rows()
    got = embedding_links(spark.createDataFrame(rows, SCHEMA).repartition(4), 0.93).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == brute_force(rows, 0.93)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_narrow_windows_find_pairs_among_many(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 32))
    vectors[1500:1800] = vectors[:300] + 0.3 * rng.standard_normal((300, 32))
    rows = [(i, 0, v.tolist()) for i, v in enumerate(vectors)]
    unit = np.float64(np.float32(vectors))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in embedding_links(spark.createDataFrame(rows, SCHEMA), 0.93, window=8).collect()}
    found = sum(got.values())
    assert all(got[i] <= n for i, n in enumerate(expected)) and found >= 0.99 * expected.sum() > 0


@pytest.mark.parametrize("crowd", [3000, 600])
def test_pairs_among_vectors_that_lie_close_together(spark, monkeypatch, crowd):
    monkeypatch.setattr(module, "UNIT_VECTORS", 1000)
    rng = np.random.default_rng(5)
    noise = rng.standard_normal((3000, 64)) / 8
    noise[:200] = noise[200:400] + 0.05 * rng.standard_normal((200, 64))
    vectors = noise.copy()
    vectors[:crowd, 0] += 2.2  # a cosine of about 0.83 with each other
    rows = [(i, 0, v.tolist()) for i, v in enumerate(vectors)]
    unit = np.float64(np.float32(vectors))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in embedding_links(spark.createDataFrame(rows, SCHEMA), 0.93, window=8).collect()}
    assert [got[i] for i in range(3000)] == expected.tolist() and expected.sum() >= 400


def test_no_rows_and_null_ids(spark):
    assert embedding_links(spark.createDataFrame([], SCHEMA)).collect() == []
    got = embedding_links(spark.createDataFrame([(None, 1, [1.0]), (None, 1, [1.0]), (3, 1, [1.0])], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in got) == [(0, 0, None, True), (0, 0, None, True), (3, 0, 3, True)]
