"""Top scores against all inner products in Python integers."""

import math
import os

from pyspark.sql import functions as F

from meterwise.llm import top_scores as module
from meterwise.llm.top_scores import top_scores


def expected(rows, queries, k):
    whole = lambda v: [math.floor(1024 * x) for x in v]
    usable = lambda v: v and None not in v and all(map(math.isfinite, v))
    rows = [(i, whole(v)) for i, v in rows if i is not None and usable(v)]
    out = []
    for query_id, q in [(i, whole(v)) for i, v in queries if i is not None and usable(v)]:
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in rows if i != query_id and len(v) == len(q))
        out += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def result(vectors, queries, k=10):
    return sorted(tuple(r) for r in top_scores(vectors, queries, k).collect())


def test_whole_table(spark, sf001, monkeypatch):
    monkeypatch.setattr(module, "QUERY_BLOCK", 3)
    vectors = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    queries = vectors.filter(F.col("vec_id") % 25 == 0)
    rows = lambda df: [(r.vec_id, r.embedding) for r in df.collect()]
    got = result(vectors.repartition(7), queries)
    assert len(got) == 10 * queries.count()
    assert got == expected(rows(vectors), rows(queries), 10)


def test_odd_vectors_and_ties(spark):
    nan, inf = math.nan, math.inf
    rows = [
        (0, [1.0, 2.0, -1.0]), (1, [1.0, 2.0, -1.0]), (2, [1.0, 2.0, -1.0]), (3, [0.0, 0.0, 0.0]), (4, None), (5, []), (6, [1.0, None, 1.0]),
        (7, [nan, 1.0, 1.0]), (8, [inf, 1.0, 1.0]), (9, [-5.0, -5.0, -0.001]), (10, [3.0]), (11, [-4.0]), (None, [1.0, 1.0, 1.0]),
        (12, [2.0**20, 2.0**-10, 1.0]), (13, [2.0**20, 3 * 2.0**-10, -1.0]), (2, [1.0, 2.0, -1.0]),
    ]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    queries = [r for r in rows if r[0] in (0, 3, 4, 7, 9, 10, 12)]
    for k in (1, 3, 20):
        assert result(vectors.repartition(4), spark.createDataFrame(queries, "vec_id long, embedding array<double>"), k) == expected(rows, queries, k)


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert result(none, none) == []
    assert result(none, spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")) == []
