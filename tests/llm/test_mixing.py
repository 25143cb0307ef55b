"""The mix against its definition, worked out source by source."""

import os
from collections import defaultdict

import pytest

from meterwise.llm.mixing import mix, mixed_documents, tie_break, word_count
from meterwise.llm.queries import SCHEDULES

SCHEMA = "doc_id long, text string, source string"


def targets(sizes, weights, share, most):
    """Targets by repeated sharing: whoever is above its limit stops there, the rest share again."""
    free, left, out = set(sizes), share * sum(sizes.values()), {}
    while free:
        each = left / sum(weights[s] for s in free)
        above = {s for s in free if each * weights[s] > most * sizes[s]}
        if not above:
            return out | {s: each * weights[s] for s in free}
        for s in above:
            out[s] = most * sizes[s]
            left -= out[s]
        free -= above
    return out


def planned(docs):
    return mix(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), tie_break("doc_id", "text").alias("tie")), SCHEDULES)


def check(rows):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    order = sorted(sizes, key=lambda s: (s is None, s))
    expected = targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source]) and 0 <= r.taken <= 2 * r.size
        assert r.taken == sum(u.words for u in r.uses) and all(0 <= u.position <= 1 for u in r.uses)
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= 0.5001


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = planned(docs).collect()
    assert len(rows) == docs.count()
    check(rows)
    again = planned(docs.repartition(7)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_odd_rows(spark):
    rows = [(1, "a b c", "x"), (2, None, "x"), (3, " ", "y"), (4, "a\x0bb", None), (4, "a\x0bb", None), (None, "c\xa0d e", "é"), (6, "w " * 5000, "z")]
    docs = spark.createDataFrame(rows, SCHEMA)
    check(planned(docs).collect())
    assert planned(docs.limit(0)).collect() == []
    assert planned(docs.filter("doc_id = 2")).collect()[0].taken == 0


def test_documents_come_in_training_order_as_often_as_used(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).withColumnRenamed("lang", "size")
    out = mixed_documents(docs, SCHEDULES)
    assert out.columns == docs.columns
    used = defaultdict(int)
    for r in out.select("doc_id", word_count(out["text"]).alias("n")).collect():
        used[r.doc_id] += r.n
    assert used == {r.doc_id: r.size * len(r.uses) for r in planned(docs).collect() if r.taken}


def test_weights_change_along_the_curriculum(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('a b ', id) as text", "concat('s', id % 2) as source")
    rows = mixed_documents(docs, [(1.0, 1.0), (0.0, 2.0)], share=0.5).select("source").collect()
    half = len(rows) // 2
    share = lambda some: sum(r.source == "s1" for r in some) / len(some)
    assert share(rows[:half]) == pytest.approx(1 / 3, abs=0.05) and share(rows[half:]) == pytest.approx(0.6, abs=0.05)


def test_positions_are_parts_of_all_words(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('a b ', id) as text", "concat('s', id % 3) as source")
    for some in (docs, docs.filter("source = 's0'")):
        items = some.select("doc_id", "source", word_count(some["text"]).alias("size"), tie_break("doc_id", "text").alias("tie"))
        uses = sorted(u for r in mix(items, [(0.0, 2.0), (1.0, 3.0), (1.0, 1.0)], share=0.5).collect() for u in r.uses)
        for tenth in range(1, 10):
            assert uses[len(uses) * tenth // 10].position == pytest.approx(tenth / 10, abs=0.02)
