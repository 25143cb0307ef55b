"""Exact duplicates against grouping by the whole text."""

import os
import random

import pytest
from compare import differences, duckdb_result

from meterwise.llm import exact_duplicates as module
from meterwise.llm.exact_duplicates import exact_duplicates
from meterwise.llm.queries import sql


def test_whole_table_equals_sql(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert differences(exact_duplicates(docs).drop("text_hash").toPandas(), duckdb_result(sf001, sql("exact_duplicates"))) == []


@pytest.mark.parametrize("piece", [module.PIECE_ROWS, 2])
def test_long_common_beginnings_and_odd_rows(spark, monkeypatch, piece):
    monkeypatch.setattr(module, "PIECE_ROWS", piece)
    rng = random.Random(2)
    start = "".join(rng.choices("abcé", k=40_000))
    texts = [start + end for end in ("", "x", "y", "x", " x ", "xy")] + [start[:n] for n in (31, 32, 33, 544, 8736, 8736)] + [None, "", " \n", "z", "z "]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "z"), (3, "z")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    groups = {}
    for doc_id, text in rows:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), doc_id is None, doc_id))
    expected = [(d[2], min(g)[2], len(g)) for g in groups.values() for d in g]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.keep_id, r.group_size)) for r in got)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
