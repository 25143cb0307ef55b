"""The stages of the corpus pipeline, one after another."""

import os
import random
from collections import Counter
from functools import reduce

import corpus_pipeline
from meterwise.llm.scratch import Scratch


def stages(spark, docs):
    """What each stage returns, by name."""
    scratch, out = Scratch(spark, "stages"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = out[name] = scratch.table(stage(spark, docs, None))
    return out


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    out = stages(spark, docs)
    assert all(d.columns == docs.columns for name, d in out.items() if name != "packing")
    texts = lambda df: [r.text for r in df.select("text").collect()]
    assert out["language"].count() == docs.count()
    once = texts(out["exact duplicates"])
    assert len(once) == len({"".join(t.split()) for t in texts(docs)}) == len(set(once))
    assert 0.8 * len(once) < out["near duplicates"].count() < len(once)
    assert {r.doc_id for r in out["packing"].collect()} == {r.doc_id for r in out["mixing"].collect()}


def test_odd_rows(spark):
    rows = [(1, "the same text here", "en", "a"), (1, "the same text here", "en", "a"), (2, "the same text  here", None, "a"), (None, "no id at all", "en", None),
            (None, "no id at all", "en", None), (3, None, "en", "b"), (4, " ", "en", "b"), (1, "another text with that id", "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = stages(spark, docs)
    got = Counter((r.doc_id, r.text) for r in out["near duplicates"].collect())
    assert got == Counter([(2, "the same text  here"), (None, "no id at all"), (1, "another text with that id")])
    assert out["packing"].count() == out["mixing"].count() > 0
    assert all(d.isEmpty() for d in stages(spark, docs.limit(0)).values())


def test_sequences_are_numbered_in_training_order(spark):
    # Later files are larger, and Spark reads large files first. Each text fills a sequence.
    rng, words, parts, doc_id = random.Random(2), "time year people way day man thing woman life child world school".split(), [], 0
    for size in range(1, 7):
        rows = [(doc_id + i, " ".join(rng.choices(words, k=5000 + rng.randrange(2000)))) for i in range(size)]
        parts.append(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
        doc_id += size
    docs = Scratch(spark, "ordered").table(reduce(lambda a, b: a.union(b), parts))
    got = corpus_pipeline.packed(spark, docs, None).orderBy("sequence_id").collect()
    assert [r.doc_id for r in got] == list(range(doc_id))


def test_documents_without_any_language_stay(spark):
    rows = [(1, "a clean text", None, "a"), (2, "12 34", None, "a"), (3, None, None, "b"), (4, "\u0447\u0438\u0441\u0442\u043e", None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.language(spark, docs, None).collect()) == [(1, None), (4, None)]


def test_columns_may_have_any_name(spark):
    names = ["_id", "_hash", "text_hash", "kept", "row", "a.b"]
    rows = [(i, "the very same text of some words", "en", "a", *names) for i in (1, 2)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    out = stages(spark, docs)
    assert out["mixing"].columns == docs.columns and {tuple(r) for r in out["near duplicates"].collect()} == {rows[0]}
