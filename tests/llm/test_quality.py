"""Quality scores: accuracy on documents that were not learned from, and odd rows."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from meterwise.llm.quality import fit_hinge, learn_quality, sampled_features, score_quality, text_features


def test_accuracy_on_other_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    labelled = docs.join(labels, "doc_id").select("doc_id", "text", (F.col("quality") == 1).alias("good"))
    other = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    got = score_quality(docs, learn_quality(labelled.filter(~other))).join(labelled.filter(other).select("doc_id", "good"), "doc_id").toPandas()
    ranks = got.score.rank()
    n_good, n_bad = got.good.sum(), (~got.good).sum()
    area = (ranks[got.good].sum() - n_good * (n_good + 1) / 2) / (n_good * n_bad)
    assert ((got.score >= 0.5) == got.good).mean() >= 0.93 and area >= 0.95


def test_hinge_loss_is_least():
    rng = np.random.default_rng(1)
    rows = [np.sort(rng.choice(30, 6, False)) for _ in range(80)]
    good = np.array([(r < 12).sum() > 2 for r in rows])
    ratio = rng.standard_normal(30)
    x = np.zeros((80, 30))
    for i, r in enumerate(rows):
        x[i, r] = ratio[r] / np.sqrt(6)
    cost = 80 / 2 / np.where(good, good.sum(), (~good).sum())

    def loss(w):
        return w @ w / 2 + (cost * np.maximum(0, 1 - np.where(good, 1, -1) * (x @ w))).sum()

    w = fit_hinge(rows, good, ratio, epochs=500)
    assert all(loss(w) <= loss(w + 0.02 * rng.standard_normal(30)) + 1e-3 for _ in range(300))


def test_sample_is_bounded_whatever_is_copied(spark):
    texts = ["a much copied text"] * 900 + [f"text number {i}" for i in range(600)]
    known = spark.createDataFrame([(i, t, i % 3 > 0) for i, t in enumerate(texts)] + [(0, texts[0], False)] * 500, "doc_id long, text string, good boolean")
    copied = next(text_features(pa.array(texts[:1]))).tobytes()
    got = sampled_features(known, 2000, 200, 10**9)
    assert len(got) == 200 and 80 <= (got.features == copied).sum() <= 160 and 0 < got.good.sum() < 200
    few = sampled_features(known, 2000, 200, 1000)
    assert 10 < len(few) < 200 and few.features.map(len).sum() <= 4000 and few.draw.tolist() == got.draw.tolist()[: len(few)]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "fine text"), (3, "long " * 500_000), (3, "x")], "doc_id long, text string")
    labelled = docs.withColumn("good", F.col("doc_id") < 3)
    for known in (labelled, labelled.filter("good"), labelled.limit(0)):
        scores = [r.score for r in score_quality(docs, learn_quality(known)).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert score_quality(docs.limit(0), learn_quality(labelled)).collect() == []
