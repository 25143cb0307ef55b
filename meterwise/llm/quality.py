"""Text quality with naive Bayes support vectors.

The features of a text say which n-grams it has. Each is scaled by the logarithm of how much
more often good texts have it than bad ones, counted over all labelled texts. On the scaled
features a linear model with hinge loss is fitted by dual coordinate descent, on a bounded
sample, and its margin becomes a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.scratch import Scratch
from meterwise.llm.words import hash_spans, mix64, slices, utf8, word_spans

#: Features; n-grams share them by hash.
FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS
#: At most this many labelled texts, with this many features in all, are used to fit the linear model. Counts use all.
SAMPLE_ROWS, SAMPLE_FEATURES = 6000, 20_000_000
SMOOTHING = 1.0
COST = 1.0
EPOCHS = 12

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE[128:] = ord("a")


def _grams(values: np.ndarray, n: int, family: int) -> np.ndarray:
    """A feature for the n-gram that starts at each place (the last n - 1 places have none)."""
    code = np.full(max(0, len(values) - n + 1), family, np.uint64)
    for k in range(n):
        code = code * np.uint64(257) + values[k : k + len(code)]
    return (mix64(code) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct features.

    They are byte trigrams, 5-grams of character classes (capitals, other letters, digits; other
    characters as they are), and 4-grams of whether a word repeats the one before it.
    """
    data, at = utf8(texts)
    families = [(_grams(data, 3, 1), at, 3), (_grams(_SHAPE[data], 5, 2), at, 5)]
    starts, ends, first = word_spans(data, at)
    words = hash_spans(data, starts, ends)
    families.append((_grams(np.concatenate(([False], words[1:] == words[:-1]))[: len(words)].astype(np.uint8), 4, 3), first, 4))
    seen = np.zeros(FEATURES, bool)
    for i in range(len(texts)):
        parts = [grams[begin[i] : max(begin[i], begin[i + 1] - n + 1)] for grams, begin, n in families]
        if sum(map(len, parts)) > FEATURES // 8:  # a long text: mark what it has instead of sorting
            seen[:] = False
            for part in parts:
                seen[part] = True
            yield np.flatnonzero(seen).astype(np.int32)
        else:
            yield np.unique(np.concatenate(parts))


@dataclass(frozen=True)
class QualityModel:
    """Probability that a text is good: logistic(slope * margin + offset)."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum() / np.sqrt(max(1, len(features)))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratio: np.ndarray, cost: float = COST, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of the linear hinge-loss model, by dual coordinate descent over ``rows`` of features."""
    sign, weights, alpha = np.where(good, 1.0, -1.0), np.zeros(len(ratio)), np.zeros(len(rows))
    values = [ratio[r] / np.sqrt(max(1, len(r))) for r in rows]
    square = np.array([v @ v for v in values])
    # Both classes weigh the same, however rare one is.
    limit = cost * len(rows) / 2 / np.where(good, max(1, good.sum()), max(1, (~good).sum()))
    order = np.random.default_rng(13)
    for _ in range(epochs):
        for i in order.permutation(len(rows)).tolist():
            if square[i] > 0:
                step = (1 - sign[i] * (weights[rows[i]] @ values[i])) / square[i]
                new = min(max(alpha[i] + step, 0.0), limit[i])
                if new != alpha[i]:
                    weights[rows[i]] += (new - alpha[i]) * sign[i] * values[i]
                    alpha[i] = new
    return weights


def fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton's method with a weak prior."""
    x, y = np.stack([margins, np.ones(len(margins))], axis=1), (good * len(good) + 0.5) / (len(good) + 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (y - p) - 1e-2 * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def sampled_features(known: DataFrame, total: int, most_rows: int, most_features: int) -> pd.DataFrame:
    """Features and label of a random sample of ``known`` (doc_id, text, good), which has ``total`` rows.

    Rows are drawn by a hash of id and text, so copies of a text are drawn one by one, and repeated
    rows once. The sample ends before the row that would take it beyond one of the two bounds.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch["text"]):
                found = list(text_features(part))
                yield pa.RecordBatch.from_arrays(
                    [batch["draw"].slice(first, len(part)), batch["good"].slice(first, len(part)), pa.array([len(f) for f in found], pa.int64()),
                     pa.array([f.tobytes() for f in found], pa.binary())], ["draw", "good", "n", "features"])

    drawn = known.withColumn("draw", F.xxhash64(F.lit("sample"), "doc_id", "text"))
    if total > 2 * most_rows:  # about twice the rows needed, so that few are put in order
        drawn = drawn.filter(F.col("draw") < int(2**65 * most_rows / total) - 2**63)
    last = drawn.select("draw").distinct().orderBy("draw").limit(most_rows).agg(F.max("draw")).first()[0]
    held = Scratch(known.sparkSession, "quality-sample").table(
        drawn.filter(F.col("draw") <= F.lit(last)).select("draw", "text", "good").mapInArrow(extract, "draw long, good boolean, n long, features binary"))
    sizes = held.groupBy("draw").agg(F.max("n").alias("n")).toPandas().sort_values("draw")
    fits = sizes.draw[sizes.n.cumsum() <= most_features]
    last = int(fits.iloc[-1] if len(fits) else sizes.draw.iloc[0])
    return held.filter(F.col("draw") <= last).groupBy("draw").agg(F.min(F.struct("good", "features")).alias("row")).select("draw", "row.*").toPandas().sort_values("draw")


def learn_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_features: int = SAMPLE_FEATURES) -> QualityModel:
    """A model from ``labelled`` (doc_id, text, good boolean); rows with a null label are ignored.

    If only one class is labelled, every text gets that class's share with a weak prior; without
    labels the score is 0.5.
    """
    known = labelled.filter("good is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "good")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros((2, FEATURES), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for first, part in slices(batch["text"]):
                for features, good in zip(text_features(part), batch["good"].slice(first, len(part)).to_pylist()):
                    held[int(good)][features] += 1
                    rows[int(good)] += 1
        found = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((found, [-1])).astype(np.int32)), pa.array(np.append(held[0][found], rows[0])), pa.array(np.append(held[1][found], rows[1]))], ["feature", "bad", "good"])

    # At most one row for each feature comes back, however many texts there are.
    counts = known.select("text", "good").mapInArrow(count, "feature int, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    total = counts[counts.feature == -1]
    n_bad, n_good = (int(total.bad.iloc[0]), int(total.good.iloc[0])) if len(total) else (0, 0)
    if not n_bad or not n_good:
        share = (n_good + 0.5) / (n_good + n_bad + 1)
        return QualityModel(np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))
    counts = counts[counts.feature >= 0]
    bad, good = np.full(FEATURES, SMOOTHING), np.full(FEATURES, SMOOTHING)
    bad[counts.feature] += counts.bad
    good[counts.feature] += counts.good
    ratio = np.log(good / (n_good + 2 * SMOOTHING)) - np.log(bad / (n_bad + 2 * SMOOTHING))

    sample = sampled_features(known, n_bad + n_good, sample_rows, sample_features)
    rows, labels = [np.frombuffer(x, np.int32) for x in sample.features], sample.good.to_numpy(bool)
    checked = np.arange(len(rows)) % 4 == 3  # margins of texts that the first fit hasn't seen set the probabilities
    first = ratio * fit_hinge([r for r, c in zip(rows, checked) if not c], labels[~checked], ratio)
    margins = np.array([first[r].sum() / np.sqrt(max(1, len(r))) for r, c in zip(rows, checked) if c])
    slope, offset = fit_logistic(margins, labels[checked])
    return QualityModel(ratio * fit_hinge(rows, labels, ratio), slope, offset)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row of ``docs`` (doc_id, text).

    Whole texts are scored; null counts as empty. Repeated rows and null ids are kept.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(part)), pa.array([held.value.score(f) for f in text_features(part)], pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
