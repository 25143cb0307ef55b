"""Whitening of embeddings: each vector along the main components of all, scaled to variance 1.

Vectors are compared as whole numbers, so that copies are exactly equal. Equal vectors are
grouped first; the fit runs over the distinct ones, each weighing 1 or as often as it occurs.
Tasks add up centred cross products of their vectors, Spark sums these by pair of dimensions,
and only the covariance itself, which has the size of the dimensions squared, reaches the
driver. Each distinct vector is whitened once and joined back to the rows that have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.scratch import Scratch
from meterwise.llm.vectors import whole_vectors

#: A vector with more than this share of all rows is joined by broadcast: there are at most 1,000 such vectors.
HOT_SHARE = 0.001
#: Components with less than this share of the first one's variance are rounding errors.
LEAST_VARIANCE = 1e-12
LONGEST = 2**63 - 1
_WIDTHS = (np.dtype("<i2"), np.dtype("<i4"), np.dtype("<i8"))


def encode(x: np.ndarray) -> list[bytes]:
    """Each row of whole numbers as bytes: the narrowest width that holds it, then the numbers."""
    out: list[bytes] = [b""] * len(x)
    most = np.abs(x).max(1)
    low = 0.0
    for width in _WIDTHS:
        high = 2.0 ** (8 * width.itemsize - 1)
        rows = np.flatnonzero((most >= low) & (most < high))
        tag, held = bytes([width.itemsize]), x[rows].astype(width)
        for row, values in zip(rows.tolist(), held):
            out[row] = tag + values.tobytes()
        low = high
    return out


def decode(keys: pa.Array) -> np.ndarray:
    """The whole numbers of vectors of one length that ``encode`` has written."""
    return np.stack([np.frombuffer(k, f"<i{k[0]}", offset=1).astype(np.int64) for k in keys.to_pylist()])


def _encoded(scale: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in whole_vectors(batch["embedding"], scale):
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(rows)), pa.array(np.full(len(rows), x.shape[1], np.int32)), pa.array(encode(x), pa.binary())],
                    ["vec_id", "size", "x"])

    return make


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact weighted sums of a task's vectors, by dimension."""
    total: np.ndarray | int = 0
    for batch in batches:
        if batch.num_rows:
            x, w = decode(batch["x"]), batch["weight"].to_numpy()[:, None]
            wide = float(np.abs(x).max()) * float(w.sum()) >= 2.0**62
            total = total + (x.astype(object) * w if wide else x * w).sum(0).astype(object)
    if isinstance(total, np.ndarray):
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array([str(int(t)) for t in total])], ["dimension", "total"])


class Centre:
    """The mean of ``n`` whole vectors with sums ``sums``; differences from it lose no digits first."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, sums
        self.whole = np.array([s // n for s in sums], np.int64)
        self.part = np.array([(s % n) / n for s in sums])

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.part

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Exact sum of ``(n * x - sums) ** 2`` of each row, held at the largest long."""
        about = ((self.centred(x) * self.n) ** 2).sum(1)
        out = np.full(len(x), LONGEST, np.int64)
        short = (about < 2.0**62) & (float(self.n) * np.abs(x).max(1) < 2.0**62)
        if short.any() and max(map(abs, self.sums)) < 2**62:
            out[short] = ((self.n * x[short] - np.array(self.sums, np.int64)) ** 2).sum(1)
        else:
            short[:] = False
        for row in np.flatnonzero(~short & (about < 2.0**64)).tolist():
            out[row] = min(LONGEST, sum((self.n * int(v) - s) ** 2 for v, s in zip(x[row], self.sums)))
        return out


def _products(centred):
    """Weighted sums of cross products of a task's centred vectors, by pair of dimensions."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            if batch.num_rows:
                c = centred(batch)
                total = total + c.T @ (c * batch["weight"].to_numpy()[:, None])
        if isinstance(total, np.ndarray):
            a, b = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(total[a, b])], ["a", "b", "total"])

    return make


def _covariance(vectors: DataFrame, centred, n: int, size: int) -> np.ndarray:
    out = np.zeros((size, size))
    sums = vectors.mapInArrow(_products(centred), "a int, b int, total double").groupBy("a", "b").agg(F.sum("total"))
    for a, b, total in sums.collect():
        out[a, b] = out[b, a] = total / n
    return out


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, by_count: bool = False) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained, identity_error of ``vectors`` (vec_id, embedding).

    Components of each vector become ``floor(scale * component)``. Each distinct vector counts
    once in the fit, or with ``by_count`` as often as it occurs; ``n`` is the sum of these
    weights. ``component`` numbers the directions by falling variance from 1, ``whitened`` is the
    vector's distance from the mean along it over its standard deviation, and ``explained`` the
    direction's share of all variance. ``deviation`` is the exact sum over dimensions of
    ``(n * x - sum of x) ** 2``, held at the largest long. ``identity_error`` says how far the
    covariance of the whitened vectors is from the identity.

    Left out are rows whose vector is null or empty, or holds null, non-finite or (scaled) over
    2**62 large components. Of vectors of several lengths only the most common length counts
    (of equally common ones the longer). Repeated rows are returned each. There are fewer
    components where the vectors vary in fewer directions, and no rows if they don't vary.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "whitening")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.select("vec_id", "embedding").mapInArrow(_encoded(scale), f"vec_id {kind}, size int, x binary")
    groups = scratch.table(rows.groupBy("size", "x").agg(F.count("*").alias("n_rows")))
    weight = F.col("n_rows") if by_count else F.lit(1).cast("long")
    sizes = groups.groupBy("size").agg(F.sum("n_rows").alias("rows"), F.sum(weight).alias("n")).orderBy(F.desc("rows"), F.desc("size")).first()
    empty = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if sizes is None:
        return spark.createDataFrame([], empty)
    size, all_rows, n = sizes
    distinct = groups.filter(F.col("size") == size).select("x", "n_rows", weight.alias("weight"))

    sums = distinct.mapInArrow(_sums, "dimension int, total string").groupBy("dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    centre = Centre(n, [int(total) for _, total in sorted(sums.collect())])
    covariance = _covariance(distinct, lambda batch: centre.centred(decode(batch["x"])), n, size)
    variances, directions = np.linalg.eigh(covariance)
    kept = [i for i in np.argsort(-variances, kind="stable")[:components].tolist() if variances[i] > max(LEAST_VARIANCE * variances.max(), 0)]
    if not kept:
        return spark.createDataFrame([], empty)
    scaled = directions[:, kept] / np.sqrt(variances[kept])
    explained = (variances[kept] / np.trace(covariance)).tolist()

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = decode(batch["x"])
                z = pa.array(list(centre.centred(x) @ scaled), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(
                    [batch["x"], batch["n_rows"], batch["weight"], pa.array(centre.deviation(x)), z], ["x", "n_rows", "weight", "deviation", "z"])

    made = scratch.table(distinct.mapInArrow(whitened, "x binary, n_rows long, weight long, deviation long, z array<double>"))
    # Their mean is zero by construction, so they are centred as they stand.
    identity = _covariance(made, lambda batch: np.stack(batch["z"].to_numpy(zero_copy_only=False)), n, len(kept))
    error = float(np.abs(identity - np.eye(len(kept))).max())

    hot = F.col("n_rows") > HOT_SHARE * all_rows
    few, rest = made.filter(hot).select("x", "deviation", "z"), made.filter(~hot).select("x", "deviation", "z")
    same = rows.filter(F.col("size") == size).select("vec_id", "x")
    joined = same.join(F.broadcast(few), "x").union(
        same.join(F.broadcast(few.select("x")), "x", "left_anti").join(rest.hint("merge"), "x"))
    return joined.select("vec_id", "deviation", F.posexplode("z").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(e) for e in explained]), F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
