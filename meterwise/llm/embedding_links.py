"""Near duplicates among embeddings, found by sorted projection passes.

In each pass every vector gets a sequence of random hashes, the signs of its projections on
random directions, and the vectors are sorted by it. Vectors at a small angle share long
beginnings, so they come to lie close together; each is compared with the next ones in order.
Where more vectors share a beginning than that reaches, all of them are compared with each other.
Verified pairs of all passes are united into components. How many links a vector has is then
counted inside its component, over all its members.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.blocks import block_pairs
from meterwise.llm.components import components, local_components
from meterwise.llm.scratch import Scratch

#: Following neighbours that a vector is compared with in each pass.
WINDOW = 64
#: Random hashes in the sort key of a pass.
KEY_BITS = 48
#: Chance that all passes miss a pair exactly at the threshold.
MISS = 1e-4
#: Vectors that may meet in one counting task.
UNIT_VECTORS = 4000


def shared_hashes(rows: int, window: int = WINDOW) -> int:
    """Leading hashes that half a window of ``rows`` evenly spread vectors have in common."""
    return min(KEY_BITS, math.ceil(max(0.0, math.log2(max(rows, 1) / window)) + 1))


def pass_count(rows: int, threshold: float, window: int = WINDOW, miss: float = MISS) -> int:
    """Passes after which a pair at the threshold has shared its leading hashes at least once, but for the chance ``miss``."""
    together = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** shared_hashes(rows, window)
    return max(1, math.ceil(math.log(miss) / math.log1p(-min(together, 1 - 1e-9))))


def vectors_of(column: pa.Array) -> list[np.ndarray | None]:
    """Each embedding in double precision, scaled to length 1; null where it can't be compared."""
    out = []
    for x in column.to_pylist():
        v = None
        if x and None not in x:
            v = np.array(x, np.float64)
            most = np.abs(v).max()
            v = v / most if np.isfinite(most) and most > 0 else None
            v = None if v is None else v / np.linalg.norm(v)
        out.append(v)
    return out


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, units, keys = batch["label"].to_pylist(), [], []
        for vec_id, label, v in zip(batch["vec_id"].to_pylist(), labels, vectors_of(batch["embedding"])):
            held = v is not None and label is not None and vec_id is not None
            units.append(v.tobytes() if held else None)
            keys.append(hashlib.blake2b(f"{label} ".encode() + units[-1], digest_size=16).digest() if held else None)
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], batch["label"], pa.array(keys, pa.binary()), pa.array(units, pa.binary())], ["vec_id", "label", "vec_key", "unit"])


def _matrix(units: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def _sort_keys(passes: int):
    """One sort key for each pass and vector."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        places = np.int64(1) << np.arange(KEY_BITS, dtype=np.int64)[::-1]
        for batch in batches:
            units = batch["unit"].to_pylist()
            keys = []
            for unit in units:
                n = len(unit) // 8
                if n not in directions:
                    directions[n] = np.random.default_rng(n).standard_normal((n, passes * KEY_BITS))
                signs = np.frombuffer(unit, np.float64) @ directions[n] > 0
                keys.append(signs.reshape(passes, KEY_BITS) @ places)
            yield pa.RecordBatch.from_arrays(
                [batch["label"], batch["vec_key"], batch["unit"], pa.array(keys, pa.list_(pa.int64()))], ["label", "vec_key", "unit", "sort_keys"])

    return make


def _neighbours(threshold: float, window: int):
    """Verified pairs among each vector and the next ones, over vectors that arrive in sorted order."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            new = list(zip(batch["turn"].to_pylist(), batch["label"].to_pylist(), batch["size"].to_pylist(), batch["vec_key"].to_pylist(), batch["unit"].to_pylist()))
            rows, old, start, pairs = held + new, len(held), 0, []
            while start < len(rows):  # runs of one pass, label and vector length
                stop = start
                while stop < len(rows) and rows[stop][:3] == rows[start][:3]:
                    stop += 1
                run, a, b = _matrix([r[4] for r in rows[start:stop]]), [], []
                for step in range(1, min(window, len(run) - 1) + 1):
                    first = max(0, old - start - step)
                    near = np.flatnonzero(np.einsum("ij,ij->i", run[first : len(run) - step], run[first + step :]) >= threshold) + first
                    a.append(near)
                    b.append(near + step)
                if a:
                    least = local_components(len(run), np.concatenate(a), np.concatenate(b))
                    pairs += [(rows[start + i][3], rows[start + j][3]) for i, j in enumerate(least.tolist()) if i != j]
                start = stop
            held = rows[-window:]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in pairs], pa.binary()), pa.array([x for _, x in pairs], pa.binary())], ["a", "b"])

    return find


def _unit_links(threshold: float):
    """Links that connect the vectors of a unit as all its verified pairs do."""

    def find(unit: pa.Table) -> pa.Table:
        keys, x = unit["vec_key"].to_pylist(), _matrix(unit["unit"].to_pylist())
        least = np.arange(len(x))
        for start in range(0, len(x), 512):
            a, b = np.nonzero(x[start : start + 512] @ x[start:].T >= threshold)
            if len(a) > min(512, len(x) - start):  # more than each vector with itself
                least = local_components(len(x), np.concatenate((a + start, np.arange(len(x)))), np.concatenate((b + start, least)))
        linked = [(keys[i], keys[j]) for i, j in enumerate(least.tolist()) if i != j]
        return pa.table({"a": pa.array([a for a, _ in linked], pa.binary()), "b": pa.array([b for _, b in linked], pa.binary())})

    return find


def _crowded_links(keyed: DataFrame, joined: DataFrame, shared: int, threshold: float, window: int, scratch: Scratch) -> DataFrame | None:
    """Links among vectors that share their leading hashes with more others than a window holds.

    ``joined`` has the components known so far; where all belong to one, there is nothing to find.
    If the crowds of a label take more comparisons than all its vectors do, these are compared once.
    """
    crowd, kind = ["turn", "label", "size", "beginning"], ["label", "size"]
    placed = keyed.select("label", "size", "vec_key", F.posexplode("sort_keys").alias("turn", "sort_key"))
    placed = placed.select("turn", *kind, F.shiftright("sort_key", KEY_BITS - shared).alias("beginning"), "vec_key")
    crowds = scratch.table(placed.groupBy(*crowd).count().filter(F.col("count") > window))
    if crowds.isEmpty():
        return None
    members = placed.join(crowds, crowd).join(joined.withColumnRenamed("id", "vec_key"), "vec_key", "left")
    members = scratch.table(members.withColumn("component", F.coalesce("component", "vec_key")))
    open_crowds = members.groupBy(*crowd).agg(F.first("count").alias("count"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    work = open_crowds.groupBy(*kind).agg(F.sum(F.col("count").cast("double") * F.col("count")).alias("work"))
    sizes = keyed.groupBy(*kind).agg(F.count("*").cast("double").alias("n"))
    whole = scratch.table(work.join(sizes, kind).select(*kind, (F.col("work") >= F.col("n") * F.col("n")).alias("whole")))
    name = lambda *parts: F.concat_ws(" ", *parts, "size", F.col("label").cast("string")).alias("crowd")
    parts = members.join(open_crowds.select(*crowd), crowd).join(whole.filter("not whole"), kind).select(name("turn", "beginning"), "vec_key")
    parts = parts.join(keyed.select("vec_key", "unit"), "vec_key").select("crowd", "vec_key", "unit")
    rows = parts.union(keyed.join(whole.filter("whole"), kind).select(name(F.lit("all")), "vec_key", "unit"))
    units = block_pairs(rows, "crowd", "vec_key", F.lit(1), UNIT_VECTORS, scratch)
    return scratch.table(units.groupBy("crowd", "unit_a", "unit_b").applyInArrow(_unit_links(threshold), "a binary, b binary"))


def _count_links(threshold: float):
    """For each vector of a unit the rows that it links with: in the other block, once also in its own."""

    def count(unit: pa.Table) -> pa.Table:
        x, block = _matrix(unit["unit"].to_pylist()), unit["block"].to_numpy()
        weight, first = unit["n_rows"].to_numpy(), unit["first_unit"].to_numpy()
        links = np.zeros(len(x), np.int64)
        for start in range(0, len(x), 512):
            stop = start + 512
            near = x[start:stop] @ x.T >= threshold
            near &= (block[start:stop, None] != block) | first[start:stop, None]
            near[np.arange(len(near)), np.arange(start, start + len(near))] = False
            links[start:stop] = near @ weight
        return pa.table({"vec_key": unit["vec_key"], "n": links})

    return count


def embedding_links(vectors: DataFrame, threshold: float = 0.93, window: int = WINDOW) -> DataFrame:
    """vec_id, n_links, component_id, kept of every row of ``vectors`` (vec_id, label, embedding).

    Rows link if they have the same label and a cosine of ``threshold`` or more. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest vec_id that links
    lead to, and ``kept`` marks the row that has it.

    A row links with nothing if its vec_id or label is null, or its embedding is null, empty,
    zero or holds a null or non-finite component; vectors of different length don't link. Equal
    vectors of a label are compared once for all. Repeated rows link with each other.
    """
    scratch = Scratch(vectors.sparkSession, "embedding-links")
    kind = vectors.schema["label"].dataType.simpleString()
    rows = scratch.table(vectors.select(F.col("vec_id").cast("long"), "label", "embedding").mapInArrow(_keyed, f"vec_id long, label {kind}, vec_key binary, unit binary"))
    linkable = rows.filter("vec_key is not null")
    classes = scratch.table(linkable.groupBy("vec_key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("n_rows"), F.first("label").alias("label"), F.first("unit").alias("unit")))

    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    passes = pass_count(largest, threshold, window)
    keyed = classes.select("label", "vec_key", "unit").mapInArrow(_sort_keys(passes), f"label {kind}, vec_key binary, unit binary, sort_keys array<long>")
    keyed = scratch.table(keyed.withColumn("size", F.length("unit")))
    order = ["turn", "label", "size", "sort_key", "vec_key"]
    sorted_rows = (
        keyed.select("label", "vec_key", "unit", "size", F.posexplode("sort_keys").alias("turn", "sort_key"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
    )
    joined = components(sorted_rows.mapInArrow(_neighbours(threshold, window), "a binary, b binary"), scratch)
    more = _crowded_links(keyed, joined, shared_hashes(largest, window), threshold, window, scratch)
    if more is not None and not more.isEmpty():
        joined = components(more.union(joined.select("id", "component")), scratch)

    members = classes.join(joined.withColumnRenamed("id", "vec_key"), "vec_key")
    units = block_pairs(members.select("component", "vec_key", "unit", "n_rows"), "component", "vec_key", F.lit(1), UNIT_VECTORS, scratch)
    counted = units.groupBy("component", "unit_a", "unit_b").applyInArrow(_count_links(threshold), "vec_key binary, n long").groupBy("vec_key").agg(F.sum("n").alias("n"))
    least = members.groupBy("component").agg(F.min("first_id").alias("least_id"))
    linked = members.join(least, "component").join(counted, "vec_key").select("vec_key", "least_id", (F.col("n") + F.col("n_rows") - 1).alias("n_links"))
    copies = classes.filter("n_rows > 1").join(joined.select(F.col("id").alias("vec_key")), "vec_key", "left_anti")
    groups = scratch.table(linked.union(copies.select("vec_key", F.col("first_id").alias("least_id"), (F.col("n_rows") - 1).alias("n_links"))))

    out = linkable.join(groups, "vec_key", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("least_id", "vec_id").alias("component_id"))
    alone = rows.filter("vec_key is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return out.union(alone).withColumn("kept", F.expr("vec_id <=> component_id"))
