"""Near duplicates among documents: circulant MinHash, banding, exact Jaccard verification.

Documents are near duplicates when their sets of word shingles have a Jaccard similarity of at
least a threshold. The job finds the connected groups of such documents:

1. Each text becomes its set of shingle hashes and, from two fixed permutations, its MinHash
   signature. The first permutation places the shingles on a ring; the second, read from each
   place onwards, gives all coordinates, since coordinate k uses it shifted by k. Texts with
   equal sets form one class, and only one text of each class goes on.
2. Bands of coordinates are hashed. Documents that share a band are candidates, and the
   connected candidates form a cluster. Only hashes are shuffled here.
3. The texts of a cluster meet once in a task, which compares their full sets. A cluster too
   large for one task is dealt out by pairs of blocks, so nothing is capped or left out.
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
from meterwise.llm.words import mix64, shingle_hashes, slices

BAND_ROWS = 8
#: Chance that banding misses a pair exactly at the threshold.
MISS = 1e-4
RING = 1 << 20
#: Text characters that may meet in one comparing task.
UNIT_CHARS = 4_000_000


def band_count(threshold: float, rows: int = BAND_ROWS, miss: float = MISS) -> int:
    """Bands needed so that a pair at the threshold shares none with chance ``miss`` at most."""
    return max(1, math.ceil(math.log(miss) / math.log1p(-min(threshold, 1 - 1e-9) ** rows)))


class CirculantMinHash:
    """Signatures of ``size`` coordinates from two permutations of a ring of places."""

    def __init__(self, size: int):
        rng = np.random.default_rng(7)
        self.size = size
        self.place = rng.permutation(RING).astype(np.uint32)
        order = rng.permutation(RING).astype(np.uint32)
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:size]]), size)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """For each shift the least value of the second permutation over the places of all shingles."""
        least = np.full(self.size, RING, np.uint32)
        places = self.place[shingles & np.uint64(RING - 1)]
        for start in range(0, len(places), 512):
            np.minimum(least, self.shifted[places[start : start + 512]].min(axis=0), out=least)
        return least


def set_key(shingles: np.ndarray) -> bytes:
    """128-bit digest of a shingle set; equal for equal sets only, for all practical purposes."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def signatures(docs: DataFrame, threshold: float, rows: int = BAND_ROWS) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_key and band hashes of each document (the last two null without words)."""
    bands = band_count(threshold, rows)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(bands * rows)
        weights = np.random.default_rng(11).integers(1, 2**63, rows, dtype=np.uint64) | np.uint64(1)
        salt = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            for start, texts in slices(batch["text"]):
                counts, keys, hashes = [], [], []
                for shingles in shingle_hashes(texts):
                    counts.append(len(shingles))
                    if not len(shingles):
                        keys.append(None)
                        hashes.append(None)
                        continue
                    keys.append(set_key(shingles))
                    grid = hasher.signature(shingles).reshape(bands, rows).astype(np.uint64)
                    hashes.append(mix64(mix64((mix64(grid + np.uint64(1)) * weights).sum(axis=1, dtype=np.uint64)) + salt).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(texts)), batch["text_hash"].slice(start, len(texts)), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))],
                    ["doc_id", "text_hash", "n_shingles", "set_key", "bands"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return texts.mapInArrow(make, "doc_id long, text_hash long, n_shingles long, set_key binary, bands array<long>")


def _linked(texts: pa.Array, percent: int) -> list[tuple[bytes, bytes]]:
    """Keys of linked sets: each set with the first one of its component among ``texts``."""
    sets: dict[bytes, np.ndarray] = {}
    for _, part in slices(texts):
        for shingles in shingle_hashes(part):
            if len(shingles):
                sets[set_key(shingles)] = shingles
    keys = sorted(sets)
    if len(keys) < 2:
        return []
    sizes = np.array([len(sets[k]) for k in keys])
    shingles, owner = np.concatenate([sets[k] for k in keys]), np.repeat(np.arange(len(keys)), sizes)
    _, index = np.unique(shingles, return_inverse=True)
    order = np.argsort(index, kind="stable")
    holders, ends = owner[order], np.cumsum(np.bincount(index))
    starts, at = np.concatenate(([0], ends[:-1])), np.concatenate(([0], np.cumsum(sizes)))
    a, b = [], []
    for i in range(len(keys) - 1):
        own = index[at[i] : at[i + 1]]
        own = own[ends[own] - starts[own] > 1]
        shared = np.zeros(len(keys), np.int64)
        for part in range(0, len(own), 256):
            shared += np.bincount(np.concatenate([holders[starts[k] : ends[k]] for k in own[part : part + 256].tolist()]), minlength=len(keys))
        shared = shared[i + 1 :]
        found = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1 :] - shared)) + i + 1
        a.append(np.full(len(found), i))
        b.append(found)
    if not a:
        return []
    least = local_components(len(keys), np.concatenate(a), np.concatenate(b))
    return [(keys[i], keys[j]) for i, j in enumerate(least.tolist()) if i != j]


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id, text_hash, kept; a row per document.

    Two documents are linked if their shingle sets have a Jaccard similarity of ``percent`` per
    cent or more; ``component_id`` is the smallest doc_id that links lead to, and ``kept`` marks
    the document that has it. ``docs`` needs doc_id and text; other columns are ignored.

    Null, empty and wordless texts have no shingles and link with nothing. Repeated rows share
    a component; rows that repeat one doc_id are judged by their own texts. A row with a null
    doc_id links with nothing, has a null component_id and is kept. No rows give no rows.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = scratch.table(signatures(docs, percent / 100))
    linkable = rows.filter("doc_id is not null and set_key is not null")

    # One row for each distinct set, under its smallest doc_id. A shared id only merges candidates.
    classes = scratch.table(linkable.groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows"), F.min_by("bands", "doc_id").alias("bands")))
    banded = classes.select("first_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first_id").alias("a"), F.max("first_id").alias("b")).filter("a <> b").select("band", "a")
    clusters = components(banded.join(shared, "band").select("a", F.col("first_id").alias("b")), scratch)
    members = clusters.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"))
    texts = scratch.table(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(members, "doc_id"))
    units = block_pairs(texts, "cluster", "doc_id", F.length("text") + 100, UNIT_CHARS, scratch)

    def link(unit: pa.Table) -> pa.Table:
        pairs = _linked(pa.concat_arrays(unit["text"].chunks), percent)
        return pa.table({"a": pa.array([x for x, _ in pairs], pa.binary()), "b": pa.array([x for _, x in pairs], pa.binary())})

    links = units.select("cluster", "unit_a", "unit_b", "text").groupBy("cluster", "unit_a", "unit_b").applyInArrow(link, "a binary, b binary")
    joined = components(links, scratch).withColumnRenamed("id", "set_key")

    least = classes.join(joined, "set_key").groupBy("component").agg(F.min("first_id").alias("least_id"))
    linked = joined.join(least, "component").select("set_key", "least_id")
    copies = classes.filter("n_rows > 1").join(linked, "set_key", "left_anti").select("set_key", F.col("first_id").alias("least_id"))
    groups = scratch.table(linked.union(copies))

    out = linkable.join(groups, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("least_id", "doc_id").alias("component_id"), "text_hash")
    alone = rows.filter("doc_id is null or set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_hash")
    return out.union(alone).withColumn("kept", F.expr("doc_id <=> component_id"))
