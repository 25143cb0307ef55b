"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """One row (id, component) for every end of a link; ``links`` has the columns a and b.

    Each round every node joins its least neighbour (itself included) and links between
    joined nodes go, so the graph shrinks by a constant factor. The order is that of the ids
    in the first round, which settles stars around their least node at once, and a new random
    one in each later round, which keeps long chains from taking a round for each node. A
    node's neighbours are only ever reduced to their minimum, so hubs need no special care.
    ``component`` is the same id for all nodes of a component, and null ids are ignored.
    """
    links = links.filter("a is not null and b is not null and a <> b").select("a", "b").distinct()
    links, labels, turn = scratch.table(links), None, 0
    while labels is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        if turn:
            rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("id"))
            least = both.groupBy("a").agg(F.min(rank("b")).alias("least")).select("a", F.least(rank("a"), "least")["id"].alias("to"))
        else:
            least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        least = scratch.table(least.withColumnRenamed("a", "node"))
        ends = links.join(least, F.col("a") == F.col("node")).select(F.col("to").alias("a"), "b")
        ends = ends.join(least, F.col("b") == F.col("node")).select("a", F.col("to").alias("b"))
        rest = scratch.table(ends.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if labels is None:
            moved = least.select(F.col("node").alias("id"), F.col("to").alias("component"))
        else:
            moved = labels.join(least, F.col("component") == F.col("node"), "left").select("id", F.coalesce("to", "component").alias("component"))
        moved = scratch.table(moved)
        for old in (links, least) if labels is None else (links, least, labels):
            scratch.drop(old)
        links, labels, turn = rest, moved, turn + 1
    return labels


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the least node that the links a[i]-b[i] connect it with."""
    least = np.arange(n)
    while len(a):
        low = np.minimum(least[a], least[b])
        before = least.copy()
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == before).all():
            break
    return least
