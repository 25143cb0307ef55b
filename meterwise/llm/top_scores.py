"""Exact search for the rows with the highest inner product, by a uniform threshold in three phases.

A score is the sum of partial scores, one for each slice of the dimensions, and every task
keeps one score list per slice for its rows.

1. Each task takes the best entries of its lists and adds up their scores. The k-th best of all
   tasks' sums is a safe cutoff: no row below it is among the k best.
2. The cutoffs go to all tasks. A row that reaches the cutoff has at least one partial score of
   cutoff / slices or more, so the entries above this uniform threshold are sufficient.
3. The missing partial scores of these entries are added, those that reach the cutoff stay, and
   the k best of each task are merged.

Queries are taken in blocks of bounded size, each broadcast to the tasks over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.scratch import Scratch
from meterwise.llm.vectors import whole_vectors

#: Slices of the dimensions, each with a score list.
SLICES = 4
#: Queries broadcast at a time.
QUERY_BLOCK = 2000
#: Rows scored at a time.
ROW_BLOCK = 1024
#: Sums of whole numbers below this are exact in double precision.
EXACT = 2.0**53
LONGEST = 2**63 - 1


def _slice_scores(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Partial scores [slice, row, query]: exact doubles, or Python integers where doubles would round."""
    bound = float(np.abs(rows).max()) * float(np.abs(queries).max()) * rows.shape[1]
    if bound >= EXACT / SLICES:
        rows, queries = (np.vectorize(int, otypes=[object])(x) for x in (rows, queries))
    cuts = np.linspace(0, rows.shape[1], SLICES + 1).astype(int)
    return np.stack([rows[:, a:b] @ queries[:, a:b].T if b > a else np.zeros((len(rows), len(queries)), rows.dtype) for a, b in zip(cuts, cuts[1:])])


def _scored(batches: Iterator[pa.RecordBatch], scale: int, blocks: dict) -> Iterator[tuple]:
    """vec_ids, the queries of their length, their partial scores and which pairs are a query with itself."""
    for batch in batches:
        ids = batch["vec_id"]
        for rows, x in whole_vectors(batch["embedding"], scale):
            if x.shape[1] not in blocks:
                continue
            places, query_ids, queries = blocks[x.shape[1]]
            known = ids.take(pa.array(rows)).is_valid().to_numpy(zero_copy_only=False)
            vec_ids, x = ids.take(pa.array(rows[known])).to_numpy(), x[known]
            for start in range(0, len(x), ROW_BLOCK):
                part = vec_ids[start : start + ROW_BLOCK]
                yield part, places, _slice_scores(x[start : start + ROW_BLOCK], queries), part[:, None] == query_ids


def _best(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k entries of each query with the highest score, then the smallest vec_id."""
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < k
    return query[kept], score[order][kept], vec_id[order][kept]


def _entries(scores: np.ndarray, wanted: np.ndarray, vec_ids: np.ndarray, places: np.ndarray) -> tuple:
    """Query, whole score (within the range of long) and vec_id of the wanted pairs."""
    row, query = np.nonzero(wanted)
    total = scores[:, row, query].sum(0)
    if total.dtype == object:
        total = np.array([max(-LONGEST, min(LONGEST, int(t))) for t in total], np.int64)
    return places[query], total.astype(np.int64), vec_ids[row]


def _search(spread, scale: int, k: int, cutoffs=None):
    """Phase 1 without ``cutoffs``, phases 2 and 3 with them, over the rows of one task."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64),) * 3
        for vec_ids, places, scores, own in _scored(batches, scale, spread.value):
            if cutoffs is None:
                wanted, columns = np.zeros(own.shape, bool), np.arange(own.shape[1])
                for partial in scores:
                    # One more than k, as a query may find itself.
                    top = np.argpartition(-partial, min(k, len(partial) - 1), axis=0)[: k + 1] if partial.dtype != object else np.argsort(-partial, axis=0)[: k + 1]
                    wanted[top, columns] = True
            else:
                wanted = (scores * SLICES >= cutoffs.value[places]).any(0)
            new = _entries(scores, wanted & ~own, vec_ids, places)
            if cutoffs is not None:
                reached = new[1] >= cutoffs.value[new[0]]
                new = tuple(part[reached] for part in new)
            held = _best(*(np.concatenate(parts) for parts in zip(held, new)), k)
        yield pa.RecordBatch.from_arrays([pa.array(part) for part in held], ["query", "score", "vec_id"])

    return find


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have vec_id and embedding. Components become ``floor(scale * component)``, so
    scores are whole numbers and exact, held within the range of long. Of equal scores the smaller
    vec_id comes first. A row isn't found by a query with its own vec_id; a query has fewer than
    ``k`` rows if there are no more.

    Rows take no part if their vec_id is null, or their vector is null, empty or holds null or
    non-finite components. Vectors of different length aren't compared. Repeated rows are found
    each; of queries with the same vec_id the one with the greatest vector counts.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "top-scores")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    asked = scratch.table(queries.filter("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max("embedding").alias("embedding")))
    blocks = -(-asked.count() // QUERY_BLOCK)
    entry, found = "query long, score long, vec_id long", []
    for block in range(blocks):
        taken = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not taken.num_rows:
            continue
        query_ids = taken["vec_id"].to_numpy()
        by_size = {x.shape[1]: (at, query_ids[at], x) for at, x in whole_vectors(taken["embedding"].combine_chunks(), scale)}
        spread = spark.sparkContext.broadcast(by_size)
        lists = rows.mapInArrow(_search(spread, scale, k), entry)
        best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        kth = lists.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == k).select("query", "score").collect()
        # Doubles would round larger cutoffs.
        cutoff = np.full(len(query_ids), -np.inf, object if any(abs(score) >= EXACT for _, score in kth) else np.float64)
        for query, score in kth:
            if score > -LONGEST:
                cutoff[query] = score
        cutoffs = spark.sparkContext.broadcast(cutoff)
        names = spark.createDataFrame(list(enumerate(query_ids.tolist())), "query long, query_id long")
        top = rows.mapInArrow(_search(spread, scale, k, cutoffs), entry).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        found.append(scratch.table(top.join(F.broadcast(names), "query").select("query_id", "rank", "vec_id", "score")))
        spread.destroy()
        cutoffs.destroy()
    out = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for part in found:
        out = out.union(part)
    return out
