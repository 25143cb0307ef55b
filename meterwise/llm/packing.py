"""Pack documents into training sequences of several permitted lengths, by best fit.

Documents are placed from long to short. Each goes into the open sequence with the least room
that still holds it, whatever that sequence's length. If none does, a new sequence is opened at
the permitted length with the least cost for each token that is left to fill it. At the end
every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.scratch import Scratch
from meterwise.llm.tokens import token_counts

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Documents that are packed together; more would fill the sequences hardly better.
GROUP_ROWS = 50_000


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on a sequence: fixed, by token, and for attention by pairs of tokens."""
    return 256 + capacity + capacity * capacity / 16384


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES, cost: Callable[[int], float] = sequence_cost) -> tuple[list[int], list[int], list[int]]:
    """For each length its sequence and its start there, and the capacity of each sequence.

    No length may exceed the largest capacity. Equal lengths are placed in the given order.
    """
    place, start = [0] * len(lengths), [0] * len(lengths)
    used: list[int] = []
    opened: list[int] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if some sequence has room for exactly r more
    left = sum(lengths)
    for i in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        length = lengths[i]
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in capacities if c >= length), key=lambda c: (cost(c) / max(1, min(c, left)), c))
            sequence = len(used)
            used.append(0)
            opened.append(room)
        place[i], start[i] = sequence, used[sequence]
        used[sequence] += length
        left -= length
        if room > length:
            with_room[room - length].append(sequence)
            rooms |= 1 << (room - length)
    return place, start, [min(c for c in capacities if c >= n) for n in used]


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``pack`` for ``docs`` (doc_id, text, maybe place), each with its token ids by the vocabulary file and an end id."""
    # Counts are stored first: with both steps in one task, twice as many Python processes would run.
    return pack(Scratch(docs.sparkSession, "packing").table(token_counts(docs, tokenizer)))


def pack(lengths: DataFrame, capacities: Sequence[int] = CAPACITIES, cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """Where each document goes: a row for each piece of a document.

    ``lengths`` has doc_id and n_tokens. The result has doc_id, doc_start (tokens of the document
    before the piece), n_tokens, sequence_id, capacity, sequence_start. A document longer than
    the largest capacity is cut into pieces of that capacity and a rest; nothing is dropped.

    Each task packs the documents that it reads, some ten thousand at a time, so there is no
    shuffle. If ``lengths`` has a column ``place``, documents are packed by ranges of it, and
    sequences are numbered in its order, those of a range by the mean place of their pieces. Null and zero lengths
    take no room: they have one piece of 0 tokens in a sequence of their group. Repeated rows
    are packed each. No rows give no rows.
    """
    ordered = "place" in lengths.columns
    if ordered:
        lengths = lengths.repartitionByRange("place").sortWithinPartitions("place")
    capacities = sorted(capacities)
    largest = capacities[-1]
    total = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))
    cuts = F.sequence(F.lit(0).cast("long"), F.greatest(total - 1, F.lit(0)), F.lit(largest).cast("long"))
    pieces = lengths.select(F.col("doc_id").cast("long"), total.alias("total"), F.explode(cuts).alias("doc_start"))
    pieces = pieces.select("doc_id", "doc_start", F.least(F.lit(largest), F.col("total") - F.col("doc_start")).cast("long").alias("n_tokens"))

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, waiting = TaskContext.get().partitionId() << 40, [], 0

        def packed(first: int) -> tuple[int, pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            place, start, sizes = best_fit(rows["n_tokens"].to_pylist(), capacities, cost)
            if ordered:
                turn = np.argsort(np.bincount(place, np.arange(len(place))) / np.bincount(place), kind="stable")
                place, sizes = np.argsort(turn)[place].tolist(), [sizes[k] for k in turn]
            out = pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array([first + p for p in place], pa.int64()), pa.array([sizes[p] for p in place], pa.int64()), pa.array(start, pa.int64())],
                ["doc_id", "doc_start", "n_tokens", "sequence_id", "capacity", "sequence_start"])
            return first + len(sizes), out

        for batch in batches:
            if len(batch):
                held.append(batch)
                waiting += len(batch)
            if waiting >= GROUP_ROWS:
                first, out = packed(first)
                yield out
                held, waiting = [], 0
        if held:
            yield packed(first)[1]

    return pieces.mapInArrow(groups, "doc_id long, doc_start long, n_tokens long, sequence_id long, capacity long, sequence_start long")
