"""Overlapping validity ranges resolved into one timeline per key."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPEN = np.iinfo(np.int64).max


def first_in_force(starts: Sequence[int], ends: Sequence[int]) -> list[tuple[int, int, int]]:
    """``(range, start, end)`` of every stretch in which a range is the first one in force.

    Ranges are half-open and listed in order of precedence. A range that earlier ones cover in its
    middle has several stretches.
    """
    waiting = sorted(range(len(starts)), key=lambda i: starts[i], reverse=True)
    points = sorted({*starts, *ends})
    active: list[int] = []
    out: list[tuple[int, int, int]] = []
    for at, until in zip(points, points[1:]):
        while waiting and starts[waiting[-1]] <= at:
            heapq.heappush(active, waiting.pop())
        while active and ends[active[0]] <= at:
            heapq.heappop(active)
        if active:
            if out and out[-1][0] == active[0] and out[-1][2] == at:
                out[-1] = (active[0], out[-1][1], until)
            else:
                out.append((active[0], at, until))
    return out


def one_timeline(ranges: DataFrame, on: Sequence[str], order: Sequence[Column], start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """``ranges`` cut so that no two of a key overlap.

    Where several of them cover an instant, the first by ``order`` stays. Ranges are
    half-open, a null ``end`` is open; ranges of no length or covered by others go. Each key's ranges
    are resolved in one task, so a key should have thousands of ranges, not billions.
    """

    def resolve(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_order")
        starts = rows[start].cast(pa.int64()).to_numpy().tolist()
        ends = rows[end].cast(pa.int64()).fill_null(_OPEN).to_numpy().tolist()
        pieces = first_in_force(starts, ends)
        at, froms, tos = (np.array([p[i] for p in pieces], np.int64) for i in range(3))
        out = rows.drop(["_order"]).take(pa.array(at))
        for name, values, missing in ((start, froms, None), (end, tos, tos == _OPEN)):
            column = out.schema.get_field_index(name)
            kind = out.schema.field(name)
            out = out.set_column(column, kind, pa.array(np.where(values == _OPEN, 0, values), pa.int64(), mask=missing).cast(kind.type))
        return out

    # Numbered by Spark, so that any columns can order the ranges.
    numbered = ranges.withColumn("_order", F.row_number().over(Window.partitionBy(*on).orderBy(*order)))
    return numbered.groupBy(*on).applyInArrow(resolve, ranges.schema)
