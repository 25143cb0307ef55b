"""Temporal joins over half-open validity ranges ``[start, end)`` (null end = open).

* ``interval_join``  – each point joins every range of its key containing it.
* ``asof_ranges``    – turn "latest start at or before t" into a containment
  range ``[start, next start)``, so as-of lookups are interval joins too.
* ``with_ranges_of_day`` – days of many points each get the ranges of their key that touch the day.
* ``overlapping_pairs`` – pairs of ranges of one key sharing an instant.

None of them lets Spark fall back to a nested-loop join: there is always an
equality key, and large point sets meet dense ranges through a time-bucket key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.calendar import local_date

# Largest estimated size of a side broadcast to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Long ranges are copied under this many keys, so the points of one busy key spread over as many tasks.
LONG_RANGE_KEYS = 8


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame's optimised plan (no job is run)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES, factor: int = 1) -> DataFrame:
    """Mark ``df`` for broadcast only when ``factor`` x its estimated size fits ``limit``.

    Beyond the limit the join stays a shuffle join (with AQE's skew handling).
    """
    if estimated_bytes(df) * max(factor, 1) <= limit:
        return F.broadcast(df)
    return df


def _bucket_of(ts, micros: int):
    return F.floor(F.unix_micros(ts) / F.lit(micros)).cast("long")


def _contains(ts: str, start: str, end: str):
    return (F.col(ts) >= F.col(start)) & (F.col(end).isNull() | (F.col(ts) < F.col(end)))


def interval_join(
    points: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    ts: str,
    start: str,
    end: str,
    bucket_seconds: int | Sequence[int] | None = None,
    max_buckets: int = 2,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join each point to every range with equal ``on`` keys and ``start <= ts < end``.

    Without ``bucket_seconds`` the join is an equi-join on ``on`` with the range as
    a residual condition; use it when few ranges share a key (agreements of one
    meter point). With bucket sizes (one or several, e.g. an hour and a day) each
    range goes to the smallest size whose buckets it spans at most
    ``max_buckets`` of; it is copied into each bucket it covers and joined on
    ``on`` + bucket, so a point only meets ranges near it in time. Longer or
    open-ended ranges (few per key) are copied under ``LONG_RANGE_KEYS`` keys, of
    which a point probes the one of its hour. Every range is in exactly one
    part, so the union of the parts is the full answer.

    Column names other than ``on`` must not collide between the two sides.
    """
    on = list(on)
    if bucket_seconds is None:
        side = broadcast_if_small(ranges, broadcast_limit)
        return _containment_join(points, side, on, ts, start, end)

    sizes = sorted({int(bucket_seconds)} if isinstance(bucket_seconds, int) else {int(b) for b in bucket_seconds})
    levels = len(sizes)
    remaining = ranges
    tagged = []
    point_keys = []
    for level, size in enumerate(sizes):
        micros = size * 1_000_000
        first = _bucket_of(F.col(start), micros)
        last = _bucket_of(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"), micros)
        fits = F.col(end).isNotNull() & (last - first < max_buckets)
        # Bucket keys of all levels share one column: bucket x levels + level.
        keys = F.transform(F.sequence(first, last), lambda x: x * levels + level)
        tagged.append(remaining.filter(fits).withColumn("_bucket", F.explode(keys)))
        remaining = remaining.filter(~F.coalesce(fits, F.lit(False)))
        point_keys.append(_bucket_of(F.col(ts), micros) * levels + level)
    spread = F.sequence(F.lit(0), F.lit(LONG_RANGE_KEYS - 1))
    tagged.append(remaining.withColumn("_bucket", F.explode(F.transform(spread, lambda k: (-1 - k).cast("long")))))
    point_keys.append(-1 - F.pmod(_bucket_of(F.col(ts), 3_600_000_000), F.lit(LONG_RANGE_KEYS)))
    side = tagged[0]
    for part in tagged[1:]:
        side = side.unionByName(part)
    side = broadcast_if_small(side, broadcast_limit, factor=max(max_buckets, LONG_RANGE_KEYS))
    # Each point probes one bucket per level plus the long-range key: one join, points read once.
    probes = points.withColumn("_bucket", F.explode(F.array(*point_keys)))
    return _containment_join(probes, side, on + ["_bucket"], ts, start, end).drop("_bucket")


def _containment_join(points: DataFrame, ranges: DataFrame, on: Sequence[str], ts: str, start: str, end: str) -> DataFrame:
    return points.join(ranges, list(on), "inner").filter(_contains(ts, start, end))


def with_ranges_of_day(days: DataFrame, ranges: DataFrame, on: Sequence[str], start: str, end: str, name: str) -> DataFrame:
    """Add array ``name``: the ranges with equal ``on`` keys that may touch the row's local ``date``.

    A row that holds all points of a day meets its ranges once, not once per point. Ranges within
    two days are listed by day, the others by month. The newest start's month stands for all later
    ones, so ranges that are open or end in a distant year need no copies there. Callers
    test each point (``in_force``), as a listed range may not contain it.
    """
    on = list(on)
    item = F.struct(*[c for c in ranges.columns if c not in on]).alias("_range")
    last = local_date(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"))
    spans = ranges.filter(F.col(end).isNull() | (F.col(end) > F.col(start))).select(
        *on, item, local_date(start).alias("_first"), last.alias("_last"))
    short = F.coalesce(F.datediff("_last", "_first") < 2, F.lit(False))
    by_day = spans.filter(short).select(*on, "_range", F.explode(F.sequence("_first", "_last")).alias("date"))
    by_day = by_day.groupBy(*on, "date").agg(F.collect_list("_range").alias("_short"))
    newest = F.trunc(F.lit(spans.filter(~short).agg(F.max("_first")).first()[0]).cast("date"), "month")
    months = F.sequence(F.trunc("_first", "month"), F.least(F.trunc("_last", "month"), newest), F.expr("INTERVAL 1 MONTH"))
    by_month = spans.filter(~short).select(*on, "_range", F.explode(months).alias("_month"))
    by_month = by_month.groupBy(*on, "_month").agg(F.collect_list("_range").alias("_long"))
    met = days.withColumn("_month", F.least(F.trunc("date", "month"), newest)).join(by_month, [*on, "_month"], "left")
    both = F.flatten(F.array_compact(F.array("_long", "_short")))
    return met.join(by_day, [*on, "date"], "left").withColumn(name, both).drop("_month", "_long", "_short")


def in_force(ranges: Column | str, at: Column, start: str, end: str) -> Column:
    """The elements of an array of ranges that contain the instant ``at``."""
    return F.filter(ranges, lambda r: (r[start] <= at) & (r[end].isNull() | (at < r[end])))


def for_each_point(points: Column | str, ranges: Column | str, result: Callable[[Column, Column], Column]) -> Column:
    """``result(point, ranges)`` for every element of array ``points``.

    ``ranges`` is worked out once. Named directly in a function of the points, a column that
    is itself an expression would be worked out again for each of them.
    """
    known = F.array(F.col(ranges) if isinstance(ranges, str) else ranges)
    return F.get(F.transform(known, lambda r: F.transform(points, lambda p: result(p, r))), F.lit(0))


def asof_ranges(
    ranges: DataFrame, on: Sequence[str], start: str, tie: str, next_name: str = "_next_start"
) -> DataFrame:
    """Add ``next_name`` = the next start of the same key (null for the last).

    "The row with the greatest start at or before t" is then exactly the row whose
    ``[start, next_name)`` contains t, whatever the row's own end says. Rows with
    equal starts are ordered by ``tie``; the last of them wins.
    """
    w = Window.partitionBy(*on).orderBy(F.col(start), F.col(tie))
    return ranges.withColumn(next_name, F.lead(start).over(w))


def asof_join(
    points: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    ts: str,
    start: str,
    tie: str,
    bucket_seconds: int | Sequence[int] | None = (3600, 86400),
    max_buckets: int = 2,
) -> DataFrame:
    """Backward as-of join: each point to the range of its key with the latest start <= ts."""
    with_next = asof_ranges(ranges, on, start, tie)
    return interval_join(
        points, with_next, on, ts, start, "_next_start", bucket_seconds, max_buckets
    ).drop("_next_start")


def in_force_at(ranges: DataFrame, as_of, start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Rows whose half-open range contains the instant ``as_of``."""
    t = F.lit(as_of).cast("timestamp") if not hasattr(as_of, "_jc") else as_of
    return ranges.filter((F.col(start) <= t) & (F.col(end).isNull() | (t < F.col(end))))


def overlapping_pairs(ranges: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Unordered pairs (id_a < id_b) of ranges of one key that share at least one instant.

    Two half-open ranges overlap exactly when one starts inside the other, so the
    pairs come from a range join of every start into the ranges of its key, not
    from pairing all ranges of a key.
    """
    starts = ranges.select(
        F.col(key), F.col(id_col).alias("_other"), F.col(start).alias("_o_from"), F.col(end).alias("_o_to")
    )
    spans = ranges.select(F.col(key), F.col(id_col).alias("_self"), F.col(start).alias("_s_from"),
                          F.col(end).alias("_s_to"))
    hits = interval_join(starts, spans, [key], "_o_from", "_s_from", "_s_to").filter(
        F.col("_other") != F.col("_self")
    )
    ends_open = F.col("_o_to").isNull() & F.col("_s_to").isNull()
    return (
        hits.select(
            F.col(key),
            F.least("_self", "_other").alias("id_a"),
            F.greatest("_self", "_other").alias("id_b"),
            F.greatest("_s_from", "_o_from").alias("overlap_from"),
            F.when(ends_open, F.lit(None).cast("timestamp"))
            .otherwise(F.least(F.coalesce("_s_to", "_o_to"), F.coalesce("_o_to", "_s_to")))
            .alias("overlap_to"),
        )
        .dropDuplicates([key, "id_a", "id_b"])
    )
