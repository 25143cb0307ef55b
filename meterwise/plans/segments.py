"""Groups of electricity meters whose average days have the same shape."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.store import Warehouse
from meterwise.plans.common import readings
from meterwise.plans.estimates import HALF_HOURS, half_hour_of_day
from meterwise.session import checkpoint_root
from meterwise.sources.tables import Tables

# A grouping is stable when no meter is farther from its own centre than this times another one.
STABLE_WITHIN = 1.005


def day_profiles(rd: DataFrame) -> DataFrame:
    """Each meter's mean use per local half-hour as shares of their sum; null without all 48, or without use."""
    means = rd.groupBy("mpxn", half_hour_of_day("period_from").alias("_half")).agg(
        F.avg("raw_value").cast("double").alias("_mean")
    )
    by_half = F.array_sort(F.collect_list(F.struct("_half", "_mean")))
    days = means.groupBy("mpxn").agg(by_half.alias("_day"))
    total = F.aggregate("_day", F.lit(0.0), lambda acc, h: acc + h["_mean"])
    usable = (F.size("_day") == HALF_HOURS) & (total > 0)
    return days.withColumn("_total", total).select(
        "mpxn", F.when(usable, F.transform("_day", lambda h: h["_mean"] / F.col("_total"))).alias("profile")
    )


def _distance(centre: list[float]) -> Column:
    squares = F.zip_with("profile", F.lit(centre), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))


def assign(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the nearest centre's ``segment`` and the ``distances`` to all centres."""
    out = profiles.withColumn("distances", F.array(*[_distance(c) for c in centres]))
    return out.withColumn("segment", (F.array_position("distances", F.array_min("distances")) - 1).cast("int"))


def _centres(assigned: DataFrame) -> dict[int, list[float]]:
    """Mean profile of each segment: at most k rows."""
    means = [F.avg(F.col("profile")[i]) for i in range(HALF_HOURS)]
    return {r.segment: list(r.centre) for r in assigned.groupBy("segment").agg(F.array(*means).alias("centre")).collect()}


def segment_profiles(profiles: DataFrame, k: int, seed: int = 7) -> tuple[DataFrame, list[list[float]]]:
    """Stable grouping of non-null ``profiles`` into k segments, with their centres.

    K-means gives the start; meters are then moved to their nearest centre until
    every one stays. A segment that loses all its meters restarts at the profile
    farthest from its centre. Up to k distinct profiles are a segment each.
    """
    distinct = [list(r.profile) for r in profiles.select("profile").distinct().limit(k + 1).collect()]
    if not distinct:
        return assign(profiles, [[0.0] * HALF_HOURS]), []
    if len(distinct) <= k:
        return assign(profiles, sorted(distinct)), sorted(distinct)
    model = KMeans(k=k, seed=seed, tol=1e-8, maxIter=100).fit(profiles.select(array_to_vector("profile").alias("features")))
    centres = [c.tolist() for c in model.clusterCenters()]
    while True:
        assigned = assign(profiles, centres)
        found = _centres(assigned)
        if len(found) < k:
            far = assigned.orderBy(F.array_min("distances").desc(), "mpxn").select("profile").first()
            centres = [*found.values(), list(far.profile)]
            continue
        centres = [found[i] for i in range(k)]
        settled = assigned.drop("distances").withColumn("distances", F.array(*[_distance(c) for c in centres]))
        own = F.element_at("distances", F.col("segment") + 1)
        if settled.filter(own > F.array_min("distances") * STABLE_WITHIN + 1e-12).isEmpty():
            return settled, centres


def load_profile_segments(
    spark: SparkSession, data_dir: str, k: int = 8, warehouse: Warehouse | None = None
) -> DataFrame:
    """Segment of every electricity meter by the shape of its average day, and the distance to its centre.

    The centres (48 shares and the number of meters each) are stored as table
    ``load_profile_centres``. Meters without a full profile have nulls.
    """
    wh = warehouse or Warehouse.scratch(spark)
    checkpoint_root(spark)
    every = day_profiles(readings(Tables(spark, data_dir), ("E",))).checkpoint()
    assigned, centres = segment_profiles(every.filter(F.col("profile").isNotNull()), k)
    placed = assigned.select("mpxn", "segment", F.array_min("distances").alias("_nearest"),
                             F.element_at("distances", F.col("segment") + 1).alias("distance"))
    stored = spark.createDataFrame(list(enumerate(centres)), "segment int, centre array<double>")
    wh.replace("load_profile_centres", stored.join(placed.groupBy("segment").agg(F.count(F.lit(1)).alias("meters")), "segment"))
    return every.select("mpxn").join(placed.drop("_nearest"), "mpxn", "left")
