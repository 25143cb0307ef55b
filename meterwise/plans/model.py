"""Next-day electricity use per meter, learnt from complete-day history.

Features per meter and day use only earlier complete days of that meter: the
mean of the previous 7 and 28 complete days, the previous complete day, and the
same weekday one week earlier. The model is a non-negative blend of these
features whose weights minimise the absolute error over all days before the month
they are used in, or the plain 7-day mean where no blend was clearly better on those days. Training, scoring and the weight
search are Spark aggregations over all meters at once.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.operators.readings import daily_totals
from meterwise.operators.store import Warehouse
from meterwise.plans.common import readings
from meterwise.sources.tables import Tables

FEATURES = ("mean7", "mean28", "same_weekday", "previous")
GRID_STEPS = 5
HELD_OUT_DAYS = 14


def complete_daily_labels(t: Tables) -> DataFrame:
    """Complete local-day electricity totals per meter over all dates."""
    return daily_totals(readings(t, ("E",)), value="raw_value").filter("complete").select(
        "mpxn", "date", "total_kwh"
    )


def with_features(days: DataFrame) -> DataFrame:
    """Add features computed from each meter's earlier complete days only."""
    by_row = Window.partitionBy("mpxn").orderBy("date")
    by_day = Window.partitionBy("mpxn").orderBy("_day").rangeBetween(-7, -7)
    y = F.col("total_kwh").cast("double")
    out = (
        days.withColumn("_day", F.datediff("date", F.lit("1970-01-01")))
        .withColumn("mean7", F.avg(y).over(by_row.rowsBetween(-7, -1)))
        .withColumn("mean28", F.avg(y).over(by_row.rowsBetween(-28, -1)))
        .withColumn("previous", F.lag(y, 1).over(by_row))
        .withColumn("same_weekday", F.avg(y).over(by_day))
        .withColumn("_rank_from_end", F.row_number().over(Window.partitionBy("mpxn").orderBy(F.col("date").desc())))
    )
    base = F.coalesce(F.col("mean7"), F.lit(0.0))
    for name in ("mean28", "previous", "same_weekday"):
        out = out.withColumn(name, F.coalesce(F.col(name), base))
    return out.withColumn("mean7", base).drop("_day")


def weight_grid(steps: int = GRID_STEPS) -> list[tuple[float, ...]]:
    """All non-negative weight vectors over the features summing to 1, in 1/steps increments."""
    n = len(FEATURES)
    grid = []
    for combo in itertools.product(range(steps + 1), repeat=n):
        if sum(combo) == steps:
            grid.append(tuple(c / steps for c in combo))
    return grid


def _blend(weights: tuple[float, ...]):
    expr = F.lit(0.0)
    for w, name in zip(weights, FEATURES):
        if w:
            expr = expr + F.lit(w) * F.col(name)
    return F.greatest(expr, F.lit(0.0))


def fit(days: DataFrame) -> dict[dt.date, tuple[float, ...]]:
    """For each month, the blend that did best on all earlier days of all meters.

    A blend replaces the plain 7-day mean only if its error was lower by two standard errors. One
    aggregation compares every candidate with the plain mean: a row for each calendar month.
    """
    grid = weight_grid()
    y = F.col("total_kwh").cast("double")
    more = [F.abs(_blend(w) - y) - F.abs(F.col("mean7") - y) for w in grid]
    sums = [F.sum(m).alias(f"s{i}") for i, m in enumerate(more)] + [F.sum(m * m).alias(f"q{i}") for i, m in enumerate(more)]
    months = sorted(days.groupBy(F.trunc("date", "month").alias("month")).agg(F.count("*").alias("n"), *sums).collect())
    weights, so_far = {}, [0.0] * (1 + 2 * len(grid))
    for month, *row in months:
        n, total, squares = max(so_far[0], 1), so_far[1 : len(grid) + 1], so_far[len(grid) + 1 :]
        bound = [t / n + 2 * (max(q / n - (t / n) ** 2, 0) / n) ** 0.5 for t, q in zip(total, squares)]
        best = min(range(len(grid)), key=bound.__getitem__)
        weights[month] = grid[best] if bound[best] < 0 else tuple(float(f == "mean7") for f in FEATURES)
        so_far = [a + b for a, b in zip(so_far, row)]
    return weights


def daily_kwh_model(
    spark: SparkSession, data_dir: str, held_out_days: int = HELD_OUT_DAYS, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each meter's last ``held_out_days`` complete days from earlier days; save the model.

    The weights used in a month are learnt from days before it, of all meters.
    """
    wh = warehouse or Warehouse.scratch(spark)
    feats = wh.stage(with_features(complete_daily_labels(Tables(spark, data_dir))))
    names = ", ".join(f"{f} double" for f in FEATURES)
    model = wh.replace("daily_kwh_model", spark.createDataFrame([(m, *w) for m, w in fit(feats).items()], f"month date, {names}"))
    used = model.select("month", *[F.col(f).alias(f"_{f}") for f in FEATURES])
    test = feats.filter(F.col("_rank_from_end") <= held_out_days).withColumn("month", F.trunc("date", "month")).join(F.broadcast(used), "month")
    blend = sum((F.col(f"_{f}") * F.col(f) for f in FEATURES), F.lit(0.0))
    return test.select(
        "mpxn", "date", F.col("total_kwh").cast("decimal(18,5)").alias("actual_kwh"), F.greatest(blend, F.lit(0.0)).alias("predicted_kwh"))


def baseline_error(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """MAE of the model and of the plain 7-day mean on the same rows."""
    j = predictions.join(features.select("mpxn", "date", "mean7"), ["mpxn", "date"])
    y = F.col("actual_kwh").cast("double")
    return j.agg(
        F.avg(F.abs(F.col("predicted_kwh") - y)).alias("model_mae"),
        F.avg(F.abs(F.col("mean7") - y)).alias("baseline_mae"),
    )
