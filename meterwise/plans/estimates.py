"""Estimates for half-hours without a reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.calendar import LONDON, local_date, local_midnight
from meterwise.plans.common import readings
from meterwise.sources.tables import Tables

HELD_OUT_DAY = 15
HALF_HOURS = 48


def half_hour_of_day(ts_col: str) -> Column:
    """Local half-hour of the day, 0 to 47."""
    local = F.from_utc_timestamp(ts_col, LONDON)
    return F.hour(local) * 2 + F.floor(F.minute(local) / 30).cast("int")


def missing_reading_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated kWh of every half-hour missing from a meter day that has readings.

    The estimate is the median of the meter's readings at the same local time of
    day and the half-hours beside it; use is skewed, so the median has a smaller
    absolute error than the mean. A meter without such readings gets its overall
    median, or 0. Readings on the 15th of each month are never learned from:
    they are estimated too, with their true value beside, to measure the error.
    """
    rd = readings(Tables(spark, data_dir)).select("mpxn", "period_from", "kwh").withColumn(
        "date", local_date("period_from")
    )
    held_out = F.dayofmonth("date") == HELD_OUT_DAY

    step = F.expr("INTERVAL 30 MINUTES")
    day_slots = F.sequence(local_midnight("date"), local_midnight(F.date_add("date", 1)) - step, step)
    started = F.timestamp_seconds(F.floor(F.unix_seconds("period_from") / 1800) * 1800)
    missing = rd.groupBy("mpxn", "date").agg(F.collect_set(started).alias("_seen")).select(
        "mpxn", F.explode(F.array_except(day_slots, "_seen")).alias("period_from"),
        F.lit(None).cast("decimal(18,5)").alias("actual_kwh"),
    )
    wanted = missing.unionByName(
        rd.filter(held_out).select("mpxn", "period_from", F.col("kwh").alias("actual_kwh"))
    ).withColumn("_half", half_hour_of_day("period_from"))

    known = rd.filter(~held_out).select("mpxn", F.col("kwh").cast("double").alias("_kwh"), "period_from")
    near = F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.pmod(half_hour_of_day("period_from") + d, F.lit(HALF_HOURS)))
    by_half = known.withColumn("_half", F.explode(near)).groupBy("mpxn", "_half").agg(F.median("_kwh").alias("_typical"))
    overall = known.groupBy("mpxn").agg(F.median("_kwh").alias("_overall"))
    return wanted.join(by_half, ["mpxn", "_half"], "left").join(overall, "mpxn", "left").select(
        "mpxn", "period_from", "actual_kwh", F.coalesce("_typical", "_overall", F.lit(0.0)).alias("estimated_kwh")
    )
