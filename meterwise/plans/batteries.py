"""Whether a home battery would pay, from each meter's own use and prices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.calendar import expected_slots
from meterwise.operators.battery import cost_with_battery
from meterwise.operators.pricing import priced_days
from meterwise.plans.common import readings, regions
from meterwise.sources.tables import Tables


def battery_savings(spark: SparkSession, data_dir: str, capacity: float = 5.0, power: float = 1.25, efficiency: float = 0.9) -> DataFrame:
    """Per electricity meter and month, the cost of its fully priced days without and with a battery.

    ``capacity`` is in kWh, ``power`` in kWh a half-hour each for charging and discharging.
    The battery is charged in cheap half-hours of a day and empty at its end. Costs are in GBP,
    without standing charges.
    """

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days = [(d["unit_rate"], d["kwh"]) for d in batch["day"].to_pylist()]
            best = [cost_with_battery(prices, kwh, capacity, power, efficiency) / 100 for prices, kwh in days]
            plain = [sum(p * k for p, k in zip(prices, kwh)) / 100 for prices, kwh in days]
            # The battery may stand idle, so only rounding could make it dearer.
            yield pa.RecordBatch.from_arrays(
                [batch["mpxn"], batch["date"], pa.array(plain, pa.float64()), pa.array([min(b, p) for b, p in zip(best, plain)], pa.float64())],
                ["mpxn", "date", "cost", "best"])

    t = Tables(spark, data_dir)
    rd = readings(t, ("E",)).select("mpxn", "period_from", "account_id", "kwh")
    priced = F.filter("slots", lambda s: s["rate"]["unit_rate"].isNotNull())
    slots = F.transform(priced, lambda s: F.struct(
        s["period_from"].alias("period_from"), s["rate"]["unit_rate"].cast("double").alias("unit_rate"), s["kwh"].cast("double").alias("kwh")))
    # A day whose agreement or account changes comes in several rows.
    days = priced_days(rd, t.agreement, t.product_rate, regions(t), ("kwh",)).groupBy("mpxn", "date").agg(
        F.sort_array(F.flatten(F.collect_list(slots))).alias("slots"))
    full = days.filter(F.size("slots") == expected_slots("date")).select("mpxn", "date", F.struct(F.col("slots.unit_rate").alias("unit_rate"), F.col("slots.kwh").alias("kwh")).alias("day"))
    return full.mapInArrow(costs, "mpxn string, date date, cost double, best double").groupBy("mpxn", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days"), F.sum("cost").alias("cost_gbp"), F.sum("best").alias("battery_cost_gbp"))
