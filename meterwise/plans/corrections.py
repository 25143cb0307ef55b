"""What corrected readings change on bills that have been sent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.calendar import local_date
from meterwise.operators.pricing import priced_once
from meterwise.operators.store import Warehouse
from meterwise.plans.common import regions
from meterwise.plans.jobs import fetched_news, store_news, stored_readings
from meterwise.sources.tables import Tables


def correction_rebill(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Apply all re-fetched readings, and return what each corrected meter day costs more or less.

    A half-hour is corrected if it was missing or its kWh differ. The difference is priced at
    the half-hour's unit rate; standing charges stay as they are. The corrected readings are
    stored, so applying the same pages again adjusts nothing.
    """
    wh = warehouse if warehouse is not None else Warehouse.scratch(spark)
    t = Tables(spark, data_dir)

    def body() -> DataFrame:
        stored = stored_readings(wh, t)
        news, compared = fetched_news(wh, t)
        changed = news.filter(F.col("stored_kwh").isNull() | (F.col("stored_kwh") != F.col("est_kwh"))).select(
            "mpxn", "account_id", "period_from", "stored_kwh", (F.col("est_kwh") - F.coalesce("stored_kwh", F.lit(0))).alias("more_kwh"))
        priced = priced_once(changed, t.agreement, t.product_rate, regions(t), ("stored_kwh", "more_kwh"))
        pence = F.coalesce(F.sum(F.col("more_kwh") * F.col("unit_rate")), F.lit(0))
        days = wh.stage(priced.groupBy("mpxn", "date").agg(
            F.count(F.when(F.col("stored_kwh").isNull(), 1)).alias("added"), F.count("stored_kwh").alias("changed"),
            F.sum("more_kwh").alias("more_kwh"), F.count(F.when(F.col("rate_id").isNull(), 1)).alias("unpriced"),
            (F.round(pence, 0) / 100).cast("decimal(18,2)").alias("adjustment_gbp")))
        # One value per calendar day at most; a local day may begin on the evening before in UTC.
        dates = {r[0] for r in days.select("date").distinct().collect()}
        old = wh.read("readings", stored.schema, dates | {d - dt.timedelta(days=1) for d in dates})
        before = old.withColumn("date", local_date("period_from")).join(days.select("mpxn", "date"), ["mpxn", "date"], "left_semi")
        before = before.groupBy("mpxn", "date").agg(F.sum("est_kwh").alias("before"))
        kwh = F.coalesce("before", F.lit(0))
        result = wh.stage(days.join(before, ["mpxn", "date"], "left").select(
            "mpxn", "date", "added", "changed", kwh.cast("decimal(18,5)").alias("kwh_before"),
            (kwh + F.col("more_kwh")).cast("decimal(18,5)").alias("kwh_after"), "unpriced", "adjustment_gbp"))
        store_news(wh, news, compared)
        return result

    return wh.run_job("correction_rebill", body)
