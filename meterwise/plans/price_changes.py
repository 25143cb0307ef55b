"""Coming price changes, and half-hourly prices further ahead than forecasts reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.functions.calendar import local_date
from meterwise.operators.agreements import current_agreement
from meterwise.operators.pricing import rate_at, rates_for_join
from meterwise.operators.readings import daily_totals
from meterwise.operators.store import Warehouse
from meterwise.plans.common import readings, regions, ts
from meterwise.plans.jobs import pricing_sync
from meterwise.sources.tables import Tables

#: An instant before the price changes that were announced for December 2026.
BEFORE_CHANGES = "2026-12-01 12:00:00"
#: Weeks before a month that its prices may be learnt from: each choice is tried on earlier months.
HISTORY_WEEKS = (2, 4, 8, 16)


def price_change_impact(spark: SparkSession, data_dir: str, as_of=BEFORE_CHANGES, warehouse: Warehouse | None = None) -> DataFrame:
    """Electricity meters whose price is about to change, and what that adds to a year's bill.

    Prices are synced first. The change is the next rate of the meter's product and region
    that differs from the one in force; half-hourly tariffs, whose prices always change, and
    agreements that end before are left out. A year's use is 365 times the mean of the complete days of
    the past year.
    """
    wh = warehouse if warehouse is not None else Warehouse.scratch(spark)
    t, a = Tables(spark, data_dir), ts(as_of)
    pricing_sync(spark, data_dir, wh)
    rates = wh.read("product_rate")
    current, _ = current_agreement(wh.read("agreement"), a)
    meters = current.filter("tariff_type <> 'agile'").join(regions(t).select("account_id", "region"), "account_id")
    key = ["product_code", "region"]
    now = rate_at(meters.select(*key).distinct(), rates, a).filter("rate_valid_from is not null")
    later = rates_for_join(rates).filter(F.col("rate_from") > a).withColumnsRenamed({"unit_rate": "new_unit_rate", "standing_charge": "new_standing_charge"})
    differs = (F.col("unit_rate") != F.col("new_unit_rate")) | (F.col("standing_charge") != F.col("new_standing_charge"))
    new = F.min(F.struct("rate_from", "rate_id", "new_unit_rate", "new_standing_charge")).alias("_new")
    changes = now.join(later, key).filter(differs).groupBy(*key, "unit_rate", "standing_charge").agg(new)
    changes = changes.select(
        *key, F.col("_new.rate_from").alias("effective_from"), F.col("unit_rate").alias("old_unit_rate"), "_new.new_unit_rate",
        F.col("standing_charge").alias("old_standing_charge"), "_new.new_standing_charge")

    today = local_date(a)
    past_year = (F.col("date") < today) & (F.col("date") >= F.date_sub(today, 365))
    days = daily_totals(readings(t, ("E",), F.col("period_from") < a)).filter("complete").filter(past_year)
    use = days.groupBy("mpxn").agg(F.sum("total_kwh").alias("_kwh"), F.count("*").cast("decimal(10,0)").alias("_days"))
    facing = meters.join(changes, key).filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("effective_from")))
    # Multiplied before dividing, so that nothing is rounded on the way.
    pence = (F.col("_kwh") * (F.col("new_unit_rate") - F.col("old_unit_rate")) + F.col("_days") * (F.col("new_standing_charge") - F.col("old_standing_charge"))) * 365
    return facing.join(use, "mpxn", "left").select(
        "mpxn", "account_id", *key, "effective_from", "old_unit_rate", "new_unit_rate", "old_standing_charge", "new_standing_charge",
        F.round(F.col("_kwh") * 365 / F.col("_days"), 2).cast("decimal(18,2)").alias("annual_kwh"),
        F.round(pence / (F.col("_days") * 100), 2).cast("decimal(18,2)").alias("annual_change_gbp"))


def price_outlook_model(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Half-hourly prices from the 15th of each month on, estimated from prices before that month.

    An estimate is the mean price of the same product, region and local time of day over some
    weeks before the month (of the product and region at any time where that time has none). How many
    weeks is learnt: for each month, the choice that was best over all earlier months.
    The learnt choices and means are saved as ``price_outlook_model``.
    """
    wh = warehouse if warehouse is not None else Warehouse.scratch(spark)
    local = F.from_utc_timestamp("valid_from", "Europe/London")
    prices = Tables(spark, data_dir).product_rate.filter(F.col("product_code").contains("AGILE")).select(
        "id", "product_code", "region", "valid_from", "unit_rate", F.to_date(local).alias("date"),
        (F.hour(local) * 2 + F.floor(F.minute(local) / 30)).cast("int").alias("slot"))
    prices = wh.stage(prices.withColumn("month", F.trunc("date", "month")))
    key = ["product_code", "region"]

    # Sums of a day's slot go to each month that may learn from them; there are few such months.
    longest = 7 * max(HISTORY_WEEKS)
    known = prices.groupBy(*key, "slot", "date").agg(F.sum("unit_rate").alias("total"), F.count("*").alias("n"))
    known = known.withColumn("month", F.explode(F.expr(
        f"sequence(add_months(trunc(date, 'month'), 1), greatest(trunc(date + {longest}, 'month'), add_months(trunc(date, 'month'), 1)), interval 1 month)")))
    within = lambda weeks, c: F.when(F.datediff("month", "date") <= 7 * weeks, F.col(c))
    mean = lambda weeks: (F.sum(within(weeks, "total")) / F.sum(within(weeks, "n"))).cast("double").alias(f"weeks_{weeks}")
    by_slot = known.groupBy(*key, "month", "slot").agg(*[mean(w) for w in HISTORY_WEEKS])
    # Where the weeks before a month have no price, the last known level counts.
    levels = prices.groupBy(*key, "month").agg(F.avg("unit_rate").cast("double").alias("level"))
    before = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("level", F.last("level", True).over(before)).filter("level is not null")
    targets = prices.filter(F.dayofmonth("date") >= 15).join(levels, [*key, "month"]).join(by_slot, [*key, "month", "slot"], "left")
    choices = [F.coalesce(f"weeks_{w}", "level") for w in HISTORY_WEEKS]
    targets = wh.stage(targets.withColumn("choices", F.array(*choices)))

    errors = targets.groupBy("month").agg(*[F.sum(F.abs(F.col("choices")[i] - F.col("unit_rate"))).alias(f"e{i}") for i in range(len(HISTORY_WEEKS))])
    # One row per month, so this window is small.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    past = F.array(*[F.coalesce(F.sum(f"e{i}").over(so_far), F.lit(0.0)) for i in range(len(HISTORY_WEEKS))])
    learnt = errors.select("month", past.alias("past")).select("month", (F.array_position("past", F.array_min("past")) - 1).cast("int").alias("best"))
    estimates = targets.join(F.broadcast(learnt), "month").withColumn("predicted_rate", F.get("choices", F.col("best")))
    weeks = F.get(F.array(*[F.lit(w) for w in HISTORY_WEEKS]), F.col("best")).alias("history_weeks")
    wh.replace("price_outlook_model", estimates.groupBy(*key, "month", "slot", weeks).agg(F.first("predicted_rate").alias("rate")))
    return estimates.select("id", *key, "valid_from", F.col("unit_rate").alias("actual_rate"), "predicted_rate")
