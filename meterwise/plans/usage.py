"""Readings upkeep reports: revisions, landing lag, resume points, summary gaps, regional load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.calendar import local_date
from meterwise.operators.readings import by_meter, daily_totals, valid_readings
from meterwise.operators.temporal import broadcast_if_small
from meterwise.plans.common import readings, regions
from meterwise.sources.tables import Tables


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hours whose value changed between deliveries: first and final value and the change."""
    t = Tables(spark, data_dir)
    v = valid_readings(t.consumption)
    out = v.groupBy("mpxn", "period_from").agg(
        F.max("account_id").alias("account_id"),
        F.min(F.struct("landed_at", "raw_value")).alias("_first"),
        F.max(F.struct("landed_at", "raw_value")).alias("_final"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("raw_value").alias("_lo"),
        F.max("raw_value").alias("_hi"),
    )
    return out.filter(F.col("_lo") != F.col("_hi")).select(
        "mpxn",
        "period_from",
        "account_id",
        F.col("_first.raw_value").alias("first_value"),
        F.col("_final.raw_value").alias("final_value"),
        (F.col("_final.raw_value") - F.col("_first.raw_value")).cast("decimal(9,5)").alias("change"),
        "deliveries",
        F.col("_first.landed_at").alias("first_landed"),
        F.col("_final.landed_at").alias("final_landed"),
    )


def settlement_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day: how many half-hours first landed within 24 h, 48 h, or later, and the worst lag."""
    t = Tables(spark, data_dir)
    slots = (
        valid_readings(t.consumption)
        .groupBy("mpxn", "period_from")
        .agg(F.min(F.struct("landed_at", "period_to")).alias("_first"))
    )
    lag = F.unix_micros(F.col("_first.landed_at")) - F.unix_micros(F.col("_first.period_to"))
    hours = lag / F.lit(3_600_000_000.0)
    return (
        slots.withColumn("_h", hours)
        .withColumn("date", local_date("period_from"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("slots"),
            F.count(F.when(F.col("_h") <= 24, 1)).alias("within_24h"),
            F.count(F.when(F.col("_h") <= 48, 1)).alias("within_48h"),
            F.count(F.when(F.col("_h") > 48, 1)).alias("later"),
            F.max("_h").alias("max_lag_hours"),
        )
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume point per meter: the latest landed end, else the earliest contract start."""
    t = Tables(spark, data_dir)
    # Meters whose rows are all invalid are listed too, so the rule is applied inside the aggregates.
    valid = F.coalesce(F.col("energy").isin("E", "G") & F.col("raw_value").isNotNull(), F.lit(False))
    per_slot = by_meter(t.consumption.withColumn("_valid", valid)).groupBy("mpxn", "period_from").agg(
        F.max(F.when(F.col("_valid"), F.col("period_to"))).alias("_to"),
        F.max("account_id").alias("_acc"),
        F.max("_valid").alias("_valid"),
    )
    per_meter = per_slot.groupBy("mpxn").agg(
        F.min(F.when(F.col("_valid"), F.col("period_from"))).alias("first_from"),
        F.max("_to").alias("last_to"),
        F.count(F.when(F.col("_valid"), 1)).alias("slots"),
        F.max("_acc").alias("_landed_account"),
    )
    contracts = t.agreement.groupBy("mpxn").agg(
        F.min("valid_from").alias("contract_start"), F.max("account_id").alias("_agr_account")
    )
    out = contracts.join(per_meter, "mpxn", "full_outer")
    return out.select(
        "mpxn",
        F.coalesce("_agr_account", "_landed_account").alias("account_id"),
        "contract_start",
        "first_from",
        "last_to",
        F.coalesce("slots", F.lit(0)).cast("long").alias("slots"),
        F.coalesce("last_to", "contract_start").alias("resume_from"),
    )


def _local_days(t: Tables) -> DataFrame:
    rd = readings(t).withColumn("date", local_date("period_from"))
    return rd.groupBy("mpxn", "date").agg(
        F.max("account_id").alias("account_id"),
        F.count(F.lit(1)).alias("slots"),
        F.min("landed_at").alias("first_landed"),
        F.sum("kwh").cast("decimal(18,5)").alias("recomputed_kwh"),
    )


def unsummarised_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter days with readings but no stored daily summary row yet."""
    t = Tables(spark, data_dir)
    stored = t.daily_consumption_summary.select("mpxn", "date")
    return _local_days(t).join(stored, ["mpxn", "date"], "left_anti").select(
        "mpxn", "date", "account_id", "slots", "first_landed"
    )


def summary_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily totals that differ from totals recomputed from the readings."""
    t = Tables(spark, data_dir)
    stored = t.daily_consumption_summary.select("mpxn", "date", F.col("total_kwh").alias("stored_kwh"))
    both = _local_days(t).join(stored, ["mpxn", "date"], "inner")
    return both.filter(F.col("stored_kwh") != F.col("recomputed_kwh")).select(
        "mpxn",
        "date",
        "stored_kwh",
        "recomputed_kwh",
        (F.col("recomputed_kwh") - F.col("stored_kwh")).cast("decimal(19,5)").alias("diff_kwh"),
        "slots",
    )


def _account_regions(t: Tables) -> DataFrame:
    return broadcast_if_small(regions(t).select("account_id", "region"))


def region_half_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total electricity use and reporting meters per supply region and half-hour.

    Readings are first summed per account and slot (a meter point belongs to one
    account), so the region join sees one row per account and slot, and the
    largest account never funnels its raw readings through one join key.
    """
    t = Tables(spark, data_dir)
    rd = readings(t, ("E",))
    per_account = rd.groupBy("account_id", "period_from").agg(
        F.count(F.lit(1)).alias("_meters"), F.sum("raw_value").alias("_kwh")
    )
    joined = per_account.join(_account_regions(t), "account_id", "left")
    return joined.groupBy("region", "period_from").agg(
        F.sum("_meters").cast("long").alias("meters"),
        F.sum("_kwh").cast("decimal(18,5)").alias("total_kwh"),
    )


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters reporting per region, energy and local day.

    Counted exactly with a two-level aggregate (distinct meter-days, then counts
    per account, then per region): exact for small groups as required, and only
    one row per meter and day ever reaches the region join.
    """
    t = Tables(spark, data_dir)
    v = valid_readings(t.consumption).withColumn("date", local_date("period_from"))
    meter_days = v.groupBy("account_id", "energy", "date", "mpxn").agg(F.count(F.lit(1)).alias("_n"))
    per_account = meter_days.groupBy("account_id", "energy", "date").agg(F.count(F.lit(1)).alias("_m"))
    joined = per_account.join(_account_regions(t), "account_id", "left")
    return joined.groupBy("region", "energy", "date").agg(F.sum("_m").cast("long").alias("active_meters"))


def approx_daily_kwh_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of complete-day electricity kWh per region and day.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so no
    group is ever collected whole; rank error is at most 1/accuracy of the group.
    """
    t = Tables(spark, data_dir)
    days = daily_totals(readings(t, ("E",)), value="raw_value").filter("complete")
    joined = days.join(_account_regions(t), "account_id", "left")
    q = F.percentile_approx("total_kwh", [0.5, 0.9, 0.99], accuracy)
    out = joined.groupBy("region", "date").agg(F.count(F.lit(1)).alias("meters"), q.alias("_q"))
    return out.select(
        "region",
        "date",
        "meters",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )
