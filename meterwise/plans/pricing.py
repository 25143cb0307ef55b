"""Priced readings under both rate rules, their differences, and what could not be priced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.functions.calendar import local_date
from meterwise.operators.agreements import current_agreement
from meterwise.operators.pricing import rate_at, with_agreement, with_rate
from meterwise.plans.accounts import comparison_candidates
from meterwise.plans.common import (
    DEFAULT_AS_OF,
    DEFAULT_RANGE_FROM,
    DEFAULT_RANGE_TO,
    readings,
    regions,
    ts,
)
from meterwise.operators.temporal import for_each_point, in_force, with_ranges_of_day
from meterwise.sources.tables import Tables

PRICED_COLUMNS = (
    "mpxn", "period_from", "agreement_id", "rate_id", "account_id", "kwh", "unit_rate", "standing_charge",
)


def _priced(t: Tables, method: str) -> DataFrame:
    ra = with_agreement(readings(t), t.agreement, regions(t))
    priced = with_rate(ra, t.product_rate, method)
    return priced.select(
        *PRICED_COLUMNS,
        (F.col("kwh") * F.col("unit_rate")).cast("decimal(38,11)").alias("cost_pence"),
    )


def priced_readings_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading priced by the agreement and rate whose half-open validity contains its start."""
    return _priced(Tables(spark, data_dir), "containment")


def priced_readings_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading priced by the agreement in force and the latest rate starting at or before it."""
    return _priced(Tables(spark, data_dir), "asof")


def pricing_method_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings priced differently by the containment rule and the latest-start rule."""
    t = Tables(spark, data_dir)
    ra = with_agreement(readings(t), t.agreement, regions(t))
    key = ["mpxn", "period_from", "agreement_id"]
    asof = with_rate(ra, t.product_rate, "asof").select(*key, F.col("unit_rate").alias("asof_rate"))
    cont = (
        with_rate(ra, t.product_rate, "containment")
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("containment_rates"), F.min("unit_rate").alias("_rate"))
        .withColumn("containment_rate", F.when(F.col("containment_rates") == 1, F.col("_rate")))
    )
    both = asof.join(cont, key, "full_outer").withColumn(
        "containment_rates", F.coalesce("containment_rates", F.lit(0)).cast("long")
    )
    differs = (
        F.col("asof_rate").isNull()
        | (F.col("containment_rates") != 1)
        | (F.col("containment_rate") != F.col("asof_rate"))
    )
    return both.filter(differs).select(*key, "asof_rate", "containment_rates", "containment_rate")


def unpriced_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, local day and reason, readings that cannot be priced (no agreement, region or rate)."""
    t = Tables(spark, data_dir)
    rd = readings(t)
    ra = with_agreement(rd, t.agreement, regions(t))
    slot = ["mpxn", "period_from"]
    no_agreement = rd.join(ra.select(*slot), slot, "left_anti").select(
        *slot, "account_id", F.lit("no agreement").alias("reason")
    )
    no_region = (
        ra.filter(F.col("region").isNull()).select(*slot, "account_id").dropDuplicates(slot)
        .withColumn("reason", F.lit("no region"))
    )
    with_region = ra.filter(F.col("region").isNotNull())
    priced = with_rate(with_region, t.product_rate, "containment").select(*slot)
    no_rate = (
        with_region.select(*slot, "account_id").dropDuplicates(slot).join(priced, slot, "left_anti")
        .withColumn("reason", F.lit("no rate"))
    )
    lost = no_agreement.unionByName(no_region).unionByName(no_rate)
    return (
        lost.withColumn("date", local_date("period_from"))
        .groupBy("mpxn", "date", "reason", "account_id")
        .agg(F.count(F.lit(1)).alias("readings"))
        .select("mpxn", "date", "reason", "account_id", "readings")
    )


def point_in_time_rate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per electricity meter, the unit rate and standing charge in force at ``as_of``."""
    t = Tables(spark, data_dir)
    current, _ = current_agreement(t.agreement, as_of)
    meters = current.join(regions(t).select("account_id", "region"), "account_id", "left")
    return rate_at(meters.select("mpxn", "account_id", "region", "product_code"), t.product_rate, as_of).select(
        "mpxn", "account_id", "region", "product_code", "rate_valid_from", "unit_rate", "standing_charge"
    )


def tariff_comparison(
    spark: SparkSession, data_dir: str, range_from=DEFAULT_RANGE_FROM, range_to=DEFAULT_RANGE_TO
) -> DataFrame:
    """What each electricity meter's use in a range would have cost on each comparison product."""
    t = Tables(spark, data_dir)
    where = (F.col("period_from") >= ts(range_from)) & (F.col("period_from") < ts(range_to))
    rd = readings(t, ("E",), where).select("mpxn", "account_id", "period_from", "raw_value")
    # Readings are gathered by day, and meet the prices of all products of their region at once.
    days = rd.groupBy("mpxn", local_date("period_from").alias("date")).agg(
        F.max("account_id").alias("_account"), F.collect_list(F.struct("period_from", "raw_value")).alias("slots"))
    # A meter whose readings name several accounts belongs to one of them.
    meter = Window.partitionBy("mpxn")
    days = days.select("mpxn", "date", "slots", F.max("_account").over(meter).alias("account_id"))
    options = comparison_candidates(t).groupBy("account_id", "region").agg(F.collect_set("product_code").alias("_products"))
    rates = t.product_rate.select("product_code", "region", "valid_from", "valid_to", "unit_rate", "standing_charge")
    met = with_ranges_of_day(days.join(options, "account_id"), rates, ["region"], "valid_from", "valid_to", "_rates")
    compared = met.select("mpxn", "account_id", "slots", "_rates", F.explode("_products").alias("product_code"))
    own = F.filter("_rates", lambda r: r["product_code"] == F.col("product_code"))
    # Overlapping windows may price one reading twice; it still counts once.
    cost = lambda slot, known: F.transform(
        in_force(known, slot["period_from"], "valid_from", "valid_to"),
        lambda r: F.struct((slot["raw_value"] * r["unit_rate"]).cast("decimal(38,11)").alias("pence"), r["standing_charge"].alias("standing")))
    costs = compared.select(
        "mpxn", "account_id", "product_code", F.size("slots").alias("_readings"),
        F.filter(for_each_point("slots", own, cost), lambda found: F.size(found) > 0).alias("_costs"))
    pence = F.aggregate(F.flatten("_costs"), F.lit(0).cast("decimal(38,11)"), lambda total, c: (total + c["pence"]).cast("decimal(38,11)"))
    out = costs.select(
        "mpxn", "account_id", "product_code", "_readings", F.size("_costs").alias("priced"), pence.alias("_var"),
        F.array_max(F.flatten("_costs")["standing"]).alias("_stand"),
    ).groupBy("mpxn", "account_id", "product_code").agg(
        F.sum("_readings").alias("_readings"),
        F.sum("priced").alias("priced"),
        F.sum("_var").alias("variable_pence"),
        F.sum("_stand").alias("standing_pence"),
    )
    var = F.coalesce("variable_pence", F.lit(0)).cast("decimal(38,11)")
    stand = F.coalesce("standing_pence", F.lit(0)).cast("decimal(38,6)")
    return out.select(
        "mpxn",
        "product_code",
        "account_id",
        "priced",
        (F.col("_readings") - F.col("priced")).alias("unpriced"),
        var.alias("variable_pence"),
        stand.alias("standing_pence"),
        F.round((var + stand) / 100, 2).cast("decimal(38,2)").alias("total_gbp"),
    )
