"""Rates and forecasts: landed charge pairing, gaps, forecast upkeep, price series, cheapest windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.functions.energy import slot_id
from meterwise.operators.agreements import current_agreement
from meterwise.operators.forecast import slot_prices, stored_forecast, tile
from meterwise.operators.temporal import interval_join
from meterwise.plans.common import DEFAULT_AS_OF, regions, ts
from meterwise.sources.tables import Tables

DEFAULT_TARGET_END = "2027-01-31"


def pair_standing_charges(charges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pair each unit-rate window with the first standing charge covering its start.

    Within one tariff and fetch, the standing row with the smallest position whose
    half-open window contains the unit row's ``valid_from`` is chosen. Returns
    ``(paired, unmatched, quarantined)``: paired stored-rate rows, unit rows
    without a covering standing charge, and rows without a value.
    """
    rows = charges.dropDuplicates(["charge_type", "fetched_at", "position", "tariff_code"])
    quarantined = rows.filter(F.col("value_inc_vat").isNull()).withColumn("reason", F.lit("no value_inc_vat"))
    rows = rows.filter(F.col("value_inc_vat").isNotNull())
    units = rows.filter(F.col("charge_type") == "standard-unit-rates")
    standing = rows.filter(F.col("charge_type") == "standing-charges").select(
        "tariff_code", "fetched_at",
        F.col("position").alias("s_position"),
        F.col("valid_from").alias("s_from"),
        F.col("valid_to").alias("s_to"),
        F.col("value_inc_vat").alias("standing_charge"),
    )
    key = ["tariff_code", "fetched_at", "position"]
    hits = interval_join(units, standing, ["tariff_code", "fetched_at"], "valid_from", "s_from", "s_to")
    first = hits.groupBy(*key).agg(F.min_by("standing_charge", "s_position").alias("standing_charge"))
    paired = units.join(first, key, "inner")
    region = F.substring(F.col("tariff_code"), -1, 1)
    paired = paired.select(
        slot_id(F.concat("product_code", F.lit("_"), region), "valid_from").alias("id"),
        "product_code",
        region.alias("region"),
        "tariff_code",
        "valid_from",
        "valid_to",
        F.col("value_inc_vat").alias("unit_rate"),
        "standing_charge",
        "fetched_at",
    )
    unmatched = units.join(first, key, "left_anti")
    return paired, unmatched, quarantined


def rate_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rate rows from landed unit-rate and standing-charge entries."""
    paired, _, _ = pair_standing_charges(Tables(spark, data_dir).tariff_charges)
    return paired


def rate_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches with no stored price for a product and region between a closed window and the next."""
    r = Tables(spark, data_dir).product_rate
    w = Window.partitionBy("product_code", "region").orderBy("valid_from", "id")
    nxt = r.withColumn("gap_to", F.lead("valid_from").over(w))
    gaps = nxt.filter(F.col("valid_to").isNotNull() & (F.col("gap_to") > F.col("valid_to")))
    return gaps.select(
        "product_code",
        "region",
        F.col("valid_to").alias("gap_from"),
        "gap_to",
        F.floor((F.unix_seconds("gap_to") - F.unix_seconds("valid_to")) / 60).cast("long").alias("gap_minutes"),
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error against published half-hourly prices by region, product, source and days ahead."""
    t = Tables(spark, data_dir)
    fc = t.agile_forecast.filter(F.col("forecast_unit_rate").isNotNull()).select(
        "region", "source", "fetched_at", "period_from", "forecast_unit_rate"
    )
    actual = t.product_rate.filter(F.col("product_code").contains("AGILE")).select(
        "region", F.col("valid_from").alias("period_from"), "product_code", "unit_rate"
    )
    m = fc.join(actual, ["region", "period_from"], "inner")
    ahead = F.floor((F.unix_seconds("period_from") - F.unix_seconds("fetched_at")) / 86400).cast("int")
    err = (F.col("forecast_unit_rate") - F.col("unit_rate")).cast("double")
    return (
        m.withColumn("days_ahead", ahead)
        .withColumn("_err", err)
        .groupBy("region", "product_code", "source", "days_ahead")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs("_err")).alias("mae"), F.avg("_err").alias("bias"))
    )


def forecast_refresh_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored forecast after applying every landed fetch (primary unless it failed, latest fetch wins)."""
    return stored_forecast(Tables(spark, data_dir).agile_forecast)


def forecast_tiling(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target_end=DEFAULT_TARGET_END
) -> DataFrame:
    """Each region's forecast extended to ``target_end`` by repeating its last seven local days."""
    t = Tables(spark, data_dir)
    return tile(slot_prices(t.agile_forecast, ts(as_of)), target_end)


def current_pairs(t: Tables, as_of) -> DataFrame:
    """Distinct (region, product_code) of the electricity agreements in force at ``as_of``."""
    current, _ = current_agreement(t.agreement, as_of)
    reg = regions(t).select("account_id", "region")
    return current.join(reg, "account_id", "inner").filter(F.col("region").isNotNull()).select(
        "region", "product_code"
    ).distinct()


def _series(t: Tables, as_of, actual_from, actual_to=None, forecast_to=None) -> DataFrame:
    pairs = current_pairs(t, as_of)
    rates = t.product_rate.filter(F.col("valid_from") >= actual_from)
    if actual_to is not None:
        rates = rates.filter(F.col("valid_from") < actual_to)
    actual = pairs.join(rates, ["region", "product_code"], "inner").select(
        "region", "product_code", F.col("valid_from").alias("time"), F.col("unit_rate").alias("rate"),
        F.lit("actual").alias("series"),
    )
    slots = slot_prices(t.agile_forecast, as_of)
    if forecast_to is not None:
        slots = slots.filter(F.col("period_from") < forecast_to)
    forecast = pairs.join(slots, "region", "inner").select(
        "region", "product_code", F.col("period_from").alias("time"), "rate", F.lit("forecast").alias("series")
    )
    forecast = forecast.join(actual.select("region", "product_code", "time"), ["region", "product_code", "time"],
                             "left_anti")
    return actual.unionByName(forecast)


def price_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Actual and forecast half-hourly prices from today on per region and current product."""
    t = Tables(spark, data_dir)
    a = ts(as_of)
    return _series(t, a, F.date_trunc("day", a))


BANDS = (
    # (upper bound, inclusive?, label) applied in order on the unrounded average (p/kWh).
    (0, False, "🔵"),
    (10, False, "🟢"),
    (20, False, "🟡"),
    (25, True, "🟠"),
)
TOP_BAND = "🔴"


def price_band(avg) -> F.Column:
    """Colour band of an average price: <0, <10, <20, <=25, else."""
    expr = None
    for bound, inclusive, label in BANDS:
        cond = avg <= bound if inclusive else avg < bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(TOP_BAND))


def cheapest_window(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each region and current product, the cheapest 1-4 hour start within 1, 3 and 5 days."""
    t = Tables(spark, data_dir)
    a = ts(as_of)
    horizon_end = a + F.make_interval(days=F.lit(5))
    s = _series(t, a, a, horizon_end, horizon_end)
    w = Window.partitionBy("region", "product_code").orderBy("time")
    for n in (1, 2, 3, 4):
        s = s.withColumn(f"_avg{n}", F.avg("rate").over(w.rowsBetween(0, 2 * n - 1)))
    means = [F.struct(F.lit(n).alias("window_hours"), F.col(f"_avg{n}").alias("avg")) for n in (1, 2, 3, 4)]
    cand = s.select("region", "product_code", "time", F.explode(F.array(*means)).alias("_m")).select(
        "region", "product_code", "time", "_m.window_hours", "_m.avg",
        F.explode(F.array(F.lit(1), F.lit(3), F.lit(5))).alias("horizon_days"),
    )
    fits = (F.col("time") + F.make_interval(hours=F.col("window_hours"))) <= (
        a + F.make_interval(days=F.col("horizon_days"))
    )
    best = cand.filter(fits).groupBy("region", "product_code", "window_hours", "horizon_days").agg(
        F.min(F.struct("avg", "time")).alias("_b")
    )
    avg = F.col("_b.avg")
    local = F.from_utc_timestamp(F.col("_b.time"), "Europe/London")
    label = F.concat(
        price_band(avg), F.lit(" "), F.date_format(local, "EEE HH:mm"), F.lit(" · "),
        F.round(avg, 2).cast("decimal(20,2)").cast("string"), F.lit("p"),
    )
    return best.select(
        "region", "product_code", F.col("window_hours").cast("int"), F.col("horizon_days").cast("int"),
        F.col("_b.time").alias("window_start"), avg.cast("double").alias("avg_rate"), label.alias("label"),
    )
