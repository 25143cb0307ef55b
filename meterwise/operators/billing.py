"""Billing-period cost: window, elapsed priced days, gap fill, projection and forecast.

All accounts are computed in one plan. Conditions that would stop a single
account's calculation (no agreement, no rate, no forecast, no days) become rows
of a ``failures`` output with a reason, so one bad account never fails the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.calendar import expected_slots, local_date, local_midnight, local_noon
from meterwise.operators.agreements import current_agreement
from meterwise.operators.forecast import slot_prices, tile
from meterwise.operators.pricing import RATE_BUCKET_SECONDS, rate_at, rates_for_join, with_agreement, with_rate
from meterwise.operators.readings import deduplicated_readings
from meterwise.operators.temporal import broadcast_if_small, interval_join
from meterwise.session import checkpoint_root

SLOTS_PER_DAY = 48
DAY_COST = "decimal(38,13)"
REMAINING = "decimal(38,10)"


def billing_window(billing_options: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current billing period per account from its latest billing payload.

    Latest ``fetched_at`` wins (ties: later start, then fixed first).
    period_start = start - 1 day. Fixed: period_end = end - 1 day (a null end is
    quarantined). Flexible: period_end = period_start + 1 month (clamped to the
    month end) - 1 day. period_end is the last billable day, inclusive.
    Returns ``(windows, quarantine)``.
    """
    order = F.struct("fetched_at", "current_period_start", "is_fixed")
    latest = billing_options.groupBy("account_id").agg(
        F.max_by(F.struct("current_period_start", "current_period_end", "is_fixed"), order).alias("_b")
    ).select("account_id", "_b.*")
    start = F.date_sub("current_period_start", 1)
    end = F.when(F.col("is_fixed"), F.date_sub("current_period_end", 1)).otherwise(
        F.date_sub(F.add_months(start, 1), 1)
    )
    bad = F.col("is_fixed") & F.col("current_period_end").isNull()
    windows = latest.filter(~bad).select(
        "account_id", start.alias("period_start"), end.alias("period_end"), "is_fixed"
    )
    quarantine = latest.filter(bad).select(
        "account_id", F.lit("fixed billing period without an end").alias("reason")
    )
    return windows, quarantine


def elapsed_daily_costs(
    consumption: DataFrame, agreements: DataFrame, rates: DataFrame, regions: DataFrame,
    windows: DataFrame, as_of: Column, by: Sequence[str] = (),
) -> DataFrame:
    """Priced electricity days of each account's billing period before ``as_of``.

    Readings from local midnight of period_start up to ``as_of`` are priced by
    containment (agreement, then rate of the product in the account's region).
    A day is kept when its priced rows equal its half-hours, or it is the local
    day of ``as_of``. day_cost_gbp = (sum kWh x rate + max(0, max standing)) / 100.
    An account may have several windows: ``by`` then names ``period_start`` and
    ``period_end``, which the result also has, and ``as_of`` may depend on them.
    """
    # Two instants bound the scan, so it reads no readings outside all the windows.
    first, last = windows.agg(
        F.unix_micros(F.min(local_midnight("period_start"))), F.unix_micros(F.max(as_of))
    ).first()
    earliest, latest = (F.timestamp_micros(F.lit(v).cast("long")) for v in (first, last))
    inside = (F.col("period_from") >= earliest) & (F.col("period_from") < latest)
    rd = deduplicated_readings(consumption.filter(inside), ("E",))
    agr = agreements.join(broadcast_if_small(windows), "account_id", "inner")
    ra = with_agreement(rd, agr, regions, extra=("period_start", "period_end"))
    ra = ra.filter((F.col("period_from") >= local_midnight("period_start")) & (F.col("period_from") < as_of))
    priced = with_rate(ra, rates, "containment")
    daily = (
        priced.withColumn("date", local_date("period_from"))
        .groupBy("mpxn", "date", *by)
        .agg(
            F.max("account_id").alias("account_id"),
            F.count(F.lit(1)).alias("_n"),
            F.sum("raw_value").cast("decimal(18,5)").alias("total_kwh"),
            F.sum(F.col("raw_value") * F.col("unit_rate")).alias("_var"),
            F.greatest(F.max("standing_charge"), F.lit(0)).alias("_stand"),
        )
    )
    keep = (F.col("_n") == expected_slots("date")) | (F.col("date") == local_date(as_of))
    return daily.filter(keep).select(
        "mpxn", "date", "account_id", "total_kwh",
        ((F.col("_var") + F.col("_stand")) / 100).cast(DAY_COST).alias("day_cost_gbp"), *by,
    )


def billing_meters(agreements: DataFrame, windows: DataFrame, regions: DataFrame, as_of: Column):
    """Electricity meters of accounts with a billing window, with current agreement and region.

    Returns ``(meters, failures)``; meters lacking a current agreement fail.
    """
    current, no_agreement = current_agreement(agreements, as_of)
    w = broadcast_if_small(windows)
    meters = current.join(w, "account_id", "inner").join(
        regions.select("account_id", "region"), "account_id", "left"
    )
    failures = no_agreement.join(w.select("account_id"), "account_id", "inner").select(
        "mpxn", "account_id", "reason"
    )
    return meters, failures


def gap_fill_days(meters: DataFrame, elapsed: DataFrame, rates: DataFrame, as_of: Column, by: Sequence[str] = ()):
    """Billing days before ``as_of`` with no priced row, charged the standing charge at local noon.

    The rate is that of the meter's current product and region in force at local
    noon of the day (latest start wins). ``by`` as in ``elapsed_daily_costs``.
    Returns ``(filled, failures)``.
    """
    day = ["mpxn", "date", *by]
    last_day = local_date(as_of - F.expr("INTERVAL 1 MICROSECOND"))
    days = meters.select(
        "mpxn", "account_id", "product_code", "region", *by,
        F.explode(
            F.when(last_day >= F.col("period_start"), F.sequence("period_start", last_day)).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("date"),
    )
    missing = days.join(elapsed.select(*day), day, "left_anti").withColumn(
        "_noon", local_noon("date")
    )
    hits = interval_join(
        missing, rates_for_join(rates), ["product_code", "region"], "_noon", "rate_from", "rate_to",
        bucket_seconds=RATE_BUCKET_SECONDS,
    )
    best = hits.groupBy(*day).agg(
        F.max_by("standing_charge", F.struct("rate_from", "rate_id")).alias("_stand")
    )
    filled = missing.join(best, day, "inner").select(
        "mpxn", "date", "account_id",
        F.lit(0).cast("decimal(18,5)").alias("total_kwh"),
        (F.col("_stand") / 100).cast(DAY_COST).alias("day_cost_gbp"),
        F.lit(True).alias("is_gap_filled"), *by,
    )
    failures = missing.join(best, day, "left_anti").select(
        "mpxn", "account_id", F.lit("no rate for filled day").alias("reason"), *by
    ).dropDuplicates(["mpxn", *by])
    return filled, failures


def all_days(elapsed: DataFrame, filled: DataFrame) -> DataFrame:
    """Priced and gap-filled days together, flagged by ``is_gap_filled``."""
    return elapsed.withColumn("is_gap_filled", F.lit(False)).unionByName(filled)


def mean_daily_kwh(meters: DataFrame, days: DataFrame):
    """Projected daily kWh per meter: mean over real days, else over all days.

    Returns ``(means, failures)``; a meter with no day fails with 'no elapsed days'.
    """
    agg = days.groupBy("mpxn").agg(
        F.max("account_id").alias("account_id"),
        F.count(F.when(~F.col("is_gap_filled"), 1)).cast("int").alias("real_days"),
        F.count(F.lit(1)).cast("int").alias("all_days"),
        F.sum(F.when(~F.col("is_gap_filled"), F.col("total_kwh"))).alias("_real_sum"),
        F.sum("total_kwh").alias("_all_sum"),
    )
    mean = F.when(F.col("real_days") > 0, F.col("_real_sum") / F.col("real_days")).otherwise(
        F.col("_all_sum") / F.col("all_days")
    )
    means = agg.select(
        "mpxn", "account_id", "real_days", "all_days", F.round(mean, 10).cast("decimal(28,10)").alias("mean_kwh")
    )
    failures = meters.select("mpxn", "account_id").join(means.select("mpxn"), "mpxn", "left_anti").withColumn(
        "reason", F.lit("no elapsed days")
    )
    return means, failures


def _projection_base(meters: DataFrame, means: DataFrame, rates: DataFrame, as_of: Column) -> DataFrame:
    base = meters.join(means.select("mpxn", "all_days", "mean_kwh"), "mpxn", "inner")
    base = rate_at(base, rates, as_of)
    length = F.datediff("period_end", "period_start") + 1
    end_boundary = local_midnight(F.date_add("period_end", 1))
    return (
        base.withColumn("remaining_days", F.greatest(length - F.col("all_days"), F.lit(0)).cast("int"))
        .withColumn("_end", end_boundary)
        .withColumn("_seconds", F.unix_seconds("_end") - F.unix_seconds(as_of))
    )


def remaining_cost_flat(meters: DataFrame, means: DataFrame, rates: DataFrame, as_of: Column):
    """Remaining cost for non-half-hourly tariffs: usage at the current rate plus standing charges.

    remaining = ((hours / 24) x mean kWh x unit rate + remaining_days x standing) / 100,
    0 once the period has ended. Returns ``(rows, failures)``.
    """
    base = _projection_base(meters.filter(F.col("tariff_type") != "agile"), means, rates, as_of)
    ok = F.col("unit_rate").isNotNull()
    secs = F.col("_seconds").cast("decimal(12,0)")
    usage = secs * F.col("mean_kwh").cast("decimal(20,10)") * F.col("unit_rate") / 86400
    value = F.when(F.col("_seconds") <= 0, F.lit(0)).otherwise(
        (usage + F.col("remaining_days") * F.col("standing_charge")) / 100
    )
    rows = base.filter(ok).select(
        "mpxn", "account_id", "remaining_days",
        F.greatest(F.col("_seconds"), F.lit(0)).cast("double").alias("_s"),
        value.cast(REMAINING).alias("remaining_gbp"),
    ).withColumn("remaining_hours", F.col("_s") / 3600).select(
        "mpxn", "account_id", "remaining_days", "remaining_hours", "remaining_gbp"
    )
    failures = base.filter(~ok).select("mpxn", "account_id", F.lit("no current rate").alias("reason"))
    return rows, failures


def remaining_cost_tou(
    meters: DataFrame, means: DataFrame, rates: DataFrame, forecast: DataFrame, as_of: Column
):
    """Remaining cost for half-hourly tariffs: mean kWh spread over forecast and tiled slots.

    variable = sum over the region's slots in ``[as_of, end of period)`` of
    (mean kWh / 48) x rate. Each region's forecast is tiled once, up to its latest period end, and
    added up once for all period ends. Returns ``(rows, failures)``.
    """
    base = _projection_base(meters.filter(F.col("tariff_type") == "agile"), means, rates, as_of)
    slots = slot_prices(forecast, as_of)
    ends = base.select("region", "period_end", "_end").distinct()
    tiled = tile(slots, ends.groupBy("region").agg(F.max("period_end").alias("target_end")))
    every = slots.select("region", "period_from", "rate").unionByName(tiled.select("region", "period_from", "rate"))
    # Sums from as_of up to each day's end, so a period's price is one lookup. A region has few slots.
    by_day = every.filter(F.col("period_from") >= as_of).groupBy("region", local_date("period_from").alias("period_end")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rate").alias("_rate"))
    running = ends.unionByName(by_day, allowMissingColumns=True)
    up_to = Window.partitionBy("region").orderBy("period_end").rangeBetween(Window.unboundedPreceding, 0)
    sums = running.withColumn("slots", F.sum("_n").over(up_to)).withColumn("_rate_sum", F.sum("_rate").over(up_to)).filter(
        F.col("_end").isNotNull()).select("region", "_end", "slots", "_rate_sum")
    has_forecast = slots.select("region").distinct().withColumn("_fc", F.lit(True))
    b = base.join(sums, ["region", "_end"], "left").join(has_forecast, "region", "left")
    ok = F.col("_fc").isNotNull() & F.col("unit_rate").isNotNull()
    variable = F.col("mean_kwh") * F.coalesce("_rate_sum", F.lit(0)) / SLOTS_PER_DAY
    value = F.when(F.col("_seconds") <= 0, F.lit(0)).otherwise(
        (variable + F.col("remaining_days") * F.col("standing_charge")) / 100
    )
    rows = b.filter(ok).select(
        "mpxn", "account_id",
        F.coalesce("slots", F.lit(0)).cast("long").alias("slots"),
        "remaining_days",
        value.cast(REMAINING).alias("remaining_gbp"),
    )
    failures = b.filter(~ok).select(
        "mpxn", "account_id",
        F.when(F.col("_fc").isNull(), F.lit("no forecast")).otherwise(F.lit("no current rate")).alias("reason"),
    )
    return rows, failures


@dataclass
class BillingResult:
    """Every output of one billing-period forecast run."""

    windows: DataFrame
    window_quarantine: DataFrame
    meters: DataFrame
    elapsed: DataFrame
    filled: DataFrame
    means: DataFrame
    flat: DataFrame
    tou: DataFrame
    forecast: DataFrame
    failures: DataFrame


# Failure reasons in the order the calculation meets them.
FAILURE_ORDER = ("no current agreement", "no rate for filled day", "no elapsed days", "no current rate", "no forecast")


def billing_forecast(
    consumption: DataFrame, agreements: DataFrame, rates: DataFrame, regions: DataFrame,
    billing_options: DataFrame, forecast: DataFrame, as_of: Column,
) -> BillingResult:
    """Actual cost to date and projected total per account for its current billing period."""
    checkpoint_root(consumption.sparkSession)
    windows, wq = billing_window(billing_options)
    meters, f_agr = billing_meters(agreements, windows, regions, as_of)
    meters = meters.checkpoint()
    # Priced days feed the gap fill, the means and the totals: cut the lineage
    # once (reliable checkpoint in the shared checkpoint folder).
    elapsed = elapsed_daily_costs(consumption, agreements, rates, regions, windows, as_of).checkpoint()
    filled, f_fill = gap_fill_days(meters, elapsed, rates, as_of)
    filled = filled.checkpoint()
    means, f_mean = mean_daily_kwh(meters, all_days(elapsed, filled))
    flat, f_flat = remaining_cost_flat(meters, means, rates, as_of)
    tou, f_tou = remaining_cost_tou(meters, means, rates, forecast, as_of)

    meter_fail = f_agr.unionByName(f_fill).unionByName(f_mean).unionByName(f_flat).unionByName(f_tou)
    rank = F.array_position(F.array(*[F.lit(r) for r in FAILURE_ORDER]), F.col("reason"))
    failures = meter_fail.groupBy("account_id").agg(F.min_by("reason", rank).alias("reason"))

    actual = all_days(elapsed, filled).groupBy("account_id").agg(F.sum("day_cost_gbp").alias("_actual"))
    remaining = (
        flat.select("account_id", "remaining_gbp").unionByName(tou.select("account_id", "remaining_gbp"))
        .groupBy("account_id").agg(F.sum("remaining_gbp").alias("_remaining"))
    )
    e_accounts = agreements.filter(F.col("energy") == "E").select("account_id").distinct()
    acc = windows.join(e_accounts, "account_id", "inner").join(failures, "account_id", "left_anti")
    acc = acc.join(actual, "account_id", "left").join(remaining, "account_id", "left")
    act = F.coalesce("_actual", F.lit(0))
    result = acc.select(
        "account_id",
        F.col("period_start").alias("billing_period_start"),
        F.col("period_end").alias("billing_period_end"),
        F.round(act, 2).cast("decimal(9,2)").alias("actual_cost_to_date"),
        F.round(act + F.coalesce("_remaining", F.lit(0)), 2).cast("decimal(9,2)").alias("projected_total_cost"),
        as_of.alias("computed_at"),
    )
    return BillingResult(windows, wq, meters, elapsed, filled, means, flat, tou, result, failures)


def latest_forecast(history: DataFrame) -> DataFrame:
    """Newest forecast row per account with the share of the projected total spent so far."""
    order = ["computed_at", *[c for c in history.columns if c != "computed_at"]]
    best = history.groupBy("account_id").agg(F.max(F.struct(*order)).alias("_f"))
    out = best.select(*[F.col(f"_f.{c}") for c in history.columns])
    pct = F.when(
        F.col("projected_total_cost") != 0,
        F.round(F.col("actual_cost_to_date") / F.col("projected_total_cost") * 100, 1),
    )
    return out.withColumn("progress_pct", pct.cast("double"))

