"""Pricing readings: agreement in force, then the rate of its product and region.

Two rate rules exist and differ in rate gaps and after a rate expires:

* containment – the rate whose ``[valid_from, valid_to)`` contains the slot start;
* as-of       – the rate with the latest ``valid_from`` at or before the slot start,
  whatever its ``valid_to`` says (it carries on across gaps).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.calendar import local_date
from meterwise.operators.temporal import asof_join, broadcast_if_small, for_each_point, in_force, in_force_at, interval_join, with_ranges_of_day

# Rate windows are bucketed by hour (half-hourly prices) or by day (daily prices).
RATE_BUCKET_SECONDS = (3600, 86400)


def agreements_for_join(agreements: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Agreement rows renamed for joining on the meter point."""
    return agreements.select(
        "mpxn",
        F.col("id").alias("agreement_id"),
        F.col("account_id").alias("agr_account"),
        "product_code",
        F.col("valid_from").alias("agr_from"),
        F.col("valid_to").alias("agr_to"),
        *extra,
    )


def with_region(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach the supply region of each reading's account (null when unknown).

    The region table has one row per account and is broadcast when its estimated
    size allows, so the readings keep their partitioning and the largest
    account never concentrates in one task; beyond the limit the join is a
    shuffle join whose hot account AQE splits.
    """
    reg = broadcast_if_small(regions.select("account_id", "region"))
    return readings.join(reg, "account_id", "left")


def rates_for_join(rates: DataFrame) -> DataFrame:
    """Rate rows renamed for joining on (product_code, region)."""
    return rates.select(
        "product_code",
        "region",
        F.col("id").alias("rate_id"),
        F.col("valid_from").alias("rate_from"),
        F.col("valid_to").alias("rate_to"),
        "unit_rate",
        "standing_charge",
    )


def with_agreement(
    readings: DataFrame, agreements: DataFrame, regions: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Each reading joined to every agreement of its meter point in force at its start.

    ``extra`` names further agreement-side columns to carry (e.g. billing window).
    """
    agr = agreements_for_join(agreements, extra)
    return interval_join(with_region(readings, regions), agr, ["mpxn"], "period_from", "agr_from", "agr_to")


def with_rate(priced: DataFrame, rates: DataFrame, method: str = "containment") -> DataFrame:
    """Attach the rate of each row's product and region by the given rule."""
    r = rates_for_join(rates)
    if method == "containment":
        return interval_join(
            priced, r, ["product_code", "region"], "period_from", "rate_from", "rate_to",
            bucket_seconds=RATE_BUCKET_SECONDS,
        )
    if method == "asof":
        return asof_join(
            priced, r.drop("rate_to"), ["product_code", "region"], "period_from", "rate_from", "rate_id",
            bucket_seconds=RATE_BUCKET_SECONDS,
        )
    raise ValueError(f"method must be 'containment' or 'asof', not {method!r}")


def priced_readings(
    readings: DataFrame,
    agreements: DataFrame,
    rates: DataFrame,
    regions: DataFrame,
    method: str = "containment",
) -> DataFrame:
    """Readings with agreement_id, product_code, region, rate_id, unit_rate, standing_charge.

    Readings without an agreement or a rate drop (inner joins).
    """
    return with_rate(with_agreement(readings, agreements, regions), rates, method)


def priced_days(points: DataFrame, agreements: DataFrame, rates: DataFrame, regions: DataFrame, values: Sequence[str] = ()) -> DataFrame:
    """Points gathered by local day, each priced by one agreement and one rate, or by none.

    ``points`` has ``mpxn``, ``account_id``, ``period_from``, the columns ``values`` that differ
    between half-hours, and any others. Of the agreements containing a point, then of that
    agreement's rates, the latest start wins, then the smallest id. A day has one row, or
    one for each agreement. Its ``slots`` hold ``period_from``, ``values`` and ``rate``, which
    is null for points without one. Only whole days are shuffled, as one row each.
    """
    keys = [c for c in points.columns if c not in ("period_from", *values)]
    days = points.groupBy(*keys, local_date("period_from").alias("date")).agg(
        F.collect_list(F.struct("period_from", *values)).alias("slots"))
    # Ordered by their first fields, the least element is the one that wins.
    contract = F.struct((-F.unix_micros("agr_from")).alias("order"), "agreement_id", "agr_from", "agr_to", "product_code", "tariff_code")
    contracts = agreements_for_join(agreements, ("tariff_code",)).groupBy("mpxn").agg(F.collect_list(contract).alias("_contracts"))
    agreed = lambda slot: F.array_min(in_force("_contracts", slot["period_from"], "agr_from", "agr_to"))
    days = days.join(contracts, "mpxn", "left")
    days = days.select("*", F.explode(F.array_distinct(F.transform("slots", agreed))).alias("_contract"))
    supplied = days.select(
        *keys, "date", F.filter("slots", lambda slot: agreed(slot).eqNullSafe(F.col("_contract"))).alias("slots"),
        "_contract.agreement_id", "_contract.product_code", "_contract.tariff_code")
    prices = rates_for_join(rates).select(
        "product_code", "region", (-F.unix_micros("rate_from")).alias("order"), "rate_id", "rate_from", "rate_to", "unit_rate", "standing_charge")
    met = with_ranges_of_day(with_region(supplied, regions), prices, ["product_code", "region"], "rate_from", "rate_to", "_rates")
    rate = lambda slot, known: F.array_min(in_force(known, slot["period_from"], "rate_from", "rate_to")).alias("rate")
    priced = for_each_point("slots", "_rates", lambda slot, known: F.struct(*[slot[c].alias(c) for c in ("period_from", *values)], rate(slot, known)))
    return met.select(*keys, "date", "region", "agreement_id", "product_code", "tariff_code", priced.alias("slots"))


def priced_once(points: DataFrame, agreements: DataFrame, rates: DataFrame, regions: DataFrame, values: Sequence[str] = ()) -> DataFrame:
    """Each point with its local date, region, agreement and rate, as ``priced_days`` finds them.

    Points without an agreement or a rate stay, with nulls in its columns.
    """
    days = priced_days(points, agreements, rates, regions, values)
    kept = [c for c in days.columns if c != "slots"]
    return days.select(*kept, F.explode("slots").alias("_slot")).select(
        *kept, *[f"_slot.{c}" for c in ("period_from", *values)],
        "_slot.rate.rate_id", "_slot.rate.unit_rate", "_slot.rate.standing_charge")


def rate_at(meters: DataFrame, rates: DataFrame, as_of) -> DataFrame:
    """Per meter row (product_code, region), the rate in force at ``as_of``.

    Among rates of the product and region containing ``as_of`` the latest start
    wins; meters without one keep null rate columns.
    """
    live = in_force_at(rates_for_join(rates), as_of, "rate_from", "rate_to")
    best = live.groupBy("product_code", "region").agg(
        F.max_by(F.struct("rate_from", "unit_rate", "standing_charge"), F.struct("rate_from", "rate_id")).alias("_r")
    )
    best = best.select(
        "product_code",
        "region",
        F.col("_r.rate_from").alias("rate_valid_from"),
        F.col("_r.unit_rate").alias("unit_rate"),
        F.col("_r.standing_charge").alias("standing_charge"),
    )
    return meters.join(best, ["product_code", "region"], "left")
