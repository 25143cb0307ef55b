"""Account payloads, contracts and the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.text import clean_postcode
from meterwise.operators.agreements import current_agreement as _current_agreement
from meterwise.operators.regions import account_region as _account_region
from meterwise.operators.regions import first_property
from meterwise.operators.temporal import broadcast_if_small, overlapping_pairs
from meterwise.operators.store import Warehouse
from meterwise.plans.common import DEFAULT_AS_OF, regions
from meterwise.sources.payloads import TARIFF_MAPS, first_tariff_code, meter_points, product_detail
from meterwise.sources.tables import Tables


def _count(arr) -> F.Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def account_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per meter point of each account's latest payload (first property only)."""
    t = Tables(spark, data_dir)
    mps = meter_points(t.account_snapshots)
    return mps.select(
        "account_id",
        "energy",
        F.col("position").cast("int").alias("position"),
        "mpxn",
        _count(F.col("meters")).alias("serials"),
        F.try_element_at("meters", F.lit(1)).getField("serial_number").alias("first_serial"),
        _count(F.col("agreements")).alias("agreements"),
        clean_postcode("postcode").alias("postcode"),
        "fetched_at",
    )


def meter_validation(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Accounts whose latest payload breaks a meter rule, one row per broken rule and energy.

    Rules: the payload has a property; at most one meter point per energy; every
    meter point has exactly one meter (serial) and at least one agreement. The
    rows also go to the quarantine of ``warehouse`` (a new scratch one when omitted).
    """
    t = Tables(spark, data_dir)
    props = first_property(t.account_snapshots)
    no_prop = props.filter(F.col("property").isNull()).select(
        "account_id", F.lit(None).cast("string").alias("energy"), F.lit("no property").alias("reason"),
        F.lit(0).alias("meter_points"),
    )
    checks = []
    for energy, list_name in (("E", "electricity_meter_points"), ("G", "gas_meter_points")):
        lst = F.col(f"property.{list_name}")
        n = _count(lst)
        checks.append(
            props.filter(F.col("property").isNotNull()).select(
                "account_id",
                F.lit(energy).alias("energy"),
                F.array(
                    F.when(n > 1, F.lit("several meter points")),
                    F.when(F.exists(lst, lambda mp: _count(mp["meters"]) != 1), F.lit("serial count")),
                    F.when(F.exists(lst, lambda mp: _count(mp["agreements"]) == 0), F.lit("no agreements")),
                ).alias("_reasons"),
                n.alias("meter_points"),
            )
        )
    broken = checks[0].unionByName(checks[1]).select(
        "account_id", "energy", F.explode("_reasons").alias("reason"), "meter_points"
    ).filter(F.col("reason").isNotNull())
    found = no_prop.unionByName(broken).select("account_id", "energy", "reason", F.col("meter_points").cast("int"))
    (warehouse or Warehouse.scratch(spark)).quarantine("meter_validation", "account_snapshots", found, ("account_id",))
    return found


def account_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply region of every account from the postcode of its latest payload."""
    t = Tables(spark, data_dir)
    return _account_region(t.account_snapshots, t.postcode_gsp)


def agreement_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of agreements of one meter point whose half-open ranges overlap."""
    t = Tables(spark, data_dir)
    agr = t.agreement.filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    pairs = overlapping_pairs(agr, "mpxn", "id", "valid_from", "valid_to")
    owner = agr.select(F.col("id").alias("id_a"), "account_id")
    return pairs.join(owner, "id_a", "left").select(
        "mpxn", "id_a", "id_b", "account_id", "overlap_from", "overlap_to"
    )


def current_agreement(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """The electricity agreement in force at ``as_of`` per meter point, with its tariff type.

    Meter points without one go to the quarantine of ``warehouse``.
    """
    current, failures = _current_agreement(Tables(spark, data_dir).agreement, as_of)
    (warehouse or Warehouse.scratch(spark)).quarantine("current_agreement", "agreement", failures, ("mpxn",))
    return current


def current_agreement_failures(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Electricity meter points with no agreement in force at ``as_of``."""
    _, failures = _current_agreement(Tables(spark, data_dir).agreement, as_of)
    return failures


def product_region_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and region found in its tariff maps: availability and first single-register code."""
    t = Tables(spark, data_dir)
    p = product_detail(t.product)
    keys = F.array_distinct(F.concat(*[F.map_keys(name) for name in TARIFF_MAPS]))
    rows = p.select("product_code", *TARIFF_MAPS, F.explode(keys).alias("_key"))
    return rows.select(
        "product_code",
        F.regexp_replace("_key", "^_", "").alias("region"),
        F.lit(True).alias("available"),
        first_tariff_code(F.col("single_register_electricity_tariffs"), F.col("_key")).alias("single_tariff"),
        F.map_contains_key("dual_register_electricity_tariffs", F.col("_key")).alias("dual_register"),
        F.map_contains_key("single_register_gas_tariffs", F.col("_key")).alias("gas"),
    )


def comparison_candidates(t: Tables) -> DataFrame:
    """Per account: import products sold in its region (single-register electricity) it has never had.

    Products are expanded to one row per region key of their single-register map
    (a fixed catalogue, broadcast when small) and joined to accounts on that key.
    """
    reg = regions(t).filter(F.col("region").isNotNull()).select(
        "account_id", "region", F.concat(F.lit("_"), F.col("region")).alias("_key")
    )
    sold = (
        product_detail(t.product)
        .filter(F.col("direction") != "EXPORT")
        .select("product_code", "single_register_electricity_tariffs",
                F.explode(F.map_keys("single_register_electricity_tariffs")).alias("_key"))
        .select(
            "product_code", "_key",
            first_tariff_code(F.col("single_register_electricity_tariffs"), F.col("_key")).alias("tariff_code"),
        )
    )
    own = t.agreement.select("account_id", "product_code").distinct()
    cand = reg.join(broadcast_if_small(sold), "_key", "inner").select(
        "account_id", "product_code", "region", "tariff_code"
    )
    return cand.join(own, ["account_id", "product_code"], "left_anti")


def comparison_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the import products it could compare against (see ``comparison_candidates``)."""
    return comparison_candidates(Tables(spark, data_dir))
