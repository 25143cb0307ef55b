"""Landed JSON payloads: account snapshots, product detail and reading pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from meterwise.functions.energy import agreement_id, product_code_of
from meterwise.operators.regions import first_property, latest_snapshot

# Product detail: region ("_C") -> payment method -> {"code": tariff code}.
_TARIFF_MAP = MapType(StringType(), MapType(StringType(), StructType([StructField("code", StringType())])))
TARIFF_MAPS = (
    "single_register_electricity_tariffs",
    "dual_register_electricity_tariffs",
    "single_register_gas_tariffs",
)
PRODUCT_DETAIL = StructType(
    [StructField("code", StringType()), StructField("full_name", StringType())]
    + [StructField(name, _TARIFF_MAP) for name in TARIFF_MAPS]
)

# Reading page body: consumption may be a number or a string, so it is read as
# text and validated explicitly.
READING_PAGE_BODY = StructType(
    [
        StructField("count", StringType()),
        StructField("next", StringType()),
        StructField("previous", StringType()),
        StructField(
            "results",
            ArrayType(
                StructType(
                    [
                        StructField("consumption", StringType()),
                        StructField("interval_start", StringType()),
                        StructField("interval_end", StringType()),
                    ]
                )
            ),
        ),
    ]
)

ENERGY_LISTS = (("E", "electricity_meter_points", "mpan"), ("G", "gas_meter_points", "mprn"))


def product_detail(product: DataFrame) -> DataFrame:
    """Product rows with ``detail`` parsed; a missing tariff map reads as an empty map."""
    parsed = F.from_json("detail_json", PRODUCT_DETAIL)
    out = product.withColumn("_d", parsed)
    empty = F.create_map().cast(_TARIFF_MAP)
    for name in TARIFF_MAPS:
        out = out.withColumn(name, F.coalesce(F.col(f"_d.{name}"), empty))
    return out.drop("_d")


def first_tariff_code(tariff_map: Column, region_key: Column) -> Column:
    """Code of the first entry (document order) of ``tariff_map[region_key]``, else null."""
    return F.try_element_at(F.map_values(F.try_element_at(tariff_map, region_key)), F.lit(1)).getField("code")


def meter_points(snapshots: DataFrame, latest_only: bool = True) -> DataFrame:
    """One row per meter point of the first property of each (latest) payload.

    Columns: account_id, fetched_at, postcode, energy, position (0-based), mpxn,
    meters (array), agreements (array).
    """
    base = first_property(snapshots) if latest_only else snapshots.select(
        "account_id", "fetched_at", F.try_element_at("payload.properties", F.lit(1)).alias("property")
    )
    base = base.filter(F.col("property").isNotNull())
    parts = []
    for energy, list_name, id_name in ENERGY_LISTS:
        parts.append(
            base.select(
                "account_id",
                "fetched_at",
                F.col("property.postcode").alias("postcode"),
                F.lit(energy).alias("energy"),
                F.posexplode(f"property.{list_name}").alias("position", "mp"),
            ).select(
                "account_id", "fetched_at", "postcode", "energy", "position",
                F.col(f"mp.{id_name}").alias("mpxn"),
                F.col("mp.meters").alias("meters"),
                F.col("mp.agreements").alias("agreements"),
            )
        )
    return parts[0].unionByName(parts[1])


def parse_agreements(snapshots: DataFrame) -> DataFrame:
    """Agreement entries of every payload's first property, parsed.

    Columns: id, account_id, mpxn, energy, product_code (null when the tariff code
    does not parse), tariff_code (trimmed, upper case), valid_from, valid_to (UTC;
    null or '' = open-ended), fetched_at, mp_position, position, raw_tariff_code,
    raw_valid_from.
    """
    mps = meter_points(snapshots, latest_only=False)
    rows = mps.select(
        "account_id", "fetched_at", "energy", "mpxn", F.col("position").alias("mp_position"),
        F.posexplode("agreements").alias("position", "a"),
    )
    tariff = F.upper(F.trim("a.tariff_code"))
    valid_to_text = F.nullif(F.trim("a.valid_to"), F.lit(""))
    return rows.select(
        "account_id",
        "mpxn",
        "energy",
        product_code_of(tariff).alias("product_code"),
        tariff.alias("tariff_code"),
        F.try_to_timestamp("a.valid_from").alias("valid_from"),
        F.try_to_timestamp(valid_to_text).alias("valid_to"),
        "fetched_at",
        "mp_position",
        "position",
        F.col("a.tariff_code").alias("raw_tariff_code"),
        F.col("a.valid_from").alias("raw_valid_from"),
        valid_to_text.alias("raw_valid_to"),
    ).withColumn("id", agreement_id("mpxn", "valid_from"))


__all__ = [
    "PRODUCT_DETAIL",
    "READING_PAGE_BODY",
    "TARIFF_MAPS",
    "first_tariff_code",
    "latest_snapshot",
    "meter_points",
    "parse_agreements",
    "product_detail",
]
