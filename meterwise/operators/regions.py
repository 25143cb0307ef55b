"""Accounts: latest payload, first property, and supply region from the postcode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.text import clean_postcode, outcode, region_of_group
from meterwise.operators.temporal import broadcast_if_small


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per account: its payload with the latest ``fetched_at``.

    Rows sharing account and fetch time are copies, so the pick is exact.
    """
    best = F.max_by(F.struct("fetched_at", "payload"), F.col("fetched_at")).alias("_s")
    return snapshots.groupBy("account_id").agg(best).select("account_id", "_s.fetched_at", "_s.payload")


def first_property(snapshots: DataFrame) -> DataFrame:
    """Latest payload per account reduced to its first property (null when none)."""
    return latest_snapshot(snapshots).select(
        "account_id", "fetched_at", F.try_element_at("payload.properties", F.lit(1)).alias("property")
    )


def region_of_outcode(postcode_gsp: DataFrame) -> DataFrame:
    """Outward code -> region letter, the row with the smallest position answering."""
    return postcode_gsp.groupBy("outcode").agg(
        region_of_group(F.min_by("group_id", "position")).alias("region")
    )


def account_region(snapshots: DataFrame, postcode_gsp: DataFrame) -> DataFrame:
    """account_id, postcode, outcode, region: one row per account in the snapshots.

    The postcode table is fixed reference data (one row per outward code), so it
    is broadcast when its estimated size allows.
    """
    props = first_property(snapshots).select(
        "account_id", clean_postcode("property.postcode").alias("postcode")
    ).withColumn("outcode", outcode("postcode"))
    gsp = broadcast_if_small(region_of_outcode(postcode_gsp))
    return props.join(gsp, "outcode", "left").select("account_id", "postcode", "outcode", "region")
