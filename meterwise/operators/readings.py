"""Landed readings: validation, latest-delivery deduplication, kWh and daily totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.calendar import day_of, slots_in_day
from meterwise.functions.energy import VALID_ENERGIES, est_kwh

# Landed columns carried through deduplication, in tie-break order after the
# ordering columns (so the winner is fully deterministic).
_CARRIED = ("account_id", "energy", "period_to", "unit")


def valid_readings(consumption: DataFrame, energies: Sequence[str] = VALID_ENERGIES) -> DataFrame:
    """Rows with a known energy code (exact case) and a non-negative value."""
    return consumption.filter(
        F.col("energy").isin(*energies) & F.col("raw_value").isNotNull() & (F.col("raw_value") >= 0)
    )


def by_meter(df: DataFrame) -> DataFrame:
    """Hash-partition by meter point.

    Deduplication (per meter and slot), the agreement join (per meter) and daily
    totals (per meter and day) all accept this partitioning, so the readings are
    shuffled once for the whole pipeline. A meter point holds at most one row per
    half-hour, so the key cannot be skewed.
    """
    return df.repartition("mpxn")


def latest_delivery(
    readings: DataFrame,
    key: Sequence[str] = ("mpxn", "period_from"),
    order: Sequence[str] = ("landed_at", "raw_value"),
    carried: Sequence[str] = _CARRIED,
) -> DataFrame:
    """One row per ``key``: the latest ``landed_at`` wins, ties go to the larger value.

    Re-deliveries and revisions of a slot collapse to the final delivery. The
    winner is picked with ``max`` over a struct led by the ordering columns, a
    single grouped aggregate (no window sort over the whole table).
    """
    key = list(key)
    rest = [c for c in list(order) + list(carried) if c in readings.columns and c not in key]
    best = F.max(F.struct(*[F.col(c) for c in rest])).alias("_best")
    out = readings.groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"_best.{c}").alias(c) for c in rest])


def deduplicated_readings(
    consumption: DataFrame, energies: Sequence[str] = VALID_ENERGIES, partition: bool = True
) -> DataFrame:
    """Valid readings, one per meter and slot, optionally partitioned by meter."""
    valid = valid_readings(consumption, energies)
    if partition:
        valid = by_meter(valid)
    return latest_delivery(valid)


def with_kwh(readings: DataFrame, name: str = "kwh") -> DataFrame:
    """Add kWh: the value for electricity, the converted volume for gas."""
    return readings.withColumn(name, est_kwh("energy", "raw_value"))


def daily_totals(
    readings: DataFrame,
    value: str = "kwh",
    basis: str = "local",
    keys: Sequence[str] = ("mpxn",),
    carried: Sequence[str] = ("account_id", "energy"),
) -> DataFrame:
    """Per meter and day: total, number of readings and the day's expected half-hours."""
    keys = list(keys)
    carried = [c for c in carried if c in readings.columns and c not in keys]
    out = (
        readings.withColumn("date", day_of("period_from", basis))
        .groupBy(*keys, "date")
        .agg(
            *[F.max(c).alias(c) for c in carried],
            F.sum(value).cast("decimal(18,5)").alias("total_kwh"),
            F.count(F.lit(1)).alias("slots"),
        )
        .withColumn("expected_slots", slots_in_day("date", basis))
        .withColumn("complete", F.col("slots") == F.col("expected_slots"))
    )
    return out
