"""Inputs shared by the reports: parameters, deduplicated readings, regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.calendar import local_date
from meterwise.operators.readings import deduplicated_readings, with_kwh
from meterwise.operators.regions import account_region
from meterwise.sources.tables import Tables

# Default report instant and range: the end of the year of readings, when the
# price forecasts of the last days are available.
DEFAULT_AS_OF = "2026-12-29 12:00:00"
DEFAULT_RANGE_FROM = "2026-01-01 00:00:00"
DEFAULT_RANGE_TO = "2027-01-01 00:00:00"


def ts(value) -> Column:
    """A timestamp literal (strings are read as UTC)."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def readings(
    t: Tables, energies: Sequence[str] = ("E", "G"), where: Column | None = None
) -> DataFrame:
    """Valid readings, one per meter and slot (latest delivery), with ``kwh``.

    ``where`` is applied before deduplication; it must only test slot columns
    (``period_from``), so it removes whole slots and reaches the Parquet scan.
    """
    # Only the columns the reports use reach the scan (the dedup struct would
    # otherwise keep every landed column alive).
    src = t.consumption.select("account_id", "mpxn", "energy", "period_from", "raw_value", "landed_at")
    if where is not None:
        src = src.filter(where)
    return with_kwh(deduplicated_readings(src, energies))


def regions(t: Tables) -> DataFrame:
    """Supply region per account from its latest payload's first postcode."""
    return account_region(t.account_snapshots, t.postcode_gsp)


def with_local_date(df: DataFrame, ts_col: str = "period_from") -> DataFrame:
    return df.withColumn("date", local_date(ts_col))
