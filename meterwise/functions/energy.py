"""Energy, tariff and identifier derivations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwise.functions.calendar import _col

# Gas volume to energy: volume correction factor, calorific value (MJ/m3), MJ per kWh.
GAS_CORRECTION = "1.02264"
GAS_CALORIFIC_VALUE = "39.5"
MJ_PER_KWH = "3.6"

# Tariff code -> product code: the middle part of e.g. E-1R-AGILE-24-10-01-C.
TARIFF_CODE_PATTERN = r"^[A-Z]-[0-9A-Z]+-([A-Z0-9-]+)-[A-Z]$"

VALID_ENERGIES = ("E", "G")


def gas_kwh(raw: Column | str) -> Column:
    """kWh of a gas volume in cubic metres, exact decimal, rounded half-up to 5 places."""
    r = _col(raw)
    v = r * F.lit(GAS_CORRECTION).cast("decimal(6,5)") * F.lit(GAS_CALORIFIC_VALUE).cast("decimal(3,1)")
    return F.round(v / F.lit(MJ_PER_KWH).cast("decimal(2,1)"), 5)


def est_kwh(energy: Column | str, raw: Column | str, dtype: str = "decimal(18,5)") -> Column:
    """kWh of a reading: electricity is metered in kWh, gas in cubic metres."""
    e, r = _col(energy), _col(raw)
    return F.when(e == "G", gas_kwh(r)).otherwise(r).cast(dtype)


def unit_of(energy: Column | str) -> Column:
    """Unit of the raw value by energy: 'kwh' for electricity, 'm3' for gas."""
    e = _col(energy)
    return F.when(e == "E", F.lit("kwh")).when(e == "G", F.lit("m3"))


def tariff_type(tariff_code: Column | str) -> Column:
    """'economy7' for two-register codes, 'agile' for half-hourly ones, else 'variable'."""
    t = F.upper(F.trim(_col(tariff_code)))
    return (
        F.when(t.startswith("E-2R"), F.lit("economy7"))
        .when(t.contains("AGILE"), F.lit("agile"))
        .otherwise(F.lit("variable"))
    )


def product_code_of(tariff_code: Column | str) -> Column:
    """Product code inside a tariff code, or null when the code does not parse."""
    t = F.upper(F.trim(_col(tariff_code)))
    return F.when(t.rlike(TARIFF_CODE_PATTERN), F.regexp_extract(t, TARIFF_CODE_PATTERN, 1))


def reading_id(energy: Column | str, period_from: Column | str) -> Column:
    """Readings key: energy code followed by the UTC start as yyyyMMddHHmmss."""
    return F.concat(_col(energy), F.date_format(_col(period_from), "yyyyMMddHHmmss"))


def slot_id(prefix: Column, start: Column | str) -> Column:
    """Key of a priced slot: ``prefix`` + '_' + UTC start as yyyyMMddHHmm."""
    return F.concat(prefix, F.lit("_"), F.date_format(_col(start), "yyyyMMddHHmm"))


def agreement_id(mpxn: Column | str, valid_from: Column | str) -> Column:
    """Agreement key: meter point + '_' + UTC start as yyyyMMddHHmmss."""
    return F.concat(_col(mpxn), F.lit("_"), F.date_format(_col(valid_from), "yyyyMMddHHmmss"))
