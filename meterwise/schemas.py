"""Declared schemas of the stored and landed tables.

Every table is read with its declared schema, so a file that lacks a column
yields nulls instead of failing, and types never drift with the files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KWH = DecimalType(8, 5)
PRICE = DecimalType(9, 6)
WIDE_KWH = DecimalType(18, 5)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CONSUMPTION = _struct(
    ("account_id", StringType()),
    ("mpxn", StringType()),
    ("energy", StringType()),
    ("period_from", TimestampType()),
    ("period_to", TimestampType()),
    ("raw_value", KWH),
    ("unit", StringType()),
    ("landed_at", TimestampType()),
)

# The keyed readings table written by the ingest jobs.
READINGS = _struct(
    ("account_id", StringType()),
    ("mpxn", StringType()),
    ("energy", StringType()),
    ("id", StringType()),
    ("period_from", TimestampType()),
    ("period_to", TimestampType()),
    ("raw_value", KWH),
    ("unit", StringType()),
    ("est_kwh", KWH),
    ("landed_at", TimestampType()),
)

READING_PAGES = _struct(
    ("page_id", LongType()),
    ("account_id", StringType()),
    ("mpxn", StringType()),
    ("energy", StringType()),
    ("fetched_at", TimestampType()),
    ("url", StringType()),
    ("body", StringType()),
)

_METERS = ArrayType(_struct(("serial_number", StringType())))
_AGREEMENTS = ArrayType(
    _struct(("tariff_code", StringType()), ("valid_from", StringType()), ("valid_to", StringType()))
)
_PROPERTY = _struct(
    ("postcode", StringType()),
    ("address_line_1", StringType()),
    ("address_line_2", StringType()),
    ("address_line_3", StringType()),
    ("town", StringType()),
    ("county", StringType()),
    (
        "electricity_meter_points",
        ArrayType(_struct(("mpan", StringType()), ("meters", _METERS), ("agreements", _AGREEMENTS))),
    ),
    (
        "gas_meter_points",
        ArrayType(_struct(("mprn", StringType()), ("meters", _METERS), ("agreements", _AGREEMENTS))),
    ),
)
ACCOUNT_PAYLOAD = _struct(("number", StringType()), ("properties", ArrayType(_PROPERTY)))

ACCOUNT_SNAPSHOTS = _struct(
    ("account_id", StringType()),
    ("fetched_at", TimestampType()),
    ("payload", ACCOUNT_PAYLOAD),
)

AGREEMENT = _struct(
    ("id", StringType()),
    ("account_id", StringType()),
    ("mpxn", StringType()),
    ("energy", StringType()),
    ("product_code", StringType()),
    ("tariff_code", StringType()),
    ("valid_from", TimestampType()),
    ("valid_to", TimestampType()),
)

PRODUCT = _struct(
    ("product_code", StringType()),
    ("display_name", StringType()),
    ("direction", StringType()),
    ("detail_json", StringType()),
)

PRODUCT_RATE = _struct(
    ("id", StringType()),
    ("product_code", StringType()),
    ("region", StringType()),
    ("valid_from", TimestampType()),
    ("valid_to", TimestampType()),
    ("unit_rate", PRICE),
    ("standing_charge", PRICE),
)

TARIFF_CHARGES = _struct(
    ("tariff_code", StringType()),
    ("product_code", StringType()),
    ("charge_type", StringType()),
    ("value_exc_vat", PRICE),
    ("value_inc_vat", PRICE),
    ("valid_from", TimestampType()),
    ("valid_to", TimestampType()),
    ("position", IntegerType()),
    ("fetched_at", TimestampType()),
)

AGILE_FORECAST = _struct(
    ("region", StringType()),
    ("source", StringType()),
    ("fetched_at", TimestampType()),
    ("period_from", TimestampType()),
    ("period_to", TimestampType()),
    ("forecast_unit_rate", PRICE),
    ("forecast_low", PRICE),
    ("forecast_high", PRICE),
)

BILLING_OPTIONS = _struct(
    ("account_id", StringType()),
    ("fetched_at", TimestampType()),
    ("current_period_start", DateType()),
    ("current_period_end", DateType()),
    ("is_fixed", BooleanType()),
)

DAILY_CONSUMPTION_SUMMARY = _struct(
    ("account_id", StringType()),
    ("mpxn", StringType()),
    ("energy", StringType()),
    ("date", DateType()),
    ("total_kwh", KWH),
)

JOB_RUN = _struct(
    ("id", LongType()),
    ("job_name", StringType()),
    ("status", StringType()),
    ("ran_at", TimestampType()),
    ("error_message", StringType()),
    ("account_id", StringType()),
)

POSTCODE_GSP = _struct(
    ("outcode", StringType()),
    ("group_id", StringType()),
    ("position", IntegerType()),
)

COST_FORECAST = _struct(
    ("account_id", StringType()),
    ("billing_period_start", DateType()),
    ("billing_period_end", DateType()),
    ("actual_cost_to_date", DecimalType(9, 2)),
    ("projected_total_cost", DecimalType(9, 2)),
    ("computed_at", TimestampType()),
)

QUARANTINE = _struct(
    ("job_name", StringType()),
    ("source", StringType()),
    ("record_key", StringType()),
    ("reason", StringType()),
    ("detail", StringType()),
    ("run_id", StringType()),
)

TABLES: dict[str, StructType] = {
    "consumption": CONSUMPTION,
    "reading_pages": READING_PAGES,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "agreement": AGREEMENT,
    "product": PRODUCT,
    "product_rate": PRODUCT_RATE,
    "tariff_charges": TARIFF_CHARGES,
    "tariff_charge_updates": TARIFF_CHARGES,
    "agile_forecast": AGILE_FORECAST,
    "billing_options": BILLING_OPTIONS,
    "daily_consumption_summary": DAILY_CONSUMPTION_SUMMARY,
    "job_run": JOB_RUN,
    "postcode_gsp": POSTCODE_GSP,
    "readings": READINGS,
    "cost_forecast": COST_FORECAST,
}
