"""Billing-period reports: window, elapsed and filled days, projections, forecast and progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators import billing as ops
from meterwise.operators.store import Warehouse
from meterwise.plans.common import DEFAULT_AS_OF, regions, ts
from meterwise.sources.tables import Tables


def run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> ops.BillingResult:
    """Every intermediate and final output of the billing forecast at ``as_of``."""
    t = Tables(spark, data_dir)
    return ops.billing_forecast(
        t.consumption, t.agreement, t.product_rate, regions(t), t.billing_options, t.agile_forecast, ts(as_of)
    )


def _run_and_report(spark: SparkSession, data_dir: str, as_of, warehouse: Warehouse | None) -> ops.BillingResult:
    """``run``, with the accounts that cannot be computed written to the warehouse's quarantine."""
    result = run(spark, data_dir, as_of)
    (warehouse or Warehouse.scratch(spark)).quarantine("billing", "accounts", result.failures, ("account_id",))
    return result


def billing_window(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Current billing period per account (inclusive end day); bad payloads are quarantined."""
    windows, bad = ops.billing_window(Tables(spark, data_dir).billing_options)
    (warehouse or Warehouse.scratch(spark)).quarantine("billing_window", "billing_options", bad, ("account_id",))
    return windows


def elapsed_daily_costs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Priced electricity days of the current billing period before ``as_of``."""
    t = Tables(spark, data_dir)
    windows, _ = ops.billing_window(t.billing_options)
    return ops.elapsed_daily_costs(t.consumption, t.agreement, t.product_rate, regions(t), windows, ts(as_of))


def gap_fill_days(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Billing days without a priced row, charged the standing charge in force at local noon."""
    return _run_and_report(spark, data_dir, as_of, warehouse).filled


def mean_daily_kwh(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Projected daily kWh per meter over the billing period so far."""
    return _run_and_report(spark, data_dir, as_of, warehouse).means


def remaining_cost_flat(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Projected remaining cost of meters on non-half-hourly tariffs."""
    return _run_and_report(spark, data_dir, as_of, warehouse).flat


def remaining_cost_tou(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Projected remaining cost of meters on half-hourly tariffs, over forecast and tiled slots."""
    return _run_and_report(spark, data_dir, as_of, warehouse).tou


def billing_cost_forecast_rows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Actual cost to date and projected total per account (not yet appended anywhere)."""
    return run(spark, data_dir, as_of).forecast


def billing_progress(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest stored billing-period cost so far and projected total per account, with % spent."""
    return ops.latest_forecast(Tables(spark, data_dir).cost_forecast.filter(F.col("computed_at") <= ts(as_of)))
