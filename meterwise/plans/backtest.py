"""How good the stored billing-period forecasts were, once their periods had closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.calendar import local_date, local_midnight
from meterwise.operators.agreements import current_agreement
from meterwise.operators.billing import elapsed_daily_costs, gap_fill_days
from meterwise.operators.store import Warehouse
from meterwise.plans.common import DEFAULT_AS_OF, regions, ts
from meterwise.session import checkpoint_root
from meterwise.sources.tables import Tables

PERIOD = ("period_start", "period_end")


def cost_forecast_backtest(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Error of every stored forecast whose billing period had closed by ``as_of``.

    A period's final cost is computed once, as billing does at the period's end:
    its priced days and its gap-filled days. Periods without a priced day, or
    with a filled day that has no rate, go to the table
    ``cost_forecast_backtest_failures`` with a reason instead.
    """
    wh = warehouse or Warehouse.scratch(spark)
    checkpoint_root(spark)
    t = Tables(spark, data_dir)
    end = local_midnight(F.date_add("period_end", 1))
    forecasts = t.read_raw("cost_forecast").withColumnsRenamed(
        {"billing_period_start": "period_start", "billing_period_end": "period_end"}
    ).filter(end <= ts(as_of))
    periods = forecasts.select("account_id", *PERIOD).distinct().checkpoint()
    reg = regions(t)

    priced = elapsed_daily_costs(t.consumption, t.agreement, t.product_rate, reg, periods, end, PERIOD).checkpoint()
    current, _ = current_agreement(t.agreement.join(periods, "account_id"), end, by=PERIOD)
    meters = current.join(reg.select("account_id", "region"), "account_id", "left")
    filled, no_rate = gap_fill_days(meters, priced, t.product_rate, end, PERIOD)

    period = ["account_id", *PERIOD]
    days = priced.withColumn("is_gap_filled", F.lit(False)).unionByName(filled)
    costs = days.groupBy(*period).agg(
        F.sum("day_cost_gbp").alias("_cost"),
        F.count(F.when(~F.col("is_gap_filled"), 1)).alias("priced_days"),
        F.count(F.when(F.col("is_gap_filled"), 1)).alias("filled_days"),
    )
    reasons = no_rate.groupBy(*period).agg(F.min("reason").alias("reason"))
    outcome = periods.join(costs, period, "left").join(reasons, period, "left").withColumn(
        "reason", F.when(F.coalesce("priced_days", F.lit(0)) == 0, F.lit("no priced days")).otherwise(F.col("reason"))
    ).checkpoint()
    wh.append("cost_forecast_backtest_failures", outcome.filter(F.col("reason").isNotNull()).select(*period, "reason"), wh.run_id)

    final = F.round("_cost", 2).cast("decimal(18,2)")
    return forecasts.join(outcome.filter(F.col("reason").isNull()), period, "inner").select(
        "id", "account_id",
        F.col("period_start").alias("billing_period_start"), F.col("period_end").alias("billing_period_end"),
        F.datediff("period_end", local_date("computed_at")).alias("days_left"),
        "projected_total_cost",
        final.alias("final_cost_gbp"),
        (F.col("projected_total_cost") - final).cast("decimal(18,2)").alias("error_gbp"),
        "priced_days", "filled_days",
    )
