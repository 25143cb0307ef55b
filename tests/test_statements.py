"""Statements, tariff mix, forecast backtest, estimates and load profiles."""

import math
import os
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from compare import duckdb_result
from meterwise import schemas
from meterwise.operators.store import Warehouse
from meterwise.plans import backtest, batteries, estimates, pricing, segments
from meterwise.plans.sql import text


@pytest.mark.parametrize("report", [ batteries.battery_savings, pricing.tariff_comparison])
def test_readings_are_not_copied_to_find_their_rates(spark, sf0001, report):
    plan = report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "_rates" in plan or "_short" in plan
    assert "_bucket" not in plan


def folder(spark, **tables):
    path = tempfile.mkdtemp(prefix="tables-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def half_hours(mpxn, start, n, value):
    step = timedelta(minutes=30)
    return [("A", mpxn, "E", start + k * step, start + (k + 1) * step, Decimal(str(value(k))), "kWh", start) for k in range(n)]


def test_a_closed_period_is_compared_with_its_final_cost(spark):
    # Three winter days at 10p a kWh and 50p a day: two complete, one without readings.
    readings = half_hours("M", datetime(2026, 1, 5), 96, lambda k: 1)
    forecast = "id long, account_id string, billing_period_start date, billing_period_end date, " \
               "actual_cost_to_date decimal(9,2), projected_total_cost decimal(9,2), computed_at timestamp"
    closed = ("A", date(2026, 1, 5), date(2026, 1, 7), Decimal(1))
    idle = ("A", date(2026, 2, 5), date(2026, 2, 7), Decimal(1))
    still_open = ("A", date(2026, 3, 5), date(2026, 4, 4), Decimal(1))
    stored = [(1, *closed, Decimal(12), datetime(2026, 1, 6, 3)), (2, *closed, Decimal(11), datetime(2026, 1, 8)),
              (3, *idle, Decimal(9), datetime(2026, 2, 6)), (4, *still_open, Decimal(9), datetime(2026, 3, 6))]
    data = folder(
        spark, consumption=(readings, schemas.CONSUMPTION), cost_forecast=(stored, forecast),
        agreement=([("M_1", "A", "M", "E", "P", "E-1R-P-C", datetime(2025, 1, 1), None)], schemas.AGREEMENT),
        product_rate=([("r", "P", "C", datetime(2025, 1, 1), None, Decimal(10), Decimal(50))], schemas.PRODUCT_RATE),
        postcode_gsp=([("AB1", "_C", 0)], schemas.POSTCODE_GSP), account_snapshots=([], schemas.ACCOUNT_SNAPSHOTS),
    )
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    regions = spark.createDataFrame([("A", "C")], "account_id string, region string")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(backtest, "regions", lambda t: regions)
        got = {r.id: r for r in backtest.cost_forecast_backtest(spark, data, "2026-03-10 12:00:00", wh).collect()}
    # 2 x (48 x 10p + 50p) + 50p = 11.10
    assert {i: (r.days_left, r.final_cost_gbp, r.error_gbp) for i, r in got.items()} == {
        1: (1, Decimal("11.10"), Decimal("0.90")), 2: (-1, Decimal("11.10"), Decimal("-0.10"))}
    assert (got[1].priced_days, got[1].filled_days) == (2, 1)
    assert [(r.period_start, r.reason) for r in wh.read("cost_forecast_backtest_failures").collect()] == [
        (date(2026, 2, 5), "no priced days")]


def test_missing_half_hours_are_estimated_from_other_days(spark):
    days = [r for d in (13, 14, 15) for r in half_hours("M", datetime(2026, 1, d), 48, lambda k: 9 if d == 15 else k // 12)]
    gone = datetime(2026, 1, 14, 9)
    data = folder(spark, consumption=([r for r in days if r[3] != gone], schemas.CONSUMPTION))
    got = {r.period_from: (r.actual_kwh, r.estimated_kwh) for r in estimates.missing_reading_estimates(spark, data).collect()}
    assert len(got) == 49 and got[gone] == (None, 1.0)
    assert got[datetime(2026, 1, 15, 20)] == (9, 3.0)


def test_held_out_readings_are_estimated_better_than_by_the_mean(spark, sf001):
    got = estimates.missing_reading_estimates(spark, sf001).toPandas().dropna(subset=["actual_kwh"])
    mean = duckdb_result(sf001, """
        WITH r AS (SELECT mpxn, timezone('Europe/London', period_from) AS t, period_from,
                          CASE WHEN energy = 'G' THEN raw_value * 1.02264 * 39.5 / 3.6 ELSE raw_value END AS kwh
                   FROM consumption WHERE energy IN ('E', 'G') AND raw_value >= 0
                   QUALIFY row_number() OVER (PARTITION BY mpxn, period_from ORDER BY landed_at DESC, raw_value DESC) = 1),
             m AS (SELECT mpxn, CAST(t AS TIME) AS tod, avg(kwh) AS mean FROM r WHERE day(t) <> 15 GROUP BY ALL)
        SELECT avg(abs(kwh - coalesce(mean, 0))) AS error, count(*) AS n
        FROM r LEFT JOIN m ON m.mpxn = r.mpxn AND m.tod = CAST(t AS TIME) WHERE day(t) = 15""")
    error = (got.actual_kwh.astype(float) - got.estimated_kwh).abs().mean()
    assert len(got) == mean.n[0] and error <= mean.error[0]


def test_load_profiles_are_grouped_by_shape(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    got = segments.load_profile_segments(spark, sf001, warehouse=wh).toPandas().dropna()
    centres = {r.segment: r for r in wh.read("load_profile_centres").collect()}
    assert set(got.segment) == set(range(8)) and sum(c.meters for c in centres.values()) == len(got)

    rows = [r for m, peak in (("1", 5), ("2", 5), ("3", 30)) for r in half_hours(m, datetime(2026, 1, 5), 48, lambda k: int(m) * (5 if k == peak else 1))]
    rows += half_hours("short", datetime(2026, 1, 5), 20, lambda k: 1) + half_hours("idle", datetime(2026, 1, 5), 48, lambda k: 0)
    few = segments.load_profile_segments(spark, folder(spark, consumption=(rows, schemas.CONSUMPTION))).toPandas().set_index("mpxn")
    assert few.segment["1"] == few.segment["2"] != few.segment["3"] and few.segment.dropna().nunique() == 2
    assert few.segment[["short", "idle"]].isna().all() and math.isclose(few.distance["3"], 0, abs_tol=1e-9)
