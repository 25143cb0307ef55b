"""Billing arithmetic on small hand-computed cases built in the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meterwise.operators.billing import billing_window, elapsed_daily_costs
from meterwise.operators.forecast import tile
from meterwise.operators.agreements import current_agreement
from meterwise import schemas


def test_billing_window_examples(spark):
    rows = [
        ("a1", dt.datetime(2026, 7, 1), dt.date(2026, 7, 6), None, False),
        ("a2", dt.datetime(2026, 7, 1), dt.date(2026, 1, 31), None, False),
        ("a3", dt.datetime(2026, 7, 1), dt.date(2028, 1, 31), dt.date(2028, 9, 9), False),
        ("a4", dt.datetime(2026, 7, 1), dt.date(2026, 12, 15), None, False),
        ("a5", dt.datetime(2026, 7, 1), dt.date(2026, 7, 6), None, True),
        ("a6", dt.datetime(2026, 7, 1), dt.date(2026, 7, 6), dt.date(2026, 8, 6), True),
        ("a6", dt.datetime(2026, 6, 1), dt.date(2026, 6, 6), dt.date(2026, 7, 6), True),
    ]
    df = spark.createDataFrame(rows, schemas.BILLING_OPTIONS)
    windows, quarantine = billing_window(df)
    got = {r.account_id: (r.period_start, r.period_end) for r in windows.collect()}
    assert got == {
        "a1": (dt.date(2026, 7, 5), dt.date(2026, 8, 4)),
        "a2": (dt.date(2026, 1, 30), dt.date(2026, 2, 27)),
        "a3": (dt.date(2028, 1, 30), dt.date(2028, 2, 28)),
        "a4": (dt.date(2026, 12, 14), dt.date(2027, 1, 13)),
        "a6": (dt.date(2026, 7, 5), dt.date(2026, 8, 5)),
    }
    assert [r.account_id for r in quarantine.collect()] == ["a5"]


def _half_hours(start, n, kwh):
    return [(start + dt.timedelta(minutes=30 * i), kwh) for i in range(n)]


def test_elapsed_costs_complete_and_partial_days(spark):
    # A complete BST day (48 x 0.1 kWh at 20p, standing 48p) costs 4.8 x 20 + 48 = 144p;
    # 30 of 48 readings on an earlier day drop it; the as-of day is kept even if partial.
    day = dt.datetime(2026, 7, 5, 23, 0)
    slots = _half_hours(day, 48, "0.10000") + _half_hours(day - dt.timedelta(days=1), 30, "0.10000")
    slots += [(dt.datetime(2026, 7, 7, 11, 0), "1.00000")]
    cons = spark.createDataFrame(
        [("A", "M1", "E", t, t + dt.timedelta(minutes=30), v, "kwh", t + dt.timedelta(days=1)) for t, v in slots],
        "account_id string, mpxn string, energy string, period_from timestamp, period_to timestamp, v string, "
        "unit string, landed_at timestamp",
    ).withColumn("raw_value", F.col("v").cast("decimal(8,5)")).drop("v")
    agr = spark.createDataFrame(
        [("M1_1", "A", "M1", "E", "P", "E-1R-P-C", dt.datetime(2026, 1, 1), None)], schemas.AGREEMENT
    )
    rates = spark.createDataFrame(
        [("P_C_1", "P", "C", dt.datetime(2026, 1, 1), None, Decimal("20"), Decimal("48")),
         ("P_A_1", "P", "A", dt.datetime(2026, 1, 1), None, Decimal("99"), Decimal("99"))], schemas.PRODUCT_RATE
    )
    regions = spark.createDataFrame([("A", "C")], "account_id string, region string")
    windows = spark.createDataFrame(
        [("A", dt.date(2026, 7, 1), dt.date(2026, 7, 31), False)],
        "account_id string, period_start date, period_end date, is_fixed boolean",
    )
    as_of = F.lit("2026-07-07 12:00:00").cast("timestamp")
    got = {r.date: (r.total_kwh, r.day_cost_gbp) for r in
           elapsed_daily_costs(cons, agr, rates, regions, windows, as_of).collect()}
    assert got[dt.date(2026, 7, 6)] == (Decimal("4.80000"), Decimal("1.44"))
    assert dt.date(2026, 7, 5) not in got
    assert got[dt.date(2026, 7, 7)] == (Decimal("1.00000"), Decimal("0.68"))


def test_tiling_repeats_last_seven_days(spark):
    # 14 forecast days whose price is the day number; day 15 copies day 8, 16 copies 9, 22 copies 8.
    rows = []
    for d in range(1, 15):
        start = dt.datetime(2026, 1, d)
        rows += [("C", start + dt.timedelta(minutes=30 * i), start + dt.timedelta(minutes=30 * (i + 1)), Decimal(d))
                 for i in range(48)]
    slots = spark.createDataFrame(rows, "region string, period_from timestamp, period_to timestamp, rate decimal(9,6)")
    out = tile(slots, dt.date(2026, 1, 22))
    per_day = {r.d: r.rate for r in out.groupBy(F.to_date("period_from").alias("d")).agg(F.max("rate").alias("rate")).collect()}
    assert per_day[dt.date(2026, 1, 15)] == 8
    assert per_day[dt.date(2026, 1, 16)] == 9
    assert per_day[dt.date(2026, 1, 22)] == 8
    assert max(per_day) == dt.date(2026, 1, 22)
    three = slots.filter(F.col("period_from") < dt.datetime(2026, 1, 4))
    short = tile(three, dt.date(2026, 1, 4))
    assert {r.rate for r in short.collect()} == {1}
    assert tile(slots, dt.date(2026, 1, 10)).count() == 0


def test_current_agreement_edges(spark):
    as_of = dt.datetime(2026, 7, 1)
    agr = spark.createDataFrame(
        [
            ("M1_a", "A", "M1", "E", "P1", "E-1R-P1-C", as_of, None),
            ("M2_a", "A", "M2", "E", "P2", "E-1R-AGILE-P2-C", dt.datetime(2026, 1, 1), as_of),
            ("M3_a", "A", "M3", "E", "P3", "e-2r-p3-c", dt.datetime(2026, 1, 1), None),
            ("M3_b", "A", "M3", "E", "P4", "E-1R-P4-C", dt.datetime(2026, 3, 1), None),
            ("M4_a", "A", "M4", "E", "P5", "E-1R-P5-C", as_of, as_of),
        ],
        schemas.AGREEMENT,
    )
    current, failures = current_agreement(agr, F.lit(as_of))
    got = {r.mpxn: (r.product_code, r.tariff_type) for r in current.collect()}
    assert got == {"M1": ("P1", "variable"), "M3": ("P4", "variable")}
    assert {r.mpxn for r in failures.collect()} == {"M2", "M4"}
