"""Rebilling, price changes and outlook, batteries and settled days, with known or brute-force answers."""

import itertools
import os
import random
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.operators.battery import cost_with_battery
from meterwise.operators.store import Warehouse
from meterwise.plans import batteries, corrections, model, price_changes
from meterwise.streaming.jobs import settled_days_stream
from meterwise.streaming.runner import landed_stream
from test_daily_jobs import AS_OF, START, data


def new_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), "day")


def test_corrections_are_rebilled_once(spark, data):
    wh = new_warehouse(spark)
    got = {r.date: (r.added, r.changed, int(r.kwh_before), int(r.kwh_after), r.unpriced, str(r.adjustment_gbp))
           for r in corrections.correction_rebill(spark, data, wh).collect()}
    # 10 and 2 kWh more at 10p; without an agreement the use has no price.
    assert got == {date(2026, 1, 6): (0, 1, 48, 58, 1, "0.00"), date(2025, 12, 5): (0, 1, 48, 50, 1, "0.00")}
    assert corrections.correction_rebill(spark, data, wh).isEmpty()
    supply = [("M_1", "A", "M", "E", "FLAT", "E-1R-FLAT-C", START, None)]
    spark.createDataFrame(supply, schemas.AGREEMENT).write.mode("overwrite").parquet(os.path.join(data, "agreement.parquet"))
    got = {r.date: (r.unpriced, str(r.adjustment_gbp)) for r in corrections.correction_rebill(spark, data).collect()}
    assert got == {date(2026, 1, 6): (0, "1.00"), date(2025, 12, 5): (0, "0.20")}


def test_a_coming_price_change_is_put_in_pounds_a_year(spark, data):
    (got,) = price_changes.price_change_impact(spark, data, "2026-01-06 12:00:00").collect()
    assert (got.mpxn, got.effective_from, got.old_unit_rate, got.new_unit_rate) == ("M", datetime(2026, 1, 7), 10, 20)
    assert (str(got.annual_kwh), str(got.annual_change_gbp)) == ("17520.00", "1752.00")
    assert price_changes.price_change_impact(spark, data, AS_OF).isEmpty()


def test_the_outlook_uses_earlier_months_only_and_finds_a_daily_pattern(spark):
    rng = random.Random(3)
    rows = []
    for k in range(120 * 48):
        at = datetime(2025, 11, 1) + k * timedelta(minutes=30)
        rate = Decimal(str(round((30 if 16 <= at.hour < 19 else 10) + rng.uniform(-3, 3), 6)))
        rows.append((f"r{k}", "AGILE-1", "C", at, at + timedelta(minutes=30), rate, Decimal(1)))

    def outlook(rates):
        path = tempfile.mkdtemp(prefix="tables-")
        spark.createDataFrame(rates, schemas.PRODUCT_RATE).write.parquet(os.path.join(path, "product_rate.parquet"))
        return {r.id: r for r in price_changes.price_outlook_model(spark, path).collect()}

    got = outlook(rows)
    targets = [r for r in rows if r[3].day >= 15 and r[3] >= datetime(2025, 12, 1)]
    assert set(got) == {r[0] for r in targets}
    assert all(abs(got[r[0]].predicted_rate - (30 if 16 <= r[3].hour < 19 else 10)) < 2 for r in targets)
    # Other prices from February on change no estimate for it.
    later = [r if r[3] < datetime(2026, 2, 1) else (*r[:5], Decimal(99), r[6]) for r in rows]
    assert {i: r.predicted_rate for i, r in outlook(later).items()} == pytest.approx({i: r.predicted_rate for i, r in got.items()})


def brute_force_cost(prices, kwh, capacity, power, efficiency, step=0.25):
    """Least cost over all schedules whose charge and discharge are multiples of ``step``."""
    amounts = [k * step for k in range(int(power / step) + 1)]
    best = {0.0: 0.0}
    for price, used in zip(prices, kwh):
        found = {}
        for (content, cost), charge, discharge in itertools.product(best.items(), amounts, amounts):
            bought, left = used + charge - discharge, content + efficiency * charge - discharge
            if bought >= 0 and 0 <= left <= capacity:
                found[left] = min(found.get(left, float("inf")), cost + price * bought)
        best = found
    return best[0.0]


def test_battery_costs_are_the_least_possible():
    rng = random.Random(8)
    for _ in range(40):
        prices = [rng.randrange(-4, 12) for _ in range(5)]
        kwh = [rng.choice((0, 0.5, 1, 2)) for _ in prices]
        best = cost_with_battery(prices, kwh, 1, 1, 0.5)
        assert best <= sum(p * k for p, k in zip(prices, kwh)) + 1e-9
        assert best == pytest.approx(brute_force_cost(prices, kwh, 1, 1, 0.5, 0.125), abs=1e-9)


def test_only_full_days_count_for_batteries(spark, data):
    supply = [("M_1", "A", "M", "E", "FLAT", "E-1R-FLAT-C", START, datetime(2026, 1, 8, 5))]
    spark.createDataFrame(supply, schemas.AGREEMENT).write.mode("overwrite").parquet(os.path.join(data, "agreement.parquet"))
    got = {r.month: (r.days, r.cost_gbp, r.battery_cost_gbp) for r in batteries.battery_savings(spark, data).collect()}
    assert got == {date(2025, 12, 1): (31, pytest.approx(148.8), pytest.approx(148.8)), date(2026, 1, 1): (7, pytest.approx(33.6), pytest.approx(33.6))}


def test_days_settle_alike_in_any_order(spark):
    def row(day, slot, value, landed):
        at = datetime(2026, 1, day) + slot * timedelta(minutes=30)
        return ("A", "M", "E", at, at + timedelta(minutes=30), Decimal(value), "kWh", landed)

    deadline = datetime(2026, 1, 16)  # of 1 January
    rows = [row(1, k, 1, datetime(2026, 1, 3)) for k in range(47)]
    rows += [row(1, 0, 5, deadline), row(1, 0, 9, deadline + timedelta(seconds=1)), row(1, 47, 7, datetime(2026, 1, 20))]
    rows += [row(2, 3, 2, datetime(2026, 1, 5)), row(6, 3, 2, datetime(2026, 1, 7)), row(4, 3, 2, datetime(2026, 1, 20)), row(5, 0, -1, datetime(2026, 1, 20))]
    for seed in range(3):
        mixed = random.Random(seed).sample(rows, len(rows))
        landing, wh = tempfile.mkdtemp(prefix="landing-"), new_warehouse(spark)
        for part in range(3):
            spark.createDataFrame(mixed[part::3], schemas.CONSUMPTION).coalesce(1).write.parquet(os.path.join(landing, str(part)))
            if part != 1:  # the stream is stopped and restarted in between
                got = settled_days_stream(spark, "", wh, landed_stream(spark, landing, schemas.CONSUMPTION, max_files=1))
        assert {r.date: (int(r.total_kwh), r.slots, r.complete) for r in got.collect()} == {
            date(2026, 1, 1): (51, 47, False), date(2026, 1, 2): (2, 1, False)}


def test_next_day_use_is_learnt_from_earlier_months(spark):
    # Use repeats every week, which the same weekday's use shows and the weekly mean does not.
    rows = [(f"m{m}", date(2026, 1, 1) + timedelta(days=k), Decimal(10 * (k % 7))) for m in range(4) for k in range(90)]
    days = model.with_features(spark.createDataFrame(rows, "mpxn string, date date, total_kwh decimal(18,5)"))
    weights = model.fit(days)
    same_weekday = tuple(float(f == "same_weekday") for f in model.FEATURES)
    assert weights == {date(2026, 1, 1): (1.0, 0.0, 0.0, 0.0), date(2026, 2, 1): same_weekday, date(2026, 3, 1): same_weekday}
    assert model.fit(days.filter(F.lit(False))) == {}
