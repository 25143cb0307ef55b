"""Reports, syncs and streams on a made-up account, with answers worked out by hand."""

import os
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.operators.billing import remaining_cost_tou
from meterwise.operators.store import Warehouse
from meterwise.plans import accounts, jobs, pricing, rates
from meterwise.streaming import jobs as streams
from meterwise.streaming.runner import landed_stream
from test_daily_jobs import AS_OF, START, data, page, product

HALF_HOUR = timedelta(minutes=30)
NOON = "2026-01-10 12:00:00"


def put(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def forecast(start, values, source="primary", fetched=datetime(2026, 1, 9)):
    return [("C", source, fetched, start + k * HALF_HOUR, start + (k + 1) * HALF_HOUR, None if v is None else Decimal(v), None, None) for k, v in enumerate(values)]


def half_hourly_prices(spark, data):
    """20p on 10 January but 5p from 14:00 to 15:00; forecasts of 15p, and -2p early on the 12th."""
    day = datetime(2026, 1, 10)
    put(spark, data, "agreement", [("M_1", "A", "M", "E", "AGILE", "E-1R-AGILE-C", START, None)])
    put(spark, data, "product_rate", [
        (f"r{k}", "AGILE", "C", day + k * HALF_HOUR, day + (k + 1) * HALF_HOUR, Decimal(5 if k in (28, 29) else 20), Decimal(50)) for k in range(48)])
    ahead = [-2 if 102 <= k < 110 else 15 for k in range(6 * 48)]
    put(spark, data, "agile_forecast", forecast(day, ahead) + forecast(day, [99] * 9, "fallback", datetime(2026, 1, 8)))


def test_actual_prices_come_before_forecasts(spark, data):
    half_hourly_prices(spark, data)
    got = {r.time: (r.series, int(r.rate)) for r in rates.price_series(spark, data, NOON).collect()}
    assert len(got) == 6 * 48 and min(got) == datetime(2026, 1, 10)
    assert all((series == "actual") == (time < datetime(2026, 1, 11)) for time, (series, _) in got.items())
    assert (got[datetime(2026, 1, 10, 14)], got[datetime(2026, 1, 12, 3)], got[datetime(2026, 1, 15)]) == (("actual", 5), ("forecast", -2), ("forecast", 15))


def test_cheapest_windows_fit_their_horizon(spark, data):
    half_hourly_prices(spark, data)
    got = {(r.window_hours, r.horizon_days): (r.window_start, r.avg_rate, r.label) for r in rates.cheapest_window(spark, data, NOON).collect()}
    assert len(got) == 12
    assert got[1, 1] == (datetime(2026, 1, 10, 14), 5.0, "🟢 Sat 14:00 · 5.00p")
    assert got[2, 1] == (datetime(2026, 1, 10, 13), 12.5, "🟡 Sat 13:00 · 12.50p")  # the earliest of three
    assert {got[hours, days] for hours in (1, 2, 3, 4) for days in (3, 5)} == {
        (datetime(2026, 1, 12, 3), -2.0, "🔵 Mon 03:00 · -2.00p")}


def test_half_hourly_tariffs_are_projected_over_repeated_forecasts(spark):
    meter = lambda mpxn, region, end: (mpxn, "A", "AGILE", region, "agile", date(2026, 1, 1), end)
    meters = spark.createDataFrame(
        [meter("long", "C", date(2026, 1, 12)), meter("short", "C", date(2026, 1, 10)), meter("over", "C", date(2026, 1, 9)), meter("none", "D", date(2026, 1, 12))],
        "mpxn string, account_id string, product_code string, region string, tariff_type string, period_start date, period_end date")
    means = spark.createDataFrame([(m, 9, Decimal("4.8")) for m in ("long", "short", "over", "none")], "mpxn string, all_days int, mean_kwh decimal(28,10)")
    price = spark.createDataFrame([(f"r{r}", "AGILE", r, START, None, Decimal(7), Decimal(50)) for r in "CD"], schemas.PRODUCT_RATE)
    slots = spark.createDataFrame(forecast(datetime(2026, 1, 10), [10] * 48 + [20] * 48), schemas.AGILE_FORECAST)
    rows, failures = remaining_cost_tou(meters, means, price, slots, F.lit(AS_OF).cast("timestamp"))
    # 0.1 kWh a half-hour: 48 x (10p + 20p + the first day again), and 3 days at 50p; then one day of each.
    assert {r.mpxn: (r.slots, r.remaining_days, float(r.remaining_gbp)) for r in rows.collect()} == {
        "long": (144, 3, 3.42), "short": (48, 1, 0.98), "over": (0, 0, 0.0)}
    assert [(r.mpxn, r.reason) for r in failures.collect()] == [("none", "no forecast")]


def test_products_to_compare_are_those_never_had(spark, data):
    put(spark, data, "agreement", [("M_1", "A", "M", "E", "FLAT", "E-1R-FLAT-C", START, START)])
    export = ("SOLAR", "SOLAR", "EXPORT", product("SOLAR", "E-1R-SOLAR-C")[3])
    elsewhere = ("NORTH", "NORTH", "IMPORT", product("NORTH", "E-1R-NORTH-D")[3].replace("_C", "_D"))
    put(spark, data, "product", [product("FLAT", "E-1R-FLAT-C"), product("OTHER", "E-1R-OTHER-C"), export, elsewhere])
    assert [tuple(r) for r in accounts.comparison_products(spark, data).collect()] == [("A", "OTHER", "C", "E-1R-OTHER-C")]
    listed = {(r.product_code, r.region, r.single_tariff) for r in accounts.product_region_tariffs(spark, data).collect()}
    assert listed == {("FLAT", "C", "E-1R-FLAT-C"), ("OTHER", "C", "E-1R-OTHER-C"), ("SOLAR", "C", "E-1R-SOLAR-C"), ("NORTH", "D", "E-1R-NORTH-D")}
    assert {r.product_code for r in jobs.catalogue_sync(spark, data).collect()} == {"FLAT", "OTHER"}


def test_accounts_that_break_the_meter_rules(spark, data):
    one, supply = [("serial",)], [("E-1R-FLAT-C", "2025-01-01T00:00:00Z", "")]
    address = lambda *points: ("QV3 1AA", *[None] * 5, list(points), [])
    put(spark, data, "account_snapshots", [(name, datetime(2026, 1, 9), (name, properties)) for name, properties in {
        "fine": [address(("1", one, supply))], "two": [address(("2", one, supply), ("3", one, supply))],
        "bare": [address(("4", [], supply))], "idle": [address(("5", one, []))], "gone": []}.items()])
    got = {(r.account_id, r.reason) for r in accounts.meter_validation(spark, data).collect() if r.energy != "G"}
    assert {("two", "several meter points"), ("bare", "serial count"), ("idle", "no agreements")} <= got
    assert {account for account, _ in got} == {"two", "bare", "idle", "gone"}


def test_agreements_are_replaced_by_the_latest_payload(spark, data):
    address = lambda *supply: ("QV3 1AA", *[None] * 5, [("M", [("serial",)], list(supply))], [])
    first, second = ("e-1r-flat-c ", "2025-06-01T01:00:00+01:00", None), ("E-1R-NEXT-C", "2025-06-01T00:00:00Z", "2026-06-01T00:00:00Z")
    put(spark, data, "account_snapshots", [
        ("A", datetime(2026, 1, 8), ("A", [address(second, ("nonsense", "2025-01-01T00:00:00Z", None))])), ("A", datetime(2026, 1, 9), ("A", [address(first)]))])
    put(spark, data, "agreement", [("M_20250601000000", "A", "M", "E", "OLD", "E-1R-OLD-C", datetime(2025, 6, 1), None), ("M_x", "A", "M", "E", "KEPT", "E-1R-KEPT-C", START, None)])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    assert {(r.id, r.tariff_code, r.valid_to) for r in jobs.agreement_sync(spark, data, wh).collect()} == {
        ("M_20250601000000", "E-1R-FLAT-C", None), ("M_x", "E-1R-KEPT-C", None)}
    assert [r.reason for r in wh.read("quarantine").collect()] == ["tariff code does not parse"]


def test_unpriced_and_compared_readings(spark, data):
    put(spark, data, "agreement", [("M_1", "A", "M", "E", "FLAT", "E-1R-FLAT-C", START, None)])
    gap = datetime(2025, 12, 31)
    put(spark, data, "product_rate", [
        ("a", "FLAT", "C", START, gap, Decimal(10), Decimal(50)), ("b", "FLAT", "C", gap + timedelta(days=1), None, Decimal(20), Decimal(50)),
        ("c", "OTHER", "C", START, None, Decimal(15), Decimal(40))])
    assert {r.date for r in pricing.unpriced_readings(spark, data).collect()} == {date(2025, 12, 31)}
    assert pricing.pricing_method_diff(spark, data).count() == 48
    (got,) = pricing.tariff_comparison(spark, data, "2026-01-01 00:00:00", "2026-01-03 00:00:00").filter("product_code = 'OTHER'").collect()
    assert (got.priced, got.unpriced, str(got.total_gbp)) == (96, 0, "15.20")  # 96 x 15p + 2 x 40p


def test_two_years_of_pages_are_summarised_once(spark, data):
    put(spark, data, "reading_pages", [page(1, datetime(2026, 1, 6), 11), page(2, datetime(2026, 1, 6, 1), "2.5"), page(3, datetime(2023, 1, 6), 1), page(4, datetime(2026, 1, 7), "n/a")])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    assert [(r.mpxn, r.date, float(r.total_kwh)) for r in jobs.summary_backfill(spark, data, AS_OF, warehouse=wh).collect()] == [("M", date(2026, 1, 6), 13.5)]
    assert [float(r.total_kwh) for r in wh.read("daily_consumption_summary").collect()] == [13.5]


def test_late_readings_correct_streamed_days(spark, data):
    put(spark, data, "agreement", [("M_1", "A", "M", "E", "FLAT", "E-1R-FLAT-C", START, None)])
    landed = spark.read.schema(schemas.CONSUMPTION).parquet(os.path.join(data, "consumption.parquet")).filter("period_from >= '2026-01-08'")
    late = F.col("period_from") == datetime(2026, 1, 8)
    landing, wh = tempfile.mkdtemp(prefix="landing-"), Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))

    def days():
        source = lambda: landed_stream(spark, landing, schemas.CONSUMPTION)
        use = {r.date.day: int(r.total_kwh) for r in streams.summary_stream_refresh(spark, data, wh, source()).collect()}
        cost = {r.date.day: (r.complete, float(r.cost_gbp)) for r in streams.daily_cost_stream_updates(spark, data, wh, source()).collect()}
        return use, cost

    landed.filter(~late).write.parquet(os.path.join(landing, "first"))
    assert days() == ({8: 47, 9: 48}, {8: (False, 5.2), 9: (True, 5.3)})
    landed.filter(late).write.parquet(os.path.join(landing, "late"))
    assert days() == ({8: 48, 9: 48}, {8: (True, 5.3), 9: (True, 5.3)})


def test_streamed_forecasts_and_pages_equal_the_batch_jobs(spark, data):
    start = datetime(2026, 1, 10)
    put(spark, data, "agile_forecast", forecast(start, [1, 2]) + forecast(start, [None, None], fetched=datetime(2026, 1, 10)) + forecast(start, [9], "fallback", datetime(2026, 1, 10)))
    for streamed in (streams.forecast_stream_upsert(spark, data), jobs.forecast_refresh(spark, data)):
        assert {(r.period_from, int(r.forecast_unit_rate), r.source) for r in streamed.collect()} == {(start, 9, "fallback"), (start + HALF_HOUR, 2, "primary")}
    pages = streams.reading_pages_stream_parse(spark, data)
    assert {(r.period_from, int(r.raw_value)) for r in pages.collect()} == {(datetime(2026, 1, 6), 11), (datetime(2025, 12, 5), 3)}
