"""Jobs that follow each other in one warehouse, on a made-up account with known amounts."""

import json
import os
import random
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.operators.store import Warehouse
from meterwise.operators.timeline import one_timeline
from meterwise.plans import jobs

AS_OF = "2026-01-10 00:00:00"
START = datetime(2025, 1, 1)


def charges(tariff, product, units, standing="50", fetched=datetime(2026, 1, 9)):
    """Landed payload entries of a tariff: its unit rates, newest first, and one standing charge."""
    rows = [("standard-unit-rates", *unit) for unit in units] + [("standing-charges", standing, START, None)]
    return [(tariff, product, kind, Decimal(1), value and Decimal(value), start, end, place, fetched)
            for place, (kind, value, start, end) in enumerate(rows)]


def product(code, tariff):
    return (code, code, "IMPORT", json.dumps({"code": code, "single_register_electricity_tariffs": {"_C": {"monthly": {"code": tariff}}}}))


def reading(start, value):
    return ("A", "M", "E", start, start + timedelta(minutes=30), Decimal(value), "kWh", datetime(2026, 1, 9, 12))


def page(page_id, start, value):
    body = {"results": [{"consumption": value, "interval_start": f"{start.isoformat()}Z", "interval_end": f"{(start + timedelta(minutes=30)).isoformat()}Z"}]}
    return (page_id, "A", "M", "E", datetime(2026, 1, 9, 18), "u", json.dumps(body))


@pytest.fixture
def data(spark):
    """One meter that uses 1 kWh each half-hour, at 10p until 7 January and 20p from then on, and 50p a day."""
    change = datetime(2026, 1, 7)
    supply = [("E-1R-FLAT-C", "2025-01-01T00:00:00Z", None)]
    address = ("QV3 1AA", *[None] * 5, [("M", [("serial",)], supply)], [])
    tables = {
        "consumption": [reading(datetime(2025, 12, 1) + timedelta(minutes=30 * k), 1) for k in range(40 * 48)],
        "reading_pages": [page(1, datetime(2026, 1, 6), 11), page(2, datetime(2025, 12, 5), 3)],
        "account_snapshots": [("A", datetime(2026, 1, 9), ("A", [address]))],
        "postcode_gsp": [("QV3", "_C", 0)],
        "billing_options": [("A", datetime(2026, 1, 9), date(2026, 1, 6), None, False)],
        "agreement": [], "agile_forecast": [], "daily_consumption_summary": [], "job_run": [],
        "product": [product("FLAT", "E-1R-FLAT-C"), product("OTHER", "E-1R-OTHER-C"), product("BROKEN", "E-1R-BROKEN-C")],
        "product_rate": [("FLAT_C_202501010000", "FLAT", "C", START, None, Decimal(10), Decimal(50)),
                         ("BROKEN_C_202501010000", "BROKEN", "C", START, None, Decimal(7), Decimal(7))],
        "tariff_charge_updates": [
            *charges("E-1R-FLAT-C", "FLAT", [("20", change, None), ("10", START, change)]),
            *charges("E-2R-FLAT-C", "FLAT", [("99", START, None)], fetched=datetime(2026, 1, 9, 6)),
            *charges("E-1R-OTHER-C", "OTHER", [("15", START, None)]), *charges("E-1R-BROKEN-C", "BROKEN", [(None, START, None)]),
        ],
    }
    path = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def new_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), "day")


def stored_rates(wh):
    return sorted((r.product_code, r.valid_from, r.valid_to, int(r.unit_rate)) for r in wh.read("product_rate").collect())


def test_own_tariffs_come_first_and_a_broken_product_keeps_its_rates(spark, data):
    wh, change = new_warehouse(spark), datetime(2026, 1, 7)
    for _ in range(2):
        report = {(r.step, r.product_code): r.rows for r in jobs.pricing_sync(spark, data, wh).collect()}
        assert report == {("agreements", None): 1, ("catalogue", None): 3, ("own rates", None): 2,
                          ("comparison rates", None): 1, ("skipped product", "BROKEN"): 0}
        assert stored_rates(wh) == [("BROKEN", START, None, 7), ("FLAT", START, change, 10), ("FLAT", change, None, 20), ("OTHER", START, None, 15)]


def test_corrected_readings_reach_summaries_and_bills(spark, data):
    wh = new_warehouse(spark)

    def results():
        jobs.summary_refresh(spark, data, AS_OF, wh)
        (bill,) = jobs.billing_cost_forecast(spark, data, AS_OF, wh).collect()
        days = {r.date: int(r.total_kwh) for r in wh.read("daily_consumption_summary").collect()}
        assert len(days) == 40
        return days[date(2026, 1, 6)], days[date(2025, 12, 5)], str(bill.actual_cost_to_date), str(bill.projected_total_cost)

    jobs.readings_ingest(spark, data, wh)
    jobs.pricing_sync(spark, data, wh)
    # 2 days at 48 x 10p + 50p and 3 at 48 x 20p + 50p; then 26 days like the last ones.
    assert results() == (48, 48, "40.90", "303.50")
    jobs.consumption_backfill(spark, data, AS_OF, warehouse=wh)
    # 10 kWh more at 10p; the daily mean rises by 2 kWh.
    assert results() == (58, 50, "41.90", "314.90")
    assert [str(r.actual_cost_to_date) for r in wh.read("cost_forecast").collect()] == ["41.90"]


def test_a_refresh_reads_only_days_that_can_have_changed(spark, data):
    wh = new_warehouse(spark)
    jobs.readings_ingest(spark, data, wh)
    assert jobs.summary_refresh(spark, data, AS_OF, wh).count() == 40
    assert jobs.summary_refresh(spark, data, AS_OF, wh).count() == 13  # the tenth itself has no readings
    jobs.consumption_backfill(spark, data, AS_OF, warehouse=wh)
    got = {r.date for r in jobs.summary_refresh(spark, data, AS_OF, wh).collect()}
    assert min(got) == date(2025, 12, 5) and len(got) == 14
    assert jobs.summary_refresh(spark, data, AS_OF, wh).count() == 13


def test_nothing_is_pruned_after_a_failed_summary(spark, data, monkeypatch):
    wh = new_warehouse(spark)
    jobs.readings_ingest(spark, data, wh)
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "refresh_rows", lambda *_: 1 / 0)
        log = jobs.summarise_then_prune(spark, data, AS_OF, wh)
    assert {r.job_name: r.status for r in log.collect()} == {"consumption_refresh": "success", "summary_refresh": "failure", "retention": "skipped"}
    assert wh.read("readings").count() == 40 * 48
    log = jobs.summarise_then_prune(spark, data, "2026-01-20 00:00:00", wh)
    assert log.filter("job_name = 'retention' and status = 'success'").count() == 1
    assert wh.read("readings").agg(F.min("period_from")).first()[0] == datetime(2025, 12, 6)


def test_no_stored_rates_overlap_after_a_sync(spark, sf0001):
    wh = new_warehouse(spark)
    jobs.pricing_sync(spark, sf0001, wh)
    next_start = F.lead("valid_from").over(Window.partitionBy("product_code", "region").orderBy("valid_from"))
    rates = wh.read("product_rate").withColumn("next_start", next_start)
    assert rates.filter("next_start < coalesce(valid_to, timestamp'9999-01-01')").isEmpty()
    assert rates.count() == rates.select("id").distinct().count() > 1000


def test_the_first_range_in_order_counts_at_every_instant(spark):
    rng, day = random.Random(4), timedelta(days=1)
    rows = []
    for i in range(300):
        start = rng.randrange(60)
        end = rng.choice([None, start + rng.randrange(-1, 20)])
        rows.append((rng.choice("ab"), i, START + start * day, None if end is None else START + end * day))
    ranges = spark.createDataFrame(rows, "key string, place int, valid_from timestamp, valid_to timestamp")
    got = one_timeline(ranges.filter("place % 5 > 0 or valid_to is not null"), ["key"], [F.desc("place")]).collect()
    covers = lambda r, at: r[2] <= at and (r[3] is None or at < r[3])
    for key in "ab":
        for at in (START + k * day for k in range(-1, 90)):
            wanted = [r[1] for r in rows if r[0] == key and covers(r, at) and (r[1] % 5 or r[3])]
            assert [r.place for r in got if r.key == key and covers(r, at)] == sorted(wanted)[-1:]
