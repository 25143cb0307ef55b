"""Upkeep jobs and streams on small tables that the tests build, with known answers."""

import json
import os
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.operators.billing import latest_forecast
from meterwise.operators.store import Warehouse
from meterwise.plans import accounts, billing, jobs, usage
from meterwise.streaming.jobs import readings_stream_ingest
from meterwise.streaming.runner import once_per_batch

LANDED = datetime(2026, 3, 1)


def reading(mpxn, start, value, energy="E", minutes=30):
    return ("A1", mpxn, energy, start, start + timedelta(minutes=minutes), Decimal(value), "kWh", LANDED)


def folder(spark, **tables):
    """A data folder with the given tables, each a folder of part files."""
    path = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).repartition(2).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def new_warehouse(spark, period="day"):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), period)


def test_merges_keep_every_stored_column(spark):
    wh = new_warehouse(spark)
    rows = spark.createDataFrame([("C", datetime(2026, 1, 1), "id-1", 1)], "region string, period_from timestamp, id string, fetched_at int")
    for _ in range(2):
        out = wh.merge("agile_forecast", rows, ("region", "period_from"), ("fetched_at",))
    assert out.columns == rows.columns and [r.id for r in out.collect()] == ["id-1"]
    more = wh.merge("agile_forecast", rows.drop("id").withColumn("region", F.lit("D")), ("region", "period_from"), ("fetched_at",))
    assert sorted((r.region, r.id) for r in more.collect()) == [("C", "id-1"), ("D", None)]


def test_stream_over_a_folder_table_equals_the_batch_job(spark):
    rows = [reading("1", datetime(2026, 2, 1, h), "1.5") for h in range(6)] + [reading("2", datetime(2026, 2, 1), "-1")]
    data = folder(spark, consumption=rows)
    streamed, batch = readings_stream_ingest(spark, data), jobs.readings_ingest(spark, data)
    assert streamed.count() == 6 and streamed.select(*batch.columns).exceptAll(batch).isEmpty()


def test_a_batch_that_stopped_while_writing_is_written_again(spark):
    wh, rows = new_warehouse(spark), spark.range(3)
    rows.write.parquet(f"{wh.root}/rejects/batch=0/part")  # left without its success file
    for _ in range(2):
        once_per_batch(wh, "rejects", 0, lambda path: rows.write.mode("overwrite").parquet(path))
    assert spark.read.parquet(f"{wh.root}/rejects/batch=0").count() == 3


def test_stream_restarts_after_a_stop_while_writing_rejects(spark):
    data = folder(spark, consumption=[reading("1", datetime(2026, 2, 1), "1"), reading("2", datetime(2026, 2, 1), "-1")])
    wh = new_warehouse(spark)
    spark.range(1).write.parquet(f"{wh.root}/quarantine_readings_stream_ingest/batch=0/left")
    assert readings_stream_ingest(spark, data, wh).count() == 1


def test_large_sites_are_summarised_and_impossible_values_set_aside(spark):
    day = [reading("1", datetime(2026, 2, 1) + timedelta(minutes=30 * k), "25") for k in range(48)]
    data = folder(spark, consumption=[*day, reading("3", datetime(2026, 2, 1), "999", "G")], daily_consumption_summary=[])
    assert {r.mpxn: r.total_kwh for r in jobs.summary_refresh(spark, data, "2026-02-10 12:00:00").collect()}["1"] == 1200
    wh = new_warehouse(spark)
    assert {r.mpxn for r in jobs.readings_ingest(spark, data, wh).collect()} == {"1"}
    assert [r.reason for r in wh.read("quarantine").collect()] == ["value too large"]


def test_backfill_runs_once(spark):
    data, wh = folder(spark, reading_pages=[], job_run=[], daily_consumption_summary=[]), new_warehouse(spark)
    for _ in range(2):
        jobs.summary_backfill(spark, data, warehouse=wh)
    assert sorted(r.status for r in wh.job_log().collect()) == ["skipped", "success"]


def test_meters_with_invalid_rows_only_have_a_resume_row(spark):
    data = folder(spark, consumption=[reading("1", datetime(2026, 2, 1), "1"), reading("2", datetime(2026, 2, 1), "1", "e")], agreement=[])
    got = {r.mpxn: (r.slots, r.resume_from) for r in usage.high_water_mark(spark, data).collect()}
    assert got == {"1": (1, datetime(2026, 2, 1, 0, 30)), "2": (0, None)}


def test_the_latest_fetch_of_a_rate_is_stored(spark):
    def charge(kind, value, end, fetched):
        return ("E-1R-P-C", "P", kind, Decimal(value), Decimal(value), datetime(2026, 1, 1), end, 0, fetched)

    old, new = datetime(2026, 1, 2), datetime(2026, 1, 9)
    rows = [charge("standing-charges", "40", None, f) for f in (old, new)]
    rows += [charge("standard-unit-rates", "30", datetime(2026, 6, 1), old), charge("standard-unit-rates", "20", None, new)]
    wh = new_warehouse(spark)
    jobs.rate_pairing_job(spark, folder(spark, tariff_charges=rows, product_rate=[]), wh)
    assert [(r.unit_rate, r.valid_to) for r in wh.read("product_rate").collect()] == [(20, None)]


def test_progress_shows_the_newest_stored_forecast(spark):
    period = (date(2026, 2, 1), date(2026, 2, 28))
    rows = [("A", *period, Decimal(5), Decimal(20), datetime(2026, 2, 3)), ("A", *period, Decimal(8), Decimal(16), datetime(2026, 2, 9))]
    (got,) = latest_forecast(spark.createDataFrame(rows, schemas.COST_FORECAST)).collect()
    assert (got.actual_cost_to_date, got.progress_pct) == (8, 50.0)


def test_the_job_log_keeps_the_whole_error(spark):
    wh = new_warehouse(spark)
    wh.record_job("any", "failure", "x" * 5000 + "cause")
    assert wh.job_log().first().error_message.endswith("cause")


def test_reports_write_what_they_cannot_compute(spark):
    rows = [("M1_a", "A", "M1", "E", "P", "E-1R-P-C", datetime(2026, 1, 1), datetime(2026, 2, 1))]
    bills = [("A", datetime(2026, 2, 1), date(2026, 2, 1), None, True)]
    data, wh = folder(spark, agreement=rows, billing_options=bills), new_warehouse(spark)
    assert accounts.current_agreement(spark, data, "2026-03-01 00:00:00", wh).isEmpty()
    assert billing.billing_window(spark, data, wh).isEmpty()
    assert sorted((r.job_name, r.record_key) for r in wh.read("quarantine").collect()) == [
        ("billing_window", "A"), ("current_agreement", "M1")]


def files_of(wh, table):
    return {f for f in wh.read(table).inputFiles()}


def test_an_upsert_writes_only_the_days_it_touches(spark):
    wh = new_warehouse(spark)
    days = [reading("1", datetime(2026, 2, d), "1") for d in (1, 2, 3)]
    jobs.readings_ingest(spark, folder(spark, consumption=days), wh)
    before = files_of(wh, "readings")
    got = jobs.readings_ingest(spark, folder(spark, consumption=[reading("2", datetime(2026, 2, 2), "5")]), wh)
    assert sorted((r.mpxn, r.period_from.day) for r in got.collect()) == [("1", 1), ("1", 2), ("1", 3), ("2", 2)]
    after = files_of(wh, "readings")
    assert {f.split("starts=")[1][:10] for f in before - after} == {"2026-02-02"} == {f.split("starts=")[1][:10] for f in after - before}


def test_retention_drops_whole_days_without_writing(spark):
    rows = [reading("1", datetime(2026, 2, d), "1") for d in (1, 2, 3)]
    data, wh = folder(spark, consumption=rows, product_rate=[]), new_warehouse(spark)
    jobs.schema_align(spark, data, wh)
    before = files_of(wh, "consumption")
    report = {r.table_name: (r.deleted_rows, r.kept_rows) for r in jobs.retention_prune(spark, data, "2026-02-05 12:00:00", 3, wh).collect()}
    assert report == {"consumption": (1, 2), "product_rate": (0, 0)}
    assert files_of(wh, "consumption") < before and wh.read("consumption").count() == 2
    jobs.retention_prune(spark, data, "2026-06-05 12:00:00", 3, wh)
    assert wh.read("consumption").count() == 0


def test_retention_within_a_week_or_month_keeps_later_rows(spark):
    rows = [reading("1", datetime(2026, 2, d), "1") for d in range(1, 21)]
    data = folder(spark, consumption=rows, product_rate=[])
    for period in ("week", "month"):
        wh = new_warehouse(spark, period)
        jobs.schema_align(spark, data, wh)
        jobs.retention_prune(spark, data, "2026-02-14 12:00:00", 3, wh)
        assert sorted(r.period_from.day for r in wh.read("consumption").collect()) == list(range(11, 21))


def page(page_id, fetched, *results):
    """A made-up payload page of meter 1."""
    body = json.dumps({"results": [
        {"consumption": v, "interval_start": f"{start}Z", "interval_end": f"{end}Z"} for v, start, end in results
    ]})
    row = {"page_id": page_id, "account_id": "A1", "mpxn": "1", "energy": "E", "url": "u", "fetched_at": fetched, "body": body}
    return tuple(row[f.name] for f in schemas.READING_PAGES)


def test_backfill_fills_and_corrects_stored_readings(spark):
    landed = [reading("1", datetime(2026, 2, d), "1") for d in (1, 2, 3)]
    newer = page(1, datetime(2026, 3, 2), (2, "2026-02-02T00:00:00", "2026-02-02T00:30:00"),
                 (3, "2026-02-02T00:30:00", "2026-02-02T01:00:00"), (-1, "2026-02-02T01:00:00", "2026-02-02T01:30:00"))
    older = page(2, datetime(2026, 2, 20), (9, "2026-02-03T00:00:00", "2026-02-03T00:30:00"))
    data, wh = folder(spark, consumption=landed, reading_pages=[newer, older]), new_warehouse(spark)
    jobs.readings_ingest(spark, data, wh)
    before = files_of(wh, "readings")
    for _ in range(2):
        got = jobs.consumption_backfill(spark, data, "2026-03-02 12:00:00", warehouse=wh)
        values = {(r.period_from.day, r.period_from.minute): int(r.raw_value) for r in got.collect()}
        assert values == {(1, 0): 1, (2, 0): 2, (2, 30): 3, (3, 0): 1}
        written = files_of(wh, "readings")
        assert {f.split("starts=")[1][:10] for f in written - before} <= {"2026-02-02"}
        before = written


def test_backfill_reads_only_days_with_other_fetched_readings(spark, monkeypatch):
    landed = [reading("1", datetime(2026, 2, d), "1") for d in (1, 2, 3)]
    pages = [page(d, datetime(2026, 3, 2), (d, f"2026-02-0{d}T00:00:00", f"2026-02-0{d}T00:30:00")) for d in (1, 2, 3)]
    later = page(9, datetime(2026, 3, 3), (7, "2026-02-02T00:00:00", "2026-02-02T00:30:00"))
    first, second = folder(spark, consumption=landed, reading_pages=pages), folder(spark, consumption=landed, reading_pages=[later, *pages[::-1]])
    wh, asked = new_warehouse(spark), []
    read = Warehouse.read

    def noted(self, name, schema=None, dates=None):
        if name == "readings" and schema is not None and dates is not None:
            asked.append({d.day for d in dates})
        return read(self, name, schema, dates)

    def backfilled(data):
        asked.clear()
        got = jobs.consumption_backfill(spark, data, "2026-03-03 12:00:00", warehouse=wh)
        return asked[0], {r.period_from.day: int(r.raw_value) for r in got.collect()}

    monkeypatch.setattr(Warehouse, "read", noted)
    assert backfilled(first) == ({1, 2, 3}, {1: 1, 2: 2, 3: 3})
    assert backfilled(first) == (set(), {1: 1, 2: 2, 3: 3})
    assert backfilled(second) == ({2}, {1: 1, 2: 7, 3: 3})
    wh.drop_before("readings", "period_from", date(2026, 2, 3))
    wh.drop_before("compared_days", "day", date(2026, 2, 3))
    assert backfilled(second) == ({1, 2}, {1: 1, 2: 7, 3: 3})


def test_streamed_corrections_of_old_days_reach_the_summary(spark):
    old, recent = reading("1", datetime(2026, 1, 5), "1"), reading("1", datetime(2026, 2, 20), "1")
    data, wh = folder(spark, consumption=[old, recent], daily_consumption_summary=[]), new_warehouse(spark)
    readings_stream_ingest(spark, data, wh)
    jobs.summary_refresh(spark, data, "2026-02-21 12:00:00", wh)
    newer = (*reading("1", datetime(2026, 1, 5), "4")[:-1], datetime(2026, 3, 2))
    spark.createDataFrame([newer], schemas.CONSUMPTION).write.mode("append").parquet(os.path.join(data, "consumption.parquet"))
    readings_stream_ingest(spark, data, wh)
    jobs.summary_refresh(spark, data, "2026-02-21 12:00:00", wh)
    assert {r.date: int(r.total_kwh) for r in wh.read("daily_consumption_summary").collect()} == {date(2026, 1, 5): 4, date(2026, 2, 20): 1}
