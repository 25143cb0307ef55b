import datetime as dt

from pyspark.sql import functions as F

from meterwise.functions.calendar import expected_slots, local_date, local_midnight, local_noon
from meterwise.functions.energy import est_kwh, product_code_of, tariff_type


def test_expected_slots_on_clock_changes(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 3, 29),), (dt.date(2026, 10, 25),), (dt.date(2026, 7, 6),), (dt.date(2026, 3, 28),)], "d date"
    )
    got = {r.d: r.n for r in df.select("d", expected_slots("d").alias("n")).collect()}
    assert got == {dt.date(2026, 3, 29): 46, dt.date(2026, 10, 25): 50, dt.date(2026, 7, 6): 48, dt.date(2026, 3, 28): 48}


def test_local_date_crosses_midnight_in_summer(spark):
    df = spark.createDataFrame([("2026-07-05 23:00:00",), ("2026-07-20 23:30:00",), ("2026-01-05 23:30:00",)], "s string")
    got = [r.d for r in df.select(local_date(F.col("s").cast("timestamp")).alias("d")).collect()]
    assert got == [dt.date(2026, 7, 6), dt.date(2026, 7, 21), dt.date(2026, 1, 5)]


def test_local_midnight_and_noon(spark):
    df = spark.createDataFrame([(dt.date(2026, 7, 6),)], "d date")
    r = df.select(local_midnight("d").alias("m"), local_noon("d").alias("n")).first()
    assert r.m == dt.datetime(2026, 7, 5, 23, 0)
    assert r.n == dt.datetime(2026, 7, 6, 11, 0)


def test_gas_kwh_and_codes(spark):
    df = spark.createDataFrame([("G", "10.00000"), ("E", "1.50000")], "e string, v string").withColumn(
        "v", F.col("v").cast("decimal(8,5)")
    )
    kwh = [r.k for r in df.select(est_kwh("e", "v").alias("k")).collect()]
    assert str(kwh[0]) == "112.20633"  # 10 x 1.02264 x 39.5 / 3.6 = 112.2063333...
    assert str(kwh[1]) == "1.50000"
    codes = spark.createDataFrame(
        [(" e-1r-agile-24-10-01-c ",), ("E-2R-NIGHT-25-04-01-A",), ("bad",)], "t string"
    ).select(product_code_of("t").alias("p"), tariff_type("t").alias("k")).collect()
    assert [(r.p, r.k) for r in codes] == [
        ("AGILE-24-10-01", "agile"), ("NIGHT-25-04-01", "economy7"), (None, "variable")
    ]
