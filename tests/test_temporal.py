"""Interval and as-of joins against brute-force answers on small rows built here."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from meterwise.operators.pricing import priced_days, priced_once
from meterwise.operators.temporal import asof_join, interval_join, overlapping_pairs

T0 = dt.datetime(2026, 1, 1)


def _points_and_ranges(spark, seed=7):
    rnd = random.Random(seed)
    points = [("P" + str(rnd.randint(0, 2)), T0 + dt.timedelta(minutes=30 * rnd.randint(0, 2000))) for _ in range(400)]
    ranges = []
    for i in range(60):
        key = "P" + str(rnd.randint(0, 2))
        start = T0 + dt.timedelta(minutes=30 * rnd.randint(0, 2000))
        kind = rnd.random()
        if kind < 0.5:
            end = start + dt.timedelta(minutes=30)  # one slot
        elif kind < 0.8:
            end = start + dt.timedelta(days=rnd.randint(1, 20))  # long window
        elif kind < 0.9:
            end = start  # zero width: never contains anything
        else:
            end = None  # open-ended
        ranges.append((key, f"r{i:03d}", start, end))
    p = spark.createDataFrame(points, "k string, ts timestamp").dropDuplicates()
    r = spark.createDataFrame(ranges, "k string, rid string, s timestamp, e timestamp")
    return p, r, set(points), ranges


def test_interval_join_matches_brute_force(spark):
    p, r, points, ranges = _points_and_ranges(spark)
    expected = {
        (k, t, rid) for (k, t) in points for (rk, rid, s, e) in ranges if rk == k and s <= t and (e is None or t < e)
    }
    for bucket in (None, 86400, 3600, (3600, 86400)):
        got = interval_join(p, r, ["k"], "ts", "s", "e", bucket_seconds=bucket).select("k", "ts", "rid").collect()
        assert {(x.k, x.ts, x.rid) for x in got} == expected
        assert len(got) == len(expected)


def test_asof_join_picks_latest_start(spark):
    p, r, points, ranges = _points_and_ranges(spark, seed=11)
    expected = {}
    for (k, t) in points:
        cands = [(s, rid) for (rk, rid, s, e) in ranges if rk == k and s <= t]
        if cands:
            expected[(k, t)] = max(cands)[1]
    got = asof_join(p, r.drop("e"), ["k"], "ts", "s", "rid").select("k", "ts", "rid").collect()
    assert {(x.k, x.ts): x.rid for x in got} == expected
    assert len(got) == len(expected)


def test_overlapping_pairs_matches_brute_force(spark):
    _, r, _, ranges = _points_and_ranges(spark, seed=3)
    live = [x for x in ranges if x[3] is None or x[2] < x[3]]
    expected = set()
    for a in live:
        for b in live:
            if a[0] == b[0] and a[1] < b[1]:
                a_end, b_end = a[3], b[3]
                if (b_end is None or a[2] < b_end) and (a_end is None or b[2] < a_end):
                    expected.add((a[0], a[1], b[1]))
    live_df = r.filter(F.col("e").isNull() | (F.col("s") < F.col("e")))
    got = overlapping_pairs(live_df, "k", "rid", "s", "e").collect()
    assert {(x.k, x.id_a, x.id_b) for x in got} == expected
    assert len(got) == len(expected)


def test_a_day_of_readings_is_priced_as_one_row(spark):
    at = lambda month, day, hour=0, year=2026: dt.datetime(year, month, day, hour)
    agreements = [("a", "M", "P", "T", at(1, 1), at(7, 2, 12)), ("b", "M", "Q", "T", at(7, 2, 6), None), ("c", "M", "Q", "T", at(7, 2, 6), at(7, 2, 9))]
    rates = [("P", "C", f"p{h}", at(7, 1) + dt.timedelta(hours=h), at(7, 1) + dt.timedelta(hours=h + 1), h) for h in range(30)]
    rates += [("P", "C", "sale", at(7, 1, 5), at(7, 1, 8), 50), ("P", "C", "year", at(1, 1), at(1, 1, year=2027), 60), ("Q", "C", "open", at(2, 1), None, 70),
              ("Q", "C", "far", at(7, 3), at(1, 1, year=9999), 80), ("Q", "C", "far too", at(7, 3), None, 81), ("Q", "D", "other", at(7, 3), None, 90)]
    points = [("M", "A", at(6, 30, 22) + dt.timedelta(minutes=30 * k), k) for k in range(150)] + [("M", "A", at(9, 9, year=2030), 150), ("N", "A", at(7, 1), 151)]

    def best(rows, t, start):  # the latest start, then the smallest name
        held = [r for r in rows if r[start] <= t and (r[start + 1] is None or t < r[start + 1])]
        return min(held, key=lambda r: (at(1, 1) - r[start], r[0], r[2]), default=None)

    expected = {}
    for mpxn, _, t, k in points:
        agreed = best([a for a in agreements if a[1] == mpxn], t, 4)
        rate = agreed and best([r for r in rates if r[:2] == (agreed[2], "C")], t, 3)
        expected[k] = (agreed and agreed[0], rate and rate[2])

    args = (spark.createDataFrame(points, "mpxn string, account_id string, period_from timestamp, k long"),
            spark.createDataFrame([(*a[:3], *a[3:], "A") for a in agreements], "id string, mpxn string, product_code string, tariff_code string, valid_from timestamp, valid_to timestamp, account_id string"),
            spark.createDataFrame([(*r, 0) for r in rates], "product_code string, region string, id string, valid_from timestamp, valid_to timestamp, unit_rate long, standing_charge long"),
            spark.createDataFrame([("A", "C")], "account_id string, region string"), ("k",))
    assert {r.k: (r.agreement_id, r.rate_id) for r in priced_once(*args).collect()} == expected
    days = priced_days(*args).collect()
    # Summer days begin at 23:00 UTC; the agreement changes within 2 July.
    local = lambda t: (t + dt.timedelta(hours=1)).date()
    rows = Counter((mpxn, local(t), expected[k][0]) for mpxn, _, t, k in points)
    assert {(r.mpxn, r.date, r.agreement_id): len(r.slots) for r in days} == rows and len(days) == len(rows)
