"""Upsert idempotence and stream restarts against the batch result."""

import os
import tempfile

from pyspark.sql import functions as F

from meterwise.operators.store import Warehouse
from meterwise.plans.jobs import readings_ingest
from meterwise.streaming.jobs import readings_stream_ingest
from meterwise.streaming.runner import landed_stream
from meterwise import schemas


def test_merge_is_idempotent(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    rows = spark.createDataFrame([("k1", 1, "a"), ("k1", 2, "b"), ("k2", 1, "c")], "k string, o int, v string")
    first = wh.merge("t", rows, ["k"], ["o"])
    assert sorted((r.k, r.v) for r in first.collect()) == [("k1", "b"), ("k2", "c")]
    again = wh.merge("t", rows, ["k"], ["o"])
    assert sorted((r.k, r.v) for r in again.collect()) == [("k1", "b"), ("k2", "c")]
    older = spark.createDataFrame([("k1", 0, "z")], "k string, o int, v string")
    assert sorted(r.v for r in wh.merge("t", older, ["k"], ["o"]).collect()) == ["b", "c"]


def test_readings_stream_restart_equals_batch(spark, sf0001):
    src = spark.read.parquet(os.path.join(sf0001, "consumption.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    parts = src.randomSplit([0.4, 0.3, 0.3], seed=5)
    parts[0].write.parquet(os.path.join(landing, "part0"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))

    def stream():
        return landed_stream(spark, landing, schemas.CONSUMPTION, max_files=1)

    readings_stream_ingest(spark, sf0001, wh, stream())
    # More files land, including re-deliveries of already seen rows, then the stream restarts.
    parts[1].write.parquet(os.path.join(landing, "part1"))
    parts[2].unionByName(parts[0].limit(50)).write.parquet(os.path.join(landing, "part2"))
    streamed = readings_stream_ingest(spark, sf0001, wh, stream())
    batch = readings_ingest(spark, sf0001)
    cols = [c for c in batch.columns]
    a = streamed.select(*cols).exceptAll(batch.select(*cols)).count()
    b = batch.select(*cols).exceptAll(streamed.select(*cols)).count()
    assert a == 0 and b == 0
    assert streamed.groupBy("mpxn", "period_from").count().filter(F.col("count") > 1).count() == 0


def test_winning_updates_leave_other_stored_rows_alone(spark, monkeypatch):
    wh = Warehouse.scratch(spark)
    day = "timestamp'2026-03-03 00:00:00'"
    wh.merge("values", spark.range(1000).selectExpr("nullif(id, 7) as id", f"{day} as at", "1 as value", "'x' as note"), ("id", "at"), by_date="at")
    staged, stage = [], wh.stage
    monkeypatch.setattr(wh, "stage", lambda df: staged.append(df.count()) or stage(df))
    updates = spark.range(7, 9).selectExpr("nullif(id, 7) as id", f"{day} as at", "2 as value")
    out = wh.merge("values", updates, ("id", "at"), updates_win=True, by_date="at")
    assert out.count() == 1000 and sorted((r.id is None, r.id, r.note) for r in out.filter("value = 2").collect()) == [(False, 8, None), (True, None, None)]
    # Only the updates are written besides the table itself, not the stored rows with them.
    assert staged == [2]
