"""Streaming jobs: readings ingest, page parsing, summary upkeep, daily cost upkeep, forecast upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.functions.calendar import expected_slots, local_date, local_midnight
from meterwise.functions.energy import est_kwh
from meterwise.operators.forecast import stored_forecast
from meterwise.operators.pricing import priced_readings
from meterwise.operators.readings import daily_totals, latest_delivery, valid_readings, with_kwh
from meterwise.operators.regions import account_region
from meterwise.operators.store import Warehouse
from meterwise.plans.jobs import READINGS_KEY, READING_ORDER, keyed_readings, reading_rejects, upsert_readings
from meterwise.sources.pages import latest_page_readings, parse_pages
from meterwise.sources.tables import Tables
from meterwise.streaming.runner import once_per_batch, run_until_drained, table_stream


def _source(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, data_dir, table, schemas.TABLES[table], max_files)


def _quarantine_once(wh: Warehouse, job: str, batch_id: int, rows: DataFrame, key) -> None:
    record_key = F.concat_ws("|", *[F.col(k).cast("string") for k in key])
    q = rows.select(
        F.lit(job).alias("job_name"), record_key.alias("record_key"), F.col("reason"),
        F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("detail"),
    )
    once_per_batch(wh, f"quarantine_{job}", batch_id, lambda path: q.write.mode("overwrite").parquet(path))


def read_quarantine(wh: Warehouse, job: str) -> DataFrame:
    return wh.spark.read.parquet(f"{wh.root}/quarantine_{job}")


def readings_stream_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Stream landed readings into the keyed readings table (latest delivery wins), with quarantine."""
    wh = warehouse or Warehouse.scratch(spark)
    stream = source if source is not None else _source(spark, data_dir, "consumption")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = reading_rejects(batch)
        _quarantine_once(wh, "readings_stream_ingest", batch_id, checked.filter(F.col("reason").isNotNull()),
                         READINGS_KEY)
        rows = keyed_readings(checked.filter(F.col("reason").isNull()).drop("reason"))
        upsert_readings(wh, rows)

    run_until_drained(stream, handle, f"{wh.root}/_checkpoints/readings_stream_ingest", "readings_stream_ingest")
    out = wh.read("readings")
    return out if out is not None else spark.createDataFrame([], schemas.READINGS)


def reading_pages_stream_parse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Stream landed pages into keyed readings (latest fetch, then larger page id), rejects once each."""
    wh = warehouse or Warehouse.scratch(spark)
    stream = source if source is not None else _source(spark, data_dir, "reading_pages")

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_pages(batch)
        _quarantine_once(wh, "reading_pages_stream_parse", batch_id, bad, ("page_id", "result_index"))
        rows = latest_page_readings(good)
        wh.merge("page_readings", rows, READINGS_KEY, ("fetched_at", "page_id"), by_date="period_from")

    run_until_drained(stream, handle, f"{wh.root}/_checkpoints/reading_pages_stream_parse",
                      "reading_pages_stream_parse")
    out = wh.read("page_readings")
    if out is None:
        return spark.createDataFrame(
            [], "mpxn string, period_from timestamp, period_to timestamp, account_id string, energy string, "
                "raw_value decimal(8,5), page_id bigint, fetched_at timestamp")
    return out


def _merge_valid(wh: Warehouse, table: str, batch: DataFrame, energies) -> DataFrame:
    """Upsert a batch's valid rows into a keyed readings state table; return all readings of the touched meter days."""
    valid = valid_readings(batch, energies)
    best = latest_delivery(valid).select(
        "mpxn", "period_from", "account_id", "energy", "period_to", "raw_value", "landed_at"
    )
    wh.merge(table, best, READINGS_KEY, READING_ORDER, by_date="period_from")
    touched = valid.select("mpxn", local_date("period_from").alias("date")).distinct()
    # A local day lies on its own UTC date and, in summer, the evening before: at most one value per calendar day.
    utc_days = touched.select(F.explode(F.array("date", F.date_sub("date", 1)))).distinct().collect()
    state = wh.read(table, dates={r[0] for r in utc_days})
    return state.withColumn("date", local_date("period_from")).join(touched, ["mpxn", "date"], "left_semi")


def summary_stream_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Keep daily kWh current as readings stream in: every touched local day is recomputed in full."""
    wh = warehouse or Warehouse.scratch(spark)
    t = Tables(spark, data_dir)
    stream = source if source is not None else _source(spark, data_dir, "consumption")

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = (
            _merge_valid(wh, "summary_readings", batch, ("E", "G"))
            .withColumn("kwh", est_kwh("energy", "raw_value"))
            .groupBy("mpxn", "date")
            .agg(F.max("account_id").alias("account_id"), F.max("energy").alias("energy"), F.sum("kwh").cast("decimal(18,5)").alias("total_kwh"))
        )
        wh.merge("daily_summary", days.select("account_id", "mpxn", "energy", "date", "total_kwh"),
                 ("mpxn", "date"), updates_win=True, by_date="date",
                 base=t.daily_consumption_summary.withColumn("total_kwh", F.col("total_kwh").cast("decimal(18,5)")))

    run_until_drained(stream, handle, f"{wh.root}/_checkpoints/summary_stream_refresh", "summary_stream_refresh")
    out = wh.read("daily_summary")
    base = t.daily_consumption_summary.withColumn("total_kwh", F.col("total_kwh").cast("decimal(18,5)"))
    return (out if out is not None else base).select("mpxn", "date", "account_id", "energy", "total_kwh")


def daily_cost_stream_updates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Maintain daily electricity cost and completeness per meter as readings stream in."""
    wh = warehouse or Warehouse.scratch(spark)
    t = Tables(spark, data_dir)
    stream = source if source is not None else _source(spark, data_dir, "consumption")
    regions = account_region(t.account_snapshots, t.postcode_gsp)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rd = _merge_valid(wh, "cost_readings", batch, ("E",))
        priced = priced_readings(rd, t.agreement, t.product_rate, regions, "containment")
        days = priced.groupBy("mpxn", "date").agg(
            F.max("account_id").alias("account_id"),
            F.count(F.lit(1)).alias("slots"),
            F.sum("raw_value").cast("decimal(18,5)").alias("total_kwh"),
            F.sum(F.col("raw_value") * F.col("unit_rate")).alias("_var"),
            F.greatest(F.max("standing_charge"), F.lit(0)).alias("_stand"),
        )
        rows = days.select(
            "mpxn", "date", "account_id", "slots",
            expected_slots("date").alias("expected_slots"),
            (F.col("slots") == expected_slots("date")).alias("complete"),
            "total_kwh",
            ((F.col("_var") + F.col("_stand")) / 100).cast("decimal(38,13)").alias("cost_gbp"),
        )
        wh.merge("daily_cost", rows, ("mpxn", "date"), updates_win=True, by_date="date")

    run_until_drained(stream, handle, f"{wh.root}/_checkpoints/daily_cost_stream_updates",
                      "daily_cost_stream_updates")
    out = wh.read("daily_cost")
    if out is None:
        return spark.createDataFrame(
            [], "mpxn string, date date, account_id string, slots bigint, expected_slots int, complete boolean, "
                "total_kwh decimal(18,5), cost_gbp decimal(38,13)")
    return out


#: Days after which a meter day's use is final.
SETTLING_DAYS = 14


def settled_days_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Publish each meter day's final use once ``SETTLING_DAYS`` have passed since it ended.

    Time passes as deliveries land: a day is due once any row has landed at or after its deadline.
    Deliveries that landed later never count. Those that landed in time count even if the
    stream meets them after the day was published, so neither the order of rows nor a restart changes
    the result.
    """
    wh = warehouse or Warehouse.scratch(spark)
    stream = source if source is not None else _source(spark, data_dir, "consumption")
    deadline = local_midnight(F.date_add("date", SETTLING_DAYS + 1))

    def handle(batch: DataFrame, batch_id: int) -> None:
        wh.append("settling_progress", batch.agg(F.lit(batch_id).alias("batch"), F.max("landed_at").alias("landed_at")), str(batch_id))
        # A repeated batch must find the progress that was made before it.
        latest, earlier = wh.read("settling_progress").agg(
            F.max("landed_at"), F.max(F.when(F.col("batch") < batch_id, F.col("landed_at")))).first()
        if latest is None:
            return
        in_time = valid_readings(batch).withColumn("date", local_date("period_from")).filter(F.col("landed_at") <= deadline)
        rows = wh.stage(latest_delivery(in_time).withColumn("date", local_date("period_from")))
        wh.merge("settling_readings", rows.drop("date"), READINGS_KEY, READING_ORDER, by_date="period_from")
        # The last day that is due, now and before this batch.
        due, was_due = spark.range(1).select(*[
            F.date_sub(local_date(F.lit(at).cast("timestamp")), SETTLING_DAYS + 1) for at in (latest, earlier)]).first()
        touched = rows.filter(F.col("date") <= F.lit(due)).select("mpxn", "date").distinct()
        newly = (F.col("date") <= F.lit(due)) & (F.lit(True) if was_due is None else F.col("date") > F.lit(was_due))
        # One value per calendar day at most; a local day may begin on the evening before in UTC.
        dates = {r[0] for r in touched.select("date").distinct().collect()}
        if was_due is not None:
            dates |= {was_due + dt.timedelta(days=k + 1) for k in range((due - was_due).days)}
        state = wh.read("settling_readings", dates=None if was_due is None else dates | {d - dt.timedelta(days=1) for d in dates})
        dated = state.withColumn("date", local_date("period_from"))
        final = dated.filter(newly).unionByName(dated.filter(~newly).join(touched, ["mpxn", "date"], "left_semi").select(*dated.columns))
        days = daily_totals(with_kwh(final.drop("date"))).select("mpxn", "date", "total_kwh", "slots", "expected_slots", "complete")
        wh.merge("settled_days", days, ("mpxn", "date"), updates_win=True, by_date="date")

    run_until_drained(stream, handle, f"{wh.root}/_checkpoints/settled_days_stream", "settled_days_stream")
    columns = "mpxn string, date date, total_kwh decimal(18,5), slots bigint, expected_slots int, complete boolean"
    return wh.read("settled_days") or spark.createDataFrame([], columns)


def forecast_stream_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Apply landed forecast fetches to the stored forecast: per fetch primary unless failed, latest fetch wins."""
    wh = warehouse or Warehouse.scratch(spark)
    stream = source if source is not None else _source(spark, data_dir, "agile_forecast")

    def handle(batch: DataFrame, batch_id: int) -> None:
        wh.merge("agile_forecast", stored_forecast(batch), ("region", "period_from"), ("fetched_at",), by_date="period_from")

    run_until_drained(stream, handle, f"{wh.root}/_checkpoints/forecast_stream_upsert", "forecast_stream_upsert")
    out = wh.read("agile_forecast")
    if out is None:
        return spark.createDataFrame(
            [], "region string, period_from timestamp, id string, period_to timestamp, "
                "forecast_unit_rate decimal(9,6), source string, fetched_at timestamp")
    return out
