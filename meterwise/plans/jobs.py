"""Upkeep jobs that write: ingest, sync, refresh, backfill, retention and the daily cycle.

Each job takes ``warehouse`` (a ``Warehouse``; a new scratch one when omitted),
writes its tables, quarantines rejects with a reason, records its outcome in the
job log and returns the resulting table as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.functions.calendar import local_date
from meterwise.functions.energy import est_kwh, reading_id, slot_id, unit_of
from meterwise.operators import billing as billing_ops
from meterwise.operators.forecast import stored_forecast
from meterwise.operators.readings import by_meter, deduplicated_readings, latest_delivery, valid_readings, with_kwh
from meterwise.operators.store import Warehouse
from meterwise.operators.timeline import one_timeline
from meterwise.plans.common import DEFAULT_AS_OF, regions, ts
from meterwise.plans.rates import pair_standing_charges
from meterwise.sources.pages import latest_page_readings, parse_pages
from meterwise.sources.payloads import TARIFF_MAPS, first_tariff_code, parse_agreements, product_detail
from meterwise.sources.tables import Tables

READINGS_KEY = ("mpxn", "period_from")
READING_ORDER = ("landed_at", "raw_value")


def _wh(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse if warehouse is not None else Warehouse.scratch(spark)


# -- readings ------------------------------------------------------------------

def reading_rejects(consumption: DataFrame) -> DataFrame:
    """Landed rows with the first rule each breaks ('reason' null for valid rows)."""
    reason = (
        F.when(~F.coalesce(F.col("energy").isin("E", "G"), F.lit(False)), F.lit("unknown energy"))
        .when(F.col("raw_value").isNull(), F.lit("missing value"))
        .when(F.col("raw_value") < 0, F.lit("negative value"))
        .when(
            ~F.coalesce(F.col("period_to") == F.col("period_from") + F.expr("INTERVAL 30 MINUTES"), F.lit(False)),
            F.lit("not a half-hour"),
        )
        .when(est_kwh("energy", "raw_value") >= 1000, F.lit("value too large"))
    )
    return consumption.withColumn("reason", reason)


def keyed_readings(valid: DataFrame) -> DataFrame:
    """Valid landed rows -> keyed readings rows (latest delivery per meter and slot)."""
    best = latest_delivery(by_meter(valid))
    return best.select(
        "account_id", "mpxn", "energy",
        reading_id("energy", "period_from").alias("id"),
        "period_from", "period_to", "raw_value",
        unit_of("energy").alias("unit"),
        est_kwh("energy", "raw_value", "decimal(8,5)").alias("est_kwh"),
        "landed_at",
    )


def ingest_readings(warehouse: Warehouse, landed: DataFrame, job_name: str = "readings_ingest") -> DataFrame:
    """Validate landed rows, quarantine rejects, and upsert the rest into ``readings``."""
    checked = reading_rejects(landed)
    warehouse.quarantine(job_name, "consumption", checked.filter(F.col("reason").isNotNull()), READINGS_KEY)
    rows = keyed_readings(checked.filter(F.col("reason").isNull()).drop("reason"))
    return upsert_readings(warehouse, rows)


def upsert_readings(warehouse: Warehouse, rows: DataFrame, newer: bool = False) -> DataFrame:
    """Upsert keyed readings, one a half-hour (latest delivery wins), and log the meter days that they touch.

    ``newer`` says that all are known to win over the stored ones.

    The log tells the next summary refresh which old days to compute again. Before the first
    refresh there is nothing to log: it looks at all days.
    """
    if warehouse.exists("summary_refreshes"):
        rows = warehouse.stage(rows)
        days = rows.select("mpxn", local_date("period_from").alias("date")).distinct()
        warehouse.append("touched_days", days.withColumn("logged_at", F.lit(time.time_ns() // 1000)), uuid.uuid4().hex)
    return warehouse.merge("readings", rows, READINGS_KEY, READING_ORDER, updates_win=newer, by_date="period_from", unique=True)


def current_readings(warehouse: Warehouse, t: Tables) -> DataFrame:
    """The readings that summaries and bills count: those of the warehouse, else the landed ones."""
    stored = warehouse.read("readings", schemas.READINGS)
    return stored if stored is not None else t.consumption


def readings_ingest(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Validate landed readings, derive kWh and unit, and upsert them (latest delivery wins)."""
    wh = _wh(spark, warehouse)
    t = Tables(spark, data_dir)
    return wh.run_job("consumption_refresh", lambda: ingest_readings(wh, t.consumption))


def stored_readings(wh: Warehouse, t: Tables) -> DataFrame:
    """The readings table of the warehouse; landed readings are ingested first if it has none."""
    stored = wh.read("readings", schemas.READINGS)
    return stored if stored is not None else ingest_readings(wh, t.consumption)


def day_fingerprints(rows: DataFrame) -> DataFrame:
    """Per meter and UTC day a fingerprint of its keyed readings, the same in whatever order they come."""
    content = [F.col(c) for c in ("period_from", "account_id", "energy", *READING_ORDER)]
    # Readings are unique by key, so none cancels another out; two hashes make 128 bits.
    halves = [F.hex(F.bit_xor(F.xxhash64(F.lit(seed), *content))) for seed in (1, 2)]
    return rows.groupBy("mpxn", F.to_date("period_from").alias("day")).agg(F.concat_ws("-", F.count("*"), *halves).alias("fingerprint"))


def fetched_news(wh: Warehouse, t: Tables, since: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Re-fetched readings (from ``since`` on) that the stored ones lack or have an older value of.

    Meter days that were compared before, with the same fetched readings, are known from their
    fingerprints. Stored readings only ever give way to newer ones, so such a day has no news, and
    the stored readings of dates without other days are not read. Bad pages and readings are
    quarantined. Column ``stored_kwh`` has the replaced value. The second result has the
    fingerprints of the days compared now, for ``store_news``.
    """
    recent = F.lit(True) if since is None else F.col("period_from") >= since
    pages, bad = parse_pages(t.reading_pages)
    wh.quarantine("consumption_backfill", "reading_pages", bad, ("page_id", "result_index"))
    fetched = latest_page_readings(pages).filter(recent)
    checked = reading_rejects(fetched.withColumnRenamed("fetched_at", "landed_at"))
    wh.quarantine("consumption_backfill", "reading_pages", checked.filter(F.col("reason").isNotNull()), READINGS_KEY)
    rows = wh.stage(keyed_readings(checked.filter(F.col("reason").isNull()).drop("reason", "page_id")))
    days, compared = day_fingerprints(rows), wh.read("compared_days")
    if compared is not None:
        days = days.join(compared, ["mpxn", "day", "fingerprint"], "left_anti")
    days = wh.stage(days)
    # One value per calendar day at most.
    dates = {r[0] for r in days.select("day").distinct().collect()}
    rows = rows.withColumn("day", F.to_date("period_from")).join(days, ["mpxn", "day"], "left_semi").select(*rows.columns)
    known = wh.read("readings", schemas.READINGS, dates).select(*READINGS_KEY, F.struct(*READING_ORDER).alias("_stored"), F.col("est_kwh").alias("stored_kwh"))
    news = rows.join(known, list(READINGS_KEY), "left").filter(
        F.col("_stored").isNull() | (F.struct(*READING_ORDER) > F.col("_stored")))
    return wh.stage(news.drop("_stored")), days


def store_news(wh: Warehouse, news: DataFrame, days: DataFrame) -> DataFrame:
    """Upsert what ``fetched_news`` found, then keep the fingerprints: a run that fails before compares again."""
    readings = upsert_readings(wh, news.drop("stored_kwh"), newer=True)
    if not days.isEmpty():
        wh.merge("compared_days", days, ("mpxn", "day"), updates_win=True, by_date="day")
    return readings


def consumption_backfill(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, retention_days: int = 45,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Fill and correct the stored readings of the retention window from re-fetched pages.

    A fetched reading counts when its half-hour is missing, or when it is newer
    than the stored one (or as new, with a larger value). Partitions without such a
    reading are not written, so a warehouse that is kept by day leaves all
    unchanged days alone. Meter days whose fetched readings are the same as in an
    earlier run are not compared again. The next summary refresh computes the changed
    days again. Bad pages and readings are quarantined. A warehouse without readings
    ingests the landed ones first.
    """
    wh = warehouse if warehouse is not None else Warehouse.scratch(spark, period="day")
    t = Tables(spark, data_dir)
    since = F.date_trunc("day", ts(as_of) - F.make_interval(days=F.lit(retention_days)))

    def body() -> DataFrame:
        stored_readings(wh, t)
        return store_news(wh, *fetched_news(wh, t, since))

    return wh.run_job("consumption_backfill", body)


def reading_pages_parse(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Parse raw reading pages into UTC half-hour readings; unreadable pages and results are quarantined."""
    wh = _wh(spark, warehouse)
    good, bad = parse_pages(Tables(spark, data_dir).reading_pages)
    wh.quarantine("reading_pages_parse", "reading_pages", bad, ("page_id", "result_index"))
    return latest_page_readings(good)


def schema_align(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rewrite the landed readings with the declared readings schema, additively."""
    wh = _wh(spark, warehouse)
    src = Tables(spark, data_dir).read_raw("consumption")
    aligned = align_to(src, schemas.READINGS)
    return wh.replace("consumption", aligned, by_date="period_from")


def align_to(df: DataFrame, declared) -> DataFrame:
    """Declared columns first (from the input when present, else typed nulls), then the rest as they are."""
    present = set(df.columns)
    cols = [F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in declared]
    declared_names = {f.name for f in declared}
    return df.select(*cols, *[F.col(c) for c in df.columns if c not in declared_names])


# -- summaries -------------------------------------------------------------------

def summary_rows(rd: DataFrame) -> DataFrame:
    """Daily kWh per meter and local day from deduplicated readings with ``kwh``."""
    return (
        rd.withColumn("date", local_date("period_from"))
        .groupBy("mpxn", "date")
        .agg(F.max("account_id").alias("account_id"), F.max("energy").alias("energy"), F.sum("kwh").cast("decimal(18,5)").alias("total_kwh"))
        .select("mpxn", "date", "account_id", "energy", "total_kwh")
    )


def refresh_rows(readings: DataFrame, summary: DataFrame, as_of, window_days: int = 14) -> DataFrame:
    """Summary rows to write at ``as_of``: the trailing window always, older days only if missing."""
    a = ts(as_of)
    landed = readings.select("account_id", "mpxn", "energy", "period_from", "raw_value", "landed_at").filter(
        F.col("period_from") < a
    ).withColumn("date", local_date("period_from"))
    is_recent = F.col("date") > F.date_sub(local_date(a), window_days)
    older = landed.filter(~is_recent)
    # Few older days are missing: they are found first, so the rest of the history is not shuffled.
    missing = valid_readings(older).select("mpxn", "date").distinct().join(
        summary.select("mpxn", "date"), ["mpxn", "date"], "left_anti"
    )
    wanted = landed.filter(is_recent).unionByName(older.join(missing, ["mpxn", "date"], "left_semi").select(*landed.columns))
    return summary_rows(with_kwh(deduplicated_readings(wanted.drop("date"))))


def touched_rows(wh: Warehouse, as_of, since_day: dt.date, since_log: int, window_days: int = 14) -> DataFrame:
    """Summary rows of the trailing window and of older days whose readings changed since the last refresh.

    ``since_day`` is the local day of the last refresh: the window reaches back to it at least.
    Only the partitions that hold these days are read.
    """
    spark, a = wh.spark, ts(as_of)
    today = spark.range(1).select(local_date(a)).first()[0]
    first = min(today - dt.timedelta(days=window_days - 1), since_day)
    log = wh.read("touched_days")
    old = spark.createDataFrame([], "mpxn string, date date") if log is None else (
        log.filter((F.col("logged_at") > since_log) & (F.col("date") < F.lit(first))).select("mpxn", "date").distinct())
    old = wh.stage(old)
    # One value per calendar day at most; a local day may begin on the evening before in UTC.
    days = {r[0] for r in old.select("date").distinct().collect()} | {first + dt.timedelta(days=k) for k in range((today - first).days + 1)}
    stored = wh.read("readings", schemas.READINGS, days | {d - dt.timedelta(days=1) for d in days})
    dated = stored.filter(F.col("period_from") < a).withColumn("date", local_date("period_from"))
    recent = F.col("date") >= F.lit(first)
    wanted = dated.filter(recent).unionByName(dated.filter(~recent).join(old, ["mpxn", "date"], "left_semi").select(*dated.columns))
    return summary_rows(with_kwh(wanted))


def _summary_table(wh: Warehouse, t: Tables) -> DataFrame:
    stored = wh.read("daily_consumption_summary", schemas.DAILY_CONSUMPTION_SUMMARY)
    return stored if stored is not None else t.daily_consumption_summary


def _upsert_summary(wh: Warehouse, t: Tables, rows: DataFrame) -> None:
    wh.merge(
        "daily_consumption_summary", rows.select("account_id", "mpxn", "energy", "date", "total_kwh"),
        ("mpxn", "date"), updates_win=True, base=t.daily_consumption_summary, by_date="date",
    )


def summary_refresh(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recompute the trailing 14 local days and any older missing day, then upsert them.

    In a warehouse with readings, refreshes after the first one read only the trailing days
    and older ones whose readings have changed since; these are computed again.
    """
    wh = _wh(spark, warehouse)
    t = Tables(spark, data_dir)

    def body() -> DataFrame:
        began = time.time_ns() // 1000
        last = wh.read("summary_refreshes")
        if last is None:
            rows = wh.stage(refresh_rows(current_readings(wh, t), _summary_table(wh, t), as_of))
        else:
            day, log = last.agg(F.max("day"), F.max("log_read")).first()
            rows = wh.stage(touched_rows(wh, as_of, day, log))
        _upsert_summary(wh, t, rows)
        if wh.exists("readings"):
            done = spark.range(1).select(local_date(ts(as_of)).alias("day"), F.lit(began).alias("log_read"))
            wh.append("summary_refreshes", done, str(began))
        return rows

    return wh.run_job("summary_refresh", body)


def summary_backfill(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 730, warehouse: Warehouse | None = None
) -> DataFrame:
    """Up to two years of daily kWh straight from raw pages, skipped once a backfill has succeeded."""
    wh = _wh(spark, warehouse)
    t = Tables(spark, data_dir)
    a = ts(as_of)
    succeeded = (F.col("job_name") == "summary_backfill") & (F.col("status") == "success")
    done = not (t.job_run.filter(succeeded & (F.col("ran_at") <= a)).isEmpty() and wh.job_log().filter(succeeded).isEmpty())
    empty = spark.createDataFrame([], "mpxn string, date date, account_id string, energy string, total_kwh decimal(18,5)")
    if done:
        wh.record_job("summary_backfill", "skipped")
        return empty

    def body() -> DataFrame:
        good, bad = parse_pages(t.reading_pages)
        wh.quarantine("summary_backfill", "reading_pages", bad, ("page_id", "result_index"))
        rd = latest_page_readings(good)
        since = F.date_trunc("day", a) - F.make_interval(days=F.lit(days))
        rd = rd.filter((F.col("period_from") >= since) & (F.col("period_from") < a))
        rd = rd.withColumn("kwh", est_kwh("energy", "raw_value"))
        rows = wh.stage(summary_rows(rd))
        _upsert_summary(wh, t, rows)
        return rows

    return wh.run_job("summary_backfill", body)


# -- retention -------------------------------------------------------------------

def retention_prune(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, retention_days: int = 45,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Drop readings and closed rates older than the cutoff; report deleted and kept rows per table.

    cutoff = midnight UTC of the UTC date of (as_of - retention_days). Readings are
    kept by date, so old ones go as whole partitions. Open-ended rates, agreements and
    daily summaries are never pruned.
    """
    wh = _wh(spark, warehouse)
    t = Tables(spark, data_dir)
    cutoff = F.date_trunc("day", ts(as_of) - F.make_interval(days=F.lit(retention_days)))

    def body() -> DataFrame:
        stored = wh.read("consumption")
        cons = stored if stored is not None else t.consumption
        rates = wh.read("product_rate") or t.product_rate
        old_reading = F.col("period_from") < cutoff
        old_rate = F.coalesce(F.col("valid_to") < cutoff, F.lit(False))

        def counts(df: DataFrame, name: str, old) -> DataFrame:
            return df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.when(old, 1)).alias("deleted_rows"),
                F.count(F.when(~old, 1)).alias("kept_rows"),
            )

        report = wh.stage(
            counts(cons, "consumption", old_reading).unionByName(
                counts(rates, "product_rate", old_rate))
        )
        first_kept = spark.range(1).select(F.to_date(cutoff)).first()[0]
        if stored is None:
            wh.replace("consumption", cons.filter(~old_reading), by_date="period_from")
        wh.drop_before("consumption", "period_from", first_kept)
        wh.drop_before("readings", "period_from", first_kept)
        # Pages may fill pruned days again, so these count as not yet compared.
        wh.drop_before("compared_days", "day", first_kept)
        wh.replace("product_rate", rates.filter(~old_rate))
        return report

    return wh.run_job("retention", body)


def summarise_then_prune(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summary refresh, then retention only if the refresh succeeded; returns this run's job log."""
    wh = _wh(spark, warehouse)
    try:
        summary_refresh(spark, data_dir, as_of, wh)
        ok = True
    except Exception:
        ok = False
    if ok:
        retention_prune(spark, data_dir, as_of, warehouse=wh)
    else:
        wh.record_job("retention", "skipped", "summary refresh failed")
    return wh.job_log()


# -- pricing ---------------------------------------------------------------------

def sync_agreements(wh: Warehouse, t: Tables) -> DataFrame:
    """Parse payload agreements, quarantine unparsable ones, and upsert by id (parsed rows win)."""
    parsed = parse_agreements(t.account_snapshots)
    reason = (
        F.when(F.col("product_code").isNull(), F.lit("tariff code does not parse"))
        .when(F.col("valid_from").isNull(), F.lit("bad valid_from"))
        .when(F.col("raw_valid_to").isNotNull() & F.col("valid_to").isNull(), F.lit("bad valid_to"))
    )
    checked = parsed.withColumn("reason", reason)
    wh.quarantine("agreement_sync", "account_snapshots",
                  checked.filter(F.col("reason").isNotNull()).drop("raw_valid_to"),
                  ("account_id", "mpxn", "raw_tariff_code"))
    good = checked.filter(F.col("reason").isNull())
    rows = keep_latest_parsed(good)
    return wh.merge("agreement", rows, ("id",), updates_win=True, base=t.agreement)


def keep_latest_parsed(parsed: DataFrame) -> DataFrame:
    """Among parsed rows of one id, the latest fetch wins, then the later list position."""
    best = F.max(
        F.struct("fetched_at", "mp_position", "position", "account_id", "mpxn", "energy", "product_code",
                 "tariff_code", "valid_from", "valid_to")
    ).alias("_b")
    return parsed.groupBy("id").agg(best).select(
        "id", "_b.account_id", "_b.mpxn", "_b.energy", "_b.product_code", "_b.tariff_code", "_b.valid_from",
        "_b.valid_to",
    )


def agreement_sync(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Parse agreements from account payloads and upsert them into the agreement table."""
    wh = _wh(spark, warehouse)
    t = Tables(spark, data_dir)
    return wh.run_job("agreement_sync", lambda: sync_agreements(wh, t))


def catalogue_rows(product: DataFrame, region: str) -> DataFrame:
    """Import products available in ``region`` (its key in any tariff map)."""
    p = product_detail(product)
    key = F.lit(f"_{region}")
    sold = F.map_contains_key(TARIFF_MAPS[0], key)
    for name in TARIFF_MAPS[1:]:
        sold = sold | F.map_contains_key(name, key)
    return p.filter((F.col("direction") != "EXPORT") & sold).select("product_code", "display_name", "direction")


def catalogue_sync(spark: SparkSession, data_dir: str, region: str = "C", warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert the import products sold in ``region`` into the stored product table."""
    wh = _wh(spark, warehouse)
    rows = catalogue_rows(Tables(spark, data_dir).product, region)
    return wh.run_job("catalogue_sync", lambda: wh.merge("product", rows, ("product_code",), updates_win=True))


def sync_rates(wh: Warehouse, t: Tables, charges: DataFrame) -> DataFrame:
    """Pair landed charges into rate rows, audit unmatched ones, and store the rates.

    The stored rates of a product and region never overlap. Where windows do, the
    newest fetch counts, then the later start; stored rates keep what no landed window covers.
    """
    paired, unmatched, rejected = pair_standing_charges(charges)
    wh.quarantine("rate_pairing", "tariff_charges", rejected, ("tariff_code", "fetched_at", "position"))
    wh.append("rate_pairing_audit", unmatched.withColumn("reason", F.lit("no covering standing charge")), wh.run_id)
    paired = wh.stage(paired)
    stored = wh.read("product_rate", schemas.PRODUCT_RATE)
    stored = stored if stored is not None else t.product_rate
    key = ["product_code", "region"]
    synced = paired.select(*key).distinct()
    known = stored.join(synced, key, "left_semi").select(*stored.columns, F.lit(None).cast("timestamp").alias("fetched_at"), F.lit("").alias("tariff_code"))
    order = [F.desc_nulls_last("fetched_at"), F.desc("valid_from"), F.col("tariff_code")]
    rates = one_timeline(paired.select(*known.columns).union(known), key, order)
    # A rate that only part of its window is left of begins later.
    rates = rates.withColumn("id", slot_id(F.concat("product_code", F.lit("_"), "region"), "valid_from"))
    wh.replace("product_rate", stored.join(synced, key, "left_anti").select(*stored.columns).union(rates.select(*stored.columns)))
    return paired


def rate_pairing_job(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Pair landed charges and store them as rates (with audit and quarantine)."""
    wh = _wh(spark, warehouse)
    t = Tables(spark, data_dir)
    return wh.run_job("rate_pairing", lambda: sync_rates(wh, t, t.tariff_charges))


def synced_tariffs(agreements: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The tariffs whose rates are stored: tariff_code, own.

    ``catalogue`` has the product_code, region and tariff_code of products on sale. The tariffs of
    agreements come first: rates are stored by product and region, so a product that somebody in
    a region has, or had, takes no rates from another of its tariffs. All other products are
    there for comparison. Agreements of no length need no rates, but their products count as own.
    """
    region = F.substring("tariff_code", -1, 1)
    own = agreements.select("product_code", region.alias("region"), "tariff_code", (F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))).alias("used"))
    compared = catalogue.filter(F.col("tariff_code").isNotNull()).join(own.select("product_code", "region").distinct(), ["product_code", "region"], "left_anti")
    return own.filter("used").select("tariff_code", F.lit(True).alias("own")).distinct().union(
        compared.select("tariff_code", F.lit(False)).distinct())


def pricing_sync(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Agreements, catalogue of sold import products, own and comparison rates in one job.

    Returns one row per step with its row count, and one per skipped product: one that no
    landed charge of its tariffs gives a rate for. Its stored rates stay.
    """
    wh = _wh(spark, warehouse)
    t = Tables(spark, data_dir)

    def body() -> DataFrame:
        agr = sync_agreements(wh, t)
        reg = regions(t).select("region").filter(F.col("region").isNotNull()).distinct()
        p = product_detail(t.product).filter(F.col("direction") != "EXPORT")
        keys = F.array_distinct(F.concat(*[F.map_keys(n) for n in TARIFF_MAPS]))
        sold = p.select("product_code", "display_name", "direction", TARIFF_MAPS[0], F.explode(keys).alias("_key")).join(
            reg.select("region", F.concat(F.lit("_"), F.col("region")).alias("_key")), "_key")
        products = sold.select("product_code", "display_name", "direction").distinct()
        catalogue = wh.merge("product", products, ("product_code",), updates_win=True)
        tariffs = wh.stage(synced_tariffs(
            agr, sold.select("product_code", "region", first_tariff_code(F.col(TARIFF_MAPS[0]), F.col("_key")).alias("tariff_code"))))
        charges = t.tariff_charge_updates.join(tariffs.select("tariff_code"), "tariff_code", "left_semi")
        paired = sync_rates(wh, t, charges)
        skipped = charges.select("product_code").distinct().join(paired.select("product_code").distinct(), "product_code", "left_anti")
        rates = paired.join(tariffs, "tariff_code")

        def step(name: str, rows: DataFrame) -> DataFrame:
            return rows.agg(F.lit(name).alias("step"), F.count("*").alias("rows"), F.lit(None).cast("string").alias("product_code"))

        out = step("agreements", agr).union(step("catalogue", catalogue)).union(
            step("own rates", rates.filter("own"))).union(step("comparison rates", rates.filter("not own")))
        return out.union(skipped.select(F.lit("skipped product"), F.lit(0).cast("long"), "product_code"))

    return wh.run_job("pricing_sync", body)


def forecast_refresh(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per fetch, primary unless it failed; upsert slots by (region, period_from), latest fetch winning."""
    wh = _wh(spark, warehouse)
    rows = stored_forecast(Tables(spark, data_dir).agile_forecast)
    return wh.run_job(
        "forecast_refresh",
        lambda: wh.merge("agile_forecast", rows, ("region", "period_from"), ("fetched_at",), by_date="period_from"),
    )


# -- billing ---------------------------------------------------------------------

def billing_cost_forecast(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each account's actual-to-date and projected total to the forecast history.

    A run that is repeated for the same ``as_of`` replaces what it has appended.
    """
    wh = _wh(spark, warehouse)
    t = Tables(spark, data_dir)

    def body() -> DataFrame:
        # What earlier jobs of the warehouse have stored counts before the landed tables.
        agreement, rates, forecast = (wh.read(n) or getattr(t, n) for n in ("agreement", "product_rate", "agile_forecast"))
        res = billing_ops.billing_forecast(
            current_readings(wh, t), agreement, rates, regions(t), t.billing_options, forecast, ts(as_of)
        )
        wh.quarantine("cost_forecast", "billing_options", res.window_quarantine, ("account_id",))
        wh.quarantine("cost_forecast", "accounts", res.failures, ("account_id",))
        wh.append("cost_forecast", res.forecast, F.date_format("computed_at", "yyyyMMddHHmmssSSSSSS"))
        return wh.read("cost_forecast")

    return wh.run_job("cost_forecast", body)


def daily_cycle(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warehouse: Warehouse | None = None) -> DataFrame:
    """Readings refresh, summary, gated pruning, pricing sync, forecast refresh and cost forecast.

    Each step's outcome is logged; a failing step does not stop the later ones.
    Returns the job log of the cycle.
    """
    wh = _wh(spark, warehouse)
    steps = [
        lambda: readings_ingest(spark, data_dir, wh),
        lambda: summarise_then_prune(spark, data_dir, as_of, wh),
        lambda: pricing_sync(spark, data_dir, wh),
        lambda: forecast_refresh(spark, data_dir, wh),
        lambda: billing_cost_forecast(spark, data_dir, as_of, wh),
    ]
    for step in steps:
        try:
            step()
        except Exception:
            continue
    return wh.job_log()
