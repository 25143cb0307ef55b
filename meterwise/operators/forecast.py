"""Price forecasts: source choice per fetch, slot prices, and cyclic tiling beyond the horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.calendar import local_date
from meterwise.functions.energy import slot_id


def chosen_fetch_rows(forecast: DataFrame) -> DataFrame:
    """Rows of each fetch (region, fetched_at) from the source it uses.

    The primary source is used when it has at least one price in that fetch,
    otherwise the fallback; never both. Rows without a price are skipped.
    """
    primary_ok = (F.col("source") == "primary") & F.col("forecast_unit_rate").isNotNull()
    w = Window.partitionBy("region", "fetched_at")
    flagged = forecast.withColumn("_primary_ok", F.max(primary_ok).over(w))
    use = F.when(F.col("_primary_ok"), F.col("source") == "primary").otherwise(F.col("source") == "fallback")
    return flagged.filter(use & F.col("forecast_unit_rate").isNotNull()).drop("_primary_ok")


def latest_slots(rows: DataFrame) -> DataFrame:
    """One row per (region, period_from): the latest fetch wins (rows carry their source)."""
    best = F.max_by(
        F.struct("period_to", "forecast_unit_rate", "source", "fetched_at"),
        F.struct("fetched_at", F.when(F.col("source") == "primary", 1).otherwise(0)),
    ).alias("_b")
    out = rows.groupBy("region", "period_from").agg(best)
    return out.select(
        "region",
        "period_from",
        slot_id(F.col("region"), "period_from").alias("id"),
        F.col("_b.period_to").alias("period_to"),
        F.col("_b.forecast_unit_rate").alias("forecast_unit_rate"),
        F.col("_b.source").alias("source"),
        F.col("_b.fetched_at").alias("fetched_at"),
    )


def stored_forecast(forecast: DataFrame) -> DataFrame:
    """The stored forecast table a sequence of fetches produces (source choice, then latest fetch)."""
    return latest_slots(chosen_fetch_rows(forecast))


def slot_prices(forecast: DataFrame, as_of) -> DataFrame:
    """Per region and slot from ``as_of`` on: the price of the latest fetch with a price.

    Ties in fetch time prefer the primary source. Columns: region, period_from,
    period_to, rate.
    """
    rows = forecast.filter((F.col("period_from") >= as_of) & F.col("forecast_unit_rate").isNotNull())
    s = latest_slots(rows)
    return s.select("region", "period_from", "period_to", F.col("forecast_unit_rate").alias("rate"))


def tile(slots: DataFrame, target_end, window_days: int = 7) -> DataFrame:
    """Repeat each region's last ``window_days`` local days cyclically up to ``target_end``.

    ``slots``: region, period_from, period_to, rate. ``target_end`` is a date, or a
    DataFrame of (region, target_end) for a target per region. Synthetic day k (k = 1, 2, ...)
    is the last real day + k, up to the first day on or after ``target_end``; it
    copies source day (k - 1) mod n of the last n <= ``window_days`` real days
    (oldest first), shifted by whole 24-hour days. Returns region, period_from,
    period_to, rate, source_day.
    """
    dated = slots.withColumn("_day", local_date("period_from"))
    days = dated.select("region", "_day").distinct()
    w_desc = Window.partitionBy("region").orderBy(F.col("_day").desc())
    ranked = days.withColumn("_rank", F.row_number().over(w_desc)).withColumn(
        "_n", F.least(F.count(F.lit(1)).over(Window.partitionBy("region")), F.lit(window_days))
    )
    ranked = ranked.withColumn("_last", F.max("_day").over(Window.partitionBy("region")))
    sources = ranked.filter(F.col("_rank") <= window_days).select(
        "region", F.col("_day").alias("source_day"), (F.col("_n") - F.col("_rank")).alias("_idx"), "_n", "_last"
    )
    plan = sources.filter(F.col("_idx") == 0).select("region", "_n", "_last")
    if isinstance(target_end, DataFrame):
        plan = plan.join(target_end.select("region", "target_end"), "region", "inner")
        end = F.col("target_end")
    else:
        end = F.to_date(F.lit(target_end)) if not hasattr(target_end, "_jc") else target_end
    plan = plan.withColumn("_k_max", F.datediff(end, F.col("_last"))).filter(F.col("_k_max") >= 1)
    synth = plan.select(
        "region", "_n", "_last", F.explode(F.sequence(F.lit(1), F.col("_k_max"))).alias("_k")
    ).select(
        "region",
        F.date_add("_last", F.col("_k")).alias("_synthetic_day"),
        ((F.col("_k") - 1) % F.col("_n")).alias("_idx"),
    )
    picks = synth.join(sources.select("region", "_idx", "source_day"), ["region", "_idx"], "inner")
    copied = picks.join(
        dated.withColumnRenamed("_day", "source_day"), ["region", "source_day"], "inner"
    )
    shift = F.make_interval(days=F.datediff("_synthetic_day", "source_day"))
    return copied.select(
        "region",
        (F.col("period_from") + shift).alias("period_from"),
        (F.col("period_to") + shift).alias("period_to"),
        "rate",
        "source_day",
    )
