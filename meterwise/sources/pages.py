"""Reading payload pages: validation and flattening into half-hour readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.sources.payloads import READING_PAGE_BODY

PAGE_COLUMNS = ("page_id", "account_id", "mpxn", "energy", "fetched_at")


def parse_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed pages into readings and rejects.

    A body that is not valid JSON rejects the page ('invalid json'). Each result
    becomes a reading unless its consumption is not a number (JSON number or a
    numeric string, white space ignored) or an interval string is missing or
    unparsable. Instants are converted to UTC with their own offsets; the value is
    rounded half-up to 5 decimals. Returns ``(readings, rejects)``; readings are
    not yet deduplicated.
    """
    valid_json = F.try_parse_json("body").isNotNull()
    marked = pages.withColumn("_ok", valid_json)
    bad_pages = marked.filter(~F.col("_ok")).select(
        *PAGE_COLUMNS, F.lit(None).cast("int").alias("result_index"), F.lit("invalid json").alias("reason")
    )
    body = F.from_json("body", READING_PAGE_BODY)
    results = marked.filter(F.col("_ok")).select(
        *PAGE_COLUMNS, F.posexplode(F.coalesce(body.getField("results"), F.array())).alias("result_index", "r")
    )
    value = F.trim(F.col("r.consumption")).try_cast("decimal(38,18)")
    start = F.try_to_timestamp(F.col("r.interval_start"))
    end = F.try_to_timestamp(F.col("r.interval_end"))
    rounded = F.round(value, 5).try_cast("decimal(8,5)")
    checked = results.select(
        *PAGE_COLUMNS, "result_index",
        rounded.alias("raw_value"), start.alias("period_from"), end.alias("period_to"),
        F.when(rounded.isNull(), F.lit("bad consumption"))
        .when(start.isNull(), F.lit("bad interval_start"))
        .when(end.isNull(), F.lit("bad interval_end"))
        .alias("reason"),
    )
    readings = checked.filter(F.col("reason").isNull()).drop("reason", "result_index")
    bad_results = checked.filter(F.col("reason").isNotNull()).select(*PAGE_COLUMNS, "result_index", "reason")
    return readings, bad_pages.unionByName(bad_results)


def latest_page_readings(readings: DataFrame) -> DataFrame:
    """One reading per (mpxn, period_from): the latest fetch wins, ties the larger page id."""
    best = F.max(F.struct("fetched_at", "page_id", "period_to", "account_id", "energy", "raw_value")).alias("_b")
    out = readings.groupBy("mpxn", "period_from").agg(best)
    return out.select(
        "mpxn", "period_from", "_b.period_to", "_b.account_id", "_b.energy", "_b.raw_value", "_b.page_id",
        "_b.fetched_at",
    )
