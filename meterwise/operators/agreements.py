"""Supply agreements: the one in force at an instant, with derived tariff type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.energy import tariff_type
from meterwise.operators.temporal import in_force_at


def current_agreement(agreements: DataFrame, as_of, energy: str = "E", by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The agreement in force at ``as_of`` per meter point of ``energy``.

    In force means ``valid_from <= as_of < valid_to`` (null end = open), so a
    zero-width row never matches. Among several, the latest start wins, then the
    smallest id. Returns ``(current, failures)``; failures lists the meter points
    with no agreement in force, reason 'no current agreement'. With ``by``, the
    rows are agreements per value of those columns, and so is the result;
    ``as_of`` may then be a column that differs between them.
    """
    rows = agreements.filter(F.col("energy") == energy)
    live = in_force_at(rows, as_of)
    w = Window.partitionBy("mpxn", *by).orderBy(F.col("valid_from").desc(), F.col("id").asc())
    current = (
        live.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(
            "mpxn",
            "account_id",
            F.col("id").alias("agreement_id"),
            "product_code",
            "tariff_code",
            tariff_type("tariff_code").alias("tariff_type"),
            "valid_from",
            "valid_to",
            *by,
        )
    )
    meters = rows.groupBy("mpxn", *by).agg(F.max("account_id").alias("account_id"))
    failures = meters.join(current.select("mpxn", *by), ["mpxn", *by], "left_anti").withColumn(
        "reason", F.lit("no current agreement")
    )
    return current, failures
