"""Job log reports: latest outcome per job and a daily failure digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.sources.tables import Tables


def job_status_of(runs: DataFrame) -> DataFrame:
    """Per job: latest status (ties by greater id), ever succeeded, run and failure counts."""
    ok = F.col("status") == "success"
    return runs.groupBy("job_name").agg(
        F.max_by("status", F.struct("ran_at", "id")).alias("latest_status"),
        F.coalesce(F.max(ok), F.lit(False)).alias("ever_succeeded"),
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "failure", 1)).alias("failures"),
        F.max(F.when(ok, F.col("ran_at"))).alias("last_success_at"),
    )


def job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the latest outcome and whether it ever succeeded (gates backfill and pruning)."""
    return job_status_of(Tables(spark, data_dir).job_run)


def job_failure_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and UTC day with failures: failure and run counts, latest error, accounts affected."""
    runs = Tables(spark, data_dir).job_run
    failed = F.col("status") == "failure"
    out = runs.groupBy("job_name", F.to_date("ran_at").alias("date")).agg(
        F.count(F.when(failed, 1)).alias("failures"),
        F.count(F.lit(1)).alias("runs"),
        F.max(F.when(failed, F.struct("ran_at", "id", "error_message"))).alias("_last"),
        F.count_distinct(F.when(failed, F.col("account_id"))).alias("accounts"),
    )
    return out.filter(F.col("failures") > 0).select(
        "job_name", "date", "failures", "runs", F.col("_last.error_message").alias("last_error"), "accounts"
    )
