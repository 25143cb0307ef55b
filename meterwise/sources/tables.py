"""Read the stored tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterwise import schemas
from meterwise.session import prepare


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (``<name>.parquet``, file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; filters and projections reach the scan."""
    prepare(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema its files carry (for jobs that inspect the stored schema)."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).consumption``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir

    def read_raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
