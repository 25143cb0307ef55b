"""Intermediate tables of one run, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.session import scratch_dir


class Scratch:
    """Writes intermediate results as Parquet tables under the checkpoint folder.

    A written table cuts the lineage: a lost executor costs its running tasks only. Tables
    live in a folder that is new for each run; ``drop`` removes one that is no longer read.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_dir(spark, name)
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def table(self, df: DataFrame, rows_at_once: int | None = None) -> DataFrame:
        """Write ``df`` and return it as read back.

        Where rows are large, ``rows_at_once`` says how many a task reads into memory together.
        """
        path = f"{self.root}/{len(self._paths)}"
        options = {"parquet.block.row.count.limit": str(rows_at_once)} if rows_at_once else {}
        df.write.options(**options).parquet(path)
        held = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(held)] = (held, path)
        return held

    def drop(self, held: DataFrame) -> None:
        """Remove a table that ``table`` of this run has written."""
        _, path = self._paths[id(held)]
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
