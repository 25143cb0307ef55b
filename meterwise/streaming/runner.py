"""Shared plumbing: landed-file stream sources and a run-to-completion driver."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterwise.operators.store import Warehouse
from meterwise.session import prepare
from meterwise.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream of a landed table, whether it is one Parquet file or a folder of them."""
    path = table_path(data_dir, name)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory():
        return landed_stream(spark, path, schema, max_files=max_files)
    return landed_stream(spark, data_dir, schema, where.getName(), max_files)


def landed_stream(
    spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream of Parquet files landing in ``folder`` or its subfolders (optionally only names matching ``pattern``)."""
    reader = prepare(spark).readStream.schema(schema).option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def run_until_drained(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
) -> None:
    """Process everything landed so far, batch by batch, then stop.

    The checkpoint records committed batches: a restart resumes after the last
    committed one and replays an interrupted one, which the idempotent handler
    absorbs.
    """
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name} failed: {error}")


def once_per_batch(warehouse: Warehouse, name: str, batch_id: int, write: Callable[[str], None]) -> None:
    """Write a per-batch output exactly once: a replayed batch finds it committed and skips it.

    ``write`` must replace what a stopped run may have left of the same batch.
    """
    folder = f"{name}/batch={batch_id}"
    if not warehouse.written(folder):
        write(warehouse.path(folder))
