"""Keyed Parquet tables with idempotent upserts, append-only logs and a job log.

No table format with MERGE is assumed. Keyed tables are ordinary Parquet tables
partitioned by date: ``starts`` is the first date of the day, week or month that a
row falls into (one fixed date for tables without a date). An upsert reads only the
partitions that its rows fall into, and lets Spark overwrite just these with the
merged rows (dynamic partition overwrite, which replaces files once all new ones are
written). Logs have a partition for each run, which a repeated run overwrites.
"""

from __future__ import annotations

import datetime as dt
import time
import traceback
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from meterwise import schemas
from meterwise.session import prepare, scratch_dir

#: Partition of a table's first file, which has its columns and no rows; logs have it in another one.
COLUMNS, LOG_COLUMNS = "starts=1900-01-01", "part=none"
#: Tables with one row a day, kept by month: they are a 48th as large as readings.
MONTHLY = ("daily_consumption_summary", "daily_summary", "daily_cost", "settled_days", "compared_days")
#: Partition of the rows of tables without a date.
WHOLE = "1900-01-02"


def keep_latest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (then the remaining columns) wins."""
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_w")
    out = df.groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"_w.{c}").alias(c) for c in list(order) + rest])


class Warehouse:
    """A folder of keyed tables, logs and quarantines owned by the jobs.

    ``period`` ("day", "week" or "month") is what one partition of a table kept by
    date holds. Days make upserts and retention touch the least; longer periods
    avoid many small files where a day is small. ``run`` names this run of the jobs:
    a scheduler that repeats a failed run passes the same name, so that rejected rows
    are logged once.

    Partitions are overwritten one by one when a write commits. Readers at that
    moment may see old and new ones; repeating an upsert mends an interrupted one.
    """

    def __init__(self, spark: SparkSession, root: str, period: str = "week", run: str | None = None):
        if period not in ("day", "week", "month"):
            raise ValueError(f"period must be 'day', 'week' or 'month', not {period!r}")
        self.spark = prepare(spark)
        self.period = period
        self.root = root.rstrip("/")
        self.run_id = run or uuid.uuid4().hex[:12]
        self._staged: dict[int, tuple[DataFrame, str]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, name: str = "warehouse", period: str = "week") -> "Warehouse":
        """A new, empty warehouse under the session's checkpoint folder."""
        return cls(spark, scratch_dir(spark, name), period)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _file(self, path: str):
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return where, where.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def written(self, folder: str) -> bool:
        """Whether a write of ``folder`` in this warehouse has ended."""
        where, files = self._file(f"{self.path(folder)}/_SUCCESS")
        return files.exists(where)

    def exists(self, name: str) -> bool:
        return self.written(f"{name}/{COLUMNS}") or self.written(f"{name}/{LOG_COLUMNS}")

    def stage(self, df: DataFrame) -> DataFrame:
        """``df`` written once and read back: a result that later upserts leave alone."""
        if id(df) in self._staged:
            return df
        path = f"{self.root}/_staged/{uuid.uuid4().hex}"
        df.write.parquet(path)
        held = self.spark.read.schema(df.schema).parquet(path)
        self._staged[id(held)] = (held, path)
        return held

    def _drop(self, held: DataFrame, unless: DataFrame | None = None) -> None:
        """Remove what ``stage`` of this run has written, unless the caller had it written before."""
        if held is not unless:
            where, files = self._file(self._staged.pop(id(held))[1])
            files.delete(where, True)

    # -- tables ------------------------------------------------------------------
    def _period(self, name: str) -> str:
        return "month" if name in MONTHLY else self.period

    def _starts(self, name: str, column: str | None) -> Column:
        return F.lit(WHOLE).cast("date") if column is None else F.to_date(F.date_trunc(self._period(name), column))

    def _start(self, name: str, date: dt.date) -> dt.date:
        period = self._period(name)
        if period == "month":
            return date.replace(day=1)
        return date - dt.timedelta(days=date.weekday()) if period == "week" else date

    def read(self, name: str, schema: StructType | None = None, dates: Collection[dt.date] | None = None) -> DataFrame | None:
        """A table or log, or None when it does not exist; only the partitions that hold ``dates``, if given."""
        if not self.exists(name):
            return None
        if schema is None:
            found = self.spark.read.option("mergeSchema", "true").parquet(self.path(name))
        else:
            found = self.spark.read.schema(StructType([*schema.fields]).add("starts", DateType())).parquet(self.path(name))
        if dates is not None:
            found = found.filter(F.col("starts").isin(sorted({self._start(name, d) for d in dates})) if dates else F.lit(False))
        return found.drop("starts", "part")

    def _create(self, name: str, columns: StructType, partition: str = COLUMNS) -> None:
        """A file with the columns, so that the table can be read while it has no rows."""
        if not self.exists(name):
            self.spark.createDataFrame([], columns).coalesce(1).write.mode("overwrite").parquet(f"{self.path(name)}/{partition}")

    def _overwrite(self, name: str, df: DataFrame, by_date: str | None) -> None:
        """Write ``df`` in place of the partitions that its rows fall into."""
        # Rebalancing gathers a partition's rows in few files and splits a large one over several tasks.
        dated = df.withColumn("starts", self._starts(name, by_date)).hint("rebalance", "starts")
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("starts").parquet(self.path(name))

    def _clear(self, name: str, columns: StructType, starts: dt.date) -> None:
        """Overwrite one partition with no rows; partitioned again, an empty write leaves no file."""
        none = self.spark.createDataFrame([], columns)
        none.write.mode("overwrite").partitionBy(columns.names[0]).parquet(f"{self.path(name)}/starts={starts}")

    def replace(self, name: str, df: DataFrame, by_date: str | None = None) -> DataFrame:
        """Write ``df`` as the whole content of table ``name`` and return it as read back.

        With ``by_date`` (a timestamp or date column) the table is kept by date.
        """
        if not self.exists(name):
            self._create(name, df.schema)
            self._overwrite(name, df, by_date)
        else:
            held = self.stage(df)
            written = {r[0] for r in held.select(self._starts(name, by_date)).distinct().collect()}
            for starts in sorted(self._partitions(name) - written):
                self._clear(name, df.schema, starts)
            self._overwrite(name, held, by_date)
            self._drop(held, unless=df)
        return self.read(name, df.schema)

    def _partitions(self, name: str, before: dt.date | None = None) -> set[dt.date]:
        """First dates of a table's partitions with rows: one value per calendar day at most."""
        columns = StructType().add("starts", DateType())
        found = self.spark.read.schema(columns).parquet(self.path(name))
        return {r[0] for r in (found if before is None else found.filter(F.col("starts") < before)).distinct().collect()}

    def drop_before(self, name: str, by_date: str, first_kept: dt.date) -> None:
        """Remove rows dated before ``first_kept`` from a table kept by date.

        Older partitions are emptied without reading their rows; only the one that holds
        ``first_kept`` is written again, and not even that when it starts on this date.
        """
        stored = self.read(name)
        if stored is None:
            return
        old, border = self._partitions(name, first_kept), self._start(name, first_kept)
        if border in old:
            rows = self.stage(self.read(name, stored.schema, [first_kept]).filter(F.col(by_date) >= F.lit(first_kept)))
            if not rows.isEmpty():
                self._overwrite(name, rows, by_date)
                old.remove(border)
            self._drop(rows)
        for starts in sorted(old):
            self._clear(name, stored.schema, starts)

    def merge(
        self,
        name: str,
        updates: DataFrame,
        key: Sequence[str],
        order: Sequence[str] = (),
        updates_win: bool = False,
        base: DataFrame | None = None,
        by_date: str | None = None,
        unique: bool = False,
    ) -> DataFrame:
        """Upsert ``updates`` into table ``name`` keyed by ``key``.

        Per key the row with the greatest ``order`` wins; with ``updates_win`` an
        update always replaces the stored row (``order`` then only ranks updates), so
        the other stored rows need no comparing.
        Stored columns that the updates lack stay; they are null in updated rows.
        ``base`` seeds a table that does not exist yet. Re-running with the same
        updates gives the same table. ``by_date`` names the key column by whose date
        the table is kept; only partitions with updates are then read and written.
        ``unique`` says that no two updates share a key, which spares looking for the one that wins.
        """
        stored, given = self.read(name), updates
        cols = list(updates.columns)
        if stored is not None:
            cols += [c for c in stored.columns if c not in cols]
            updates = self.stage(updates)
            if by_date is not None:
                # One value per calendar day at most.
                touched = {r[0] for r in updates.select(self._starts(name, by_date)).distinct().collect()}
                stored = self.read(name, stored.schema, touched)
        if stored is not None and updates_win:
            best = updates if unique else keep_latest(updates, key, order)
            updated = best.select(*[F.col(k).alias(f"_updated_{k}") for k in key])
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_updated_{k}")) for k in key])
            merged = best.unionByName(stored.join(updated, same, "left_anti"), allowMissingColumns=True).select(*cols)
            return self._merged(name, merged, by_date, updates, given)
        old = stored if stored is not None else base
        if old is None and unique:
            return self.replace(name, updates, by_date)
        combined = updates.withColumn("_seq", F.lit(1))
        if old is not None:
            known = old.select(*[c for c in cols if c in old.columns]).withColumn("_seq", F.lit(0))
            combined = combined.unionByName(known, allowMissingColumns=True)
        ranking = ["_seq", *order] if updates_win else [*order, "_seq"]
        merged = keep_latest(combined, key, ranking).select(*cols)
        if stored is None:
            return self.replace(name, merged, by_date)
        return self._merged(name, merged, by_date, updates, given)

    def _merged(self, name: str, merged: DataFrame, by_date: str | None, updates: DataFrame, given: DataFrame) -> DataFrame:
        self._overwrite(name, merged, by_date)
        self._drop(updates, unless=given)
        return self.read(name, merged.schema)

    # -- logs ----------------------------------------------------------------------
    def append(self, name: str, df: DataFrame, part: Column | str) -> None:
        """Append rows to a log table (quarantine, audit, forecast history).

        ``part`` names what is appended, or is a column that does. Appending the same part
        again replaces it, so a repeated run leaves its rows once.
        """
        self._create(name, df.schema, LOG_COLUMNS)
        kept = df.withColumn("part", part if isinstance(part, Column) else F.lit(part))
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path(name))

    def quarantine(self, job_name: str, source: str, rows: DataFrame, key: Sequence[str], reason: str = "reason") -> None:
        """Append rejected rows with their key, reason and full content as JSON."""
        record_key = F.concat_ws("|", *[F.col(k).cast("string") for k in key])
        detail = F.to_json(F.struct(*[F.col(c) for c in rows.columns]))
        q = rows.select(
            F.lit(job_name).alias("job_name"),
            F.lit(source).alias("source"),
            record_key.alias("record_key"),
            F.col(reason).cast("string").alias("reason"),
            detail.alias("detail"),
            F.lit(self.run_id).alias("run_id"),
        )
        self.append("quarantine", q, "-".join((self.run_id, job_name, source, *key)))

    # -- job log ---------------------------------------------------------------
    def record_job(self, job_name: str, status: str, error: str | None = None, account_id: str | None = None) -> None:
        """Append one outcome row (success, failure or skipped) to the job log."""
        row = [(time.time_ns() // 1000, job_name, status, error or None, account_id)]
        df = self.spark.createDataFrame(
            row, "id long, job_name string, status string, error_message string, account_id string"
        ).withColumn("ran_at", F.current_timestamp())
        # Every outcome counts, also those of a repeated run.
        self._create("job_run", schemas.JOB_RUN, LOG_COLUMNS)
        df.select(*schemas.JOB_RUN.names).write.mode("append").parquet(f"{self.path('job_run')}/part={self.run_id}")

    def run_job(self, job_name: str, body: Callable[[], DataFrame]) -> DataFrame:
        """Run ``body`` and log its outcome; a failure is logged and re-raised."""
        try:
            out = body()
        except Exception as exc:
            self.record_job(job_name, "failure", f"{type(exc).__name__}: {exc}\n{traceback.format_exc()}")
            raise
        self.record_job(job_name, "success")
        return out

    def job_log(self) -> DataFrame:
        log = self.read("job_run", schemas.JOB_RUN)
        if log is None:
            return self.spark.createDataFrame([], schemas.JOB_RUN)
        return log
