"""Bookmarks of incremental runs, kept in a small warehouse table of runs.

Each run is one row: table, cursor column, start and finish times, status
(``running``, ``succeeded`` or ``failed``), the cursor range it covers
(``cursor_lo < cursor <= cursor_hi``) and the rows it read.  A run is
recorded as running before any write and marked succeeded only after both
sinks hold its rows, so the bookmark of a table -- the largest ``cursor_hi``
of its succeeded runs -- never runs ahead of the sinks.  The table holds one
row per run, so rewriting it on each update is cheap.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.timeutil import literal
from tablesync.sinks.warehouse import CatalogWarehouse

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("cursor_column", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("cursor_lo", T.TimestampNTZType()),
    T.StructField("cursor_hi", T.TimestampNTZType()),
    T.StructField("rows_read", T.LongType()),
])


def bookmarks(runs: DataFrame) -> DataFrame:
    """(table_name, bookmark): largest cursor_hi of succeeded runs, NULL if none."""
    ok = F.col("status") == "succeeded"
    return runs.groupBy("table_name").agg(
        F.max(F.when(ok, F.col("cursor_hi"))).alias("bookmark"))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class RunLog:
    """The runs table of one warehouse."""

    warehouse: CatalogWarehouse
    table: str = "sync_runs"

    def runs(self, spark: SparkSession) -> DataFrame:
        if not self.warehouse.exists(spark, self.table):
            return spark.createDataFrame([], RUNS_SCHEMA)
        return self.warehouse.read(spark, self.table)

    def seed(self, history: DataFrame) -> None:
        """Start the log from earlier runs (for example an exported runs table)."""
        self.warehouse.replace(history.select(*RUNS_SCHEMA.names), self.table)

    def bookmark(self, spark: SparkSession, table_name: str):
        row = (self.runs(spark).where((F.col("table_name") == table_name)
                                      & (F.col("status") == "succeeded"))
               .agg(F.max("cursor_hi")).first())
        return row[0]

    def unfinished(self, spark: SparkSession, table_name: str, after):
        """Upper bound of the latest run if it began at ``after`` and did not succeed, else None."""
        last = (self.runs(spark).where(F.col("table_name") == table_name)
                .orderBy(F.desc("run_id")).select("status", "cursor_lo", "cursor_hi").first())
        if last is None or last.status == "succeeded" or last.cursor_lo != after:
            return None
        return last.cursor_hi

    def start(self, spark: SparkSession, table_name: str, cursor_column: str,
              lo, hi) -> int:
        """Record a running run for the range (lo, hi]; returns its run id."""
        runs = self.runs(spark)
        last = runs.agg(F.max("run_id")).first()[0]
        run_id = (last or 0) + 1
        row = (run_id, table_name, cursor_column, _now(), None, "running", lo, hi, None)
        self.warehouse.update_small(self.table, spark.createDataFrame([row], RUNS_SCHEMA), "run_id")
        return run_id

    def finish(self, spark: SparkSession, run_id: int, status: str,
               rows_read: int | None = None) -> None:
        """Mark a run succeeded or failed (one swap of the small runs table)."""
        runs = self.runs(spark)
        cur = runs.where(F.col("run_id") == run_id)
        done = cur.select(
            "run_id", "table_name", "cursor_column", "started_at",
            (literal(_now()) if status == "succeeded" else F.lit(None)).cast("timestamp_ntz")
            .alias("finished_at"),
            F.lit(status).alias("status"), "cursor_lo", "cursor_hi",
            F.lit(rows_read if status == "succeeded" else None).cast("long").alias("rows_read"))
        self.warehouse.update_small(self.table, done, "run_id")
