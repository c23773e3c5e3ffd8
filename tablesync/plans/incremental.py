"""Incremental pulls by an increasing cursor, delivered to both sinks.

The upper bound ``hi`` is fixed (one aggregate) before any row is read, so
rows arriving during the run wait for the next one.  Rows are filtered by the
cursor before masking, so the range predicate reaches the source scan.  The
slice is staged once and written to both sinks.  There it replaces the rows of
its cursor range, so that a rerun doubles nothing, and earlier copies of its
keys, as an updated row comes again with a later cursor.  Only the slice is
written, whatever the size of the table.  The bookmark is saved last.

Rows with a NULL cursor are never picked up, and rows that commit late with a
cursor at or below the bookmark are missed; pulls by log position or with a
look-back window (see the change-log jobs) cover those cases.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.config import new_run_id
from tablesync.operators.masking import apply_policy
from tablesync.sinks.bookmarks import RunLog
from tablesync.sinks.files import delete_own_folder
from tablesync.sinks.lake import stage
from tablesync.sinks.warehouse import CatalogWarehouse
from tablesync.specs import MaskPolicy
from tablesync.functions.timeutil import literal


@dataclass(frozen=True)
class Increment:
    rows: DataFrame   # staged, masked rows of the range
    lo: object        # exclusive lower bound (None: from the start)
    hi: object        # inclusive upper bound, fixed before reading
    count: int


def in_range(df: DataFrame, cursor: str, after, hi) -> DataFrame:
    """Rows with after < cursor <= hi; the comparison reaches the source scan."""
    c = F.col(cursor)
    cond = c <= literal(hi) if after is None else (c > literal(after)) & (c <= literal(hi))
    return df.where(cond)


@contextmanager
def staged_in(rows: DataFrame, folder: str | None) -> Iterator[DataFrame]:
    """The rows, stored once for all sinks: in a folder of their own that goes afterwards, or as a checkpoint."""
    if folder is None:
        yield stage(rows)
        return
    path = f"{folder.rstrip('/')}/{new_run_id()}"
    try:
        rows.write.parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
    finally:
        delete_own_folder(rows.sparkSession, path)


def pull_increment(df: DataFrame, cursor: str, after, mask: MaskPolicy | None = None,
                   hi=None) -> Increment:
    """Rows with after < cursor <= hi, masked and staged."""
    if hi is None:
        hi = df.agg(F.max(cursor)).first()[0]
    rows = stage(apply_policy(in_range(df, cursor, after, hi), mask))
    return Increment(rows=rows, lo=after, hi=hi, count=rows.count())


def deliver_increment(spark: SparkSession, inc: Increment, table: str, cursor: str,
                      lake: CatalogWarehouse, warehouse: CatalogWarehouse, key: str | None = None) -> None:
    """Replace the range, and earlier copies of its keys, in the lake and then in the warehouse."""
    for sink in (lake, warehouse):
        if not sink.exists(spark, table):
            sink.replace(inc.rows, table)
        elif inc.hi is not None:
            sink.replace_range(table, cursor, inc.lo, inc.hi, inc.rows, key)


def run_increment(spark: SparkSession, df: DataFrame, table: str, cursor: str, after,
                  lake: CatalogWarehouse, warehouse: CatalogWarehouse, runs: RunLog,
                  mask: MaskPolicy | None = None, key: str | None = None, newest=None,
                  staging: str | None = None) -> list[Increment]:
    """Pull, deliver to both sinks, then record the run as succeeded.

    If the last run over this table failed or was cut short, its exact range is
    repeated first, so that what it wrote is replaced and not added to; rows
    that came in since then follow as a range of their own.  ``newest`` is the
    source's largest cursor, if the caller has asked for it.  The rows are stored
    in ``staging`` until both sinks hold them, or as a checkpoint.
    """
    if newest is None:
        newest = df.agg(F.max(cursor)).first()[0]
    begun = runs.unfinished(spark, table, after)
    ranges = [(after, newest)]
    if begun is not None:
        ranges = [(after, begun)]
        if newest is not None and newest > begun:
            ranges.append((begun, newest))
    done = []
    for lo, hi in ranges:
        run_id = runs.start(spark, table, cursor, lo, hi)
        try:
            with staged_in(apply_policy(in_range(df, cursor, lo, hi), mask), staging) as rows:
                inc = Increment(rows=rows, lo=lo, hi=hi, count=rows.count())
                deliver_increment(spark, inc, table, cursor, lake, warehouse, key)
        except Exception:
            runs.finish(spark, run_id, "failed")
            raise
        runs.finish(spark, run_id, "succeeded", inc.count)
        done.append(inc)
    return done
