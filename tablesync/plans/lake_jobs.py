"""Named jobs that shape the lake: partitioned exports, backfills, versions, bounds."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.config import new_run_id
from tablesync.operators.changes import valid_changes
from tablesync.operators.ordered import bucket_of, quantile_bounds
from tablesync.operators.privacy import redacted_notes
from tablesync.plans.clinic_db import load, new_area
from tablesync.sinks.files import move, names_in
from tablesync.sinks.lake import STRICT, read_csv, stage, write_csv
from tablesync.sinks.warehouse import CatalogWarehouse


def partitioned_lake_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """appointments in one lake folder per scheduled month (strict CSV); rows per month.

    Rows are rebalanced by month before the write: a month gets few files, and
    one with very many rows is split over several tasks.
    """
    df = load(spark, tables_dir, "appointments")
    area = new_area(spark, "by-month")
    path = f"{area.lake}/appointments"
    out = df.withColumn("sched_month", F.date_format("scheduled_at", "yyyy-MM"))
    write_csv(out.hint("rebalance", "sched_month"), path, STRICT, partition_by=["sched_month"])
    schema = T.StructType(df.schema.fields + [T.StructField("sched_month", T.StringType())])
    back = read_csv(spark, path, schema, STRICT)
    return back.groupBy("sched_month").agg(F.count(F.lit(1)).alias("row_count"))


def clinic_partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clinic's appointments, notes redacted, in its own folder; rows and redactions.

    Rows are rebalanced by clinic before the write: a clinic gets few files,
    and the one that holds a large share of the rows is split over several tasks.
    """
    df = load(spark, tables_dir, "appointments")
    area = new_area(spark, "clinic-export")
    path = f"{area.lake}/appointments_by_clinic"
    red = stage(redacted_notes(df))
    cols = [F.col("notes_redacted").alias("notes") if c == "notes" else F.col(c)
            for c in df.columns]
    write_csv(red.select(*cols).hint("rebalance", "clinic_id"), path, STRICT, partition_by=["clinic_id"])
    data_cols = [f for f in df.schema.fields if f.name != "clinic_id"]
    schema = T.StructType(data_cols + [T.StructField("clinic_id", T.LongType())])
    counts = read_csv(spark, path, schema, STRICT).groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("row_count"))
    redactions = red.groupBy("clinic_id").agg(F.sum("redactions").cast("long").alias("redactions"))
    return counts.join(redactions, "clinic_id", "left").select(
        "clinic_id", "row_count", F.coalesce("redactions", F.lit(0)).alias("redactions"))


CHUNK_LOG = "chunk_no bigint, finished_at timestamp_ntz, first_key bigint"
#: A backfill reads its source and writes bookmarks at most this often in one call.
PASSES = 8


def backfill_in_chunks(df: DataFrame, key: str, width: int, lake_path: str,
                       log: CatalogWarehouse, log_table: str,
                       max_chunks: int | None = None) -> int:
    """Copy ``df`` to the lake in id-range chunks, each committed with its own bookmark.

    Chunk c holds keys in [m + c*width, m + (c+1)*width), where m was the
    smallest key when the backfill began.  It is saved in the log before the
    first chunk, so keys mean the same chunk on every rerun; smaller keys that
    appear later lie in chunks with negative numbers.  Only chunks that hold
    rows are visited.  Up to PASSES chunks are written one after the other; of
    more chunks, neighbours are written together, so that the number of passes over
    the source does not grow with it.  Finished chunks are skipped on a rerun; a chunk
    that was interrupted is written anew, and what its folder held is kept under
    ``_replaced``.  ``max_chunks`` limits the chunks done in one call.  Returns the
    number of chunks written.
    """
    spark = df.sparkSession
    done, first = set(), None
    if log.exists(spark, log_table):
        marks = log.read(spark, log_table).select("chunk_no", "first_key").collect()
        done = {mark.chunk_no for mark in marks}
        first = next((mark.first_key for mark in marks if mark.first_key is not None), None)
    if first is None:
        first = df.agg(F.min(key)).first()[0]
        if first is None:
            return 0
        log.update_small(log_table, spark.createDataFrame([(None, None, first)], CHUNK_LOG), "chunk_no")
    offset = F.col(key).cast("long") - F.lit(first)
    chunk = F.call_function("div", offset - F.pmod(offset, F.lit(width)), F.lit(width))
    todo = sorted(row[0] for row in df.where(F.col(key).isNotNull()).select(chunk).distinct().collect())
    todo = [c for c in todo if c not in done][:max_chunks]
    together = math.ceil(len(todo) / PASSES) or 1
    begun = set(names_in(spark, lake_path))
    for at in range(0, len(todo), together):
        chunks = todo[at:at + together]
        for c in chunks:
            if f"chunk_no={c}" in begun:
                move(spark, f"{lake_path}/chunk_no={c}", f"{lake_path}/_replaced/.chunk_no={c}-{new_run_id()}")
        lo, hi = first + chunks[0] * width, first + (chunks[-1] + 1) * width
        part = df.where((F.col(key) >= F.lit(lo)) & (F.col(key) < F.lit(hi))).withColumn("chunk_no", chunk)
        if together > 1:
            part = part.where(F.col("chunk_no").isin(chunks)).hint("rebalance", "chunk_no")
        write_csv(part, lake_path, STRICT, partition_by=["chunk_no"], mode="append")
        marks = spark.createDataFrame([(c, None, None) for c in chunks], CHUNK_LOG).withColumn(
            "finished_at", F.localtimestamp())
        log.update_small(log_table, marks, "chunk_no")
    return len(todo)


def chunked_backfill(spark: SparkSession, tables_dir: str, width: int = 100_000) -> DataFrame:
    """appointments copied in id chunks; stopped after the first half, then resumed."""
    df = load(spark, tables_dir, "appointments")
    area = new_area(spark, "backfill")
    path = f"{area.lake}/appointments"
    chunks = df.select(F.floor(F.col("appointment_id") / width)).distinct().count()
    first_call = max(1, chunks // 2)
    backfill_in_chunks(df, "appointment_id", width, path, area.warehouse, "backfill_chunks",
                       max_chunks=first_call)
    backfill_in_chunks(df, "appointment_id", width, path, area.warehouse, "backfill_chunks")
    schema = T.StructType(df.schema.fields + [T.StructField("chunk_no", T.LongType())])
    return read_csv(spark, path, schema, STRICT).select("appointment_id", "chunk_no")


def scan_partition_bounds(spark: SparkSession, tables_dir: str, ranges: int = 16) -> DataFrame:
    """Split points on appointment_id giving ranges of about equal row counts.

    Bounds come from a quantile sketch, so gaps and dense stretches of ids
    are followed; NULL ids belong to the first range.  Counts are exact.
    """
    df = load(spark, tables_dir, "appointments")
    bounds = quantile_bounds(df, "appointment_id", ranges)
    counts = df.groupBy(bucket_of("appointment_id", bounds).alias("range_no")).agg(
        F.count(F.lit(1)).alias("row_count"))
    lows = [None] + list(bounds)
    highs = list(bounds) + [None]
    spec = spark.createDataFrame(
        [(i, lows[i], highs[i]) for i in range(len(lows))],
        "range_no int, lower_id bigint, upper_id bigint")
    return spec.join(counts, "range_no", "left").select(
        "range_no", "lower_id", "upper_id", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def daily_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per day and clinic: valid log entries by commit day, snapshot rows by update day."""
    log = valid_changes(load(spark, tables_dir, "appointment_changes")).select(
        F.lit("appointment_changes").alias("table_name"), "clinic_id",
        F.to_date("commit_ts").alias("day"))
    snap = load(spark, tables_dir, "appointments").where(F.col("updated_at").isNotNull()).select(
        F.lit("appointments").alias("table_name"), "clinic_id",
        F.to_date("updated_at").alias("day"))
    return log.unionByName(snap).groupBy("table_name", "clinic_id", "day").agg(
        F.count(F.lit(1)).alias("changes"))


def flag_volume_anomalies(vol: DataFrame, history_days: int = 28, min_history: int = 14,
                          threshold: float = 3.0) -> DataFrame:
    """Flag days whose count departs from the trailing baseline of its group.

    ``vol`` has table_name, clinic_id, day and changes.  Days without changes
    count as zero (each group's calendar is filled in from its first to its
    last active day).  The baseline is robust to earlier spikes: the median of
    the previous ``history_days`` days, with the interquartile range divided
    by 1.349 (at least one change) as its scale.  A day is an anomaly when it
    lies more than ``threshold`` scales from the median, given at least
    ``min_history`` days of history.  All work is on daily counts, so a busy
    clinic is one small group.
    """
    span = vol.groupBy("table_name", "clinic_id").agg(F.min("day").alias("_lo"),
                                                      F.max("day").alias("_hi"))
    days = span.select("table_name", "clinic_id",
                       F.explode(F.sequence("_lo", "_hi")).alias("day"))
    d, v = days.alias("d"), vol.alias("v")
    cond = ((F.col("d.table_name") == F.col("v.table_name"))
            & F.col("d.clinic_id").eqNullSafe(F.col("v.clinic_id"))
            & (F.col("d.day") == F.col("v.day")))
    dense = d.join(v, cond, "left").select(
        "d.table_name", "d.clinic_id", "d.day",
        F.coalesce("v.changes", F.lit(0)).cast("long").alias("changes"))
    day_no = F.datediff("day", F.lit(dt.date(2000, 1, 1)))
    w = (Window.partitionBy("table_name", "clinic_id").orderBy(day_no)
         .rangeBetween(-history_days, -1))
    q = F.percentile("changes", [0.25, 0.5, 0.75]).over(w)
    out = (dense.withColumn("_q", q)
           .withColumn("history_days", F.count(F.lit(1)).over(w))
           .withColumn("baseline_median", F.col("_q")[1].cast("double"))
           .withColumn("baseline_scale", F.greatest(
               (F.col("_q")[2] - F.col("_q")[0]) / F.lit(1.349), F.lit(1.0))))
    z = (F.col("changes") - F.col("baseline_median")) / F.col("baseline_scale")
    return out.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce((F.col("history_days") >= min_history)
                                 & (F.abs(F.col("z_score")) > threshold), F.lit(False))
    ).select("table_name", "clinic_id", "day", "changes", "baseline_median", "baseline_scale",
             "z_score", "is_anomaly")


def load_volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily replicated change volume per table and clinic, flagged against its baseline."""
    return flag_volume_anomalies(daily_volumes(spark, tables_dir))


def version_report(spark: SparkSession, dataset, schema: T.StructType) -> DataFrame:
    """run_id, rows read back from its folder and whether it is current, per kept version."""
    current = dataset.current_run(spark)
    rows = []
    for r in dataset.versions(spark).collect():
        n = read_csv(spark, r["path"], schema, dataset.profile).count()
        rows.append((r["run_id"], n, r["run_id"] == current))
    return spark.createDataFrame(rows, "run_id bigint, row_count bigint, is_current boolean")
