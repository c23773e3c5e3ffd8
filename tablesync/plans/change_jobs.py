"""Named jobs over the appointment change log and the incremental runs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.operators import changes as ch
from tablesync.operators.ordered import lowest_fraction_max
from tablesync.plans.clinic_db import CURSORS, KEYS, RunArea, load, mask_policy, new_area
from tablesync.plans.incremental import in_range, run_increment
from tablesync.sinks.bookmarks import RunLog, bookmarks
from tablesync.sinks.lake import STRICT, stage, write_csv
from tablesync.functions.timeutil import literal, whole_seconds_between

DEFAULT_AS_OF = dt.datetime(2025, 6, 30, 23, 59, 59, 999999)
DEFAULT_AFTER = dt.datetime(2026, 1, 1)
FRESHNESS_AS_OF = dt.datetime(2026, 7, 1)


def _log(spark, tables_dir):
    return load(spark, tables_dir, "appointment_changes")


def change_log_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per distinct log entry; valid entries and quarantine written to the warehouse."""
    area = new_area(spark, "validate-log")
    checked = stage(ch.validate_log(_log(spark, tables_dir)))
    area.warehouse.replace(checked.where(F.col("verdict") == "valid")
                           .drop("copies", "verdict"), "appointment_changes")
    area.warehouse.replace(checked.where(F.col("verdict") != "valid"),
                           "appointment_changes_quarantine")
    return checked.select("lsn", "copies", "verdict")


def latest_change_per_appointment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid change of each appointment; latest means largest log position."""
    latest = ch.latest_changes(ch.valid_rows(_log(spark, tables_dir)))
    return latest.select("appointment_id", "lsn", "op", "commit_ts", "status")


def cdc_merge_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot merged with the log; published to the lake and swapped into the warehouse."""
    area = new_area(spark, "cdc-merge")
    log = _log(spark, tables_dir)
    snapshot = load(spark, tables_dir, "appointments")
    checked = stage(ch.validate_log(log))
    area.warehouse.replace(checked.where(F.col("verdict") != "valid"),
                           "appointment_changes_quarantine")
    area.warehouse.replace(snapshot.select(*ch.MERGED_COLUMNS), "appointments")
    valid = checked.where(F.col("verdict") == "valid").drop("copies", "verdict")
    current = area.warehouse.read(spark, "appointments")
    merged = stage(ch.merge_changes(current, ch.latest_changes(valid)))
    write_csv(merged, f"{area.lake}/appointments", STRICT)
    area.warehouse.replace(merged, "appointments")
    return area.warehouse.read(spark, "appointments")


def snapshot_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The appointments table as it stood at ``as_of``: snapshot plus changes committed by then."""
    return ch.merge_log(load(spark, tables_dir, "appointments"), _log(spark, tables_dir), as_of)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointments inserted, updated or deleted between the snapshot and the merged table."""
    latest = ch.latest_changes(ch.valid_rows(_log(spark, tables_dir)))
    return ch.differences(load(spark, tables_dir, "appointments"), latest)


def appointment_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned history of each appointment with validity intervals, for the warehouse."""
    return ch.status_history(ch.valid_rows(_log(spark, tables_dir)))


def late_change_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid changes committed earlier than a change logged before them.

    These are the entries a bookmark on commit time would miss.
    """
    return ch.late_changes(ch.valid_changes(_log(spark, tables_dir)))


def pull_log(spark: SparkSession, log: DataFrame, table: str, area: RunArea, after=None) -> None:
    """Deliver the entries after the saved position to both sinks; save the new position last.

    The first run starts after position ``after``.  Each run notes how far it
    will read before it writes.  If it is cut short, the next run repeats that
    range, which replaces what was written, and then goes on from there.
    """
    wh, positions = area.warehouse, "log_positions"

    def save(position: int, begun: int) -> None:
        row = spark.createDataFrame([(table, position, begun)],
                                    "table_name string, position long, begun long")
        wh.update_small(positions, row, "table_name")

    begun = after
    if wh.exists(spark, positions):
        saved = wh.read(spark, positions).where(F.col("table_name") == table).first()
        if saved:
            after, begun = saved.position, saved.begun
    newest = log.agg(F.max("lsn")).first()[0]
    if not wh.exists(spark, table):
        wh.replace(log.limit(0), table)
    for lo, hi in ((after, begun), (begun, newest)):
        if hi is None or lo >= hi:
            continue
        save(lo, hi)
        rows = stage(in_range(log, "lsn", lo, hi))
        write_csv(rows, f"{area.lake}/{table}/lsn={lo}_{hi}", STRICT)
        wh.replace_range(table, "lsn", lo, hi, rows)
        save(hi, hi)


def change_log_increment(spark: SparkSession, tables_dir: str, after=None) -> DataFrame:
    """Next slice of the log by position, copies as logged, delivered to both sinks."""
    log = _log(spark, tables_dir)
    if after is None:
        after = lowest_fraction_max(log, "lsn", 0.6)
    area = new_area(spark, "log-increment")
    pull_log(spark, log, "appointment_changes", area, after)
    return area.warehouse.read(spark, "appointment_changes").select(
        "lsn", "appointment_id", "commit_ts")


def lookback_extract(spark: SparkSession, tables_dir: str,
                     lookback=dt.timedelta(days=3)) -> DataFrame:
    """Re-read a trailing window behind the time bookmark; merge into the sink on lsn.

    A new sink is first filled with all entries up to the bookmark.
    """
    area = new_area(spark, "lookback")
    runs = RunLog(area.warehouse)
    runs.seed(load(spark, tables_dir, "sync_runs"))
    b = runs.bookmark(spark, "appointment_changes")
    log = _log(spark, tables_dir)
    hi = log.agg(F.max("commit_ts")).first()[0]
    run_id = runs.start(spark, "appointment_changes", "commit_ts", b, hi)
    lo = None if b is None else b - lookback
    cond = F.col("commit_ts") <= literal(hi)
    if lo is not None:
        cond = cond & (F.col("commit_ts") > literal(lo))
    entries = log.where(cond).dropDuplicates(["lsn"])
    held = F.lit(False) if b is None else (F.col("commit_ts") <= literal(b))
    slice_ = stage(entries.withColumn("already_held", held))
    sink = "appointment_changes"
    earlier = F.lit(False) if b is None else F.col("commit_ts") <= literal(b)
    area.warehouse.replace(log.where(earlier).dropDuplicates(["lsn"]), sink)
    area.warehouse.upsert(sink, slice_.drop("already_held"), "lsn")
    runs.finish(spark, run_id, "succeeded", slice_.count())
    return slice_.select("lsn", "appointment_id", "commit_ts", "already_held")


def _cursor_rows(spark, tables_dir, table: str) -> DataFrame:
    df = load(spark, tables_dir, table)
    return df.select(F.lit(table).alias("table_name"), F.col(CURSORS[table]).alias("cursor"))


def restart_from_bookmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table in the run log: bookmark, rows pending at the start, rows with no cursor.

    The pending rows are delivered to both sinks, masked where required, as a
    logged run of each table that begins at its bookmark.
    """
    area = new_area(spark, "restart")
    runs = RunLog(area.warehouse)
    runs.seed(load(spark, tables_dir, "sync_runs"))
    marks = bookmarks(runs.runs(spark))
    cursors = reduce(lambda a, b: a.unionByName(b),
                     [_cursor_rows(spark, tables_dir, t) for t in CURSORS])
    counts = (cursors.join(marks, "table_name")
              .groupBy("table_name").agg(
                  F.sum(F.when(F.col("cursor").isNotNull() & (
                      F.col("bookmark").isNull() | (F.col("cursor") > F.col("bookmark"))),
                      1).otherwise(0)).cast("long").alias("rows_pending"),
                  F.sum(F.col("cursor").isNull().cast("long")).alias("rows_null_cursor")))
    report = stage(marks.join(counts, "table_name", "left").select(
        "table_name", "bookmark",
        F.coalesce("rows_pending", F.lit(0)).cast("long").alias("rows_pending"),
        F.coalesce("rows_null_cursor", F.lit(0)).cast("long").alias("rows_null_cursor")))
    for t, column in CURSORS.items():
        row = report.where((F.col("table_name") == t) & (F.col("rows_pending") > 0)).first()
        if row:
            run_increment(spark, load(spark, tables_dir, t), t, column, row.bookmark,
                          area.lake_tables, area.warehouse, runs, mask=mask_policy(t), key=KEYS[t])
    return report


def sync_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: last successful run and bookmark, failures since, gaps and overlaps."""
    runs = load(spark, tables_dir, "sync_runs")
    ok = F.col("status") == "succeeded"
    order = Window.partitionBy("table_name").orderBy("started_at", "run_id")
    seq = runs.withColumn("_seq", F.row_number().over(order))
    last = (seq.where(ok).groupBy("table_name")
            .agg(F.max_by(F.struct("run_id", "cursor_hi", "_seq"), F.col("_seq")).alias("l")))
    succ = seq.where(ok).withColumn(
        "_prev_hi", F.lag("cursor_hi").over(Window.partitionBy("table_name").orderBy("_seq")))
    gaps = succ.groupBy("table_name").agg(
        F.sum((F.col("cursor_lo").isNotNull() & F.col("_prev_hi").isNotNull()
               & (F.col("cursor_lo") > F.col("_prev_hi"))).cast("long")).alias("gaps"),
        F.sum((F.col("cursor_lo").isNotNull() & F.col("_prev_hi").isNotNull()
               & (F.col("cursor_lo") < F.col("_prev_hi"))).cast("long")).alias("overlaps"))
    tables = runs.select("table_name").distinct()
    joined = tables.join(last, "table_name", "left").join(gaps, "table_name", "left")
    after = (seq.join(last.select("table_name", F.col("l._seq").alias("_last")), "table_name",
                      "left")
             .where(F.col("_last").isNotNull() & (F.col("_seq") > F.col("_last"))
                    & ~F.coalesce(ok, F.lit(False)))
             .groupBy("table_name").agg(F.count(F.lit(1)).alias("_fails")))
    has = F.col("l").isNotNull()
    return joined.join(after, "table_name", "left").select(
        "table_name",
        F.col("l.run_id").alias("last_success_run"),
        F.col("l.cursor_hi").alias("bookmark"),
        F.when(has, F.coalesce("_fails", F.lit(0))).cast("long").alias("failures_since"),
        F.when(has, F.coalesce("gaps", F.lit(0))).cast("long").alias("gaps"),
        F.when(has, F.coalesce("overlaps", F.lit(0))).cast("long").alias("overlaps"))


def source_freshness_report(spark: SparkSession, tables_dir: str,
                            as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Latest cursor, its lag to ``as_of`` and rows without a cursor, per table."""
    parts = []
    for t in CURSORS:
        c = _cursor_rows(spark, tables_dir, t)
        parts.append(c.groupBy("table_name").agg(
            F.max("cursor").alias("max_cursor"),
            F.sum(F.col("cursor").isNull().cast("long")).alias("null_cursor_rows")))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select("table_name", "max_cursor",
                      whole_seconds_between(F.col("max_cursor"),
                                            literal(as_of)).alias("lag_seconds"),
                      "null_cursor_rows")


def incremental_extract(spark: SparkSession, tables_dir: str, after=DEFAULT_AFTER) -> DataFrame:
    """appointments with after < updated_at <= hi, delivered to both sinks, bookmark last."""
    area = new_area(spark, "increment")
    runs = RunLog(area.warehouse)
    df = load(spark, tables_dir, "appointments")
    run_increment(spark, df, "appointments", "updated_at", after, area.lake_tables, area.warehouse,
                  runs, key="appointment_id")
    return area.warehouse.read(spark, "appointments").select("appointment_id", "updated_at")


def incremental_masked_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts changed since the last successful run, phones masked, both sinks, run logged."""
    area = new_area(spark, "masked-increment")
    runs = RunLog(area.warehouse)
    runs.seed(load(spark, tables_dir, "sync_runs"))
    after = runs.bookmark(spark, "patient_contacts")
    df = load(spark, tables_dir, "patient_contacts")
    run_increment(spark, df, "patient_contacts", "updated_at", after, area.lake_tables,
                  area.warehouse, runs, mask=mask_policy("patient_contacts"), key="contact_id")
    return area.warehouse.read(spark, "patient_contacts").select(
        "contact_id", "updated_at", "mobile", "telephone")
