"""Named data-quality jobs over the clinic database export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.text import canonical_code
from tablesync.functions.timeutil import sub_millisecond_part
from tablesync.operators import quality as q
from tablesync.plans.clinic_db import KEYS, REPLICATED_TABLES, load, new_area
from tablesync.plans.replication_jobs import run_full_refresh
from tablesync.sinks.lake import PARITY, STRICT, read_csv, stage, write_csv

PROFILED_TABLES = ("clinics", "practitioners", "patient_profiles", "patient_contacts",
                   "appointments", "appointment_changes", "sync_runs")
BIRTH_PLACEHOLDER = dt.date(1900, 1, 1)
DATA_END = dt.date(2026, 7, 1)
VALID_STATUSES = ("booked", "completed", "cancelled", "no_show")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, exact distinct values, min and max of every column of every source table."""
    return q.union_all([q.column_profile(load(spark, tables_dir, t), t) for t in PROFILED_TABLES])


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and NULLs with a HyperLogLog distinct estimate per column, in one cheap pass."""
    return q.union_all([q.approx_column_profile(load(spark, tables_dir, t), t)
                        for t in PROFILED_TABLES if t != "sync_runs"])


# Identifying columns that downstream targets rely on.
KEY_COLUMNS = (("clinics", "clinic_id"), ("practitioners", "practitioner_id"),
               ("practitioners", "licence_no"), ("patient_profiles", "patient_id"),
               ("patient_profiles", "mrn"), ("patient_contacts", "contact_id"),
               ("appointments", "appointment_id"), ("appointment_changes", "lsn"))


def duplicate_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifying columns that hold a value twice, and the extra rows those values add."""
    return q.union_all([q.duplicate_keys(load(spark, tables_dir, t), t, c)
                        for t, c in KEY_COLUMNS])


# Child column -> parent key.
RELATIONS = (
    ("appointments", "patient_id", "patient_profiles", "patient_id"),
    ("patient_contacts", "patient_id", "patient_profiles", "patient_id"),
    ("appointment_changes", "patient_id", "patient_profiles", "patient_id"),
    ("appointments", "clinic_id", "clinics", "clinic_id"),
    ("practitioners", "clinic_id", "clinics", "clinic_id"),
    ("patient_profiles", "home_clinic_id", "clinics", "clinic_id"),
    ("appointment_changes", "clinic_id", "clinics", "clinic_id"),
    ("appointments", "practitioner_id", "practitioners", "practitioner_id"),
    ("appointment_changes", "practitioner_id", "practitioners", "practitioner_id"),
    ("appointment_changes", "appointment_id", "appointments", "appointment_id"),
)


def referential_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that point at no row of the referenced table, per relation."""
    keys = {}
    out = []
    for ct, cc, pt, pc in RELATIONS:
        if (pt, pc) not in keys:
            keys[(pt, pc)] = q.parent_keys(load(spark, tables_dir, pt), pc)
        out.append(q.orphan_references(load(spark, tables_dir, ct), cc, keys[(pt, pc)],
                                       f"{ct}.{cc}", f"{pt}.{pc}"))
    return q.union_all(out)


CODE_COLUMNS = (("clinics", "city"), ("practitioners", "specialty"), ("patient_profiles", "sex"),
                ("appointments", "status"), ("appointment_changes", "status"))


def categorical_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code values that differ only by case or surrounding white space."""
    values = q.union_all([load(spark, tables_dir, t).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for t, c in CODE_COLUMNS])
    return q.categorical_variants(values)


def null_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointments per creation day with missing patient, practitioner, fee or cursor."""
    df = load(spark, tables_dir, "appointments")
    return df.groupBy(F.to_date("created_at").alias("created_day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("patient_id").isNull().cast("long")).alias("null_patient"),
        F.sum(F.col("practitioner_id").isNull().cast("long")).alias("null_practitioner"),
        F.sum(F.col("fee").isNull().cast("long")).alias("null_fee"),
        F.sum(F.col("updated_at").isNull().cast("long")).alias("null_updated_at"))


def date_sanity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder, future and inconsistent dates and times, counted per table and check."""
    p = load(spark, tables_dir, "patient_profiles")
    a = load(spark, tables_dir, "appointments")
    s = F.col("scheduled_at")
    off_grid = (F.minute(s) % 5 != 0) | (F.extract(F.lit("SECOND"), s) != 0)
    return q.counts_as_rows(p, "patient_profiles", {
        "birth_placeholder": F.col("birth_date") == F.lit(BIRTH_PLACEHOLDER),
        "birth_future": F.col("birth_date") >= F.lit(DATA_END),
        "updated_before_created": F.col("updated_at") < F.col("created_at"),
    }).unionByName(q.counts_as_rows(a, "appointments", {
        "updated_before_created": F.col("updated_at") < F.col("created_at"),
        "scheduled_off_grid": off_grid,
        "created_after_scheduled": F.col("created_at") > s,
    }))


def appointment_verdict() -> F.Column:
    status = F.regexp_replace(canonical_code(F.col("status")), "-", "_")
    return (F.when(F.col("patient_id").isNull(), F.lit("null_patient"))
            .when(~F.coalesce(status.isin(*VALID_STATUSES), F.lit(False)), F.lit("bad_status"))
            .when(F.coalesce(F.col("updated_at") < F.col("created_at"), F.lit(False)),
                  F.lit("updated_before_created"))
            .otherwise(F.lit("valid")))


def quarantine_bad_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows to lake and warehouse, the rest to a quarantine table with the reason.

    A small table with the number of rows per verdict is written beside them.
    """
    area = new_area(spark, "quarantine")
    checked = stage(load(spark, tables_dir, "appointments").withColumn(
        "verdict", appointment_verdict()))
    valid = checked.where(F.col("verdict") == "valid").drop("verdict")
    write_csv(valid, f"{area.lake}/appointments", STRICT)
    area.warehouse.replace(valid, "appointments")
    area.warehouse.replace(checked.where(F.col("verdict") != "valid"), "appointments_quarantine")
    area.warehouse.replace(checked.groupBy("verdict").agg(F.count(F.lit(1)).alias("rows")),
                           "appointments_verdict_counts")
    return checked.select("appointment_id", "verdict")


def csv_roundtrip_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per STRING and TIMESTAMP column: values the parity CSV profile would change."""
    out = []
    for t in REPLICATED_TABLES:
        df = load(spark, tables_dir, t)
        checks = {}
        for f in df.schema.fields:
            c = F.col(f.name)
            if isinstance(f.dataType, T.StringType):
                checks[f.name] = c.rlike("^[ \\t\\r\\n]|[ \\t\\r\\n]$") | (c == "")
            elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
                checks[f.name] = sub_millisecond_part(c) != 0
        counted = q.counts_as_rows(df, t, checks, name_col="column_name", with_total=True)
        out.append(counted.withColumnRenamed("row_count", "changed_rows"))
    return q.union_all(out)


def schema_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema of each source table, also stored as a table with the run id."""
    rows = []
    for t in PROFILED_TABLES:
        rows += q.schema_rows(load(spark, tables_dir, t).schema, t)
    snap = spark.createDataFrame(rows, q.SCHEMA_ROWS)
    area = new_area(spark, "schema")
    area.warehouse.append(snap.withColumn("run_id", F.lit(area.warehouse.database)),
                          "schema_snapshots")
    return snap


def contact_primary_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with no primary contact or more than one (after collapsing repeats)."""
    groups = q.contact_groups(load(spark, tables_dir, "patient_contacts"))
    per = groups.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.sum(F.col("is_primary").cast("long")).alias("primaries"))
    patients = load(spark, tables_dir, "patient_profiles").select("patient_id")
    return (patients.join(per, "patient_id", "left")
            .select("patient_id", F.coalesce("contacts", F.lit(0)).cast("long").alias("contacts"),
                    F.coalesce("primaries", F.lit(0)).cast("long").alias("primaries"))
            .where(F.col("primaries") != 1))


def dedupe_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts entered twice under different ids collapsed to the smallest id, with duplicates."""
    groups = q.contact_groups(load(spark, tables_dir, "patient_contacts"))
    return groups.select("contact_id", "duplicates")


def lake_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source against lake and warehouse after a full refresh: counts and key sets."""
    area, specs = run_full_refresh(spark, tables_dir)
    out = []
    for s in specs:
        key = KEYS[s.table]
        src = load(spark, tables_dir, s.table)
        wh = area.warehouse.read(spark, s.table)
        lake = read_csv(spark, s.lake_path, wh.schema, PARITY)
        for sink, df in (("lake", lake), ("warehouse", wh)):
            out.append(_reconcile(src, df, s.table, sink, key))
    return q.union_all(out)


def _reconcile(src: DataFrame, sink: DataFrame, table: str, sink_name: str,
               key: str) -> DataFrame:
    """Row counts and key sets of source and sink, in one aggregation per key."""
    tagged = (src.select(F.col(key).alias("_k"), F.lit(1).alias("_s"), F.lit(0).alias("_t"))
              .unionByName(sink.select(F.col(key).alias("_k"), F.lit(0).alias("_s"),
                                       F.lit(1).alias("_t"))))
    per_key = tagged.groupBy("_k").agg(F.sum("_s").alias("_ns"), F.sum("_t").alias("_nt"))
    has = F.col("_k").isNotNull()
    return per_key.agg(
        F.sum("_ns").cast("long").alias("source_rows"),
        F.sum("_nt").cast("long").alias("sink_rows"),
        F.count(F.when(has & (F.col("_ns") > 0) & (F.col("_nt") == 0), 1)).alias("missing_keys"),
        F.count(F.when(has & (F.col("_nt") > 0) & (F.col("_ns") == 0), 1)).alias("extra_keys"),
    ).select(
        F.lit(table).alias("table_name"), F.lit(sink_name).alias("sink"), "source_rows",
        "sink_rows", "missing_keys", "extra_keys",
        ((F.col("source_rows") == F.col("sink_rows")) & (F.col("missing_keys") == 0)
         & (F.col("extra_keys") == 0)).alias("ok"))


def schema_drift_report(spark: SparkSession, current: T.StructType, previous: T.StructType,
                        masked_columns) -> DataFrame:
    """Columns added, dropped or retyped since the schema last written to the lake.

    An added column of a private table is reported even though replication
    would copy it unmasked, so a masking policy can be extended first.
    """
    rows = q.schema_drift(previous, current, {c.lower() for c in masked_columns})
    return spark.createDataFrame(rows, q.DRIFT_ROWS)
