"""Named jobs that load stars and ranges, and hold back columns nobody has classed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.config import new_run_id
from tablesync.operators import changes as ch
from tablesync.operators.masking import apply_policy
from tablesync.operators.register import classed_columns, released
from tablesync.plans.clinic_db import (KEYS, PRIVATE_TABLES, REPLICATED_TABLES, clinic_sources, load, mask_policy,
                                       new_area)
from tablesync.plans.star import appointment_star
from tablesync.sinks.lake import stage
from tablesync.sinks.together import TableGroup
from tablesync.sources.tables import balanced_split, read_ranges

#: Known columns of the private tables; run 2 of the job below knows one more.
COLUMN_REGISTER = {
    **{f"patient_contacts.{name}": "open"
       for name in ("contact_id", "patient_id", "postcode", "is_primary", "updated_at")},
    **{f"patient_profiles.{name}": "open"
       for name in ("patient_id", "birth_date", "sex", "home_clinic_id", "created_at", "updated_at")},
    **{f"{table}.{name}": "personal" for table, names in PRIVATE_TABLES.items() for name in names},
}
LATER_CLASSED = {"patient_contacts.email": "personal"}


def appointment_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of the current appointments, loaded with their dimensions in one switch and read back."""
    area = new_area(spark, "star")
    current = ch.merge_log(load(spark, tables_dir, "appointments"), load(spark, tables_dir, "appointment_changes"))
    star = appointment_star(current, *[load(spark, tables_dir, t)
                                       for t in ("clinics", "practitioners", "patient_profiles")])
    group, refresh = TableGroup(area.warehouse), new_run_id()
    for name, rows in star.items():
        group.add(spark, area.warehouse, name, rows, refresh)
    group.switch(spark, refresh)
    return area.warehouse.read(spark, "appointment_facts")


def replicate_in_ranges(spark: SparkSession, tables_dir: str, ranges: int = 16) -> DataFrame:
    """appointments read in balanced id ranges into lake and warehouse; both read back."""
    source, area = clinic_sources(tables_dir)["general"], new_area(spark, "ranges")
    split = balanced_split(spark, source, "appointments", "appointment_id", ranges)
    rows = stage(read_ranges(spark, source, "appointments", split))
    parts = []
    for name, sink in (("lake", area.lake_tables), ("warehouse", area.warehouse)):
        sink.replace(rows, "appointments")
        parts.append(sink.read(spark, "appointments").select(F.lit(name).alias("sink"), "*"))
    return reduce(DataFrame.unionByName, parts)


def _delivered(df: DataFrame, classes: Mapping[str, str], run_no: int, table: str, sink: str) -> DataFrame:
    """One row for each source column: how it was delivered, filled cells and distinct values."""
    counted = [F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("delivered_as"),
                        *([F.count(name).alias("filled"), F.count_distinct(F.col(name)).alias("distinct_values")]
                          if kind != "withheld" else
                          [F.lit(None).cast("long").alias(c) for c in ("filled", "distinct_values")]))
               for name, kind in classes.items()]
    return df.agg(F.array(*counted).alias("c")).select(
        F.lit(run_no).alias("run_no"), F.lit(table).alias("table_name"), F.lit(sink).alias("sink"),
        F.explode("c").alias("c")).select("run_no", "table_name", "sink", "c.*")


def hold_unclassified_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The private tables delivered twice: by the register, and after email was classed personal."""
    area, parts = new_area(spark, "register"), []
    for run_no, register in enumerate((COLUMN_REGISTER, COLUMN_REGISTER | LATER_CLASSED), 1):
        tables = {table: load(spark, tables_dir, table) for table in PRIVATE_TABLES}
        classes = {table: classed_columns(df.columns, table, register) for table, df in tables.items()}
        for table, df in tables.items():
            rows = stage(released(df, classes[table]))
            for name, sink in (("lake", area.lake_tables), ("warehouse", area.warehouse)):
                sink.replace(rows, table)
                parts.append(_delivered(sink.read(spark, table), classes[table], run_no, table, name))
    return reduce(DataFrame.unionByName, parts)


def chosen_patients(patients: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each patient with the given probability, by a hash of the id and the seed: reruns choose alike."""
    share = F.pmod(F.xxhash64("patient_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return patients.where(share < fraction)


def masked_development_copy(spark: SparkSession, tables_dir: str, fraction: float = 0.05,
                            seed: int = 1) -> DataFrame:
    """A small masked copy of all tables in which references still find their rows; ids and masks read back."""
    area = new_area(spark, "development")
    tables = {t: apply_policy(load(spark, tables_dir, t), mask_policy(t)) for t in REPLICATED_TABLES}
    copy = area.warehouse

    def keep(table: str, column: str, named: DataFrame) -> None:
        copy.replace(tables[table].join(named.toDF(column).distinct(), column, "left_semi"), table)

    copied = lambda table, column: copy.read(spark, table).select(column)
    copy.replace(chosen_patients(tables["patient_profiles"], fraction, seed), "patient_profiles")
    for table in ("patient_contacts", "appointments"):
        keep(table, "patient_id", copied("patient_profiles", "patient_id"))
    keep("practitioners", "practitioner_id", copied("appointments", "practitioner_id"))
    keep("clinics", "clinic_id", copied("appointments", "clinic_id").union(copied("practitioners", "clinic_id"))
         .union(copied("patient_profiles", "home_clinic_id")))
    masks = {"patient_contacts": ("mobile", "telephone"), "patient_profiles": ("firstname", "lastname")}
    return reduce(DataFrame.unionByName, [
        copy.read(spark, t).select(F.lit(t).alias("table_name"), F.col(KEYS[t]).alias("id"), *[
            (F.col(masks[t][i]) if t in masks else F.lit(None).cast("int")).alias(name)
            for i, name in enumerate(("masked_a", "masked_b"))]) for t in REPLICATED_TABLES])
