"""Named replication jobs over a folder export of the clinic database.

Each job takes a SparkSession and the folder holding the tables, performs its
writes under a fresh area of the shared folder, and returns a DataFrame that
reads the result back from the sinks (so a broken write shows up in it).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.config import new_dir
from tablesync.functions.hashing import murmur3
from tablesync.operators.masking import mask_columns, replace_columns
from tablesync.plans.clinic_db import (GENERAL_TABLES, KEYS, PRIVATE_TABLES,
                                       REPLICATED_TABLES, clinic_sources, load, mask_policy,
                                       new_area, source_of)
from tablesync.plans.replication import (checks_frame, preflight_checks, replicate,
                                         sink_summary)
from tablesync.sinks import files
from tablesync.sinks.catalog import register_lake_table, rewrite_registered
from tablesync.sinks.lake import PARITY, STRICT, read_csv, stage, write_csv
from tablesync.sinks.warehouse import version_report
from tablesync.sources.tables import balanced_split, read_table
from tablesync.specs import NAME_COLUMNS, PHONE_COLUMNS, MaskPolicy, TableSpec


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def hash_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """patient_id and the masking hash of lastname, one row per patient."""
    df = load(spark, tables_dir, "patient_profiles")
    return df.select("patient_id", murmur3("lastname").alias("name_hash"))


def replace_display_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """practitioners with display_name replaced in place by its hash."""
    return replace_columns(load(spark, tables_dir, "practitioners"), {"display_name": murmur3})


def mask_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """patient_contacts with mobile and telephone each hashed."""
    return mask_columns(load(spark, tables_dir, "patient_contacts"), PHONE_COLUMNS)


def mask_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """patient_profiles with lastname and firstname each hashed."""
    return mask_columns(load(spark, tables_dir, "patient_profiles"), NAME_COLUMNS)


def split_scan(spark: SparkSession, tables_dir: str, num_ranges: int = 8) -> DataFrame:
    """appointments read whole with a balanced split on appointment_id.

    Split points come from a quantile sketch of the ids, so each range holds
    about the same number of rows despite gaps.  Against a JDBC source each
    range is one parallel read (NULL ids go to the first); a file export is
    already read in parallel byte ranges.  The rows are the same for any split.
    """
    src = clinic_sources(tables_dir)["general"]
    split = balanced_split(spark, src, "appointments", "appointment_id", num_ranges)
    return read_table(spark, src, "appointments", split)


def multi_source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, table_name, id) for every row of the five tables, each from its own source."""
    sources = clinic_sources(tables_dir)
    parts = []
    for t in REPLICATED_TABLES:
        src = source_of(t, sources)
        df = read_table(spark, src, t)
        parts.append(df.select(F.lit(src.name).alias("source"), F.lit(t).alias("table_name"),
                               F.col(KEYS[t]).cast("long").alias("id")))
    return _union(parts)


def csv_lake_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """appointments written to a lake folder with the parity profile and read back."""
    df = load(spark, tables_dir, "appointments")
    path = f"{new_dir(spark, 'lake')}/appointments"
    write_csv(df, path, PARITY)
    return read_csv(spark, path, df.schema, PARITY)


def strict_csv_lake_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """appointments written with the strict profile and read back unchanged."""
    df = load(spark, tables_dir, "appointments")
    path = f"{new_dir(spark, 'lake')}/appointments"
    write_csv(df, path, STRICT)
    return read_csv(spark, path, df.schema, STRICT)


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """practitioners appended to an empty warehouse table in two halves, read back."""
    df = load(spark, tables_dir, "practitioners")
    area = new_area(spark, "warehouse-load")
    half = F.pmod(F.hash(*[F.col(c) for c in df.columns]), F.lit(2))
    staged = stage(df.withColumn("_half", half))
    for h in (0, 1):
        area.warehouse.append(staged.where(F.col("_half") == h).drop("_half"), "practitioners")
    return area.warehouse.read(spark, "practitioners")


def dual_sink_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked patient_contacts written to the lake, then the warehouse, from one read."""
    sources = clinic_sources(tables_dir)
    area = new_area(spark, "fanout")
    spec = TableSpec("patient_contacts", sources["admin"], f"{area.lake}/data/patient_contacts",
                     mask=mask_policy("patient_contacts"))
    replicate(spark, [spec], area.warehouse)
    schema = area.warehouse.read(spark, "patient_contacts").schema
    lake = read_csv(spark, spec.lake_path, schema, PARITY)
    wh = area.warehouse.read(spark, "patient_contacts")
    return (lake.select(F.lit("lake").alias("sink"), "*")
            .unionByName(wh.select(F.lit("warehouse").alias("sink"), "*")))


def _general_specs(sources, lake: str) -> list[TableSpec]:
    return [TableSpec(t, sources["general"], f"{lake}/{t}") for t in GENERAL_TABLES]


def _private_specs(sources, lake: str) -> list[TableSpec]:
    return [TableSpec(t, sources["admin"], f"{lake}/data/{t}", mask=mask_policy(t))
            for t in PRIVATE_TABLES]


def replicate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three ordinary tables copied to lake and warehouse; totals per table and sink."""
    sources = clinic_sources(tables_dir)
    area = new_area(spark, "replicate")
    specs = _general_specs(sources, area.lake)
    replicate(spark, specs, area.warehouse)
    parts = []
    for s in specs:
        wh = area.warehouse.read(spark, s.table)
        lake = read_csv(spark, s.lake_path, wh.schema, PARITY)
        parts += [sink_summary(lake, s.table, "lake", KEYS[s.table]),
                  sink_summary(wh, s.table, "warehouse", KEYS[s.table])]
    return _union(parts)


def _masked_rows(df: DataFrame, table: str, sink: str) -> DataFrame:
    a, b = ("mobile", "telephone") if table == "patient_contacts" else ("firstname", "lastname")
    return df.select(F.lit(table).alias("table_name"), F.lit(sink).alias("sink"),
                     F.col(KEYS[table]).alias("id"), F.col(a).alias("masked_a"),
                     F.col(b).alias("masked_b"))


def replicate_masked_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two private tables, masked, in lake and warehouse; one row per row and sink."""
    sources = clinic_sources(tables_dir)
    area = new_area(spark, "replicate-masked")
    specs = _private_specs(sources, area.lake)
    replicate(spark, specs, area.warehouse)
    parts = []
    for s in specs:
        wh = area.warehouse.read(spark, s.table)
        lake = read_csv(spark, s.lake_path, wh.schema, PARITY)
        parts += [_masked_rows(lake, s.table, "lake"), _masked_rows(wh, s.table, "warehouse")]
    return _union(parts)


def run_full_refresh(spark: SparkSession, tables_dir: str, area=None):
    """Replicate all five tables (plain first, then private); returns area and specs."""
    sources = clinic_sources(tables_dir)
    area = area or new_area(spark, "full-refresh")
    specs = _general_specs(sources, area.lake) + _private_specs(sources, area.lake)
    schemas = [read_table(spark, s.source, s.table).schema for s in specs]
    failed = [c for c in preflight_checks(specs, schemas) if not c.ok]
    if failed:
        raise ValueError(f"preflight failed: {failed}")
    replicate(spark, specs[:3], area.warehouse)
    replicate(spark, specs[3:], area.warehouse)
    return area, specs


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per table and sink after refreshing all five tables."""
    area, specs = run_full_refresh(spark, tables_dir)
    parts = []
    for s in specs:
        wh = area.warehouse.read(spark, s.table)
        lake = read_csv(spark, s.lake_path, wh.schema, PARITY)
        cols = PRIVATE_TABLES.get(s.table)
        for sink, df in (("lake", lake), ("warehouse", wh)):
            masked = (F.sum(F.col(cols[0]).cast("long")) + F.sum(F.col(cols[1]).cast("long"))
                      if cols else F.lit(None).cast("long"))
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                                F.sum(F.col(KEYS[s.table]).cast("long")).alias("key_sum"),
                                masked.alias("masked_sum"))
                         .select(F.lit(s.table).alias("table_name"),
                                 F.lit(sink).alias("sink"), "*"))
    return _union(parts)


def preflight_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of the five full-refresh specs: mask columns, lake paths, flat types."""
    sources = clinic_sources(tables_dir)
    lake = f"{new_dir(spark, 'preflight')}/lake"
    specs = _general_specs(sources, lake) + _private_specs(sources, lake)
    schemas = [read_table(spark, s.source, s.table).schema for s in specs]
    return checks_frame(spark, preflight_checks(specs, schemas))


def idempotent_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """appointments loaded in replace mode twice (a retry); the table read back."""
    df = stage(load(spark, tables_dir, "appointments"))
    area = new_area(spark, "reload")
    for _ in range(2):
        area.warehouse.replace(df, "appointments")
    return area.warehouse.read(spark, "appointments")


def staged_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """appointments loaded into an empty warehouse table from a staging folder of files.

    Parquet keeps every value exactly (NULLs, padded and empty strings, line
    breaks, microseconds); the staged files are removed after the load.
    """
    df = load(spark, tables_dir, "appointments")
    area = new_area(spark, "bulk-load")
    staging = f"{area.root}/staging/appointments"
    df.write.parquet(staging)
    area.warehouse.append(spark.read.parquet(staging), "appointments")
    files.delete_own_folder(spark, staging)
    return area.warehouse.read(spark, "appointments")


def register_lake_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake folders registered by name with explicit schemas, rewritten once, queried by name."""
    sources = clinic_sources(tables_dir)
    area = new_area(spark, "register")
    specs = _general_specs(sources, area.lake) + _private_specs(sources, area.lake)
    lake_db = area.warehouse.database + "_lake"
    rows = []
    for s in specs:
        df = stage(mask_columns(read_table(spark, s.source, s.table), s.mask.columns)
                   if s.mask else read_table(spark, s.source, s.table))
        write_csv(df, s.lake_path, PARITY)
        name = register_lake_table(spark, lake_db, s.table, s.lake_path, df.schema)
        rewrite_registered(spark, name, df, s.lake_path)
        t = spark.table(name)
        rows.append(t.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(s.table).alias("table_name"), "row_count",
            F.lit(",".join(t.columns)).alias("column_names")))
    return _union(rows)


def keyed_full_refresh(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Full refresh with keyed HMAC-SHA256 masks; rows, key sums and NULL masks per sink.

    The recommended configuration for personal data: masks depend on a secret
    key, NULL stays NULL, and equal clear values still join.  A fresh random
    key is used when none is given.
    """
    secret = key or os.urandom(32)
    sources = clinic_sources(tables_dir)
    area = new_area(spark, "keyed-refresh")
    specs = _general_specs(sources, area.lake) + [
        TableSpec(t, sources["admin"], f"{area.lake}/data/{t}",
                  mask=MaskPolicy(cols, method="hmac_sha256", key=secret))
        for t, cols in PRIVATE_TABLES.items()]
    replicate(spark, specs[:3], area.warehouse)
    replicate(spark, specs[3:], area.warehouse)
    parts = []
    for s in specs:
        wh = area.warehouse.read(spark, s.table)
        lake = read_csv(spark, s.lake_path, wh.schema, PARITY)
        cols = PRIVATE_TABLES.get(s.table)
        for sink, df in (("lake", lake), ("warehouse", wh)):
            nulls = (F.sum(F.col(cols[0]).isNull().cast("long"))
                     + F.sum(F.col(cols[1]).isNull().cast("long")) if cols
                     else F.lit(None).cast("long"))
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                                F.sum(F.col(KEYS[s.table]).cast("long")).alias("key_sum"),
                                nulls.alias("masked_nulls"))
                         .select(F.lit(s.table).alias("table_name"),
                                 F.lit(sink).alias("sink"), "*"))
    return _union(parts)


def warehouse_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version folders left by a reload run twice: which is current, which may be removed."""
    area = new_area(spark, "versions")
    df = load(spark, tables_dir, "appointments")
    for _ in range(2):
        area.warehouse.replace(df, "appointments")
    return version_report(spark, area.warehouse, "appointments")
