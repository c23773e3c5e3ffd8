"""Erasure removes exactly one patient's rows from every copy and keeps the rest once."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import functions as F

from tablesync.plans.clinic_db import clinic_sources, mask_policy
from tablesync.plans.erasure import erase_patient
from tablesync.plans.replication import replicate
from tablesync.sinks.lake import STRICT, read_csv
from tablesync.sinks.warehouse import CatalogWarehouse
from tablesync.specs import TableSpec


def test_other_rows_stay_unchanged_and_once(spark, small_dir):
    src = clinic_sources(small_dir)
    root = tempfile.mkdtemp()
    wh = CatalogWarehouse(database=f"e_{uuid.uuid4().hex[:8]}", location=f"{root}/wh")
    specs = [TableSpec("appointments", src["general"], f"{root}/lake/appointments"),
             TableSpec("patient_contacts", src["admin"], f"{root}/lake/pc",
                       mask=mask_policy("patient_contacts"))]
    replicate(spark, specs, wh, profile=STRICT)
    appts = spark.read.parquet(f"{small_dir}/appointments.parquet")
    pid = appts.groupBy("patient_id").count().where(F.col("patient_id").isNotNull()) \
        .orderBy(F.col("count").desc(), "patient_id").first()["patient_id"]
    before = {s.table: sorted(wh.read(spark, s.target).collect()) for s in specs}
    report = {(r.table_name, r.sink): (r.rows_removed, r.rows_left)
              for r in erase_patient(spark, specs, wh, pid).collect()}
    for s in specs:
        keep = [r for r in before[s.table] if r["patient_id"] != pid]
        removed = len(before[s.table]) - len(keep)
        assert sorted(wh.read(spark, s.target).collect()) == keep
        lake = read_csv(spark, s.lake_path, wh.read(spark, s.target).schema, STRICT)
        assert sorted(lake.collect()) == keep
        assert report[(s.table, "lake")] == (removed, 0)
        assert report[(s.table, "warehouse")] == (removed, 0)
    assert report[("appointments", "warehouse")][0] > 1
    for s in specs:                      # superseded versions are gone too
        assert wh.read_all_versions(spark, s.target).where(F.col("patient_id") == pid).count() == 0
        assert sorted(wh.read_all_versions(spark, s.target).collect()) == sorted(
            wh.read(spark, s.target).collect())
