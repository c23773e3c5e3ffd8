"""Replication runs: checks before writing, errors naming table and sink, plan shape."""

from __future__ import annotations

import os
import tempfile

import pytest

from tablesync.plans.clinic_db import clinic_sources, mask_policy
from tablesync.plans.replication import PreflightError, SinkError, replicate
from tablesync.sinks.warehouse import CatalogWarehouse
from tablesync.specs import MaskPolicy, Source, TableSpec


class BrokenWarehouse(CatalogWarehouse):
    def append(self, df, table):
        raise OSError("warehouse unavailable")

    def publish(self, spark, table, path, mode="append") -> bool:
        raise OSError("warehouse unavailable")


def _wh(root):
    return CatalogWarehouse(database=f"w{abs(hash(root)) % 10**8}", location=f"{root}/wh")


def test_missing_mask_column_stops_before_any_write(spark, small_dir):
    src = clinic_sources(small_dir)
    root = tempfile.mkdtemp()
    specs = [TableSpec("clinics", src["general"], f"{root}/lake/clinics"),
             TableSpec("patient_contacts", src["admin"], f"{root}/lake/pc",
                       mask=MaskPolicy(("mobile", "fax")))]
    with pytest.raises(PreflightError, match="fax"):
        replicate(spark, specs, _wh(root))
    assert not os.path.exists(f"{root}/lake")


@pytest.mark.parametrize("second", ["same", "nested"])
def test_overlapping_lake_paths_are_rejected(spark, small_dir, second):
    src = clinic_sources(small_dir)
    root = tempfile.mkdtemp()
    other = f"{root}/lake/data" if second == "same" else f"{root}/lake/data/inner"
    specs = [TableSpec("patient_contacts", src["admin"], f"{root}/lake/data",
                       mask=mask_policy("patient_contacts")),
             TableSpec("patient_profiles", src["admin"], other,
                       mask=mask_policy("patient_profiles"))]
    with pytest.raises(PreflightError, match="lake_path"):
        replicate(spark, specs, _wh(root))


def test_sink_failure_names_table_and_sink(spark, small_dir):
    src = clinic_sources(small_dir)
    root = tempfile.mkdtemp()
    specs = [TableSpec("clinics", src["general"], f"{root}/lake/clinics"),
             TableSpec("practitioners", src["general"], f"{root}/lake/practitioners")]
    broken = BrokenWarehouse(database="broken_wh", location=f"{root}/wh")
    with pytest.raises(SinkError) as err:
        replicate(spark, specs, broken)
    assert err.value.table == "clinics" and err.value.sink == "warehouse"
    assert os.path.exists(f"{root}/lake/clinics")
    assert not os.path.exists(f"{root}/lake/practitioners")


def test_no_clear_value_in_either_sink(spark, small_dir):
    src = clinic_sources(small_dir)
    root = tempfile.mkdtemp()
    spec = TableSpec("patient_contacts", src["admin"], f"{root}/lake/pc",
                     mask=mask_policy("patient_contacts"))
    replicate(spark, [spec], _wh(root))
    clear = {r.mobile for r in spark.read.parquet(f"{small_dir}/patient_contacts.parquet")
             .select("mobile").collect() if r.mobile}
    text = "".join(open(os.path.join(dp, f), encoding="utf-8").read()
                   for dp, _, fs in os.walk(f"{root}/lake/pc") for f in fs if f.endswith(".csv"))
    assert not any(m in text for m in clear if len(m) > 6)


def test_masked_copy_plan_has_no_shuffle_and_no_python(spark, small_dir, capsys):
    from tablesync.operators.masking import apply_policy
    from tablesync.sources.tables import read_table
    src = clinic_sources(small_dir)["admin"]
    df = apply_policy(read_table(spark, src, "patient_contacts"), mask_policy("patient_contacts"))
    df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_lake_failure_prevents_warehouse_load(spark, small_dir):
    from tablesync.sinks.lake import CsvProfile
    src = clinic_sources(small_dir)
    root = tempfile.mkdtemp()
    unwritable = CsvProfile(name="broken", write={"header": "true", "sep": ""})
    wh = _wh(root)
    with pytest.raises(SinkError) as err:
        replicate(spark, [TableSpec("clinics", src["general"], f"{root}/lake/clinics")], wh,
                  profile=unwritable)
    assert err.value.sink == "lake" and err.value.table == "clinics"
    assert not wh.exists(spark, "clinics")


def test_append_into_existing_table_keeps_one_copy_of_files(spark, small_dir):
    src = clinic_sources(small_dir)
    root = tempfile.mkdtemp()
    wh = _wh(root)
    spec = TableSpec("clinics", src["general"], f"{root}/lake/clinics")
    replicate(spark, [spec], wh)
    replicate(spark, [spec], wh)
    assert wh.read(spark, "clinics").count() == 2 * spark.read.parquet(
        f"{small_dir}/clinics.parquet").count()
    assert wh.read_all_versions(spark, "clinics").count() == wh.read(spark, "clinics").count()
    assert len(os.listdir(f"{root}/wh/clinics")) == 2          # one folder a load


def test_source_change_between_sinks_does_not_split_them(spark):
    from pyspark.sql import functions as F

    from tablesync.sinks.lake import PARITY, read_csv
    from tablesync.specs import Source

    root = tempfile.mkdtemp()
    src_dir = f"{root}/source"
    spark.range(10).withColumn("v", F.lit("a")).write.parquet(f"{src_dir}/t.parquet")

    class ChangingSource(CatalogWarehouse):
        def publish(self, spark, table, path, mode="append") -> bool:
            # Someone writes to the source after the lake write, before the load.
            spark.range(100, 105).withColumn("v", F.lit("late")).write.mode("append").parquet(
                f"{src_dir}/t.parquet")
            return super().publish(spark, table, path, mode)

    wh = ChangingSource(database=f"c{abs(hash(root)) % 10**8}", location=f"{root}/wh")
    spec = TableSpec("t", Source.files("s", src_dir), f"{root}/lake/t")
    replicate(spark, [spec], wh)
    lake = sorted(tuple(r) for r in read_csv(spark, spec.lake_path, "id long, v string",
                                             PARITY).collect())
    warehouse = sorted(tuple(r) for r in wh.read(spark, "t").collect())
    assert lake == warehouse and len(lake) == 10


def test_run_reports_rows_per_sink(spark, small_dir):
    src = clinic_sources(small_dir)
    root = tempfile.mkdtemp()
    specs = [TableSpec("clinics", src["general"], f"{root}/lake/clinics"),
             TableSpec("patient_contacts", src["admin"], f"{root}/lake/data/pc",
                       mask=mask_policy("patient_contacts"))]
    reports = replicate(spark, specs, _wh(root))
    n_contacts = spark.read.parquet(f"{small_dir}/patient_contacts.parquet").count()
    assert [(r.table_name, r.sink, r.rows) for r in reports] == [
        ("clinics", "lake", 40), ("clinics", "warehouse", 40),
        ("patient_contacts", "lake", n_contacts), ("patient_contacts", "warehouse", n_contacts)]


def test_tables_of_one_name_from_two_sources_stay_apart(spark):
    """Made-up contacts: the admin source's rows must reach every sink masked, and only theirs."""
    root = tempfile.mkdtemp()
    for name, phone in (("general", "111"), ("admin", "222")):
        spark.createDataFrame([(1, phone)], "id long, mobile string").write.parquet(
            f"{root}/{name}/contacts.parquet")
    plain, private = (Source.files(name, f"{root}/{name}", "parquet") for name in ("general", "admin"))
    mask = MaskPolicy(("mobile",))
    warehouse = _wh(root)
    specs = [TableSpec("contacts", plain, f"{root}/lake/a", warehouse_table="open-contacts"),
             TableSpec("contacts", private, f"{root}/lake/b", warehouse_table="private_contacts", mask=mask)]
    replicate(spark, specs, warehouse)
    assert [str(r.mobile) for r in warehouse.read(spark, "open-contacts").collect()] == ["111"]
    assert [str(r.mobile) for r in warehouse.read(spark, "private_contacts").collect()] != ["222"]
    for path, target in ((f"{root}/lake/a", "x"), (f"{root}/lake/c", "open_contacts")):
        clash = TableSpec("contacts", private, path, warehouse_table=target, mask=mask)
        with pytest.raises(PreflightError, match="lake_path"):
            replicate(spark, [specs[0], clash], warehouse)
