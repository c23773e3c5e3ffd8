"""Catalog warehouse loads: append, replace, range replace, upsert, delete."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tablesync.sinks.catalog import lake_tables
from tablesync.sinks.warehouse import CatalogWarehouse


def _wh():
    return CatalogWarehouse(database=f"wh_{uuid.uuid4().hex[:8]}",
                            location=tempfile.mkdtemp(prefix="wh-"))


def test_append_adds_and_replace_keeps_one_copy(spark):
    wh = _wh()
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    wh.append(df, "t")
    wh.append(df, "t")
    assert wh.read(spark, "t").count() == 20
    wh.replace(df, "t")
    wh.replace(df, "t")
    assert sorted(wh.read(spark, "t").collect()) == sorted(df.collect())


def test_rows_written_by_one_task_are_read_by_several(spark, monkeypatch):
    monkeypatch.setattr("tablesync.sinks.warehouse.ROWS_PER_FILE", 100, raising=False)
    lake = lake_tables(f"l_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="lake-"))
    df = spark.range(0, 1000, 1, 1)
    lake.replace(df, "t")
    assert len(lake.read(spark, "t").inputFiles()) == 10
    assert sorted(lake.read(spark, "t").collect()) == df.collect()


def test_names_with_hyphens_and_spaces(spark):
    wh = _wh()
    wh.append(spark.range(3), "private-table 2")
    assert wh.read(spark, "private-table 2").count() == 3


def test_replace_range_twice_leaves_no_duplicates(spark):
    wh = _wh()
    src = spark.range(100).withColumn("c", F.col("id") % 10)
    wh.replace(src.where("c <= 5"), "t")
    for _ in range(2):
        wh.replace_range("t", "c", 3, 9, src)
    got = sorted(r.id for r in wh.read(spark, "t").collect())
    assert got == list(range(100))


def test_upsert_updates_inserts_and_is_idempotent(spark):
    wh = _wh()
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    inc = spark.createDataFrame([(2, "B"), (3, "C")], "k long, v string")
    wh.replace(old, "t")
    wh.upsert("t", inc, "k")
    wh.upsert("t", inc, "k")
    assert sorted(tuple(r) for r in wh.read(spark, "t").collect()) == [(1, "a"), (2, "B"),
                                                                       (3, "C")]


def test_delete_where_keeps_null_rows(spark):
    wh = _wh()
    df = spark.createDataFrame([(1, 7), (2, None), (3, 8)], "k long, p long")
    wh.replace(df, "t")
    wh.delete_where(spark, "t", F.col("p") == 7)
    assert sorted(r.k for r in wh.read(spark, "t").collect()) == [2, 3]


def test_replace_with_new_columns_updates_the_schema(spark):
    wh = _wh()
    wh.replace(spark.range(3), "t")
    wh.replace(spark.range(2).withColumn("extra", F.lit("x")), "t")
    back = wh.read(spark, "t")
    assert back.columns == ["id", "extra"] and back.count() == 2


def test_jdbc_warehouse_refuses_a_non_atomic_replace(spark):
    from tablesync.sinks.warehouse import JdbcWarehouse
    from tablesync.specs import Credentials
    # Made-up connection details; nothing is contacted.
    wh = JdbcWarehouse("jdbc:nosuchdb://localhost/w", "prefix", Credentials("u", "pw-made-up"))
    with pytest.raises(NotImplementedError):
        wh.replace(spark.range(1), "t")
    assert "pw-made-up" not in repr(wh)
    assert wh.qualified("private-table") == '"prefix"."private-table"'


def test_version_report_marks_the_current_version(spark):
    from tablesync.sinks.warehouse import version_report
    wh = _wh()
    for n in (3, 5):
        wh.replace(spark.range(n), "t")
    rows = version_report(spark, wh, "t").collect()
    assert len(rows) == 2
    assert sum(r.is_current for r in rows) == 1
    assert all(r.deletable != r.is_current for r in rows)
    assert wh.read(spark, "t").count() == 5


def _bytes(wh, table):
    root = f"{wh.location}/{table}"
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names)


def test_changes_write_in_proportion_to_the_change(spark):
    """Upserts, range replacements and deletions of a few rows leave the large part alone; folding joins all."""
    for wh in (_wh(), lake_tables(f"l_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp()),
               CatalogWarehouse(f"o_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(), "orc")):
        rows = {i: (i, i % 1000, f"value {i * 7919 % 100_003}, padded ") for i in range(50_000)}
        frame = lambda held: spark.createDataFrame(list(held), "id long, c int, v string")
        wh.replace(frame(rows.values()), "t")
        base = _bytes(wh, "t")
        new = {5: (5, 5, None), 70_000: (70_000, 1, "")}
        wh.upsert("t", frame(new.values()), "id")
        rows |= new
        wh.replace_range("t", "c", 997, 998, frame([(9, 998, "one"), (9, 3, "outside")]), key="id")
        rows = {i: r for i, r in rows.items() if r[1] != 998} | {9: (9, 998, "one")}
        wh.delete_keys("t", spark.createDataFrame([(7,), (9,)], "id long"), "id")
        wh.change("t", frame([(7, 7, "again")]), spark.createDataFrame([(11,)], "id int"), "id")
        rows = {i: r for i, r in rows.items() if i not in (9, 11)} | {7: (7, 7, "again")}
        assert _bytes(wh, "t") - base < base / 10
        for _ in range(2):
            assert sorted(map(tuple, wh.read(spark, "t").collect())) == sorted(rows.values())
            wh.fold(spark, "t")
        assert len(wh.parts(spark, "t")) == 1


def test_a_named_load_is_added_once(spark):
    wh = _wh()
    for load in ("batch 0", "batch 1", "batch 1"):
        wh.append(spark.range(3), "t", load=load)
    wh.fold(spark, "t")
    wh.append(spark.range(3), "t", load="batch 1")
    assert wh.read(spark, "t").count() == 6


def test_rows_of_a_failed_load_are_not_seen(spark):
    wh = _wh()
    wh.replace(spark.range(3), "t")
    with pytest.raises(Exception, match="cut short"):
        wh.upsert("t", spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(
            F.raise_error(F.lit("cut short")))), "id")
    assert sorted(r.id for r in wh.read(spark, "t").collect()) == [0, 1, 2]
