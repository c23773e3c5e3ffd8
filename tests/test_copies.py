"""Repairing, pruning and masking copies; switching many tables at once."""

from __future__ import annotations

import os
import random
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tablesync.config import new_run_id
from tablesync.functions.hashing import murmur3
from tablesync.plans.copies import drifted_rows, mask_column_in_copies, remove_deleted, repair_copy
from tablesync.plans.star import appointment_star
from tablesync.sinks.catalog import lake_tables
from tablesync.sinks.together import TableGroup
from tablesync.sinks.warehouse import CatalogWarehouse
from tablesync.sources.tables import balanced_split, read_ranges
from tablesync.specs import MaskPolicy, RangeSplit, Source
from tests.conftest import forget_tables


def _sinks():
    name = uuid.uuid4().hex[:8]
    return (lake_tables(f"lake_{name}", tempfile.mkdtemp(prefix="lake-")),
            CatalogWarehouse(f"wh_{name}", tempfile.mkdtemp(prefix="wh-")))


def _size(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names)


def test_repair_mends_only_what_drifted(spark):
    random.seed(5)
    _, wh = _sinks()
    truth = {i: (i, random.choice((None, "", "a", " a")), random.choice((None, 1, 2))) for i in range(0, 60_000, 3)}
    held = dict(truth)
    want = {}
    for i in random.sample(sorted(truth), 40):
        held[i] = (i, "drifted", truth[i][2])
        want[i] = ("changed", "v")
    held[3], truth[3], want[3] = (3, None, 1), (3, "x", None), ("changed", "v,w")
    for i in (9, 30_000):
        held.pop(i, None)
        want[i] = ("missing", None)
    held[-5], want[-5] = (-5, "a", 1), ("extra", None)
    frame = lambda rows: spark.createDataFrame(list(rows), "id long, v string, w int")
    wh.replace(frame(held.values()).union(frame([truth[12]])), "t")              # 12 is there twice
    want.setdefault(12, ("changed", ""))
    base = _size(wh.location)
    found = {r.id: (r.drift, r.changed_columns) for r in repair_copy(wh, "t", frame(truth.values()), "id").collect()}
    assert found == want
    assert _size(wh.location) - base < base / 5
    assert sorted(wh.read(spark, "t").collect()) == sorted(frame(truth.values()).collect())
    assert drifted_rows(wh.read(spark, "t"), frame(truth.values()), "id").isEmpty()


def test_deleted_source_rows_leave_both_sinks(spark):
    sinks = _sinks()
    for sink in sinks:
        sink.replace(spark.createDataFrame([(i, " x") for i in range(20)] + [(None, "no key")], "id long, v string"), "t")
    source = spark.range(5, 30)
    assert remove_deleted(source, sinks, "t", "id") == [5, 5]
    assert remove_deleted(source, sinks, "t", "id") == [0, 0]
    for broken in (source.limit(0), source.withColumn("id", F.raise_error(F.lit("connection lost")).cast("long"))):
        with pytest.raises(Exception, match="no id at all|connection lost"):
            remove_deleted(broken, sinks, "t", "id")
    for sink in sinks:
        assert sorted((r.id or -1) for r in sink.read(spark, "t").collect()) == [-1, *range(5, 20)]


def test_masking_copies_is_done_once_and_leaves_no_clear_value(spark):
    sinks = _sinks()
    clear = spark.createDataFrame([(1, "someone@example.com"), (2, None), (3, "")], "id long, email string")
    for sink in sinks:
        sink.replace(clear, "t")
    policy = MaskPolicy(("email",))
    mask_column_in_copies(spark, sinks[:1], "t", policy)                         # stopped between the sinks
    for _ in range(2):
        mask_column_in_copies(spark, sinks, "t", policy)
    want = sorted(clear.select("id", murmur3("email")).collect())
    for sink in sinks:
        assert sorted(sink.read(spark, "t").collect()) == want
        for folder, _, names in os.walk(sink.location):
            for name in names:
                with open(os.path.join(folder, name), "rb") as file:
                    assert b"someone@example" not in file.read()
        sink.replace(clear, "t")                                                 # loaded anew, clear again
        assert sink.notes(spark, "t") == []


def test_readers_switch_to_all_tables_at_once(spark):
    lake, wh = _sinks()
    group = TableGroup(wh)
    seen = lambda: [sink.read(spark, t).agg(F.max("id")).first()[0] for sink in (lake, wh) for t in ("a", "b")]
    for top in (3, 5, 8):
        refresh, before = new_run_id(), group.current(spark)
        for sink in (lake, wh):
            for table in ("a", "b"):
                group.add(spark, sink, table, spark.range(top), refresh)
                if before:
                    assert seen() == [last] * 4
        group.switch(spark, refresh)
        last = top - 1
        assert seen() == [last] * 4
        group.add(spark, wh, "a", spark.range(99), new_run_id())                 # a refresh that goes no further
        assert seen() == [last] * 4
    assert len(wh.parts(spark, "a")) == 2
    plan = wh.read(spark, "a")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1                                           # the other copy is not read
    for sink in (lake, wh):                                                      # a session with an empty catalog
        forget_tables(spark, sink)
    assert group.current(spark) == refresh
    assert seen() == [last] * 4


@pytest.mark.parametrize("ranges", [1, 2, 7, 400])
def test_ranges_hold_each_row_once(spark, ranges):
    folder = tempfile.mkdtemp()
    # Made-up ids: a far one, one at a bound, and one that is missing.
    rows = [(i, "x") for i in (*range(1, 90), 10**15, -10**15)] + [(None, "no id")]
    spark.createDataFrame(rows, "id long, v string").write.parquet(f"{folder}/t.parquet")
    source = Source.files("s", folder)
    for split in (balanced_split(spark, source, "t", "id", ranges), RangeSplit("id", 3, (5, 90))):
        assert sorted(map(str, read_ranges(spark, source, "t", split).collect())) == sorted(
            map(str, spark.read.parquet(f"{folder}/t.parquet").collect()))


def test_facts_find_one_row_in_each_dimension(spark):
    # Made-up rows: unknown and missing references, an id that is there twice.
    appointments = spark.createDataFrame(
        [(1, 10, 1, 5, None, " No-Show\n", None), (2, None, 2, 6, None, None, None), (3, 11, 9, None, None, "x", None)],
        "appointment_id long, patient_id long, clinic_id long, practitioner_id long, scheduled_at timestamp_ntz, "
        "status string, fee decimal(10,2)")
    star = appointment_star(
        appointments, spark.createDataFrame([(1, "A"), (2, "B"), (2, "B")], "clinic_id long, clinic_name string"),
        spark.createDataFrame([(5, "P")], "practitioner_id long, display_name string"),
        spark.createDataFrame([(10, "L", "F")], "patient_id long, lastname string, firstname string"))
    facts = star["appointment_facts"]
    assert sorted(tuple(r)[:4] + (r.status_code,) for r in facts.collect()) == [
        (1, 1, 5, 10, "no_show"), (2, 2, -1, -1, "unknown"), (3, -1, -1, -1, "unknown")]
    for name in ("clinic", "practitioner", "patient"):
        assert facts.join(star[f"{name}_dimension"], f"{name}_key").count() == 3
