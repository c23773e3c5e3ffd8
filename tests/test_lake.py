"""CSV lake profiles: parity effects, exact strict round trips, safe replacement."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablesync.sinks.lake import PARITY, STRICT, read_csv, strict_profile, write_csv

# Made-up values covering the awkward cases of CSV.
ODD = [" pad ", "", None, "a,b", 'say "hi"', "line\nbreak", "crlf\r\nbreak", "back\\slash",
       "Zoë", "\ttab\t", "°C", "x" * 20000]


def _frame(spark):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    rows = [(i, v, ts) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "id int, v string, ts timestamp_ntz")


def test_strict_round_trip_is_exact(spark):
    df = _frame(spark)
    path = tempfile.mkdtemp() + "/t"
    write_csv(df, path, STRICT)
    back = read_csv(spark, path, df.schema, STRICT)
    assert sorted(back.collect()) == sorted(df.collect())


def test_strict_null_marker_is_the_only_loss(spark):
    df = spark.createDataFrame([(1, "\\N"), (2, "N")], "id int, v string")
    path = tempfile.mkdtemp() + "/t"
    write_csv(df, path, STRICT)
    back = dict(read_csv(spark, path, df.schema, STRICT).collect())
    assert back == {1: None, 2: "N"}
    other = strict_profile("<null>")
    write_csv(df, path, other)
    assert dict(read_csv(spark, path, df.schema, other).collect()) == {1: "\\N", 2: "N"}


def test_parity_effects(spark):
    df = _frame(spark)
    path = tempfile.mkdtemp() + "/t"
    write_csv(df, path, PARITY)
    back = {r.id: r for r in read_csv(spark, path, df.schema, PARITY).collect()}
    assert back[0].v == "pad"
    assert back[1].v is None and back[2].v is None
    assert back[3].v == "a,b" and back[4].v == 'say "hi"'
    assert back[5].v == "line\nbreak" and back[7].v == "back\\slash"
    assert back[9].v == "tab"
    assert back[0].ts == dt.datetime(2024, 1, 2, 3, 4, 5, 123000)
    assert len(back) == len(ODD)


def test_replace_removes_older_files(spark):
    path = tempfile.mkdtemp() + "/t"
    write_csv(spark.range(100).withColumn("v", F.lit("old")), path, PARITY)
    write_csv(spark.range(3).withColumn("v", F.lit("new")), path, PARITY)
    back = read_csv(spark, path, "id long, v string", PARITY)
    assert sorted(r.v for r in back.collect()) == ["new"] * 3


def test_failed_source_leaves_old_data(spark):
    path = tempfile.mkdtemp() + "/t"
    write_csv(spark.range(5).withColumn("v", F.lit("old")), path, PARITY)
    bad = spark.range(5).withColumn("v", F.when(F.col("id") == 3, F.raise_error(F.lit("boom")))
                                    .otherwise(F.lit("new")))
    with pytest.raises(Exception):
        write_csv(bad, path, PARITY)
    back = read_csv(spark, path, "id long, v string", PARITY)
    assert back.count() == 5 and {r.v for r in back.collect()} == {"old"}


def test_a_folder_can_be_rewritten_from_its_own_rows(spark):
    root = tempfile.mkdtemp()
    write_csv(spark.range(9), f"{root}/t", PARITY)
    write_csv(read_csv(spark, f"{root}/t", "id long", PARITY).where("id > 5"), f"{root}/t/", PARITY)
    assert read_csv(spark, f"{root}/t", "id long", PARITY).count() == 3
    assert read_csv(spark, f"{root}/*", "id long", PARITY).count() == 3       # the old copy is hidden


def test_empty_table_writes_header_only(spark):
    path = tempfile.mkdtemp() + "/t"
    write_csv(spark.createDataFrame([], "id int, v string"), path, PARITY)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    text = "".join(open(os.path.join(path, f)).read() for f in files)
    assert text == "id,v\n"
    assert read_csv(spark, path, "id int, v string", PARITY).count() == 0


def test_nested_columns_are_rejected(spark):
    df = spark.createDataFrame([(1, [1.0])], "id int, v array<float>")
    with pytest.raises(TypeError):
        write_csv(df, tempfile.mkdtemp() + "/t", PARITY)
