"""Lake folders registered by name stay current after each rewrite."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import functions as F

from tablesync.sinks.catalog import register_lake_table, rewrite_registered
from tablesync.sinks.lake import PARITY, write_csv


def test_registered_table_follows_rewrites_with_explicit_types(spark):
    root = tempfile.mkdtemp()
    db = f"lake_{uuid.uuid4().hex[:8]}"
    # Made-up phone-like strings for the test; inference would turn them into numbers.
    first = spark.createDataFrame([(1, "0700000001"), (2, "0700000002")], "id long, phone string")
    path = f"{root}/contacts"
    write_csv(first, path, PARITY)
    name = register_lake_table(spark, db, "contacts", path, first.schema)
    assert dict(spark.table(name).dtypes)["phone"] == "string"
    assert sorted(r.phone for r in spark.table(name).collect()) == ["0700000001", "0700000002"]
    second = first.union(spark.createDataFrame([(3, "0700000003")], first.schema)).withColumn(
        "phone", F.col("phone"))
    rewrite_registered(spark, name, second, path)
    assert spark.table(name).count() == 3


def test_registering_again_takes_over_changed_columns(spark):
    root, db = tempfile.mkdtemp(), f"lake_{uuid.uuid4().hex[:8]}"
    for number, frame in enumerate((spark.createDataFrame([("a", 1)], "name string, id long"),
                                    spark.createDataFrame([(1, "x", "a")], "id long, code string, name string"))):
        write_csv(frame, f"{root}/{number}", PARITY)
        name = register_lake_table(spark, db, "people", f"{root}/{number}", frame.schema)
        assert spark.table(name).collect() == frame.collect()
