"""Versioned publication, compaction, token vault and streaming order independence."""

from __future__ import annotations

import math
import os
import random
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from tablesync.operators.tokens import issue_tokens, tokenize
from tablesync.plans.clinic_db import load
from tablesync.sinks import files
from tablesync.sinks.lake import STRICT
from tablesync.sinks.versions import VersionedDataset, compact
from tablesync.sinks.warehouse import CatalogWarehouse


def _db():
    return f"t_{uuid.uuid4().hex[:8]}"


def test_failed_version_is_not_published(spark):
    root, db = tempfile.mkdtemp(), _db()
    spark.sql(f"CREATE DATABASE {db}")
    ds = VersionedDataset(f"{root}/ds", db, "t")
    ds.write(spark.range(5), 1)
    bad = spark.range(7).withColumn("id", F.when(F.col("id") == 6, F.raise_error(F.lit("x")))
                                    .otherwise(F.col("id")))
    with pytest.raises(Exception):
        ds.write(bad, 2)
    assert ds.current_run(spark) == 1 and ds.read(spark).count() == 5
    assert not os.path.exists(ds.version_path(2))


def test_compaction_file_count_and_rows(spark):
    root, db = tempfile.mkdtemp(), _db()
    df = spark.range(5000).withColumn("v", F.concat(F.lit("row-"), F.col("id").cast("string")))
    path = f"{root}/small"
    df.repartition(50).write.options(**STRICT.write).csv(path)
    total = files.total_bytes(spark, path)
    target = max(1, total // 4)
    new = compact(spark, db, "t", path, df.schema, STRICT, target_bytes=target)
    assert files.count_files(spark, new) <= math.ceil(total / target) + 1
    assert sorted(spark.table(f"{db}.t").collect()) == sorted(df.collect())


def test_token_vault_laws(spark):
    wh = CatalogWarehouse(database=_db(), location=tempfile.mkdtemp())
    # Made-up phone values for the test, with a repeat, an empty string and a NULL.
    df = spark.createDataFrame([(1, "0711"), (2, "0722"), (3, "0711"), (4, None), (5, "")],
                               "id long, mobile string")
    assert issue_tokens(df.select(F.col("mobile").alias("value")), wh, "vault") == 3
    first = {r.id: r.token for r in tokenize(df, "mobile", wh, "vault", "token").collect()}
    assert issue_tokens(df.select(F.col("mobile").alias("value")), wh, "vault") == 0
    second = {r.id: r.token for r in tokenize(df, "mobile", wh, "vault", "token").collect()}
    assert first == second and first[1] == first[3] and first[4] is None
    assert len({first[1], first[2], first[5]}) == 3
    assert wh.read(spark, "vault").count() == 3
