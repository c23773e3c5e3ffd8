"""Chunked backfill: stops, resumes, and redoes an unfinished chunk without doubles."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.plans.lake_jobs import backfill_in_chunks
from tablesync.sinks.lake import STRICT, read_csv, write_csv
from tablesync.sinks.warehouse import CatalogWarehouse


def _read(spark, path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType()),
                           T.StructField("chunk_no", T.LongType())])
    return read_csv(spark, path, schema, STRICT)


def test_resume_after_stop_and_unfinished_chunk(spark):
    # Made-up ids with a gap, so one chunk in the middle is empty.
    ids = list(range(100, 130)) + list(range(160, 190))
    df = spark.createDataFrame([(i, f"r{i}") for i in ids], "id long, v string")
    root = tempfile.mkdtemp()
    log = CatalogWarehouse(database=f"b_{uuid.uuid4().hex[:8]}", location=f"{root}/log")
    path = f"{root}/lake"
    assert backfill_in_chunks(df, "id", 10, path, log, "chunks", max_chunks=2) == 2
    # A run stopped while writing chunk 2: its folder holds partial rows, no bookmark.
    write_csv(df.where((F.col("id") >= 120) & (F.col("id") < 125)), f"{path}/chunk_no=2", STRICT)
    written = backfill_in_chunks(df, "id", 10, path, log, "chunks")
    assert written == 4
    back = _read(spark, path)
    got = sorted((r.id, r.chunk_no) for r in back.collect())
    assert got == sorted((i, (i - 100) // 10) for i in ids)
    assert backfill_in_chunks(df, "id", 10, path, log, "chunks") == 0
    done = sorted(r.chunk_no for r in log.read(spark, "chunks").where("chunk_no IS NOT NULL").collect())
    assert done == [0, 1, 2, 6, 7, 8]


def test_far_off_and_newly_added_smaller_ids(spark):
    # Made-up ids: one lies far from the others, and two smaller ones arrive between the runs.
    ids = [100, 105, 118, 131, 10**15]
    frame = lambda values: spark.createDataFrame([(i, f"r{i}") for i in values], "id long, v string")
    root = tempfile.mkdtemp()
    log = CatalogWarehouse(database=f"b_{uuid.uuid4().hex[:8]}", location=f"{root}/log")
    backfill_in_chunks(frame(ids), "id", 10, f"{root}/lake", log, "chunks", max_chunks=2)
    more = [73, 99, *ids]
    backfill_in_chunks(frame(more), "id", 10, f"{root}/lake", log, "chunks")
    got = sorted((r.id, r.chunk_no) for r in _read(spark, f"{root}/lake").collect())
    assert got == [(i, (i - 100) // 10) for i in more]


def test_large_ids_keep_their_chunk(spark):
    # Made-up ids so large that floating-point division would move them to the next chunk.
    first = 10**17
    ids = [first, first + 99_999, first + 100_000, first + 299_999, first - 1]
    df = spark.createDataFrame([(i, "r") for i in ids[:4]], "id long, v string")
    root = tempfile.mkdtemp()
    log = CatalogWarehouse(database=f"b_{uuid.uuid4().hex[:8]}", location=f"{root}/log")
    backfill_in_chunks(df, "id", 100_000, f"{root}/lake", log, "chunks")
    backfill_in_chunks(spark.createDataFrame([(ids[4], "r")], df.schema), "id", 100_000, f"{root}/lake", log, "chunks")
    got = sorted((r.id, r.chunk_no) for r in _read(spark, f"{root}/lake").collect())
    assert got == sorted((i, (i - first) // 100_000) for i in ids)


def test_many_chunks_take_few_passes(spark, monkeypatch):
    ids = [i for i in range(1000) if i // 10 % 7]                 # made-up ids with empty chunks in between
    df = spark.createDataFrame([(i, f"r{i}") for i in ids], "id long, v string").repartition(3)
    root = tempfile.mkdtemp()
    log = CatalogWarehouse(database=f"b_{uuid.uuid4().hex[:8]}", location=f"{root}/log")
    writes = []
    monkeypatch.setattr("tablesync.plans.lake_jobs.write_csv",
                        lambda *args, **kwargs: (writes.append(1), write_csv(*args, **kwargs)))
    assert backfill_in_chunks(df, "id", 10, f"{root}/lake", log, "chunks", max_chunks=40) == 40
    # A run stopped while writing two chunks at once: their folders hold partial rows, no bookmarks.
    for chunk in (50, 51):
        write_csv(df.where((F.col("id") >= chunk * 10 + 10) & (F.col("id") < chunk * 10 + 14)),
                  f"{root}/lake/chunk_no={chunk}", STRICT)
    left = len({i // 10 for i in ids}) - 40
    assert backfill_in_chunks(df, "id", 10, f"{root}/lake", log, "chunks") == left
    assert len(writes) <= 32
    assert sorted((r.id, r.chunk_no) for r in _read(spark, f"{root}/lake").collect()) == [(i, i // 10 - 1) for i in ids]
    done = [r.chunk_no for r in log.read(spark, "chunks").where("finished_at IS NOT NULL").collect()]
    assert sorted(done) == sorted({i // 10 - 1 for i in ids})
