"""Results do not depend on the session time zone (timestamps are wall-clock NTZ)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablesync.functions.timeutil import literal, wall_time_as_instant
from tablesync.plans import change_jobs as cj
from tablesync.plans import change_sql as csql
from tests.compare import assert_same_rows
from tests.conftest import run_duckdb


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("job,sql", [
    (cj.incremental_extract, csql.APPOINTMENTS_SINCE_2026_SQL),
    (cj.source_freshness_report, csql.FRESHNESS_SQL),
    (cj.lookback_extract, csql.LOOKBACK_SLICE_SQL),
    (cj.snapshot_as_of, csql.APPOINTMENTS_AS_OF_SQL),
])
def test_jobs_match_reference_in_another_zone(new_york, small_dir, job, sql):
    cols, rows = run_duckdb(small_dir, sql)
    assert_same_rows(job(new_york, small_dir), cols, rows)


def test_wall_time_survives_a_daylight_saving_gap(new_york):
    gap = dt.datetime(2025, 3, 9, 2, 30)  # does not exist as local time in New York
    df = new_york.createDataFrame([(gap,)], "ts timestamp_ntz")
    row = df.select(literal(gap).alias("lit"),
                    F.unix_micros(wall_time_as_instant(F.col("ts"))).alias("micros")).first()
    assert row.lit == gap
    assert row.micros == int((gap - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
