"""Incremental pulls, bookmarks and change-log merges."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tablesync.operators import changes as ch
from tablesync.plans.change_jobs import lookback_extract, pull_log, restart_from_bookmark
from tablesync.plans.clinic_db import RunArea
from tablesync.plans.incremental import deliver_increment, pull_increment, run_increment
from tablesync.sinks.bookmarks import RunLog
from tablesync.sinks.catalog import lake_tables
from tablesync.sinks.lake import STRICT, read_csv
from tablesync.sinks.warehouse import CatalogWarehouse
from tablesync.sources.tables import range_predicates


def _wh():
    return CatalogWarehouse(database=f"inc_{uuid.uuid4().hex[:8]}",
                            location=tempfile.mkdtemp(prefix="inc-"))


def _lake():
    return lake_tables(f"lake_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="lake-"))


def _events(spark, n=500):
    base = dt.datetime(2025, 1, 1)
    rows = [(i, None if i % 50 == 0 else base + dt.timedelta(hours=i)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, updated_at timestamp_ntz")


def test_successive_increments_add_up(spark):
    df = _events(spark)
    wh, lake = _wh(), _lake()
    cuts = [None, dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 12), dt.datetime(2025, 2, 1)]
    ids = []
    for lo, hi in zip(cuts, cuts[1:]):
        inc = pull_increment(df, "updated_at", lo, hi=hi)
        deliver_increment(spark, inc, "events", "updated_at", lake, wh)
        ids += [r.id for r in inc.rows.collect()]
    want = [r.id for r in df.where(F.col("updated_at") <= F.lit(cuts[-1])).collect()]
    assert sorted(ids) == sorted(want)
    assert sorted(r.id for r in wh.read(spark, "events").collect()) == sorted(want)


def test_rerun_of_a_range_leaves_no_duplicates(spark):
    df = _events(spark)
    wh, lake = _wh(), _lake()
    inc = pull_increment(df, "updated_at", dt.datetime(2025, 1, 3))
    for _ in range(2):
        deliver_increment(spark, inc, "events", "updated_at", lake, wh)
    got = [r.id for r in wh.read(spark, "events").collect()]
    assert len(got) == len(set(got)) == inc.count


def test_bookmark_only_after_both_sinks(spark):
    class Broken(CatalogWarehouse):
        def replace(self, df, table):
            if table == "events":
                raise OSError("load failed")
            super().replace(df, table)

    df = _events(spark)
    wh = Broken(database=f"b_{uuid.uuid4().hex[:8]}", location=tempfile.mkdtemp())
    runs = RunLog(wh)
    with pytest.raises(OSError):
        run_increment(spark, df, "events", "updated_at", None, _lake(), wh, runs)
    assert runs.bookmark(spark, "events") is None
    assert [r.status for r in runs.runs(spark).collect()] == ["failed"]


def test_a_failed_range_is_repeated_before_new_rows(spark):
    class Flaky(CatalogWarehouse):
        def replace(self, df, table):
            if table == "events" and not up:
                raise OSError("load failed")
            super().replace(df, table)

    up, lake = [], _lake()
    wh = Flaky(database=f"f_{uuid.uuid4().hex[:8]}", location=tempfile.mkdtemp())
    runs, df = RunLog(wh), _events(spark)
    with pytest.raises(OSError):
        run_increment(spark, df.where("id < 300"), "events", "updated_at", None, lake, wh, runs)
    up.append(True)
    run_increment(spark, df, "events", "updated_at", None, lake, wh, runs)
    want = sorted(r.id for r in df.where("updated_at IS NOT NULL").collect())
    assert sorted(r.id for r in lake.read(spark, "events").collect()) == want
    assert sorted(r.id for r in wh.read(spark, "events").collect()) == want


def test_an_updated_row_replaces_its_earlier_copy(spark):
    wh, lake = _wh(), _lake()
    runs, day = RunLog(wh), lambda n: dt.datetime(2025, 1, n)
    frame = lambda rows: spark.createDataFrame(rows, "id long, updated_at timestamp_ntz, v string")
    run_increment(spark, frame([(1, day(1), "a"), (2, day(2), "b"), (3, day(2), "c")]), "t", "updated_at", None,
                  lake, wh, runs, key="id")
    later = frame([(1, day(5), "A"), (2, day(2), "b"), (3, day(2), "c"), (4, day(6), "d")])
    run_increment(spark, later, "t", "updated_at", day(2), lake, wh, runs, key="id")
    for sink in (lake, wh):
        assert sorted(tuple(r) for r in sink.read(spark, "t").collect()) == sorted(tuple(r) for r in later.collect())


def test_a_retry_repeats_the_saved_range_after_its_newest_row_was_deleted(spark):
    class Flaky(CatalogWarehouse):
        def replace_range(self, *rest):
            if not up:
                raise OSError("load failed")
            super().replace_range(*rest)

    up, lake = [], _lake()
    wh = Flaky(database=f"d_{uuid.uuid4().hex[:8]}", location=tempfile.mkdtemp())
    runs, df = RunLog(wh), _events(spark)
    first = dt.datetime(2025, 1, 10)
    run_increment(spark, df.where(F.col("updated_at") <= F.lit(str(first)).cast("timestamp_ntz")), "events",
                  "updated_at", None, lake, wh, runs, key="id")
    after = runs.bookmark(spark, "events")
    with pytest.raises(OSError):
        run_increment(spark, df, "events", "updated_at", after, lake, wh, runs, key="id")
    up.append(True)
    left = df.where("id < 480")
    run_increment(spark, left, "events", "updated_at", after, lake, wh, runs, key="id")
    want = sorted(r.id for r in left.where("updated_at IS NOT NULL").collect())
    for sink in (lake, wh):
        assert sorted(r.id for r in sink.read(spark, "events").collect()) == want


def test_a_cut_short_log_pull_is_repeated_and_continued(spark):
    class Flaky(CatalogWarehouse):
        def replace_range(self, table, *rest):
            if not up:
                raise OSError("load failed")
            super().replace_range(table, *rest)

    # Made-up log positions for the test; position 40 is held twice.
    log = spark.range(100).selectExpr("id AS lsn").union(spark.range(40, 41))
    up, root = [], tempfile.mkdtemp()
    area = RunArea(root, f"{root}/lake", Flaky(f"p_{uuid.uuid4().hex[:8]}", f"{root}/wh"))
    with pytest.raises(OSError):
        pull_log(spark, log.where("lsn < 50"), "log", area, after=9)
    up.append(True)
    for _ in range(2):
        pull_log(spark, log, "log", area, after=9)
    want = sorted([*range(10, 100), 40])
    assert sorted(r.lsn for r in area.warehouse.read(spark, "log").collect()) == want
    stored = read_csv(spark, f"{area.lake}/log/*", log.schema, STRICT)
    assert sorted(r.lsn for r in stored.collect()) == want


def _new_warehouse(spark, before):
    new = {d.name for d in spark.catalog.listDatabases()} - before
    (name,) = {name for name in new if not name.endswith(("__parts", "_lake"))}
    return name


def test_lookback_merges_into_a_filled_sink(spark, small_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    slice_ = lookback_extract(spark, small_dir)
    held = spark.table(f"{_new_warehouse(spark, before)}.appointment_changes")
    log = spark.read.parquet(f"{small_dir}/appointment_changes.parquet").where("commit_ts IS NOT NULL")
    assert sorted(r.lsn for r in held.collect()) == sorted(r.lsn for r in log.select("lsn").distinct().collect())
    assert 0 < slice_.count() < held.count()


def test_restart_delivers_what_is_pending(spark, small_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    report = restart_from_bookmark(spark, small_dir).collect()
    name = _new_warehouse(spark, before)
    for row in report:
        if row.rows_pending:
            assert spark.table(f"{name}.{row.table_name}").count() == row.rows_pending
    runs = spark.table(f"{name}.sync_runs")
    earlier = spark.read.parquet(f"{small_dir}/sync_runs.parquet").count()
    pending = sum(1 for row in report if row.rows_pending)
    assert runs.where("status = 'succeeded'").orderBy(F.desc("run_id")).limit(pending).count() == pending > 0
    assert runs.count() >= earlier + pending


def test_run_times_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        runs = RunLog(_wh())
        runs.finish(spark, runs.start(spark, "events", "updated_at", None, None), "succeeded", 1)
        row = runs.runs(spark).first()
        assert row.started_at <= row.finished_at < row.started_at + dt.timedelta(minutes=5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _log(spark):
    ts = dt.datetime(2025, 1, 1)
    rows = [  # lsn, op, id, commit_ts, status -- made-up change entries for the test
        (1, "I", 10, ts, "booked"), (2, "U", 10, ts + dt.timedelta(hours=2), "completed"),
        (3, "U", 10, ts + dt.timedelta(hours=1), "cancelled"),  # late commit, larger lsn
        (3, "U", 10, ts + dt.timedelta(hours=1), "cancelled"),  # replay
        (4, "D", 11, ts, None), (5, "u", 12, ts, "x"), (6, "I", None, ts, "booked"),
        (7, "I", 13, None, "booked"), (8, "U", 99, ts, "booked")]
    return spark.createDataFrame(rows, "lsn long, op string, appointment_id long, "
                                       "commit_ts timestamp_ntz, status string") \
        .select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("patient_id", "long"), ("clinic_id", "long"), ("practitioner_id", "long"),
            ("scheduled_at", "timestamp_ntz"), ("fee", "decimal(10,2)"))])


def test_log_validation_and_latest_by_position(spark):
    log = _log(spark)
    v = {r.lsn: (r.copies, r.verdict) for r in ch.validate_log(log).collect()}
    assert v[3] == (2, "valid") and v[5][1] == "bad_op" and v[6][1] == "null_key"
    assert v[7][1] == "null_commit_ts"
    latest = {r.appointment_id: r.lsn for r in ch.latest_changes(ch.valid_changes(log)).collect()}
    assert latest == {10: 3, 11: 4, 99: 8}


def test_merge_is_idempotent(spark):
    log = _log(spark)
    snap = spark.createDataFrame(
        [(10, None, None, None, None, "booked", None, dt.datetime(2024, 1, 1)),
         (11, None, None, None, None, "booked", None, dt.datetime(2024, 1, 1)),
         (12, None, None, None, None, "booked", None, dt.datetime(2024, 1, 1))],
        "appointment_id long, patient_id long, clinic_id long, practitioner_id long, "
        "scheduled_at timestamp_ntz, status string, fee decimal(10,2), "
        "updated_at timestamp_ntz")
    once = ch.merge_log(snap, log)
    twice = ch.merge_log(once, log)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.appointment_id: r.status for r in once.collect()} == {
        10: "cancelled", 12: "booked", 99: "booked"}


def test_range_predicates_cover_everything():
    preds = range_predicates("id", (10, 20, 30))
    assert preds[0].endswith("IS NULL") and len(preds) == 4
    assert preds[-1] == '"id" >= 30'


def test_range_filter_reaches_the_scan(spark, small_dir, capsys):
    from tablesync.operators.masking import apply_policy
    from tablesync.plans.clinic_db import load, mask_policy
    from tablesync.plans.incremental import in_range
    df = load(spark, small_dir, "patient_contacts")
    inc = apply_policy(in_range(df, "updated_at", dt.datetime(2026, 1, 1),
                                dt.datetime(2026, 7, 1)), mask_policy("patient_contacts"))
    inc.explain()
    plan = capsys.readouterr().out
    assert "GreaterThan(updated_at" in plan and "LessThanOrEqual(updated_at" in plan
