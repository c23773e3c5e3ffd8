"""Approximate and sampled jobs against their stated error bounds."""

from __future__ import annotations

import math

import duckdb

from tablesync.plans import lake_jobs as lj
from tablesync.plans import privacy_jobs as pj
from tablesync.plans import quality_jobs as qj
from tablesync.plans import replication_jobs as rep


def test_approx_profile_within_bounds(spark, mid_dir):
    got = {(r.table_name, r.column_name): r for r in qj.approx_column_profile(spark, mid_dir)
           .collect()}
    exact = {(r.table_name, r.column_name): r for r in qj.column_profile(spark, mid_dir).collect()}
    for k, r in got.items():
        e = exact[k]
        assert r.row_count == e.row_count and r.null_count == e.null_count
        if e.distinct_count <= 1000:
            assert r.approx_distinct == e.distinct_count, k
        else:
            assert abs(r.approx_distinct - e.distinct_count) <= 0.05 * e.distinct_count, k


def test_fee_quantiles_rank_error(spark, mid_dir):
    got = pj.fee_quantiles_approx(spark, mid_dir).collect()
    con = duckdb.connect()
    for r in got:
        fees = sorted(x[0] for x in con.execute(
            f"SELECT fee FROM '{mid_dir}/appointments.parquet' WHERE clinic_id = {r.clinic_id} "
            "AND fee IS NOT NULL").fetchall())
        n = len(fees)
        assert r.fee_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, f in enumerate(fees) if f == v]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n + 1e-9


def test_partition_bounds_balanced_and_exact(spark, mid_dir):
    rows = sorted(lj.scan_partition_bounds(spark, mid_dir).collect())
    total = sum(r.row_count for r in rows)
    con = duckdb.connect()
    assert total == con.execute(f"SELECT count(*) FROM '{mid_dir}/appointments.parquet'"
                                ).fetchall()[0][0]
    assert rows[0].lower_id is None and rows[-1].upper_id is None
    for a, b in zip(rows, rows[1:]):
        assert a.upper_id == b.lower_id
    for r in rows:
        assert 0.9 * total / len(rows) <= r.row_count <= 1.1 * total / len(rows)


def test_sample_is_repeatable_and_real(spark, mid_dir):
    a = sorted(pj.sample_spot_check(spark, mid_dir, 0.2, seed=5).collect())
    b = sorted(pj.sample_spot_check(spark, mid_dir, 0.2, seed=5).collect())
    assert a == b
    masked = {r.contact_id: r for r in rep.mask_phones(spark, mid_dir).collect()}
    n = len(masked)
    assert abs(len(a) - n * 0.2) <= 5 * math.sqrt(n * 0.2 * 0.8)
    for r in a:
        m = masked[r.contact_id]
        assert (r.mobile, r.telephone) == (m.mobile, m.telephone)
