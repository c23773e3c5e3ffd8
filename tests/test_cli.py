"""The command-line entry lists the jobs and runs one."""

from __future__ import annotations

import tempfile

from tablesync.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    assert {"full_refresh", "cdc_merge_appointments", "column_profile",
            "redact_free_text", "chunked_backfill"} <= set(jobs)


def test_run_one_job_to_parquet(spark, small_dir):
    out = tempfile.mkdtemp() + "/out"
    main(["hash_value", small_dir, "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(
        f"{small_dir}/patient_profiles.parquet").count()
