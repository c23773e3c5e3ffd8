"""Jobs whose output is not fixed: volume anomalies and windows with a lateness allowance."""

from __future__ import annotations

import datetime as dt
import tempfile


from tablesync.plans.lake_jobs import flag_volume_anomalies


def test_spike_and_drop_are_flagged(spark):
    start = dt.date(2025, 1, 1)
    # Made-up daily counts: a steady clinic with a spike on day 40 and a silent day 50.
    rows = []
    for i in range(60):
        n = 10 + (i % 3)
        if i == 40:
            n = 80
        if i == 50:
            continue
        rows.append(("appointment_changes", 1007, start + dt.timedelta(days=i), n))
    vol = spark.createDataFrame(rows, "table_name string, clinic_id long, day date, changes long")
    flagged = {r.day: r for r in flag_volume_anomalies(vol).collect()}
    assert flagged[start + dt.timedelta(days=40)].is_anomaly
    assert flagged[start + dt.timedelta(days=50)].changes == 0
    assert flagged[start + dt.timedelta(days=50)].is_anomaly
    assert not flagged[start + dt.timedelta(days=30)].is_anomaly
    assert not flagged[start + dt.timedelta(days=5)].is_anomaly


def _entries(spark, rows):
    # Made-up change-log entries for the test.
    return spark.createDataFrame(rows, "lsn long, op string, appointment_id long, "
                                       "commit_ts timestamp_ntz")
