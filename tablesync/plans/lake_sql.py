"""DuckDB reference queries for the lake-shaping jobs."""

from __future__ import annotations

from tablesync.plans.privacy_sql import email_count, phone_count

ROWS_PER_MONTH_SQL = ("SELECT strftime(scheduled_at, '%Y-%m') AS sched_month, "
                      "count(*)::BIGINT AS row_count FROM appointments GROUP BY 1")

CLINIC_EXPORT_SQL = (
    "SELECT clinic_id, count(*)::BIGINT AS row_count, sum(CASE WHEN notes IS NULL THEN 0 "
    f"ELSE {email_count('notes')} + {phone_count('notes')} END)::BIGINT AS redactions "
    "FROM appointments GROUP BY clinic_id")

CHUNKS_SQL = ("SELECT appointment_id, ((appointment_id - (SELECT min(appointment_id) FROM "
              "appointments)) // 100000)::BIGINT AS chunk_no FROM appointments")
