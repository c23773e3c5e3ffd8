"""DuckDB reference queries for the change-log and incremental jobs."""

from __future__ import annotations

from tablesync.plans.replication_sql import masked_relation

VALID_CHANGES = (
    "valid AS (SELECT DISTINCT * FROM appointment_changes "
    "WHERE op IN ('I', 'U', 'D') AND appointment_id IS NOT NULL AND commit_ts IS NOT NULL)")

LATEST = ("latest AS (SELECT * FROM (SELECT *, row_number() OVER "
          "(PARTITION BY appointment_id ORDER BY lsn DESC) AS rn FROM valid) WHERE rn = 1)")

IMAGE = ("patient_id", "clinic_id", "practitioner_id", "scheduled_at", "status", "fee")


def _merged(valid_filter: str = "") -> str:
    cols = ", ".join(f"CASE WHEN l.op IS NULL THEN s.{c} ELSE l.{c} END AS {c}" for c in IMAGE)
    valid = VALID_CHANGES if not valid_filter else VALID_CHANGES.replace(
        "commit_ts IS NOT NULL)", f"commit_ts IS NOT NULL AND {valid_filter})")
    return (f"WITH {valid}, {LATEST}, merged AS (SELECT coalesce(s.appointment_id, "
            f"l.appointment_id) AS appointment_id, {cols}, CASE WHEN l.op IS NULL THEN "
            "s.updated_at ELSE l.commit_ts END AS updated_at FROM appointments s FULL OUTER JOIN "
            "latest l ON s.appointment_id = l.appointment_id WHERE l.op IS NULL OR l.op <> 'D')")


LOG_VERDICTS_SQL = (
    "SELECT lsn, count(*)::BIGINT AS copies, CASE "
    "WHEN any_value(op) IS NULL OR any_value(op) NOT IN ('I', 'U', 'D') THEN 'bad_op' "
    "WHEN any_value(appointment_id) IS NULL THEN 'null_key' "
    "WHEN any_value(commit_ts) IS NULL THEN 'null_commit_ts' ELSE 'valid' END AS verdict "
    "FROM appointment_changes GROUP BY lsn")

LATEST_CHANGE_SQL = (f"WITH {VALID_CHANGES}, {LATEST} "
                     "SELECT appointment_id, lsn, op, commit_ts, status FROM latest")

MERGED_APPOINTMENTS_SQL = _merged() + " SELECT * FROM merged"

APPOINTMENTS_AS_OF_SQL = (_merged("commit_ts <= TIMESTAMP '2025-06-30 23:59:59.999999'")
                          + " SELECT * FROM merged")

SNAPSHOT_CHANGES_SQL = _merged() + (
    " SELECT coalesce(o.appointment_id, n.appointment_id) AS appointment_id, CASE "
    "WHEN o.appointment_id IS NULL THEN 'inserted' WHEN n.appointment_id IS NULL THEN 'deleted' "
    "ELSE 'updated' END AS change_kind FROM appointments o FULL OUTER JOIN merged n "
    "ON o.appointment_id = n.appointment_id WHERE o.appointment_id IS NULL "
    "OR n.appointment_id IS NULL OR " + " OR ".join(
        f"o.{c} IS DISTINCT FROM n.{c}" for c in IMAGE))

STATUS_HISTORY_SQL = (
    f"WITH {VALID_CHANGES} SELECT appointment_id, (row_number() OVER w)::INTEGER AS version_no, "
    "lsn, status, op = 'D' AS is_deleted, commit_ts AS valid_from, lead(commit_ts) OVER w "
    "AS valid_to FROM valid WINDOW w AS (PARTITION BY appointment_id ORDER BY lsn)")

LATE_CHANGES_SQL = (
    f"WITH {VALID_CHANGES}, p AS (SELECT lsn, appointment_id, commit_ts, max(commit_ts) OVER "
    "(ORDER BY lsn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM valid) "
    "SELECT lsn, appointment_id, commit_ts, floor(date_diff('microsecond', commit_ts, prior_max)"
    " / 1000000.0)::BIGINT AS lateness_seconds FROM p WHERE commit_ts < prior_max")

LOG_SLICE_AFTER_60_PERCENT_SQL = (
    "WITH d AS (SELECT DISTINCT lsn FROM appointment_changes), "
    "r AS (SELECT lsn, row_number() OVER (ORDER BY lsn) AS rn, count(*) OVER () AS n FROM d), "
    "a AS (SELECT max(lsn) AS after FROM r WHERE rn <= greatest(1, (6 * n) // 10)) "
    "SELECT lsn, appointment_id, commit_ts FROM appointment_changes, a WHERE lsn > a.after")

LOOKBACK_SLICE_SQL = (
    "WITH b AS (SELECT max(cursor_hi) AS b FROM sync_runs WHERE table_name = "
    "'appointment_changes' AND status = 'succeeded'), "
    "h AS (SELECT max(commit_ts) AS hi FROM appointment_changes) "
    "SELECT DISTINCT lsn, appointment_id, commit_ts, coalesce(commit_ts <= b.b, false) "
    "AS already_held FROM appointment_changes, b, h WHERE commit_ts <= h.hi "
    "AND (b.b IS NULL OR commit_ts > b.b - INTERVAL 3 DAY)")

CURSORS = {"clinics": "updated_at", "practitioners": "updated_at",
           "patient_profiles": "updated_at", "patient_contacts": "updated_at",
           "appointments": "updated_at", "appointment_changes": "commit_ts"}

_CURSOR_ROWS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {c} AS c FROM {t}" for t, c in CURSORS.items())

PENDING_SINCE_BOOKMARK_SQL = (
    "WITH marks AS (SELECT table_name, max(CASE WHEN status = 'succeeded' THEN cursor_hi END) "
    f"AS bookmark FROM sync_runs GROUP BY table_name), cur AS ({_CURSOR_ROWS}) "
    "SELECT m.table_name, m.bookmark, coalesce(sum(CASE WHEN c IS NOT NULL AND (m.bookmark "
    "IS NULL OR c > m.bookmark) THEN 1 ELSE 0 END), 0)::BIGINT AS rows_pending, "
    "coalesce(sum(CASE WHEN cur.table_name IS NOT NULL AND c IS NULL THEN 1 ELSE 0 END), 0)"
    "::BIGINT AS rows_null_cursor FROM marks m LEFT JOIN cur ON cur.table_name = m.table_name "
    "GROUP BY m.table_name, m.bookmark")

RUN_AUDIT_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY started_at, "
    "run_id) AS seq FROM sync_runs), "
    "s AS (SELECT *, lag(cursor_hi) OVER (PARTITION BY table_name ORDER BY seq) AS prev_hi "
    "FROM r WHERE status = 'succeeded'), "
    "l AS (SELECT table_name, arg_max(run_id, seq) AS last_run, arg_max(cursor_hi, seq) AS "
    "bookmark, max(seq) AS last_seq FROM s GROUP BY table_name), "
    "g AS (SELECT table_name, sum(CASE WHEN cursor_lo IS NOT NULL AND prev_hi IS NOT NULL AND "
    "cursor_lo > prev_hi THEN 1 ELSE 0 END) AS gaps, sum(CASE WHEN cursor_lo IS NOT NULL AND "
    "prev_hi IS NOT NULL AND cursor_lo < prev_hi THEN 1 ELSE 0 END) AS overlaps FROM s "
    "GROUP BY table_name), "
    "f AS (SELECT r.table_name, count(*) AS fails FROM r JOIN l ON r.table_name = l.table_name "
    "WHERE r.seq > l.last_seq AND r.status IS DISTINCT FROM 'succeeded' GROUP BY r.table_name) "
    "SELECT t.table_name, l.last_run AS last_success_run, l.bookmark, "
    "CASE WHEN l.last_run IS NULL THEN NULL ELSE coalesce(f.fails, 0) END::BIGINT "
    "AS failures_since, CASE WHEN l.last_run IS NULL THEN NULL ELSE coalesce(g.gaps, 0) END"
    "::BIGINT AS gaps, CASE WHEN l.last_run IS NULL THEN NULL ELSE coalesce(g.overlaps, 0) END"
    "::BIGINT AS overlaps FROM (SELECT DISTINCT table_name FROM sync_runs) t "
    "LEFT JOIN l ON l.table_name = t.table_name LEFT JOIN g ON g.table_name = t.table_name "
    "LEFT JOIN f ON f.table_name = t.table_name")

FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, max({c}) AS max_cursor, floor(date_diff('microsecond', "
    f"max({c}), TIMESTAMP '2026-07-01 00:00:00') / 1000000.0)::BIGINT AS lag_seconds, "
    f"(count(*) - count({c}))::BIGINT AS null_cursor_rows FROM {t}" for t, c in CURSORS.items())

APPOINTMENTS_SINCE_2026_SQL = (
    "SELECT appointment_id, updated_at FROM appointments WHERE updated_at > TIMESTAMP "
    "'2026-01-01 00:00:00' AND updated_at <= (SELECT max(updated_at) FROM appointments)")

MASKED_CONTACTS_SINCE_BOOKMARK_SQL = (
    "WITH b AS (SELECT max(cursor_hi) AS b FROM sync_runs WHERE table_name = "
    "'patient_contacts' AND status = 'succeeded') "
    f"SELECT contact_id, updated_at, mobile, telephone FROM {masked_relation('patient_contacts')}"
    " m, b WHERE (b.b IS NULL OR updated_at > b.b) AND updated_at <= "
    "(SELECT max(updated_at) FROM patient_contacts)")
