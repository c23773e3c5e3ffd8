"""DuckDB reference queries for the data-quality jobs."""

from __future__ import annotations

from tablesync.plans.replication_sql import TABLE_COLUMNS

# Columns of every profiled table, in source order, with a coarse type tag.
ALL_COLUMNS = dict(TABLE_COLUMNS)
ALL_COLUMNS["appointment_changes"] = [
    ("lsn", "BIGINT"), ("op", "STRING"), ("appointment_id", "BIGINT"),
    ("commit_ts", "TIMESTAMP"), ("patient_id", "BIGINT"), ("clinic_id", "BIGINT"),
    ("practitioner_id", "BIGINT"), ("scheduled_at", "TIMESTAMP"), ("status", "STRING"),
    ("fee", "DECIMAL")]
ALL_COLUMNS["sync_runs"] = [
    ("run_id", "BIGINT"), ("table_name", "STRING"), ("cursor_column", "STRING"),
    ("started_at", "TIMESTAMP"), ("finished_at", "TIMESTAMP"), ("status", "STRING"),
    ("cursor_lo", "TIMESTAMP"), ("cursor_hi", "TIMESTAMP"), ("rows_read", "BIGINT")]

PROFILED = ("clinics", "practitioners", "patient_profiles", "patient_contacts", "appointments",
            "appointment_changes", "sync_runs")

WS = "[ \\t\\n\\r\\f\\x0B]"

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS row_count, "
    f"(count(*) - count({c}))::BIGINT AS null_count, count(DISTINCT {c})::BIGINT AS "
    f"distinct_count, min({c})::VARCHAR AS min_value, max({c})::VARCHAR AS max_value FROM {t}"
    for t in PROFILED for c, _ in ALL_COLUMNS[t])

_KEY_COLUMNS = (("clinics", "clinic_id"), ("practitioners", "practitioner_id"),
                ("practitioners", "licence_no"), ("patient_profiles", "patient_id"),
                ("patient_profiles", "mrn"), ("patient_contacts", "contact_id"),
                ("appointments", "appointment_id"), ("appointment_changes", "lsn"))

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS duplicate_keys, "
    f"coalesce(sum(n - 1), 0)::BIGINT AS extra_rows FROM (SELECT {c}, count(*) AS n FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)" for t, c in _KEY_COLUMNS)

_RELATIONS = (
    ("appointments", "patient_id", "patient_profiles", "patient_id"),
    ("patient_contacts", "patient_id", "patient_profiles", "patient_id"),
    ("appointment_changes", "patient_id", "patient_profiles", "patient_id"),
    ("appointments", "clinic_id", "clinics", "clinic_id"),
    ("practitioners", "clinic_id", "clinics", "clinic_id"),
    ("patient_profiles", "home_clinic_id", "clinics", "clinic_id"),
    ("appointment_changes", "clinic_id", "clinics", "clinic_id"),
    ("appointments", "practitioner_id", "practitioners", "practitioner_id"),
    ("appointment_changes", "practitioner_id", "practitioners", "practitioner_id"),
    ("appointment_changes", "appointment_id", "appointments", "appointment_id"),
)

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent, count(*)::BIGINT AS checked_rows, "
    f"count(*) FILTER (WHERE p.k IS NULL)::BIGINT AS orphan_rows, "
    f"count(DISTINCT CASE WHEN p.k IS NULL THEN c.{cc} END)::BIGINT AS orphan_keys "
    f"FROM {ct} c LEFT JOIN (SELECT DISTINCT {pc} AS k FROM {pt}) p ON c.{cc} = p.k "
    f"WHERE c.{cc} IS NOT NULL" for ct, cc, pt, pc in _RELATIONS)

_CODES = (("clinics", "city"), ("practitioners", "specialty"), ("patient_profiles", "sex"),
          ("appointments", "status"), ("appointment_changes", "status"))

CODE_VARIANTS_SQL = (
    "WITH v AS (" + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t} "
        f"WHERE {c} IS NOT NULL" for t, c in _CODES) + ") "
    f"SELECT table_name, column_name, lower(regexp_replace(value, '^{WS}+|{WS}+$', '', 'g')) "
    "AS canonical, count(DISTINCT value)::BIGINT AS variants, count(*)::BIGINT AS row_count "
    "FROM v GROUP BY ALL HAVING count(DISTINCT value) >= 2")

NULLS_PER_CREATED_DAY_SQL = (
    "SELECT created_at::DATE AS created_day, count(*)::BIGINT AS row_count, "
    "count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS null_patient, "
    "count(*) FILTER (WHERE practitioner_id IS NULL)::BIGINT AS null_practitioner, "
    "count(*) FILTER (WHERE fee IS NULL)::BIGINT AS null_fee, "
    "count(*) FILTER (WHERE updated_at IS NULL)::BIGINT AS null_updated_at "
    "FROM appointments GROUP BY 1")

DATE_CHECKS_SQL = (
    "SELECT 'patient_profiles' AS table_name, 'birth_placeholder' AS check_name, "
    "count(*) FILTER (WHERE birth_date = DATE '1900-01-01')::BIGINT AS row_count "
    "FROM patient_profiles UNION ALL "
    "SELECT 'patient_profiles', 'birth_future', "
    "count(*) FILTER (WHERE birth_date >= DATE '2026-07-01') FROM patient_profiles UNION ALL "
    "SELECT 'patient_profiles', 'updated_before_created', "
    "count(*) FILTER (WHERE updated_at < created_at) FROM patient_profiles UNION ALL "
    "SELECT 'appointments', 'updated_before_created', "
    "count(*) FILTER (WHERE updated_at < created_at) FROM appointments UNION ALL "
    "SELECT 'appointments', 'scheduled_off_grid', count(*) FILTER (WHERE minute(scheduled_at) "
    "% 5 <> 0 OR microsecond(scheduled_at) <> 0) FROM appointments UNION ALL "
    "SELECT 'appointments', 'created_after_scheduled', "
    "count(*) FILTER (WHERE created_at > scheduled_at) FROM appointments")

APPOINTMENT_VERDICTS_SQL = (
    "SELECT appointment_id, CASE WHEN patient_id IS NULL THEN 'null_patient' "
    f"WHEN coalesce(replace(lower(regexp_replace(status, '^{WS}+|{WS}+$', '', 'g')), '-', '_') "
    "IN ('booked', 'completed', 'cancelled', 'no_show'), false) = false THEN 'bad_status' "
    "WHEN updated_at < created_at THEN 'updated_before_created' ELSE 'valid' END AS verdict "
    "FROM appointments")

_REPLICATED = ("clinics", "practitioners", "appointments", "patient_contacts", "patient_profiles")

CSV_CHANGES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE "
    + (f"regexp_matches({c}, '^[ \\t\\r\\n]|[ \\t\\r\\n]$') OR {c} = ''" if typ == "STRING"
       else f"microsecond({c}) % 1000 <> 0")
    + f")::BIGINT AS changed_rows, count(*)::BIGINT AS total_rows FROM {t}"
    for t in _REPLICATED for c, typ in ALL_COLUMNS[t] if typ in ("STRING", "TIMESTAMP"))

SOURCE_SCHEMAS_SQL = (
    "SELECT table_name, ordinal_position::INTEGER AS ordinal, column_name, CASE data_type "
    "WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' "
    "WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' "
    "THEN 'boolean' ELSE lower(data_type) END AS data_type, is_nullable = 'YES' AS nullable "
    "FROM information_schema.columns WHERE table_name IN ("
    + ", ".join(f"'{t}'" for t in PROFILED) + ")")

_CONTACT_GROUPS = (
    "g AS (SELECT patient_id, mobile, telephone, email, postcode, is_primary, updated_at, "
    "min(contact_id) AS contact_id, count(*) - 1 AS duplicates FROM patient_contacts "
    "GROUP BY ALL)")

PRIMARY_CONTACT_PROBLEMS_SQL = (
    f"WITH {_CONTACT_GROUPS}, per AS (SELECT patient_id, count(*) AS contacts, "
    "count(*) FILTER (WHERE is_primary) AS primaries FROM g GROUP BY patient_id) "
    "SELECT p.patient_id, coalesce(per.contacts, 0)::BIGINT AS contacts, "
    "coalesce(per.primaries, 0)::BIGINT AS primaries FROM patient_profiles p "
    "LEFT JOIN per ON per.patient_id = p.patient_id WHERE coalesce(per.primaries, 0) <> 1")

CONTACT_GROUPS_SQL = (f"WITH {_CONTACT_GROUPS} SELECT contact_id, duplicates::BIGINT AS "
                      "duplicates FROM g")

RECONCILED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{s}' AS sink, count(*)::BIGINT AS source_rows, "
    f"count(*)::BIGINT AS sink_rows, 0::BIGINT AS missing_keys, 0::BIGINT AS extra_keys, "
    f"true AS ok FROM {t}" for t in _REPLICATED for s in ("lake", "warehouse"))

