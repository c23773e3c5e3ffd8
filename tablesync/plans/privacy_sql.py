"""DuckDB reference queries for the privacy jobs.

DuckDB's regular expressions have no look-around, so the phone rule is
spelled out on the runs themselves: take every maximal run of digits,
spaces and ``- ( ) +``, strip leading characters other than digits, ``+``
and ``(`` and trailing non-digits, and count the digits that remain.
"""

from __future__ import annotations

from tablesync.functions.duckdb_sql import murmur3_sql
from tablesync.plans.quality_sql import ALL_COLUMNS
from tablesync.plans.replication_sql import lake_relation, masked_relation

EMAIL = "[A-Za-z0-9._%+\\-]+@[A-Za-z0-9.\\-]*\\.[A-Za-z0-9.\\-]*[A-Za-z0-9\\-]"
RUN = "[0-9 ()+\\-]+"
WS = "[ \\t\\n\\r\\f\\x0B]"


def _lead(r: str) -> str:
    return f"regexp_extract({r}, '^[ )\\-]*')"


def _rest(r: str) -> str:
    return f"substr({r}, length({_lead(r)}) + 1)"


def _core(r: str) -> str:
    return f"regexp_extract({_rest(r)}, '^.*[0-9]')"


def _is_phone(r: str) -> str:
    return f"(length(regexp_replace({_core(r)}, '[^0-9]', '', 'g')) BETWEEN 9 AND 15)"


def _fixed(r: str) -> str:
    trail = f"substr({_rest(r)}, length({_core(r)}) + 1)"
    return f"CASE WHEN {_is_phone(r)} THEN {_lead(r)} || '[phone]' || {trail} ELSE {r} END"


def no_email(text: str) -> str:
    return f"regexp_replace({text}, '{EMAIL}', '[email]', 'g')"


def email_count(text: str) -> str:
    return f"coalesce(len(regexp_extract_all({text}, '{EMAIL}')), 0)"


def phone_count(text: str) -> str:
    runs = f"regexp_extract_all({no_email(text)}, '{RUN}')"
    return f"coalesce(len(list_filter({runs}, lambda r: {_is_phone('r')})), 0)"


def redacted(text: str) -> str:
    t = no_email(text)
    parts = f"regexp_split_to_array({t}, '{RUN}')"
    runs = f"regexp_extract_all({t}, '{RUN}')"
    return (f"CASE WHEN {text} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"list_zip({parts}, list_concat(list_transform({runs}, lambda r: {_fixed('r')}), "
            f"[''])), lambda p: p[1] || coalesce(p[2], '')), '') END")


REDACTED_NOTES_SQL = (
    f"SELECT appointment_id, {redacted('notes')} AS notes_redacted, CASE WHEN notes IS NULL "
    f"THEN 0 ELSE {email_count('notes')} + {phone_count('notes')} END::INTEGER AS redactions "
    "FROM appointments")

NOTES_PII_PER_CLINIC_SQL = (
    f"WITH c AS (SELECT clinic_id, CASE WHEN notes IS NULL THEN 0 ELSE {email_count('notes')} "
    f"END AS e, CASE WHEN notes IS NULL THEN 0 ELSE {phone_count('notes')} END AS p "
    "FROM appointments) SELECT clinic_id, count(*)::BIGINT AS appointments_scanned, "
    "count(*) FILTER (WHERE e + p > 0)::BIGINT AS notes_with_pii, sum(p)::BIGINT AS phones, "
    "sum(e)::BIGINT AS emails FROM c GROUP BY clinic_id")

_MASKED = {("patient_contacts", "mobile"), ("patient_contacts", "telephone"),
           ("patient_profiles", "firstname"), ("patient_profiles", "lastname")}
_REPLICATED = ("clinics", "practitioners", "appointments", "patient_contacts", "patient_profiles")

PII_LIKE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c})::BIGINT AS non_null_values, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {phone_count(c)} > 0)::BIGINT AS phone_like, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '{EMAIL}'))::BIGINT AS email_like, "
    f"{'true' if (t, c) in _MASKED else 'false'} AS masked FROM {t}"
    for t in _REPLICATED for c, typ in ALL_COLUMNS[t] if typ == "STRING")

_GENERALIZED = (
    "WITH pc AS (SELECT patient_id, arg_min(postcode, contact_id) AS postcode FROM "
    "patient_contacts WHERE postcode IS NOT NULL GROUP BY patient_id), "
    "g AS (SELECT p.patient_id, CASE WHEN birth_date >= DATE '1901-01-01' AND birth_date < "
    "DATE '2026-07-01' THEN (floor(year(birth_date) / 10) * 10)::INTEGER END AS birth_decade, "
    f"CASE WHEN upper(regexp_replace(sex, '^{WS}+|{WS}+$', '', 'g')) IN ('F', 'M') THEN "
    f"upper(regexp_replace(sex, '^{WS}+|{WS}+$', '', 'g')) ELSE 'U' END AS sex_code, "
    f"nullif(regexp_extract(upper(regexp_replace(pc.postcode, '^{WS}+|{WS}+$', '', 'g')), "
    "'^[A-Z]+'), '') AS postcode_area, home_clinic_id FROM patient_profiles p "
    "LEFT JOIN pc ON pc.patient_id = p.patient_id)")

GENERALIZED_PATIENTS_SQL = _GENERALIZED + " SELECT * FROM g"

SMALL_GROUPS_SQL = (_GENERALIZED + " SELECT birth_decade, sex_code, postcode_area, "
                    "home_clinic_id, count(*)::BIGINT AS patients FROM g GROUP BY ALL "
                    "HAVING count(*) < 5")

_PRIVATE = (("patient_contacts", "mobile"), ("patient_contacts", "telephone"),
            ("patient_profiles", "firstname"), ("patient_profiles", "lastname"))

HASH_COLLISIONS_SQL = (
    "WITH v AS (" + " UNION ALL ".join(
        f"SELECT DISTINCT '{t}.{c}' AS column_name, {c} AS value FROM {t} WHERE {c} IS NOT NULL"
        for t, c in _PRIVATE) + ") "
    f"SELECT column_name, h AS masked, count(*)::BIGINT AS clear_values FROM "
    f"{murmur3_sql('v', ['column_name', 'value'], 'value', 'h')} GROUP BY ALL "
    "HAVING count(*) >= 2")


def _cells(table: str, sink: str) -> str:
    rel = lake_relation(table, masked=True) if sink == "lake" else masked_relation(table)
    cols = ", ".join(f"{c}::VARCHAR" for c, _ in ALL_COLUMNS[table])
    return (f"SELECT '{table}' AS table_name, '{sink}' AS sink, unnest([{cols}]) AS text "
            f"FROM {rel}")


LEAKED_CELLS_SQL = (
    "WITH cells AS (" + " UNION ALL ".join(
        _cells(t, s) for t in ("patient_contacts", "patient_profiles")
        for s in ("lake", "warehouse")) + "), "
    "clear AS (" + " UNION ALL ".join(
        f"SELECT DISTINCT '{t}' AS table_name, '{t}.{c}' AS column_name, {c} AS text FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} <> ''" for t, c in _PRIVATE) + "), "
    "expected AS (" + " UNION ALL ".join(
        f"SELECT '{t}.{c}' AS column_name, '{s}' AS sink" for t, c in _PRIVATE
        for s in ("lake", "warehouse")) + "), "
    "hits AS (SELECT clear.column_name, cells.sink, count(*) AS n FROM cells JOIN clear ON "
    "cells.table_name = clear.table_name AND cells.text = clear.text GROUP BY ALL) "
    "SELECT e.column_name, e.sink, coalesce(h.n, 0)::BIGINT AS leaked_cells FROM expected e "
    "LEFT JOIN hits h ON h.column_name = e.column_name AND h.sink = e.sink")

HOUSEHOLDS_SQL = (
    "WITH RECURSIVE links AS (SELECT patient_id, 'm:' || mobile AS link FROM patient_contacts "
    "WHERE mobile IS NOT NULL AND mobile <> '' UNION SELECT patient_id, 'e:' || "
    "lower(trim(email)) FROM patient_contacts WHERE email IS NOT NULL), "
    "edges AS (SELECT DISTINCT a.patient_id AS a, b.patient_id AS b FROM links a JOIN links b "
    "ON a.link = b.link), "
    "reach(a, b) AS (SELECT patient_id, patient_id FROM patient_contacts UNION "
    "SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a), "
    "comp AS (SELECT a AS patient_id, min(b) AS cluster_id FROM reach GROUP BY a) "
    "SELECT patient_id, cluster_id, (count(*) OVER (PARTITION BY cluster_id))::BIGINT "
    "AS cluster_size FROM comp")

_EVENTS = (("patient_profiles", "patient_id", "updated_at"),
           ("patient_contacts", "contact_id", "updated_at"),
           ("appointments", "appointment_id", "scheduled_at"),
           ("appointment_changes", "lsn", "commit_ts"))

SUBJECT_RECORDS_SQL = (
    "WITH p AS (SELECT min(patient_id) AS pid FROM patient_profiles) " + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {k} AS row_id, {e} AS event_ts FROM {t}, p "
        f"WHERE patient_id = p.pid" for t, k, e in _EVENTS))

ERASURE_REPORT_SQL = (
    "WITH p AS (SELECT min(patient_id) AS pid FROM patient_profiles) " + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{s}' AS sink, count(*)::BIGINT AS rows_removed, "
        f"0::BIGINT AS rows_left FROM {t}, p WHERE patient_id = p.pid"
        for t, _, _ in _EVENTS for s in ("lake", "warehouse")))
