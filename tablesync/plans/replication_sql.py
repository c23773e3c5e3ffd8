"""DuckDB reference queries for the replication jobs.

Each constant states, over the source tables registered as views under their
own names, what the job of the same purpose must return.  The lake's parity
CSV profile is modelled explicitly: strings lose leading and trailing
characters up to U+0020, a string left empty reads back as NULL, and
timestamps are cut to milliseconds.
"""

from __future__ import annotations

from tablesync.functions.duckdb_sql import murmur3_sql

# Column names and types of the replicated tables, in source order.
TABLE_COLUMNS = {
    "clinics": [("clinic_id", "BIGINT"), ("clinic_code", "STRING"), ("clinic_name", "STRING"),
                ("city", "STRING"), ("phone", "STRING"), ("opened_on", "DATE"),
                ("is_active", "BOOLEAN"), ("updated_at", "TIMESTAMP")],
    "practitioners": [("practitioner_id", "BIGINT"), ("clinic_id", "BIGINT"),
                      ("display_name", "STRING"), ("specialty", "STRING"),
                      ("licence_no", "STRING"), ("hired_on", "DATE"), ("updated_at", "TIMESTAMP")],
    "appointments": [("appointment_id", "BIGINT"), ("patient_id", "BIGINT"),
                     ("clinic_id", "BIGINT"), ("practitioner_id", "BIGINT"),
                     ("scheduled_at", "TIMESTAMP"), ("duration_min", "INT"), ("status", "STRING"),
                     ("fee", "DECIMAL"), ("notes", "STRING"), ("created_at", "TIMESTAMP"),
                     ("updated_at", "TIMESTAMP")],
    "patient_contacts": [("contact_id", "BIGINT"), ("patient_id", "BIGINT"),
                         ("mobile", "STRING"), ("telephone", "STRING"), ("email", "STRING"),
                         ("postcode", "STRING"), ("is_primary", "BOOLEAN"),
                         ("updated_at", "TIMESTAMP")],
    "patient_profiles": [("patient_id", "BIGINT"), ("mrn", "STRING"), ("firstname", "STRING"),
                         ("lastname", "STRING"), ("birth_date", "DATE"), ("sex", "STRING"),
                         ("home_clinic_id", "BIGINT"), ("created_at", "TIMESTAMP"),
                         ("updated_at", "TIMESTAMP")],
}
KEY = {"clinics": "clinic_id", "practitioners": "practitioner_id",
       "appointments": "appointment_id", "patient_contacts": "contact_id",
       "patient_profiles": "patient_id"}
MASKED = {"patient_contacts": ("mobile", "telephone"),
          "patient_profiles": ("firstname", "lastname")}


def parity_string(expr: str) -> str:
    return f"NULLIF(regexp_replace({expr}, '^[\\x01-\\x20]+|[\\x01-\\x20]+$', '', 'g'), '')"


def parity_value(col: str, typ: str) -> str:
    if typ == "STRING":
        return parity_string(col)
    if typ == "TIMESTAMP":
        return f"date_trunc('millisecond', {col})"
    return col


def masked_relation(table: str) -> str:
    """The table with its personal columns replaced by their hashes (as a subquery)."""
    a, b = MASKED[table]
    names = [c for c, _ in TABLE_COLUMNS[table]]
    first = murmur3_sql(table, names, a, "_ha")
    both = murmur3_sql(first, names + ["_ha"], b, "_hb")
    cols = ", ".join("_ha AS " + c if c == a else "_hb AS " + c if c == b else c for c in names)
    return f"(SELECT {cols} FROM {both})"


def lake_relation(table: str, masked: bool = False) -> str:
    rel = masked_relation(table) if masked else table
    cols = []
    for c, t in TABLE_COLUMNS[table]:
        if masked and c in MASKED[table]:
            cols.append(c)
        else:
            cols.append(f"{parity_value(c, t)} AS {c}")
    return f"(SELECT {', '.join(cols)} FROM {rel})"


def _summary(table: str, sink: str, rel: str) -> str:
    cols = TABLE_COLUMNS[table]
    nulls = " + ".join(f"count(*) - count({c})" for c, _ in cols)
    chars = " + ".join(f"coalesce(sum(length({c})), 0)" for c, t in cols if t == "STRING") or "0"
    return (f"SELECT '{table}' AS table_name, '{sink}' AS sink, count(*)::BIGINT AS row_count, "
            f"sum({KEY[table]})::BIGINT AS key_sum, ({nulls})::BIGINT AS null_cells, "
            f"({chars})::BIGINT AS string_chars FROM {rel}")


HASHED_LASTNAME_SQL = (
    "SELECT patient_id, h AS name_hash FROM "
    + murmur3_sql("patient_profiles", ["patient_id"], "lastname", "h"))

PRACTITIONERS_NAME_REPLACED_SQL = (
    "SELECT practitioner_id, clinic_id, h AS display_name, specialty, licence_no, hired_on, "
    "updated_at FROM " + murmur3_sql(
        "practitioners", ["practitioner_id", "clinic_id", "specialty", "licence_no", "hired_on",
                          "updated_at"], "display_name", "h"))

MASKED_CONTACTS_SQL = f"SELECT * FROM {masked_relation('patient_contacts')}"
MASKED_PROFILES_SQL = f"SELECT * FROM {masked_relation('patient_profiles')}"

WHOLE_APPOINTMENTS_SQL = "SELECT * FROM appointments"
WHOLE_PRACTITIONERS_SQL = "SELECT * FROM practitioners"

ROWS_PER_SOURCE_SQL = " UNION ALL ".join(
    f"SELECT '{'admin' if t in MASKED else 'general'}' AS source, '{t}' AS table_name, "
    f"{KEY[t]}::BIGINT AS id FROM {t}" for t in TABLE_COLUMNS)

PARITY_APPOINTMENTS_SQL = f"SELECT * FROM {lake_relation('appointments')}"

STRICT_APPOINTMENTS_SQL = (
    "SELECT appointment_id, patient_id, clinic_id, practitioner_id, scheduled_at, duration_min, "
    "NULLIF(status, '\\N') AS status, fee, NULLIF(notes, '\\N') AS notes, created_at, updated_at "
    "FROM appointments")

FANOUT_CONTACTS_SQL = (
    f"SELECT 'lake' AS sink, * FROM {lake_relation('patient_contacts', masked=True)} "
    f"UNION ALL SELECT 'warehouse' AS sink, * FROM {masked_relation('patient_contacts')}")

GENERAL_TABLE_TOTALS_SQL = " UNION ALL ".join(
    _summary(t, sink, lake_relation(t) if sink == "lake" else t)
    for t in ("clinics", "practitioners", "appointments") for sink in ("lake", "warehouse"))


def _masked_rows(table: str, sink: str) -> str:
    a, b = ("mobile", "telephone") if table == "patient_contacts" else ("firstname", "lastname")
    return (f"SELECT '{table}' AS table_name, '{sink}' AS sink, {KEY[table]} AS id, "
            f"{a} AS masked_a, {b} AS masked_b FROM {masked_relation(table)}")


MASKED_TABLE_ROWS_SQL = " UNION ALL ".join(
    _masked_rows(t, s) for t in MASKED for s in ("lake", "warehouse"))


def _refresh_totals(table: str, sink: str) -> str:
    if table in MASKED:
        a, b = MASKED[table]
        rel = masked_relation(table)
        masked = f"(sum({a}::BIGINT) + sum({b}::BIGINT))::BIGINT"
    else:
        rel, masked = table, "NULL::BIGINT"
    return (f"SELECT '{table}' AS table_name, '{sink}' AS sink, count(*)::BIGINT AS row_count, "
            f"sum({KEY[table]})::BIGINT AS key_sum, {masked} AS masked_sum FROM {rel}")


FULL_REFRESH_TOTALS_SQL = " UNION ALL ".join(
    _refresh_totals(t, s) for t in TABLE_COLUMNS for s in ("lake", "warehouse"))

PREFLIGHT_ALL_OK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS check_name, true AS ok, NULL::VARCHAR AS detail"
    for t in TABLE_COLUMNS for c in ("mask_columns", "lake_path", "flat_types"))

REGISTERED_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, "
    f"'{','.join(c for c, _ in TABLE_COLUMNS[t])}' AS column_names FROM {t}"
    for t in TABLE_COLUMNS)


def _keyed_totals(table: str, sink: str) -> str:
    if table in MASKED:
        a, b = MASKED[table]
        nulls = f"(count(*) - count({a}) + count(*) - count({b}))::BIGINT"
    else:
        nulls = "NULL::BIGINT"
    return (f"SELECT '{table}' AS table_name, '{sink}' AS sink, count(*)::BIGINT AS row_count, "
            f"sum({KEY[table]})::BIGINT AS key_sum, {nulls} AS masked_nulls FROM {table}")


KEYED_REFRESH_TOTALS_SQL = " UNION ALL ".join(
    _keyed_totals(t, s) for t in TABLE_COLUMNS for s in ("lake", "warehouse"))
