"""DuckDB reference queries for the star, ranged replication and the column register."""

from __future__ import annotations

from tablesync.functions.duckdb_sql import murmur3_sql
from tablesync.plans.change_sql import MERGED_APPOINTMENTS_SQL

_STATUS = "replace(lower(trim(status, ' ' || chr(9) || chr(13) || chr(10))), '-', '_')"

APPOINTMENT_FACTS_SQL = (
    f"WITH a AS ({MERGED_APPOINTMENTS_SQL}) SELECT appointment_id, "
    "CASE WHEN clinic_id IN (SELECT clinic_id FROM clinics) THEN clinic_id ELSE -1 END AS clinic_key, "
    "CASE WHEN practitioner_id IN (SELECT practitioner_id FROM practitioners) THEN practitioner_id ELSE -1 END "
    "AS practitioner_key, "
    "CASE WHEN patient_id IN (SELECT patient_id FROM patient_profiles) THEN patient_id ELSE -1 END AS patient_key, "
    "scheduled_at::DATE AS scheduled_on, "
    f"CASE WHEN {_STATUS} IN ('booked', 'completed', 'cancelled', 'no_show') THEN {_STATUS} ELSE 'unknown' END "
    "AS status_code, fee FROM a")

APPOINTMENTS_IN_BOTH_SINKS_SQL = (
    "SELECT 'lake' AS sink, * FROM appointments UNION ALL SELECT 'warehouse' AS sink, * FROM appointments")

_COLUMNS = {
    "patient_contacts": ("contact_id", "patient_id", "mobile", "telephone", "email", "postcode", "is_primary",
                         "updated_at"),
    "patient_profiles": ("patient_id", "mrn", "firstname", "lastname", "birth_date", "sex", "home_clinic_id",
                         "created_at", "updated_at"),
}


def _column(run_no: int, table: str, sink: str, name: str, names: tuple[str, ...]) -> str:
    masked = name in ("mobile", "telephone", "firstname", "lastname") or (name == "email" and run_no == 2)
    withheld = name == "mrn" or (name == "email" and run_no == 1)
    kind = "withheld" if withheld else "masked" if masked else "open"
    relation = murmur3_sql(table, [names[0]], name, "v") if masked else (
        f"(SELECT {name} AS v FROM {table})")
    counts = "NULL::BIGINT, NULL::BIGINT" if withheld else "count(v)::BIGINT, count(DISTINCT v)::BIGINT"
    source = "(SELECT 1)" if withheld else relation
    return (f"SELECT {run_no} AS run_no, '{table}' AS table_name, '{sink}' AS sink, '{name}' AS column_name, "
            f"'{kind}' AS delivered_as, {counts} FROM {source}")


DELIVERED_COLUMNS_SQL = (
    "SELECT * FROM (" + " UNION ALL ".join(
        _column(run_no, table, sink, name, names) for run_no in (1, 2) for table, names in _COLUMNS.items()
        for sink in ("lake", "warehouse") for name in names)
    + ") AS t(run_no, table_name, sink, column_name, delivered_as, filled, distinct_values)")
