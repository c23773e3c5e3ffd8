"""Each job against its DuckDB reference query, on a small export and on odd rows."""

from __future__ import annotations

import pytest

from tablesync.plans import change_jobs as cj
from tablesync.plans import change_sql as csql
from tablesync.plans import privacy_jobs as pj
from tablesync.plans import privacy_sql as psql
from tablesync.plans import quality_jobs as qj
from tablesync.plans import quality_sql as qsql
from tablesync.plans import replication_jobs as rep
from tablesync.plans import replication_sql as rsql
from tablesync.plans import upkeep_jobs as uj
from tablesync.plans import upkeep_sql as usql
from tests.compare import assert_same_rows
from tests.conftest import data_dir, run_duckdb

CASES = {
    "hashed_lastname": (rep.hash_value, rsql.HASHED_LASTNAME_SQL),
    "replace_display_name": (rep.replace_display_name, rsql.PRACTITIONERS_NAME_REPLACED_SQL),
    "mask_phones": (rep.mask_phones, rsql.MASKED_CONTACTS_SQL),
    "mask_names": (rep.mask_names, rsql.MASKED_PROFILES_SQL),
    "split_scan": (rep.split_scan, rsql.WHOLE_APPOINTMENTS_SQL),
    "multi_source_scan": (rep.multi_source_scan, rsql.ROWS_PER_SOURCE_SQL),
    "csv_lake_write": (rep.csv_lake_write, rsql.PARITY_APPOINTMENTS_SQL),
    "strict_csv_lake_write": (rep.strict_csv_lake_write, rsql.STRICT_APPOINTMENTS_SQL),
    "warehouse_load": (rep.warehouse_load, rsql.WHOLE_PRACTITIONERS_SQL),
    "dual_sink_fanout": (rep.dual_sink_fanout, rsql.FANOUT_CONTACTS_SQL),
    "replicate_tables": (rep.replicate_tables, rsql.GENERAL_TABLE_TOTALS_SQL),
    "replicate_masked_tables": (rep.replicate_masked_tables, rsql.MASKED_TABLE_ROWS_SQL),
    "full_refresh": (rep.full_refresh, rsql.FULL_REFRESH_TOTALS_SQL),
    "keyed_full_refresh": (rep.keyed_full_refresh, rsql.KEYED_REFRESH_TOTALS_SQL),
    "preflight_validation": (rep.preflight_validation, rsql.PREFLIGHT_ALL_OK_SQL),
    "idempotent_reload": (rep.idempotent_reload, rsql.WHOLE_APPOINTMENTS_SQL),
    "staged_bulk_load": (rep.staged_bulk_load, rsql.WHOLE_APPOINTMENTS_SQL),
    "register_lake_tables": (rep.register_lake_tables, rsql.REGISTERED_TABLE_COUNTS_SQL),
    "change_log_validation": (cj.change_log_validation, csql.LOG_VERDICTS_SQL),
    "latest_change": (cj.latest_change_per_appointment, csql.LATEST_CHANGE_SQL),
    "cdc_merge": (cj.cdc_merge_appointments, csql.MERGED_APPOINTMENTS_SQL),
    "snapshot_as_of": (cj.snapshot_as_of, csql.APPOINTMENTS_AS_OF_SQL),
    "snapshot_diff": (cj.snapshot_diff, csql.SNAPSHOT_CHANGES_SQL),
    "status_history": (cj.appointment_status_history, csql.STATUS_HISTORY_SQL),
    "late_changes": (cj.late_change_detect, csql.LATE_CHANGES_SQL),
    "log_increment": (cj.change_log_increment, csql.LOG_SLICE_AFTER_60_PERCENT_SQL),
    "lookback_extract": (cj.lookback_extract, csql.LOOKBACK_SLICE_SQL),
    "restart_from_bookmark": (cj.restart_from_bookmark, csql.PENDING_SINCE_BOOKMARK_SQL),
    "sync_run_audit": (cj.sync_run_audit, csql.RUN_AUDIT_SQL),
    "source_freshness": (cj.source_freshness_report, csql.FRESHNESS_SQL),
    "incremental_extract": (cj.incremental_extract, csql.APPOINTMENTS_SINCE_2026_SQL),
    "incremental_masked_extract": (cj.incremental_masked_extract,
                                   csql.MASKED_CONTACTS_SINCE_BOOKMARK_SQL),
    "column_profile": (qj.column_profile, qsql.COLUMN_PROFILE_SQL),
    "duplicate_key_check": (qj.duplicate_key_check, qsql.DUPLICATE_KEYS_SQL),
    "referential_integrity": (qj.referential_integrity_check, qsql.ORPHAN_REFERENCES_SQL),
    "categorical_variants": (qj.categorical_variant_report, qsql.CODE_VARIANTS_SQL),
    "null_rate_by_day": (qj.null_rate_by_day, qsql.NULLS_PER_CREATED_DAY_SQL),
    "date_sanity_check": (qj.date_sanity_check, qsql.DATE_CHECKS_SQL),
    "quarantine_bad_appointments": (qj.quarantine_bad_appointments,
                                    qsql.APPOINTMENT_VERDICTS_SQL),
    "csv_roundtrip_audit": (qj.csv_roundtrip_audit, qsql.CSV_CHANGES_SQL),
    "schema_snapshot": (qj.schema_snapshot, qsql.SOURCE_SCHEMAS_SQL),
    "contact_primary_check": (qj.contact_primary_check, qsql.PRIMARY_CONTACT_PROBLEMS_SQL),
    "dedupe_contacts": (qj.dedupe_contacts, qsql.CONTACT_GROUPS_SQL),
    "lake_reconcile": (qj.lake_reconcile, qsql.RECONCILED_SQL),
    "redact_free_text": (pj.redact_free_text, psql.REDACTED_NOTES_SQL),
    "free_text_pii_scan": (pj.free_text_pii_scan, psql.NOTES_PII_PER_CLINIC_SQL),
    "pii_column_scan": (pj.pii_column_scan, psql.PII_LIKE_COLUMNS_SQL),
    "generalize": (pj.generalize_quasi_identifiers, psql.GENERALIZED_PATIENTS_SQL),
    "k_anonymity": (pj.k_anonymity_check, psql.SMALL_GROUPS_SQL),
    "hash_collisions": (pj.hash_collision_report, psql.HASH_COLLISIONS_SQL),
    "masking_leak_audit": (pj.masking_leak_audit, psql.LEAKED_CELLS_SQL),
    "shared_phone_clusters": (pj.shared_phone_clusters, psql.HOUSEHOLDS_SQL),
    "patient_record_export": (pj.patient_record_export, psql.SUBJECT_RECORDS_SQL),
    "patient_erasure": (pj.patient_erasure, psql.ERASURE_REPORT_SQL),
    "appointment_star_load": (uj.appointment_star_load, usql.APPOINTMENT_FACTS_SQL),
    "replicate_in_ranges": (uj.replicate_in_ranges, usql.APPOINTMENTS_IN_BOTH_SINKS_SQL),
    "hold_unclassified_columns": (uj.hold_unclassified_columns, usql.DELIVERED_COLUMNS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, name, folder):
    job, sql = CASES[name]
    tables = data_dir(folder)
    cols, rows = run_duckdb(tables, sql)
    assert_same_rows(job(spark, tables), cols, rows)
