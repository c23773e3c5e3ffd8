"""The development copy: as many patients as asked for, and all rows that they lead to."""

from __future__ import annotations

import math

import duckdb

from tablesync.plans.upkeep_jobs import masked_development_copy


def test_references_hold_in_the_copy(spark, mid_dir):
    copy = [tuple(r) for r in masked_development_copy(spark, mid_dir, fraction=0.2, seed=3).select(
        "table_name", "id").collect()]
    assert len(copy) == len(set(copy))
    con = duckdb.connect()
    for name in ("clinics", "practitioners", "appointments", "patient_contacts", "patient_profiles"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{mid_dir}/{name}.parquet'")
    con.execute("CREATE TABLE chosen (patient_id BIGINT)")
    con.executemany("INSERT INTO chosen VALUES (?)", [(id,) for table, id in copy if table == "patient_profiles"])
    total, chosen = con.execute("SELECT (SELECT count(*) FROM patient_profiles), count(*) FROM chosen").fetchone()
    assert abs(chosen - 0.2 * total) <= 5 * math.sqrt(total * 0.2 * 0.8)
    want = con.execute("""
        WITH a AS (SELECT * FROM appointments WHERE patient_id IN (FROM chosen)),
        p AS (SELECT * FROM practitioners WHERE practitioner_id IN (SELECT practitioner_id FROM a)),
        c AS (SELECT clinic_id FROM a UNION SELECT clinic_id FROM p UNION
              SELECT home_clinic_id FROM patient_profiles WHERE patient_id IN (FROM chosen))
        SELECT 'appointments', appointment_id FROM a UNION ALL SELECT 'practitioners', practitioner_id FROM p
        UNION ALL SELECT 'clinics', clinic_id FROM clinics WHERE clinic_id IN (FROM c)
        UNION ALL SELECT 'patient_contacts', contact_id FROM patient_contacts WHERE patient_id IN (FROM chosen)
        UNION ALL SELECT 'patient_profiles', patient_id FROM chosen""").fetchall()
    assert sorted(copy) == sorted(want)
