"""Named privacy jobs: keyed masking, pseudonyms, tokens, redaction, risk checks."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.hashing import KeyedHasher
from tablesync.functions.text import email_count, phone_count
from tablesync.operators import privacy as pv
from tablesync.operators.graph import component_sizes, linked_components
from tablesync.operators.masking import mask_with
from tablesync.operators.tokens import issue_tokens, tokenize
from tablesync.plans.clinic_db import (KEYS, PRIVATE_TABLES, REPLICATED_TABLES, clinic_sources,
                                       load, mask_policy, new_area)
from tablesync.plans.erasure import erase_patient
from tablesync.plans.replication import replicate
from tablesync.sinks.lake import PARITY, STRICT, read_csv
from tablesync.specs import TableSpec


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _run_key() -> bytes:
    """A fresh secret key for one run; production jobs pass their managed key."""
    return os.urandom(32)


def keyed_masks(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Phones and names masked with HMAC-SHA256 under a secret key (NULL stays NULL)."""
    hasher = KeyedHasher(spark, key or _run_key())
    out = []
    for t, cols in PRIVATE_TABLES.items():
        a, b = ("mobile", "telephone") if t == "patient_contacts" else ("firstname", "lastname")
        masked = mask_with(load(spark, tables_dir, t), cols, hasher)
        out.append(masked.select(F.lit(t).alias("table_name"), F.col(KEYS[t]).alias("id"),
                                 F.col(a).alias("masked_a"), F.col(b).alias("masked_b")))
    return _union(out)


PATIENT_TABLES = (("patient_profiles", "patient_id"), ("patient_contacts", "contact_id"),
                  ("appointments", "appointment_id"), ("appointment_changes", "lsn"))


def patient_pseudonyms(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """patient_id replaced by one keyed pseudonym in every table that carries it."""
    hasher = KeyedHasher(spark, key or _run_key())
    return _union([load(spark, tables_dir, t).select(
        F.lit(t).alias("table_name"), F.col(k).alias("row_id"),
        hasher.of_id("patient_id").alias("patient_pseudonym")) for t, k in PATIENT_TABLES])


def vault_tokens(spark: SparkSession, tables_dir: str, runs: int = 1) -> DataFrame:
    """Each distinct mobile replaced by a stable random token kept in a vault table."""
    area = new_area(spark, "vault")
    contacts = load(spark, tables_dir, "patient_contacts")
    for _ in range(runs):
        issue_tokens(contacts.select(F.col("mobile").alias("value")), area.warehouse,
                     "mobile_vault")
    return tokenize(contacts, "mobile", area.warehouse, "mobile_vault", "mobile_token") \
        .select("contact_id", "mobile_token")


def redact_free_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointment notes with e-mail addresses and phone numbers replaced by placeholders."""
    df = pv.redacted_notes(load(spark, tables_dir, "appointments"))
    return df.select("appointment_id", "notes_redacted", "redactions")


def free_text_pii_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones and e-mail addresses inside appointment notes, counted per clinic."""
    df = load(spark, tables_dir, "appointments")
    n = F.col("notes")
    emails = F.when(n.isNull(), 0).otherwise(email_count(n))
    phones = F.when(n.isNull(), 0).otherwise(phone_count(n))
    per_row = df.select("clinic_id", emails.alias("_e"), phones.alias("_p"))
    return per_row.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("appointments_scanned"),
        F.count(F.when((F.col("_e") + F.col("_p")) > 0, 1)).alias("notes_with_pii"),
        F.sum("_p").cast("long").alias("phones"), F.sum("_e").cast("long").alias("emails"))


MASKED = {(t, c) for t, cols in PRIVATE_TABLES.items() for c in cols}


def pii_column_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String columns whose values look like phones or e-mails, and whether they are masked."""
    out = []
    for t in REPLICATED_TABLES:
        df = load(spark, tables_dir, t)
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        aggs = []
        for i, c in enumerate(strings):
            col = F.col(c)
            aggs += [F.count(col).alias(f"_n{i}"),
                     F.sum(pv.has_phone(col).cast("long")).alias(f"_p{i}"),
                     F.sum(pv.has_email(col).cast("long")).alias(f"_e{i}")]
        rows = F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("non_null_values"),
            F.coalesce(F.col(f"_p{i}"), F.lit(0)).cast("long").alias("phone_like"),
            F.coalesce(F.col(f"_e{i}"), F.lit(0)).cast("long").alias("email_like"),
            F.lit((t, c) in MASKED).alias("masked")) for i, c in enumerate(strings)])
        out.append(df.agg(*aggs).select(F.lit(t).alias("table_name"), F.explode(rows).alias("r"))
                   .select("table_name", "r.*"))
    return _union(out)


def generalize_quasi_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coarse quasi-identifiers per patient for release alongside masked names."""
    return pv.generalized_patients(load(spark, tables_dir, "patient_profiles"),
                                   load(spark, tables_dir, "patient_contacts"))


def k_anonymity_check(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Combinations of generalised quasi-identifiers shared by fewer than ``k`` patients."""
    return pv.small_groups(generalize_quasi_identifiers(spark, tables_dir), k)


def hash_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked values that stand for more than one distinct clear value (no clear value shown)."""
    values = _union([load(spark, tables_dir, t).select(
        F.lit(f"{t}.{c}").alias("column_name"), F.col(c).alias("value"))
        for t, cols in PRIVATE_TABLES.items() for c in cols])
    return pv.hash_collisions(values)


def masking_leak_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sink cells of the private tables equal to a clear value of a masked column."""
    area = new_area(spark, "leak-audit")
    sources = clinic_sources(tables_dir)
    specs = [TableSpec(t, sources["admin"], f"{area.lake}/data/{t}", mask=mask_policy(t))
             for t in PRIVATE_TABLES]
    replicate(spark, specs, area.warehouse)
    cells, clear, expected = [], [], []
    for s in specs:
        wh = area.warehouse.read(spark, s.table)
        lake = read_csv(spark, s.lake_path, wh.schema, PARITY)
        cells += [pv.cells_as_text(lake, s.table, "lake"),
                  pv.cells_as_text(wh, s.table, "warehouse")]
        src = load(spark, tables_dir, s.table)
        for c in PRIVATE_TABLES[s.table]:
            clear.append(src.select(F.lit(s.table).alias("table_name"),
                                    F.lit(f"{s.table}.{c}").alias("column_name"),
                                    F.col(c).alias("text"))
                         .where(F.col("text").isNotNull() & (F.col("text") != "")).distinct())
            expected += [(f"{s.table}.{c}", s.table, sink) for sink in ("lake", "warehouse")]
    exp = spark.createDataFrame(expected, "column_name string, table_name string, sink string")
    return pv.leaked_cells(_union(cells), _union(clear), exp.drop("table_name"))


def shared_phone_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households: patients linked by a shared mobile or e-mail, through any chain."""
    contacts = load(spark, tables_dir, "patient_contacts")
    mobile = F.col("mobile")
    email = F.lower(F.trim(F.col("email")))
    links = contacts.select("patient_id", F.when(mobile.isNotNull() & (mobile != ""),
                                                 F.concat(F.lit("m:"), mobile)).alias("link")) \
        .unionByName(contacts.select("patient_id", F.when(
            F.col("email").isNotNull(), F.concat(F.lit("e:"), email)).alias("link")))
    comps = linked_components(contacts.select("patient_id"), links, entity="patient_id")
    return component_sizes(comps, "patient_id").select(
        "patient_id", F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"))


RECORD_EVENT = {"patient_profiles": "updated_at", "patient_contacts": "updated_at",
                "appointments": "scheduled_at", "appointment_changes": "commit_ts"}


def default_patient(spark: SparkSession, tables_dir: str) -> int:
    """The patient a demonstration request is made for: the smallest patient id."""
    return load(spark, tables_dir, "patient_profiles").agg(F.min("patient_id")).first()[0]


def patient_record_export(spark: SparkSession, tables_dir: str,
                          patient_id: int | None = None) -> DataFrame:
    """Every row about one patient across the tables, for a subject access request."""
    pid = default_patient(spark, tables_dir) if patient_id is None else patient_id
    return _union([load(spark, tables_dir, t).where(F.col("patient_id") == F.lit(pid)).select(
        F.lit(t).alias("table_name"), F.col(k).alias("row_id"),
        F.col(RECORD_EVENT[t]).alias("event_ts")) for t, k in PATIENT_TABLES])


def patient_erasure(spark: SparkSession, tables_dir: str,
                    patient_id: int | None = None) -> DataFrame:
    """Remove one patient's rows from every lake and warehouse copy; report what changed."""
    pid = default_patient(spark, tables_dir) if patient_id is None else patient_id
    area = new_area(spark, "erasure")
    sources = clinic_sources(tables_dir)
    specs = []
    for t, _ in PATIENT_TABLES:
        src = sources["admin"] if t in PRIVATE_TABLES else sources["general"]
        specs.append(TableSpec(t, src, f"{area.lake}/{t}", mask=mask_policy(t)))
    replicate(spark, specs, area.warehouse, profile=STRICT)
    return erase_patient(spark, specs, area.warehouse, pid)


def sample_spot_check(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                      seed: int = 17) -> DataFrame:
    """A repeatable sample of masked contacts, drawn by key from both sinks.

    Equal copies give one row; a contact that the sinks hold differently shows twice.
    """
    area = new_area(spark, "spot-check")
    sources = clinic_sources(tables_dir)
    spec = TableSpec("patient_contacts", sources["admin"], f"{area.lake}/data/patient_contacts",
                     mask=mask_policy("patient_contacts"))
    replicate(spark, [spec], area.warehouse)
    wh = area.warehouse.read(spark, "patient_contacts")
    lake = read_csv(spark, spec.lake_path, wh.schema, PARITY)
    return _union([pv.key_sample(copy, "contact_id", fraction, seed).select(
        "contact_id", "mobile", "telephone") for copy in (wh, lake)]).distinct()


def fee_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile fee per clinic from mergeable sketches."""
    df = load(spark, tables_dir, "appointments").where(F.col("fee").isNotNull())
    q = F.percentile_approx("fee", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("clinic_id").agg(F.count("fee").alias("fee_count"), q.alias("_q")).select(
        "clinic_id", "fee_count", *[F.col("_q")[i].cast("decimal(10,2)").alias(n)
                                    for i, n in enumerate(("p50", "p90", "p99"))])

