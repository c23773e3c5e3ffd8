"""Privacy operators: redaction, personal-data scans, generalisation, risk checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.hashing import murmur3
from tablesync.functions.text import (contains_email, contains_phone, redaction_columns,
                                      trim_ws)

OLDEST_BIRTH = dt.date(1901, 1, 1)
DATA_END = dt.date(2026, 7, 1)


def redacted_notes(df: DataFrame, text: str = "notes") -> DataFrame:
    """Replace e-mail addresses and phone numbers in ``text``; count replacements."""
    return redaction_columns(df, text, f"{text}_redacted", "redactions")


def has_email(c: Column) -> Column:
    return contains_email(c)


def has_phone(c: Column) -> Column:
    return contains_phone(c)


def birth_decade(birth_date: Column) -> Column:
    ok = (birth_date >= F.lit(OLDEST_BIRTH)) & (birth_date < F.lit(DATA_END))
    return F.when(ok, (F.floor(F.year(birth_date) / 10) * 10).cast("int"))


def sex_code(sex: Column) -> Column:
    s = F.upper(trim_ws(sex))
    return F.when(s.isin("F", "M"), s).otherwise(F.lit("U"))


def postcode_area(postcode: Column) -> Column:
    return F.nullif(F.regexp_extract(F.upper(trim_ws(postcode)), "^[A-Z]+", 0), F.lit(""))


def generalized_patients(profiles: DataFrame, contacts: DataFrame) -> DataFrame:
    """Coarse quasi-identifiers per patient: birth decade, sex, postcode area, clinic.

    The postcode comes from the patient's contact with the smallest id that
    has one (a grouped ``min_by``, no window).
    """
    first_postcode = (contacts.where(F.col("postcode").isNotNull())
                      .groupBy("patient_id")
                      .agg(F.min_by("postcode", "contact_id").alias("_postcode")))
    return (profiles.join(first_postcode, "patient_id", "left")
            .select("patient_id", birth_decade(F.col("birth_date")).alias("birth_decade"),
                    sex_code(F.col("sex")).alias("sex_code"),
                    postcode_area(F.col("_postcode")).alias("postcode_area"),
                    "home_clinic_id"))


QUASI_IDENTIFIERS = ("birth_decade", "sex_code", "postcode_area", "home_clinic_id")


def small_groups(generalized: DataFrame, k: int = 5) -> DataFrame:
    """Combinations of quasi-identifiers shared by fewer than ``k`` patients."""
    return (generalized.groupBy(*QUASI_IDENTIFIERS)
            .agg(F.count(F.lit(1)).alias("patients"))
            .where(F.col("patients") < k))


def hash_collisions(values: DataFrame) -> DataFrame:
    """Masked values standing for two or more distinct clear values.

    ``values`` has columns column_name and value; no clear value is output.
    """
    return (values.where(F.col("value").isNotNull())
            .groupBy("column_name", murmur3(F.col("value")).alias("masked"))
            .agg(F.count_distinct("value").alias("clear_values"))
            .where(F.col("clear_values") >= 2))


def cells_as_text(df: DataFrame, table: str, sink: str) -> DataFrame:
    """Every cell of a table as text, counted per distinct text."""
    cells = F.explode(F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns]))
    return (df.select(cells.alias("text")).where(F.col("text").isNotNull())
            .groupBy("text").agg(F.count(F.lit(1)).alias("cells"))
            .select(F.lit(table).alias("table_name"), F.lit(sink).alias("sink"), "text", "cells"))


def leaked_cells(sink_cells: DataFrame, clear_values: DataFrame, expected: DataFrame) -> DataFrame:
    """Sink cells equal to a clear value of a masked column, per column and sink.

    ``sink_cells``: table_name, sink, text, cells.  ``clear_values``:
    table_name, column_name, text (distinct).  ``expected``: the
    (column_name, table_name, sink) combinations to report, zeros included.
    """
    hits = (sink_cells.join(clear_values, ["table_name", "text"])
            .groupBy("column_name", "sink").agg(F.sum("cells").alias("_n")))
    return (expected.join(hits, ["column_name", "sink"], "left")
            .select("column_name", "sink",
                    F.coalesce("_n", F.lit(0)).cast("long").alias("leaked_cells")))


def key_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a seeded hash.

    The decision depends only on the key and the seed, so the same seed gives
    the same sample however the data are partitioned or recomputed.
    """
    u = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return df.where(u < F.lit(fraction))
