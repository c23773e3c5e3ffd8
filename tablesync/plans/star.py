"""A reporting star: appointment facts with clinic, practitioner and patient dimensions.

Each dimension has a row for unknown, to which facts without a matching
reference point, so every fact finds exactly one row in each dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.masking import mask_columns
from tablesync.specs import NAME_COLUMNS

UNKNOWN = -1
STATUSES = ("booked", "completed", "cancelled", "no_show")


def dimension(df: DataFrame, id_column: str, key: str) -> DataFrame:
    """One row for each id, under the name ``key``, and one for unknown with all else NULL."""
    rows = df.where(F.col(id_column).isNotNull()).dropDuplicates([id_column]).withColumnRenamed(id_column, key)
    kind = rows.schema[key].dataType
    unknown = df.sparkSession.range(1).select(F.lit(UNKNOWN).cast(kind).alias(key))
    return rows.unionByName(unknown, allowMissingColumns=True)


def status_code(status: Column) -> Column:
    """The status in one spelling; 'unknown' for any other."""
    plain = F.replace(F.lower(F.btrim(status, F.lit(" \t\r\n"))), F.lit("-"), F.lit("_"))
    return F.when(plain.isin(*STATUSES), plain).otherwise(F.lit("unknown"))


def appointment_star(appointments: DataFrame, clinics: DataFrame, practitioners: DataFrame,
                     patients: DataFrame) -> dict[str, DataFrame]:
    """The tables of the star by name; patient names are masked."""
    star = {"clinic_dimension": dimension(clinics, "clinic_id", "clinic_key"),
            "practitioner_dimension": dimension(practitioners, "practitioner_id", "practitioner_key"),
            "patient_dimension": dimension(mask_columns(patients, NAME_COLUMNS), "patient_id", "patient_key")}
    facts = appointments
    for name in ("clinic", "practitioner", "patient"):
        known = star[f"{name}_dimension"].select(f"{name}_key").where(F.col(f"{name}_key") != UNKNOWN)
        facts = (facts.join(known, F.col(f"{name}_id") == F.col(f"{name}_key"), "left")
                 .withColumn(f"{name}_key", F.coalesce(f"{name}_key", F.lit(UNKNOWN).cast("long"))))
    star["appointment_facts"] = facts.select(
        "appointment_id", "clinic_key", "practitioner_key", "patient_key",
        F.to_date("scheduled_at").alias("scheduled_on"), status_code(F.col("status")).alias("status_code"), "fee")
    return star
