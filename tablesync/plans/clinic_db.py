"""Layout of the clinic group's operational database, as the jobs read it.

The general database holds clinics, practitioners and appointments; the admin
database holds the two private patient tables, whose personal columns are
masked before any sink sees a row.  Every job takes the folder (or the JDBC
sources) holding these tables as an argument.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablesync.config import new_dir, new_run_id
from tablesync.sinks.catalog import lake_tables
from tablesync.sinks.warehouse import CatalogWarehouse
from tablesync.sources.tables import read_table
from tablesync.specs import NAME_COLUMNS, PHONE_COLUMNS, MaskPolicy, Source

# Ordinary tables of the general database, in replication order.
GENERAL_TABLES = ("clinics", "practitioners", "appointments")
# Private tables of the admin database and the columns each one masks.
PRIVATE_TABLES = {"patient_contacts": PHONE_COLUMNS, "patient_profiles": NAME_COLUMNS}
REPLICATED_TABLES = GENERAL_TABLES + tuple(PRIVATE_TABLES)

# Identifying column of each table (its first column).
KEYS = {
    "clinics": "clinic_id",
    "practitioners": "practitioner_id",
    "appointments": "appointment_id",
    "patient_contacts": "contact_id",
    "patient_profiles": "patient_id",
    "appointment_changes": "lsn",
    "sync_runs": "run_id",
}

# Increasing cursor column used by incremental pulls.
CURSORS = {
    "clinics": "updated_at",
    "practitioners": "updated_at",
    "patient_profiles": "updated_at",
    "patient_contacts": "updated_at",
    "appointments": "updated_at",
    "appointment_changes": "commit_ts",
}

# Masked columns as 'table.column'.
MASKED_COLUMNS = tuple(f"{t}.{c}" for t, cols in PRIVATE_TABLES.items() for c in cols)


def clinic_sources(tables_dir: str, format: str = "parquet") -> dict[str, Source]:
    """The two sources when the databases are exported as folders of files."""
    return {
        "general": Source.files("general", tables_dir, format),
        "admin": Source.files("admin", tables_dir, format),
    }


def source_of(table: str, sources: dict[str, Source]) -> Source:
    return sources["admin" if table in PRIVATE_TABLES else "general"]


def mask_policy(table: str) -> MaskPolicy | None:
    cols = PRIVATE_TABLES.get(table)
    return MaskPolicy(columns=cols) if cols else None


def load(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one table of the clinic database from a folder export."""
    return read_table(spark, Source.files("export", tables_dir), table)


@dataclass(frozen=True)
class RunArea:
    """Fresh lake root and warehouse for one run, under the shared folder."""

    root: str
    lake: str
    warehouse: CatalogWarehouse

    @property
    def lake_tables(self) -> CatalogWarehouse:
        """Lake tables that take changes: strict CSV files, read by name."""
        return lake_tables(f"{self.warehouse.database}_lake", f"{self.lake}/tables")


def new_area(spark: SparkSession, label: str, prefix: str = "prefix") -> RunArea:
    root = new_dir(spark, label)
    wh = CatalogWarehouse(database=f"{prefix}_{new_run_id()}", location=f"{root}/warehouse")
    return RunArea(root=root, lake=f"{root}/lake", warehouse=wh)
