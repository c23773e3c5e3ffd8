"""Register lake folders as catalog tables so they can be queried by name.

Registration always passes the schema of the written table: inference would
turn phone-like strings such as ``0700000001`` into integers.  After every
rewrite of a folder the registration is refreshed, because Spark caches the
file listing of a table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.timeutil import sql_literal
from tablesync.sinks.lake import PARITY, STRICT, CsvProfile, write_csv
from tablesync.sinks.warehouse import CatalogWarehouse, columns_of

#: Table property that holds the columns and read options of a registered folder.
ENTRY = "tablesync.entry"


def lake_tables(database: str, location: str, profile: CsvProfile = STRICT) -> CatalogWarehouse:
    """Lake tables in CSV files that take upserts and deletions like warehouse tables, read by name."""
    return CatalogWarehouse(database, location, "csv", {**profile.write, **profile.read})


def register_lake_table(spark: SparkSession, database: str, table: str, path: str,
                        schema: T.StructType, profile: CsvProfile = PARITY) -> str:
    """Create (or re-point) ``database.table`` over a CSV lake folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    entry = json.dumps([columns_of(schema), profile.read], sort_keys=True)
    held = spark.catalog.tableExists(name) and spark.sql(f"SHOW TBLPROPERTIES {name}").where(
        F.col("key") == ENTRY).first()
    if held and held["value"] == entry:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_literal(path)}")
    else:
        # Other columns or read options need a new entry; dropping an external table leaves its files.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="csv", schema=schema, **profile.read)
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{ENTRY}' = {sql_literal(entry)})")
    spark.catalog.refreshTable(name)
    return name


def rewrite_registered(spark: SparkSession, name: str, df: DataFrame, path: str,
                       profile: CsvProfile = PARITY) -> None:
    """Rewrite a registered folder and refresh its registration."""
    write_csv(df, path, profile)
    spark.catalog.refreshTable(name)
