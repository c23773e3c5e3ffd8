"""A token vault: each distinct clear value gets one random token, kept in a table.

New tokens are issued only for values not yet in the vault (an anti-join),
appended to the vault, and then read back before use, so a recomputed task
can never hand out a second token for the same value.  Tokens are random
UUIDs and reveal nothing about the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.sinks.lake import stage
from tablesync.sinks.warehouse import CatalogWarehouse


def issue_tokens(values: DataFrame, vault: CatalogWarehouse, table: str) -> int:
    """Add a token for every distinct non-NULL ``value`` missing from the vault."""
    spark = values.sparkSession
    distinct = values.where(F.col("value").isNotNull()).select("value").distinct()
    if vault.exists(spark, table):
        new = distinct.join(vault.read(spark, table).select("value"), "value", "left_anti")
    else:
        new = distinct
    issued = stage(new.withColumn("token", F.expr("uuid()")))
    n = issued.count()
    if vault.exists(spark, table):
        if n:
            vault.append(issued, table)
    else:
        vault.replace(issued, table)
    return n


def tokenize(df: DataFrame, column: str, vault: CatalogWarehouse, table: str,
             out: str) -> DataFrame:
    """Replace ``column`` by its vault token (NULL stays NULL).

    Rows without a value get varying join keys that match no token, so they do
    not meet in one task.
    """
    spark = df.sparkSession
    tokens = vault.read(spark, table).select(F.col("value").alias("_v"), F.col("token").alias(out))
    value = F.col(column)
    spread = F.coalesce(value, F.concat(F.lit("no value "), F.xxhash64(*df.columns).cast("string")))
    return df.join(tokens, (spread == F.col("_v")) & value.isNotNull(), "left").drop("_v")
