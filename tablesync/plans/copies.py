"""Put right what lake and warehouse copies hold, without loading them again.

* :func:`repair_copy` finds and mends the rows that differ from the true table;
* :func:`remove_deleted` removes rows whose keys the source no longer holds;
* :func:`mask_column_in_copies` masks a column in copies that hold it clear.

The first two write only what changes.  Masking rewrites the copy, as no file
may keep a clear value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.masking import mask_columns
from tablesync.sinks.lake import stage
from tablesync.sinks.warehouse import CatalogWarehouse
from tablesync.specs import MaskPolicy

#: Keys to a range whose rows are compared by one checksum first.
RANGE_KEYS = 4096


def _range_of(key: str, width: int) -> Column:
    return F.shiftrightunsigned(F.col(key).cast("long"), width.bit_length() - 1)


def range_checksums(df: DataFrame, key: str, width: int = RANGE_KEYS) -> DataFrame:
    """(range, rows, checksum) for each range of ``width`` keys (a power of two) that holds rows."""
    # NULLs leave a hash as it is, so which columns are NULL is hashed too.
    row = F.xxhash64(*df.columns, *[F.col(name).isNull() for name in df.columns])
    return df.groupBy(_range_of(key, width).alias("range")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("checksum"))


def drifted_rows(copy: DataFrame, truth: DataFrame, key: str, width: int = RANGE_KEYS) -> DataFrame:
    """key, drift, changed_columns and the true row, for every key whose rows differ.

    ``drift`` is 'missing' (only the truth has the key), 'extra' (only the copy) or
    'changed'.  NULL equals NULL.  A key that the copy holds more than once is
    'changed'.  Only rows of key ranges with different checksums are compared.
    Keys are whole numbers, never NULL, and unique in the truth.
    """
    columns = [name for name in truth.columns if name != key]
    copy = copy.select(truth.columns)
    ours, theirs = (range_checksums(df, key, width) for df in (copy, truth))
    same = ours.join(theirs, ["range", "rows", "checksum"], "left_semi")
    apart = stage(ours.select("range").union(theirs.select("range")).distinct().join(same, "range", "left_anti"))
    near = lambda df: df.withColumn("range", _range_of(key, width)).join(apart, "range", "left_semi")
    held = near(copy).groupBy(key).agg(F.min(F.struct(*columns)).alias("held"), F.count(F.lit(1)).alias("times"))
    met = near(truth).select(key, F.struct(*columns).alias("true")).join(held, key, "full_outer")
    differing = F.concat_ws(",", *[F.when(~F.col("true")[name].eqNullSafe(F.col("held")[name]), F.lit(name))
                                   for name in columns])
    drift = (F.when(F.col("held").isNull(), "missing").when(F.col("true").isNull(), "extra")
             .when((differing != "") | (F.col("times") > 1), "changed"))
    return (met.withColumn("drift", drift).where("drift IS NOT NULL")
            .select(key, "drift", F.when(F.col("drift") == "changed", differing).alias("changed_columns"), "true"))


def repair_copy(warehouse: CatalogWarehouse, table: str, truth: DataFrame, key: str) -> DataFrame:
    """Mend a warehouse copy; returns key, drift and changed_columns of the rows that differed."""
    found = stage(drifted_rows(warehouse.read(truth.sparkSession, table), truth, key))
    if not found.isEmpty():
        warehouse.change(table, found.where("drift <> 'extra'").select(key, "true.*"),
                         found.where("drift = 'extra'"), key)
    return found.drop("true")


def remove_deleted(source_keys: DataFrame, sinks: Sequence[CatalogWarehouse], table: str, key: str) -> list[int]:
    """Remove rows from all sinks whose key the source no longer holds; returns how many keys each lost.

    The source's keys are stored in full before anything is removed, so a
    read that breaks off removes nothing.  A source without any keys is taken
    for one that could not be read.  Rows without a key stay.
    """
    spark = source_keys.sparkSession
    present = stage(source_keys.select(key).where(F.col(key).isNotNull()).distinct())
    if present.isEmpty():
        raise ValueError(f"the source shows no {key} at all; nothing was removed")
    removed = []
    for sink in sinks:
        held = sink.read(spark, table).select(key).where(F.col(key).isNotNull())
        gone = stage(held.join(present, key, "left_anti").distinct())
        removed.append(gone.count())
        if removed[-1]:
            sink.delete_keys(table, gone, key)
    return removed


def mask_column_in_copies(spark: SparkSession, sinks: Sequence[CatalogWarehouse], table: str,
                          policy: MaskPolicy) -> None:
    """Mask the policy's columns in every sink's copy, once.

    A copy's masked rows and the note that they are masked become visible in
    one step, so a job that was stopped can be repeated without masking twice.
    Replaced files that this run's sinks wrote are removed; those of earlier
    runs are for the retention policy to remove (``version_report`` lists them).
    """
    for sink in sinks:
        for column in policy.columns:
            notes = sink.notes(spark, table)
            note = f"masked {column.lower()}"
            if note not in notes:
                masked = mask_columns(sink.read(spark, table), [column], policy.method, policy.key)
                sink.replace(masked, table, notes=(*notes, note))
        sink.drop_superseded(spark, table)
