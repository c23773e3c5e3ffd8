"""Erase one patient from every lake and warehouse copy.

Each lake folder that holds the patient is overwritten without the patient's
rows (the kept rows are staged first, so they are never lost), and the
warehouse rows are deleted in one swap per table.  Warehouse versions that the
same run wrote are removed; rows in versions of earlier runs are reported as
left.  Other rows stay unchanged and once.  Rewriting a whole folder for one patient is the
price of an unpartitioned lake; a lake partitioned by a patient bucket
would bound it to one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.sinks.lake import STRICT, CsvProfile, read_csv, stage, write_csv
from tablesync.sinks.warehouse import CatalogWarehouse
from tablesync.specs import TableSpec


def _count(df: DataFrame, pid: int) -> int:
    return df.where(F.col("patient_id") == F.lit(pid)).count()


def erase_patient(spark: SparkSession, specs: list[TableSpec], warehouse: CatalogWarehouse,
                  patient_id: int, profile: CsvProfile = STRICT) -> DataFrame:
    """Delete the patient's rows in each table's lake folder and warehouse table."""
    rows = []
    for s in specs:
        wh = warehouse.read(spark, s.target)
        schema = wh.schema
        lake = read_csv(spark, s.lake_path, schema, profile)
        before_lake = _count(lake, patient_id)
        if before_lake:
            kept = stage(lake.where(~F.coalesce(F.col("patient_id") == F.lit(patient_id),
                                                F.lit(False))))
            write_csv(kept, s.lake_path, profile, keep_replaced=False)
        before_wh = _count(wh, patient_id)
        if before_wh:
            warehouse.delete_where(spark, s.target, F.col("patient_id") == F.lit(patient_id))
        warehouse.drop_superseded(spark, s.target)
        after_lake = _count(read_csv(spark, s.lake_path, schema, profile), patient_id)
        after_wh = _count(warehouse.read_all_versions(spark, s.target), patient_id)
        rows += [(s.table, "lake", before_lake, after_lake),
                 (s.table, "warehouse", before_wh, after_wh)]
    return spark.createDataFrame(rows, "table_name string, sink string, rows_removed bigint, "
                                       "rows_left bigint")

