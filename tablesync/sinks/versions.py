"""Lake datasets published through the catalog, one folder per version.

Readers query the dataset by name.  A new version is written to its own
folder; only after the write completes is the catalog table pointed at it
(one metadata operation) and the version recorded in a small log table.  A
failed write is never published, its partial folder (made by this run) is
removed, and the previous version stays readable and current.

Compaction uses the same switch: the compacted copy is written beside the
old files and published in one step, so readers see either the old or the
new files, never both or neither.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.config import new_run_id
from tablesync.sinks import files
from tablesync.sinks.catalog import register_lake_table
from tablesync.sinks.lake import STRICT, CsvProfile, read_csv, write_csv

LOG_SCHEMA = "run_id bigint, path string, seq bigint"


@dataclass(frozen=True)
class VersionedDataset:
    """A lake dataset ``root`` whose current version is catalog table ``database.table``."""

    root: str
    database: str
    table: str
    profile: CsvProfile = STRICT

    @property
    def name(self) -> str:
        return f"`{self.database}`.`{self.table}`"

    @property
    def log_table(self) -> str:
        return f"`{self.database}`.`{self.table}__versions`"

    def version_path(self, run_id: int) -> str:
        return f"{self.root}/run_id={run_id}"

    def versions(self, spark: SparkSession) -> DataFrame:
        if not spark.catalog.tableExists(self.log_table):
            return spark.createDataFrame([], LOG_SCHEMA)
        return spark.table(self.log_table)

    def write(self, df: DataFrame, run_id: int) -> None:
        """Write a version and publish it only once it is complete."""
        spark = df.sparkSession
        path = self.version_path(run_id)
        if files.exists(spark, path):
            raise FileExistsError(f"version {run_id} already exists")
        try:
            write_csv(df, path, self.profile)
        except Exception:
            files.delete_own_folder(spark, path)
            raise
        self._publish(spark, run_id, path, df.schema)

    def _publish(self, spark: SparkSession, run_id: int, path: str, schema: T.StructType) -> None:
        register_lake_table(spark, self.database, self.table, path, schema, self.profile)
        seq = self.versions(spark).agg(F.max("seq")).first()[0]
        entry = spark.createDataFrame([(run_id, path, (seq or 0) + 1)], LOG_SCHEMA)
        entry.write.mode("append").format("parquet").option(
            "path", f"{self.root}/_versions").saveAsTable(self.log_table)

    def current_run(self, spark: SparkSession):
        row = self.versions(spark).orderBy(F.col("seq").desc()).first()
        return None if row is None else row["run_id"]

    def read(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)


def compact(spark: SparkSession, database: str, table: str, path: str, schema: T.StructType,
            profile: CsvProfile = STRICT, target_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite the files of a registered lake folder into about total/target files.

    The new files go to a sibling folder and the catalog table is switched
    to it in one step.  The old files are left for the retention policy.
    """
    total = files.total_bytes(spark, path)
    n = max(1, math.ceil(total / target_bytes))
    register_lake_table(spark, database, table, path, schema, profile)
    data = read_csv(spark, path, schema, profile)
    new_path = f"{path.rstrip('/')}-compacted-{new_run_id()}"
    data.coalesce(n).write.options(**profile.write).csv(new_path)
    register_lake_table(spark, database, table, new_path, schema, profile)
    return new_path


def folder_report(spark: SparkSession, parent: str, current: str) -> DataFrame:
    """Folders directly under ``parent``: files, bytes, and which one is current.

    ``current`` is the folder a catalog table points at; every other folder
    may be removed by a retention policy.  The report only lists them;
    listing runs on executors and reads no file contents.
    """
    current_name = current.rstrip("/").rsplit("/", 1)[-1]
    listed = files.list_files(spark, parent).where(~F.col("path").contains("/_"))
    folder = F.regexp_extract(F.regexp_extract("path", r"^(.*)/[^/]+$", 1), r"([^/]+)$", 1)
    return (listed.groupBy(folder.alias("folder"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes"))
            .select("folder", "files", "bytes",
                    (F.col("folder") == F.lit(current_name)).alias("is_current"),
                    (F.col("folder") != F.lit(current_name)).alias("deletable")))
