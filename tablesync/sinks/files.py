"""File-system helpers that work on any Hadoop-compatible path (local, HDFS, S3A).

Listing uses Spark's ``binaryFile`` source without reading file contents, so
it runs on executors and scales with the number of files.  Deletion is only
ever applied to folders that the calling job created itself in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.config import new_run_id


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, length) of every data file under ``path``; contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(path).select("path", "length"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; missing parents of the target are made."""
    fs, p = _fs(spark, source)
    _, t = _fs(spark, target)
    fs.mkdirs(t.getParent())
    if not fs.rename(p, t):
        raise OSError(f"cannot rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that must not exist yet; it appears complete or not at all."""
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}-{new_run_id()}"
    fs, p = _fs(spark, draft)
    out = fs.create(p)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    move(spark, draft, path)


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.option("wholetext", "true").text(path).first()[0]


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a small folder; none if it does not exist."""
    fs, p = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created in the same run (staging copies)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def count_files(spark: SparkSession, path: str) -> int:
    if not exists(spark, path):
        return 0
    return list_files(spark, path).count()


def total_bytes(spark: SparkSession, path: str) -> int:
    row = list_files(spark, path).agg(F.sum("length")).first()
    return int(row[0] or 0)
