"""CSV snapshots in lake folders.

Two write profiles are offered:

* ``PARITY`` is the historical one: header and comma only.  Spark's CSV
  writer then trims leading and trailing white space of strings, writes the
  empty string so that it reads back as NULL, and cuts timestamps to
  milliseconds.
* :func:`strict_profile` makes a round trip exact: no trimming, a distinct
  NULL marker (default ``\\N``), a doubled quote as escape and six fractional
  digits for timestamps.  The only value that does not survive is a string
  exactly equal to the NULL marker.

Read-back always uses the table's own schema (never inference) and
multi-line records, so quoted line breaks stay inside their value.

A replace writes the new snapshot beside the folder and switches the two by
renaming once it is complete, so a write that fails leaves the old rows
readable.  The replaced snapshot is kept under ``_replaced`` next to the folder,
where readers do not see it, until a retention policy removes it.  Readers that
must not see the moment between the two renames go through a catalog table (see
:mod:`tablesync.sinks.versions`).
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablesync.config import ensure_checkpoint_dir, new_run_id
from tablesync.sinks.files import exists, move


@dataclass(frozen=True)
class CsvProfile:
    name: str
    write: dict = field(default_factory=dict)
    read: dict = field(default_factory=dict)


PARITY = CsvProfile(
    name="parity",
    write={"header": "true", "sep": ","},
    read={"header": "true", "sep": ",", "multiLine": "true"},
)


def strict_profile(null_marker: str = "\\N") -> CsvProfile:
    opts = {
        "header": "true",
        "sep": ",",
        "escape": '"',
        "nullValue": null_marker,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return CsvProfile(name="strict", write=dict(opts), read={**opts, "multiLine": "true"})


STRICT = strict_profile()


def is_flat(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.ArrayType, T.MapType, T.StructType))


def non_flat_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not is_flat(f.dataType)]


def stage(df: DataFrame) -> DataFrame:
    """Materialise rows in the shared checkpoint folder and cut the lineage.

    Later actions read the staged copy instead of the source, so two sinks
    written from it hold the same rows even if the source changes or an
    executor is lost in between.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_csv(df: DataFrame, path: str, profile: CsvProfile = PARITY, *,
              partition_by: list[str] | None = None, mode: str = "overwrite",
              keep_replaced: bool = True) -> None:
    """Replace (or append to) the folder ``path`` with a CSV snapshot of ``df``.

    With ``keep_replaced=False`` the old files are overwritten in place; the
    rows must then not be read from ``path``.
    """
    bad = non_flat_columns(df.schema)
    if bad:
        raise TypeError(f"CSV cannot hold nested columns: {bad}")
    spark, target = df.sparkSession, path
    switch = mode == "overwrite" and keep_replaced and exists(spark, path)
    if switch:
        folder, name = posixpath.split(path.rstrip("/"))
        old = posixpath.join(folder, "_replaced", f".{name}-{new_run_id()}")
        target = f"{old}-next"
    writer = df.write.mode(mode).options(**profile.write)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(target)
    if switch:
        move(spark, path, old)
        move(spark, target, path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             profile: CsvProfile = PARITY) -> DataFrame:
    """Read a lake CSV folder back with an explicit schema."""
    return spark.read.schema(schema).options(**profile.read).csv(path)
