"""Replication runs: read, mask, stage once, write the lake, load the warehouse.

Each table is read whole from its source, masked (if it is private) in one
projection, and materialised once.  For a catalog warehouse the materialised
copy is the warehouse's own next version, written but not yet published;
otherwise it is a checkpoint in the shared folder.  The lake snapshot is
written from that copy, and only then is the warehouse version published, so
both sinks hold the same rows, a lake failure prevents the warehouse load,
clear values of masked columns are never cached or written, and the source is
scanned once.  The plan has no shuffle: scan, project, write.

Before any write, :func:`preflight_checks` verifies every spec (mask columns
exist, lake paths are distinct and not nested, all columns are flat), so a
bad spec cannot leave some tables refreshed and others stale.  During the
run the first failure stops it with an error naming the table and the sink.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.masking import apply_policy
from tablesync.sinks import files
from tablesync.sinks.lake import PARITY, CsvProfile, non_flat_columns, stage, write_csv
from tablesync.sinks.warehouse import CatalogWarehouse
from tablesync.sources.tables import read_table
from tablesync.specs import TableSpec


class PreflightError(ValueError):
    """At least one table spec failed a check; nothing was written."""


class SinkError(RuntimeError):
    """A sink write failed; names the table and the sink."""

    def __init__(self, table: str, sink: str, message: str):
        super().__init__(f"table {table!r}, sink {sink!r}: {message}")
        self.table = table
        self.sink = sink


@dataclass(frozen=True)
class CheckResult:
    table_name: str
    check_name: str
    ok: bool
    detail: str | None


CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("ok", T.BooleanType(), False),
    T.StructField("detail", T.StringType(), True),
])


def _norm(path: str) -> str:
    return path.rstrip("/")


def preflight_checks(specs: Sequence[TableSpec],
                     schemas: Sequence[T.StructType]) -> list[CheckResult]:
    """Check each spec against its table's schema (in the same order); no rows are read.

    Every pair of specs is compared, so tables of the same name from two
    sources cannot share a lake folder or a warehouse table.
    """
    out = []
    paths = [_norm(s.lake_path) for s in specs]
    targets = [CatalogWarehouse.table_name(s.target).lower() for s in specs]
    for i, (spec, schema) in enumerate(zip(specs, schemas, strict=True)):
        names = {f.name.lower() for f in schema.fields}
        wanted = list(spec.mask.columns) if spec.mask else []
        missing = [c for c in wanted if c.lower() not in names]
        out.append(CheckResult(spec.table, "mask_columns", not missing,
                               ",".join(missing) if missing else None))
        mine = paths[i]
        clashes = [specs[k].table for k, p in enumerate(paths) if k != i and (
            p == mine or p.startswith(mine + "/") or mine.startswith(p + "/")
            or targets[k] == targets[i])]
        out.append(CheckResult(spec.table, "lake_path", not clashes,
                               ",".join(clashes) if clashes else None))
        nested = non_flat_columns(schema)
        out.append(CheckResult(spec.table, "flat_types", not nested,
                               ",".join(nested) if nested else None))
    return out


def checks_frame(spark: SparkSession, checks: list[CheckResult]) -> DataFrame:
    rows = [(c.table_name, c.check_name, c.ok, c.detail) for c in checks]
    return spark.createDataFrame(rows, CHECK_SCHEMA)


@dataclass(frozen=True)
class SinkReport:
    table_name: str
    sink: str
    rows: int


def _scrub(spec: TableSpec, exc: Exception) -> str:
    msg = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
    for s in spec.source.secrets():
        msg = msg.replace(s, "***")
    return msg


def replicate(spark: SparkSession, specs: Sequence[TableSpec], warehouse, *,
              profile: CsvProfile = PARITY, warehouse_mode: str = "append") -> list[SinkReport]:
    """Replicate tables in list order to their lake folders and the warehouse.

    ``warehouse_mode`` is ``"append"`` (add the rows) or ``"replace"`` (swap
    in the rows as the table's whole contents, safe to retry).
    """
    if warehouse_mode not in ("append", "replace"):
        raise ValueError("warehouse_mode must be 'append' or 'replace'")
    frames = [read_table(spark, s.source, s.table, s.split) for s in specs]
    checks = preflight_checks(specs, [df.schema for df in frames])
    failed = [c for c in checks if not c.ok]
    if failed:
        raise PreflightError("; ".join(
            f"{c.table_name}: {c.check_name} failed ({c.detail})" for c in failed))
    reports = []
    for spec, frame in zip(specs, frames):
        masked = apply_policy(frame, spec.mask)
        staged_path = None
        try:
            if hasattr(warehouse, "stage"):
                staged_path = warehouse.stage(masked, spec.target)
                staged = warehouse.read_staged(spark, staged_path)
            else:
                staged = stage(masked)
        except Exception as exc:
            raise SinkError(spec.table, "source", _scrub(spec, exc)) from None
        seen = Observation(f"lake_{spec.table}")
        try:
            write_csv(staged.observe(seen, F.count(F.lit(1)).alias("rows")), spec.lake_path,
                      profile)
        except Exception as exc:
            if staged_path is not None:
                files.delete_own_folder(spark, staged_path)
            raise SinkError(spec.table, "lake", _scrub(spec, exc)) from None
        reports.append(SinkReport(spec.table, "lake", int(seen.get["rows"])))
        try:
            if staged_path is not None:
                warehouse.publish(spark, spec.target, staged_path, warehouse_mode)
            elif warehouse_mode == "append":
                warehouse.append(staged, spec.target)
            else:
                warehouse.replace(staged, spec.target)
        except Exception as exc:
            raise SinkError(spec.table, "warehouse", _scrub(spec, exc)) from None
        reports.append(SinkReport(spec.table, "warehouse", reports[-1].rows))
    return reports


def sink_summary(df: DataFrame, table: str, sink: str, key: str) -> DataFrame:
    """One row of totals over a sink's copy: rows, key sum, NULL cells, characters."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    nulls = [F.col(f"`{c}`").isNull().cast("long") for c in df.columns]
    chars = [F.coalesce(F.char_length(F.col(f"`{c}`")), F.lit(0)).cast("long") for c in strings]
    null_expr = sum(nulls[1:], nulls[0]) if nulls else F.lit(0)
    char_expr = sum(chars[1:], chars[0]) if chars else F.lit(0)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col(key).cast("long")).alias("key_sum"),
        F.sum(null_expr).cast("long").alias("null_cells"),
        F.sum(char_expr).cast("long").alias("string_chars"),
    ).select(F.lit(table).alias("table_name"), F.lit(sink).alias("sink"), "*")
