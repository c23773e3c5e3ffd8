"""Keep fixed lake and warehouse tables current from the user's own sources.

A JSON file names the sources, the tables with their key, cursor and masks, and
where the lake and the warehouse lie::

    {"sources": {"admin": {"format": "jdbc",
                           "options": {"url": "jdbc:mysql://host/admin", "fetchsize": "10000"},
                           "credentials": {"user": "svc", "password": {"env": "ADMIN_PASSWORD"}}}},
     "tables": [{"table": "patient_contacts", "source": "admin", "key": "contact_id",
                 "cursor": "updated_at", "target": "contacts",
                 "mask": {"columns": ["mobile", "telephone"], "method": "hmac_sha256",
                          "key": {"env": "MASK_KEY"}}}],
     "lake": {"database": "lake", "location": "s3a://lake/tables"},
     "warehouse": {"type": "catalog", "database": "prefix", "location": "s3a://warehouse/prefix",
                   "format": "orc", "options": {"compression": "zstd"}, "staging": "s3a://warehouse/staging"}}

Secrets are named by environment variable, so the file holds none.  ``target``
names a table in both sinks and tells equally named tables apart.

Every run asks each source for its largest cursor before it reads rows, pulls
what is newer than the table's bookmark, masks it, and puts it into the staging
folder, from which the lake and then the warehouse are loaded.  The bookmark
is saved last.  The first run takes the whole table, rows without a cursor too.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.masking import apply_policy
from tablesync.plans.incremental import run_increment, staged_in
from tablesync.sinks import files
from tablesync.sinks.bookmarks import RunLog
from tablesync.sinks.catalog import lake_tables
from tablesync.sinks.warehouse import CatalogWarehouse, between
from tablesync.sources.tables import newest_value, read_table
from tablesync.specs import Credentials, MaskPolicy, Source


class ConfigError(ValueError):
    """The configuration file is incomplete or contradicts itself."""


@dataclass(frozen=True)
class SyncedTable:
    table: str
    source: Source
    key: str
    cursor: str
    target: str
    mask: MaskPolicy | None = None


@dataclass(frozen=True)
class SyncConfig:
    tables: tuple[SyncedTable, ...]
    lake: CatalogWarehouse
    warehouse: CatalogWarehouse
    staging: str | None = None


REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_delivered", T.LongType()),
    T.StructField("bookmark", T.TimestampNTZType())])


def _secret(value: str | dict | None) -> str | None:
    if isinstance(value, dict):
        if value.get("env") not in os.environ:
            raise ConfigError(f"environment variable {value.get('env')!r} is not set")
        return os.environ[value["env"]]
    return value


def _source(name: str, entry: dict) -> Source:
    held = entry.get("credentials")
    credentials = Credentials(held["user"], _secret(held["password"])) if held else None
    form = entry["format"]
    suffix = entry.get("suffix", "" if form == "jdbc" else f".{form}")
    return Source(name, form, entry.get("location"), suffix, entry.get("options", {}), credentials)


def _mask(entry: dict | None) -> MaskPolicy | None:
    if entry is None:
        return None
    key = _secret(entry.get("key"))
    return MaskPolicy(tuple(entry["columns"]), entry.get("method", "hash"), key.encode() if key else None)


def parse_config(text: str) -> SyncConfig:
    """The configuration in a JSON text; raises ConfigError before anything is read or written."""
    try:
        held = json.loads(text)
        sources = {name: _source(name, entry) for name, entry in held["sources"].items()}
        tables = tuple(SyncedTable(t["table"], sources[t["source"]], t["key"], t["cursor"],
                                   t.get("target", t["table"]), _mask(t.get("mask"))) for t in held["tables"])
        lake, store = held["lake"], held["warehouse"]
        if store.get("type", "catalog") != "catalog":
            raise ConfigError(f"warehouse type {store['type']!r} cannot replace changed rows; use 'catalog'")
        warehouse = CatalogWarehouse(store["database"], store["location"], store.get("format", "parquet"),
                                     store.get("options", {}))
        config = SyncConfig(tables, lake_tables(lake["database"], lake["location"]), warehouse, store.get("staging"))
    except KeyError as missing:
        raise ConfigError(f"the configuration lacks or does not define {missing}") from None
    except json.JSONDecodeError as error:
        raise ConfigError(f"the configuration is not JSON: {error}") from None
    targets = [CatalogWarehouse.table_name(t.target).lower() for t in tables]
    doubled = sorted({t for t in targets if targets.count(t) > 1})
    if doubled or "sync_runs" in targets:
        raise ConfigError(f"targets used twice or reserved: {doubled or ['sync_runs']}")
    if lake["location"].rstrip("/") == store["location"].rstrip("/") or lake["database"] == store["database"]:
        raise ConfigError("lake and warehouse need databases and locations of their own")
    return config


def _load_whole(spark: SparkSession, config: SyncConfig, table: SyncedTable, rows: DataFrame, newest,
                runs: RunLog) -> int:
    """Make the rows that the source shows now the whole contents of both sinks."""
    seen = F.col(table.cursor).isNull()
    seen = seen if newest is None else seen | F.expr(between(table.cursor, None, newest))
    run = runs.start(spark, table.target, table.cursor, None, newest)
    try:
        with staged_in(apply_policy(rows.where(seen), table.mask), config.staging) as staged:
            for sink in (config.lake, config.warehouse):
                sink.replace(staged, table.target)
            count = staged.count()
    except Exception:
        runs.finish(spark, run, "failed")
        raise
    runs.finish(spark, run, "succeeded", count)
    return count


def sync(spark: SparkSession, config: SyncConfig) -> DataFrame:
    """Run all tables in order; returns table_name, rows_delivered (to each sink) and the bookmark."""
    runs, report = RunLog(config.warehouse), []
    for table in config.tables:
        after = runs.bookmark(spark, table.target)
        newest = newest_value(spark, table.source, table.table, table.cursor)
        rows = read_table(spark, table.source, table.table)
        if after is None:
            count = _load_whole(spark, config, table, rows, newest, runs)
        elif newest is None or newest <= after and runs.unfinished(spark, table.target, after) is None:
            count = 0
        else:
            count = sum(inc.count for inc in run_increment(
                spark, rows, table.target, table.cursor, after, config.lake, config.warehouse, runs, table.mask,
                table.key, newest, config.staging))
        report.append((table.target, count, newest))
    return spark.createDataFrame(report, REPORT)


def sync_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Sync as the JSON file at ``path`` says (any file system that Spark can read)."""
    return sync(spark, parse_config(files.read_text(spark, path)))
