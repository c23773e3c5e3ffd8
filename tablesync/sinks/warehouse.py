"""Warehouse tables.

:class:`CatalogWarehouse` keeps each table as a few parts, the first of which
usually holds most rows.  A later part adds rows and may say which earlier rows
it replaces: those with certain keys, those that meet a condition, or both.
Readers query the view ``<database>.<table>``, which combines the parts.  A load
first writes its part in full and then redefines the view in one catalog
operation, so readers see either the old or the new contents, and what an
upsert writes grows with the change and not with the table.  :meth:`fold`
rewrites the parts as one, which keeps reading fast; run it from time to time,
as after every ten or twenty loads.  One job at a time may load a table.  Parts
that are no longer in use are left for the operator's retention policy.  A list
of the parts also lies in the warehouse's folder, from which a session with an
empty catalog defines the view again.

:class:`JdbcWarehouse` appends to a database table through Spark's JDBC
writer (batched inserts, one connection per partition).
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.config import new_run_id
from tablesync.functions.timeutil import sql_literal
from tablesync.sinks import files
from tablesync.sources.tables import quote_identifier
from tablesync.specs import Credentials

PARTS, NOTES = "tablesync.parts", "tablesync.notes"
#: Files end after so many rows: one task reads a whole CSV file, as its values may hold line breaks.
ROWS_PER_FILE = 250_000


def columns_of(schema) -> list:
    """Names and types, ignoring nullability (files always read back nullable)."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _bq(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def between(column: str, lo, hi) -> str:
    """SQL condition lo < column <= hi; a bound of None is open."""
    name = _bq(column)
    bounds = [f"{name} > {sql_literal(lo)}"] if lo is not None else []
    bounds += [f"{name} <= {sql_literal(hi)}"] if hi is not None else []
    return " AND ".join(bounds) or f"{name} IS NOT NULL"


@dataclass(frozen=True)
class Part:
    """Rows of one load, and which rows of earlier parts they replace.

    ``rows`` and ``keys`` name folders.  With ``key`` set, earlier rows go whose
    key is in ``keys`` or, without that, among the part's own rows.
    ``replaces`` is an SQL condition on earlier rows.  ``load`` is the caller's
    name of the load.  ``refresh`` is an SQL condition under which readers see the
    part at all (see :mod:`tablesync.sinks.together`).
    """

    rows: str | None = None
    keys: str | None = None
    key: str | None = None
    replaces: str | None = None
    load: str | None = None
    refresh: str | None = None


@dataclass(frozen=True)
class CatalogWarehouse:
    """Warehouse tables in the Spark catalog, one database per warehouse.

    ``format`` and ``options`` are those of any file source of Spark that can
    be written and read with a given schema.
    """

    database: str
    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, compare=False)
    written: set[str] = field(default_factory=set, compare=False, repr=False)

    @staticmethod
    def table_name(table: str) -> str:
        """Catalog-safe name: characters other than letters, digits and _ become _.

        Source names such as ``private-table 2`` are legal in databases but not
        in Spark's catalog.
        """
        return re.sub(r"[^A-Za-z0-9_]", "_", table)

    def qualified(self, table: str) -> str:
        return f"{_bq(self.database)}.{_bq(self.table_name(table))}"

    def _part_table(self, table: str, folder: str) -> str:
        name = f"{self.table_name(table)}_{folder.replace('-', '_')}"
        return f"{_bq(self.database + '__parts')}.{_bq(name)}"

    def ensure(self, spark: SparkSession) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_bq(self.database)} LOCATION '{self.location}'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_bq(self.database + '__parts')} "
                  f"LOCATION '{self.location}/_parts'")

    def exists(self, spark: SparkSession, table: str) -> bool:
        return spark.catalog.tableExists(self.qualified(table)) or self._recall(spark, table)

    def _recall(self, spark: SparkSession, table: str) -> bool:
        """Define the view again from the latest list of parts, if there is one."""
        lists = sorted(name for name in files.names_in(spark, self._lists(table)) if name[0] != ".")
        if not lists:
            return False
        saved = json.loads(files.read_text(spark, f"{self._lists(table)}/{lists[-1]}"))
        schema, parts = T.StructType.fromJson(saved["schema"]), [Part(**part) for part in saved["parts"]]
        self.ensure(spark)
        for part in parts:
            self._register(spark, table, part, schema)
        self._define(spark, table, parts, schema, saved["notes"])
        return True

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        self.exists(spark, table)
        return spark.table(self.qualified(table))

    def _property(self, spark: SparkSession, table: str, name: str) -> list:
        if not self.exists(spark, table):
            return []
        found = spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").where(F.col("key") == name).first()
        return json.loads(found["value"]) if found else []

    def notes(self, spark: SparkSession, table: str) -> list[str]:
        """What jobs have noted about the table's present contents, such as columns masked later."""
        return self._property(spark, table, NOTES)

    def parts(self, spark: SparkSession, table: str) -> list[Part]:
        """The parts that readers see now, oldest first."""
        return [Part(**part) for part in self._property(spark, table, PARTS)]

    def folder(self, table: str, name: str) -> str:
        return f"{self.location}/{self.table_name(table)}/{name}"

    def _lists(self, table: str) -> str:
        """Folder for the lists of parts, apart from the parts themselves."""
        return f"{self.location}/_lists/{self.table_name(table)}"

    def _write(self, df: DataFrame, table: str, kind: str = "v") -> str:
        """Write rows (v) or keys (k) to a folder of their own, which no reader sees yet."""
        name = f"{kind}-{new_run_id()}"
        path = self.folder(table, name)
        self.written.add(path)
        df.write.format(self.format).options(**{"maxRecordsPerFile": ROWS_PER_FILE, **self.options}).save(path)
        return name

    def _register(self, spark: SparkSession, table: str, part: Part, schema: T.StructType) -> None:
        for name, columns in ((part.rows, schema), (part.keys, part.keys and T.StructType([schema[part.key]]))):
            if name and not spark.catalog.tableExists(self._part_table(table, name)):
                spark.catalog.createTable(self._part_table(table, name), path=self.folder(table, name),
                                          source=self.format, schema=columns, **self.options)

    def list_parts(self, spark: SparkSession, table: str, parts: list[Part], schema: T.StructType,
                 notes: list[str] | None = None) -> None:
        """Let readers see exactly these parts (one catalog operation)."""
        self.ensure(spark)
        notes = self.notes(spark, table) if notes is None else notes
        self._register(spark, table, parts[-1], schema)
        self._define(spark, table, parts, schema, notes)
        number = len(files.names_in(spark, self._lists(table)))
        files.write_text(spark, f"{self._lists(table)}/{number:09d}.json", json.dumps(
            {"schema": schema.jsonValue(), "parts": self._listed(parts), "notes": notes}))

    @staticmethod
    def _listed(parts: list[Part]) -> list[dict]:
        return [{k: v for k, v in asdict(part).items() if v is not None} for part in parts]

    def _define(self, spark: SparkSession, table: str, parts: list[Part], schema: T.StructType,
                notes: list[str]) -> None:
        held = {PARTS: self._listed(parts), NOTES: notes}
        properties = ", ".join(f"'{name}' = {sql_literal(json.dumps(value))}" for name, value in held.items())
        spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(table)} TBLPROPERTIES ({properties}) "
                  f"AS {self.combined(table, parts, schema)}")

    def combined(self, table: str, parts: list[Part], schema: T.StructType) -> str:
        """SQL that reads the rows of all parts which no later part replaces."""
        columns = ", ".join(_bq(name) for name in schema.names)
        keyed = [(at, part) for at, part in enumerate(parts) if part.key]
        rows = []
        for at, part in enumerate(parts):
            if part.rows:
                gone = [f"NOT coalesce({later.replaces}, false)" for later in parts[at + 1:] if later.replaces]
                gone += [part.refresh] if part.refresh else []
                number = f", {at} AS `_part`" if keyed else ""
                rows.append(f"SELECT {columns}{number} FROM {self._part_table(table, part.rows)}"
                            + (" WHERE " + " AND ".join(gone) if gone else ""))
        query = " UNION ALL ".join(rows)
        for key in sorted({part.key for _, part in keyed}):
            lists = " UNION ALL ".join(
                f"SELECT {_bq(key)} AS `_key`, {at} AS `_later` FROM {self._part_table(table, part.keys or part.rows)}"
                for at, part in keyed if part.key == key)
            query = (f"SELECT r.* FROM ({query}) r LEFT ANTI JOIN ({lists}) k "
                     f"ON r.{_bq(key)} = k.`_key` AND r.`_part` < k.`_later`")
        return f"SELECT {columns} FROM ({query})" if keyed else query

    def _add(self, spark: SparkSession, table: str, part: Part) -> None:
        self.list_parts(spark, table, [*self.parts(spark, table), part], self.read(spark, table).schema)

    def _conform(self, df: DataFrame, table: str) -> DataFrame:
        """The table's columns, by name and with its types."""
        schema = self.read(df.sparkSession, table).schema
        return df.select(*[F.col(_bq(f.name)).cast(f.dataType).alias(f.name) for f in schema])

    def has_load(self, spark: SparkSession, table: str, load: str) -> bool:
        return any(part.load == load for part in self.parts(spark, table))

    def append(self, df: DataFrame, table: str, load: str | None = None) -> None:
        """Append all rows; columns are matched by name.  A ``load`` that is already there is not added again."""
        spark = df.sparkSession
        if not self.exists(spark, table):
            self.list_parts(spark, table, [Part(self._write(df, table), load=load)], df.schema)
        elif load is None or not self.has_load(spark, table, load):
            self._add(spark, table, Part(self._write(self._conform(df, table), table), load=load))

    def replace(self, df: DataFrame, table: str, notes: tuple[str, ...] = (), load: str | None = None) -> None:
        """Make ``df`` the table's whole contents, and ``notes`` all that is noted about them."""
        self.list_parts(df.sparkSession, table, [Part(self._write(df, table), load=load)], df.schema, list(notes))

    def stage(self, df: DataFrame, table: str) -> str:
        """Write rows as a new part that readers do not see yet; returns its folder."""
        return self.folder(table, self._write(df, table))

    def read_staged(self, spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        return (reader.schema(schema) if schema else reader).load(path)

    def publish(self, spark: SparkSession, table: str, path: str, mode: str = "append") -> None:
        """Make a staged part visible, beside the table's rows or (``replace``) in their place; nothing is copied."""
        staged = Part(path.rsplit("/", 1)[-1])
        schema = self.read_staged(spark, path).schema
        held = [] if mode == "replace" else self.parts(spark, table)
        if held and columns_of(schema) != columns_of(self.read(spark, table).schema):
            self.append(self.read_staged(spark, path), table)
            return
        self.list_parts(spark, table, [*held, staged], schema)

    def replace_range(self, table: str, column: str, lo, hi, source_rows: DataFrame, key: str | None = None) -> None:
        """Delete rows with lo < column <= hi and insert the source rows of that range.

        With ``key``, rows outside of the range go too if an inserted row has their key.
        """
        held = between(column, lo, hi)
        rows = self._write(self._conform(source_rows.where(held), table), table)
        self._add(source_rows.sparkSession, table, Part(rows, key=key, replaces=held))

    def upsert(self, table: str, increment: DataFrame, key: str, load: str | None = None) -> None:
        """Update rows whose key is in ``increment``, insert the others."""
        rows = self._write(self._conform(increment, table), table)
        self._add(increment.sparkSession, table, Part(rows, key=key, load=load))

    def update_small(self, table: str, rows: DataFrame, key: str) -> None:
        """Upsert into a small table, such as a log of runs, by writing it anew as one part."""
        if self.exists(rows.sparkSession, table):
            held = self.read(rows.sparkSession, table)
            rows = held.join(rows.select(key), key, "left_anti").unionByName(self._conform(rows, table)).coalesce(1)
        self.replace(rows, table)

    def delete_keys(self, table: str, keys: DataFrame, key: str) -> None:
        """Remove the rows whose key is in ``keys``; only the keys are written."""
        gone = self._write(self._conform_key(keys, table, key), table, "k")
        self._add(keys.sparkSession, table, Part(keys=gone, key=key))

    def change(self, table: str, upserts: DataFrame, deleted: DataFrame, key: str) -> None:
        """Upsert some rows and delete the rows of other keys, as one change."""
        rows = self._write(self._conform(upserts, table), table)
        touched = self._conform_key(deleted, table, key).unionByName(self._conform_key(upserts, table, key))
        self._add(upserts.sparkSession, table, Part(rows, self._write(touched, table, "k"), key))

    def _conform_key(self, df: DataFrame, table: str, key: str) -> DataFrame:
        kind = self.read(df.sparkSession, table).schema[key].dataType
        return df.select(F.col(_bq(key)).cast(kind).alias(key))

    def delete_where(self, spark: SparkSession, table: str, condition: Column) -> None:
        """Rewrite the table without the rows matching ``condition`` (NULL counts as no match)."""
        self.replace(self.read(spark, table).where(~F.coalesce(condition, F.lit(False))), table)

    def fold(self, spark: SparkSession, table: str) -> None:
        """Rewrite all parts as one, without replaced rows.  The last load's name is kept."""
        held = self.parts(spark, table)
        if len(held) > 1:
            rows = self.read(spark, table)
            loads = [part.load for part in held if part.load]
            whole = Part(self._write(rows, table), load=loads[-1] if loads else None)
            self.list_parts(spark, table, [whole], rows.schema)

    def read_all_versions(self, spark: SparkSession, table: str) -> DataFrame:
        """The rows of every part on disk, those no longer in use included."""
        schema = self.read(spark, table).schema
        return self.read_staged(spark, self.folder(table, "v-*"), schema)

    def drop_superseded(self, spark: SparkSession, table: str) -> None:
        """Delete folders that this object wrote and no reader needs; others are left to their owner."""
        used = {self.folder(table, name) for part in self.parts(spark, table)
                for name in (part.rows, part.keys) if name}
        own = self.folder(table, "")
        for path in sorted(self.written):
            if path.startswith(own) and path not in used:
                spark.sql(f"DROP TABLE IF EXISTS {self._part_table(table, path[len(own):])}")
                files.delete_own_folder(spark, path)
                self.written.remove(path)


@dataclass(frozen=True)
class JdbcWarehouse:
    """A warehouse reached over JDBC; tables are ``<schema>.<table>``."""

    url: str
    schema: str
    credentials: Credentials
    driver: str | None = None
    batchsize: int = 10000

    def qualified(self, table: str) -> str:
        return quote_identifier(f"{self.schema}.{table}")

    def _props(self) -> dict:
        p = {"user": self.credentials.user, "password": self.credentials.password,
             "batchsize": str(self.batchsize)}
        if self.driver:
            p["driver"] = self.driver
        return p

    def append(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self.url, self.qualified(table), mode="append", properties=self._props())

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, self.qualified(table),
                               properties={**self._props(), "preferTimestampNTZ": "true"})

    def replace(self, df: DataFrame, table: str) -> None:
        """Not offered: an atomic swap needs the database's own staging-table transaction.

        Spark's JDBC writer can only truncate and insert, which readers would
        see half done.  Load a staging table with :meth:`append` and swap it in
        with the database's tools, or use :class:`CatalogWarehouse`.
        """
        raise NotImplementedError(
            "atomic replace is not available over JDBC; append to a staging table and swap "
            "it in the database, or use CatalogWarehouse")

    def __repr__(self) -> str:
        return f"JdbcWarehouse(url={self.url!r}, schema={self.schema!r}, credentials=***)"


def version_report(spark: SparkSession, warehouse: CatalogWarehouse, table: str) -> DataFrame:
    """Part folders of a warehouse table: files, bytes, and whether readers use them.

    A folder that is not current may be removed by a retention policy; the
    report only lists them.  Listing runs on executors and reads no file contents.
    """
    used = [name for part in warehouse.parts(spark, table) for name in (part.rows, part.keys) if name]
    listed = files.list_files(spark, warehouse.folder(table, "")).where(~F.col("path").contains("/_"))
    version = F.regexp_extract("path", r"/([vk]-[0-9a-f]+)/", 1)
    current = F.col("version").isin(used)
    return (listed.groupBy(version.alias("version"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes"))
            .select(F.lit(table).alias("table_name"), "version", "files", "bytes",
                    current.alias("is_current"), (~current).alias("deletable")))
