"""Switch readers of many tables to new copies in one step.

The views of all tables in a group ask one small view, the group's pointer,
which refresh they should show.  A refresh writes every copy first and lists it
in its table's view beside the copy that readers see now; both name the refresh
that they belong to.  Redefining the pointer is then the only step that readers
notice, whatever the number of tables and sinks.  Spark inlines the pointer's
constant when it plans a query, so copies of other refreshes are not read.

A refresh that fails leaves the pointer alone, and the last complete one stays
readable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablesync.config import new_run_id
from tablesync.functions.timeutil import sql_literal
from tablesync.operators.masking import apply_policy
from tablesync.sinks import files
from tablesync.sinks.warehouse import CatalogWarehouse, Part
from tablesync.sources.tables import read_table
from tablesync.specs import TableSpec


@dataclass(frozen=True)
class TableGroup:
    """Tables of one or more sinks that are refreshed together; ``home`` keeps the pointer."""

    home: CatalogWarehouse
    name: str = "current_refresh"

    @property
    def _log(self) -> str:
        return self.home.folder(self.name, "_refreshes")

    def current(self, spark: SparkSession) -> str | None:
        """The refresh that readers see, None before the first one is complete."""
        pointer = self.home.qualified(self.name)
        if not spark.catalog.tableExists(pointer):
            done = sorted(name for name in files.names_in(spark, self._log) if name[0] != ".")
            self._point(spark, files.read_text(spark, f"{self._log}/{done[-1]}") if done else "none")
        found = spark.table(pointer).first()[0]
        return None if found == "none" else found

    def _point(self, spark: SparkSession, refresh: str) -> None:
        self.home.ensure(spark)
        spark.sql(f"CREATE OR REPLACE VIEW {self.home.qualified(self.name)} AS SELECT {sql_literal(refresh)} AS refresh")

    def add(self, spark: SparkSession, sink: CatalogWarehouse, table: str, df: DataFrame, refresh: str) -> DataFrame:
        """Write a table's next copy, which readers do not see yet; returns the rows as written."""
        seen = f"(SELECT refresh FROM {self.home.qualified(self.name)}) = "
        now = self.current(spark)
        held = [part for part in sink.parts(spark, table) if now and part.refresh == seen + sql_literal(now)]
        path = sink.stage(df, table)
        sink.list_parts(spark, table, [*held, Part(path.rsplit("/", 1)[-1], refresh=seen + sql_literal(refresh))],
                        df.schema)
        return sink.read_staged(spark, path, df.schema)

    def switch(self, spark: SparkSession, refresh: str) -> None:
        """Let readers of all tables see the copies of a complete refresh."""
        self._point(spark, refresh)
        files.write_text(spark, f"{self._log}/{len(files.names_in(spark, self._log)):09d}", refresh)


def refresh_together(spark: SparkSession, specs: Sequence[TableSpec], sinks: Sequence[CatalogWarehouse],
                     group: TableGroup) -> str:
    """Copy all tables, masked, to all sinks and switch their readers at once; returns the refresh's id.

    Each source is read once: the later sinks get the rows that the first one holds.
    Columns of the tables have to stay the same from one refresh to the next.
    """
    refresh = new_run_id()
    for spec in specs:
        rows = apply_policy(read_table(spark, spec.source, spec.table, spec.split), spec.mask)
        for sink in sinks:
            rows = group.add(spark, sink, spec.target, rows, refresh)
    group.switch(spark, refresh)
    return refresh
