"""tablesync: replicate relational tables into a data lake and a warehouse with Spark.

The library reads tables from one or more sources (JDBC databases or folders of
files), masks personal columns, and writes each table both as a CSV snapshot in
a lake folder and as a warehouse table.  Around that core it offers incremental
pulls, change-log (CDC) processing, reloads that are safe to repeat, data
quality and privacy checks, and Structured Streaming variants of the same jobs.

Everything is expressed with the DataFrame API so that Catalyst can push
filters and projections into the scans; nothing runs on the driver except
small metadata (schemas, bookmarks, a handful of bounds).
"""

from tablesync.operators.masking import mask_columns, replace_columns
from tablesync.plans.replication import PreflightError, SinkError, replicate
from tablesync.sinks.lake import PARITY, STRICT, read_csv, strict_profile, write_csv
from tablesync.sinks.warehouse import CatalogWarehouse, JdbcWarehouse
from tablesync.sources.tables import balanced_split, read_table
from tablesync.specs import Credentials, MaskPolicy, RangeSplit, Source, TableSpec

__all__ = [
    "CatalogWarehouse", "Credentials", "JdbcWarehouse", "MaskPolicy", "PARITY",
    "PreflightError", "RangeSplit", "STRICT", "SinkError", "Source", "TableSpec",
    "balanced_split", "mask_columns", "read_csv", "read_table", "replace_columns",
    "replicate", "strict_profile", "write_csv",
]
