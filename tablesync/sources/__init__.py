"""Readers for source tables: JDBC databases and folders of files."""

from tablesync.sources.tables import SourceError, quote_identifier, read_table

__all__ = ["SourceError", "quote_identifier", "read_table"]
