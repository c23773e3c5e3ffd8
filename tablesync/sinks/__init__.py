"""Sinks: CSV lake folders, warehouse tables, bookmarks and file utilities."""
