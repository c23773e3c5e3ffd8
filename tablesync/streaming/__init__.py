"""Structured Streaming versions of the replication and change-log jobs."""
