"""Relational operators of the replication jobs, built from DataFrame operations."""
