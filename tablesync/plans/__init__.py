"""Jobs: replication runs and the reports built on the replicated tables."""
