"""Session-level settings: where shared scratch output goes, and run ids."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Lake folders, warehouse data and staged copies that a job makes for itself
    live under this folder, so every executor can read them.  On a cluster the
    setting must be present; only a local session without it gets a fresh
    temporary folder, which then also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if sc.getCheckpointDir() is None:
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a folder shared by all executors"
                )
            configured = tempfile.mkdtemp(prefix="tablesync-")
        sc.setCheckpointDir(configured)
    return (configured or sc.getCheckpointDir()).rstrip("/")


def new_run_id() -> str:
    """A short unique id for one run; used in folder and database names."""
    return uuid.uuid4().hex[:12]


def new_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared folder (not created until written)."""
    return f"{shared_dir(spark)}/{label}-{new_run_id()}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    shared_dir(spark)
