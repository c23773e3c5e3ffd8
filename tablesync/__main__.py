"""Run one job from the command line.

    spark-submit --py-files tablesync.zip tablesync/__main__.py JOB TABLES_DIR [--output PATH]
    python -m tablesync JOB TABLES_DIR [--output PATH] [--show N]
    python -m tablesync sync CONFIG.json

``sync`` takes a configuration file in place of the folder of tables (see
:mod:`tablesync.plans.configured`).  The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are taken from spark-submit or the
defaults of the installation.  The result is written as Parquet to
``--output`` when given, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from tablesync.plans import (change_jobs, lake_jobs, privacy_jobs, quality_jobs, replication_jobs,
                             upkeep_jobs)
from tablesync.plans.configured import sync_from_file

MODULES = (replication_jobs, change_jobs, quality_jobs, privacy_jobs, lake_jobs, upkeep_jobs)


def available_jobs() -> dict:
    """Public job functions of the job modules, by name."""
    jobs = {"sync": sync_from_file}
    for mod in MODULES:
        for name in getattr(mod, "__dict__", {}):
            fn = getattr(mod, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "")
                    == mod.__name__ and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
                    and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)):
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tablesync", description="Run one replication job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder with one Parquet file per source table; for sync, the file")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tablesync-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
