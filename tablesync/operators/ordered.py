"""Order-based computations over a whole table without a single-task window.

A window with no partition key runs in one task; on a large table that task
holds every row.  These helpers range-partition the rows by the ordering
column, do the per-row work inside each partition in parallel, and carry what
crosses the partitions' borders through a table with one row per partition.
The plan is the same for any number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.config import ensure_checkpoint_dir
from tablesync.functions.timeutil import literal

# Rows per range partition that one task sorts comfortably.
ROWS_PER_BUCKET = 2_000_000


def quantile_bounds(df: DataFrame, column: str, buckets: int,
                    accuracy: int | None = None) -> list:
    """Increasing inner split points that cut ``column`` into ~equal buckets.

    Uses Spark's ``percentile_approx`` sketch: only ``buckets - 1`` values
    reach the driver.  Equal split points (one value holding many rows) are
    merged, so the result may have fewer entries.
    """
    if buckets <= 1:
        return []
    qs = [i / buckets for i in range(1, buckets)]
    acc = accuracy or max(10000, 20 * buckets)
    row = df.agg(F.percentile_approx(F.col(column), qs, acc).alias("q")).first()
    values = row["q"] or []
    out = []
    for v in values:
        if v is not None and (not out or v > out[-1]):
            out.append(v)
    return out


def bucket_of(column: str | Column, bounds: list) -> Column:
    """Bucket number of each row: how many split points are <= the value.

    NULL values land in bucket 0.
    """
    c = F.col(column) if isinstance(column, str) else column
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[literal(b) for b in bounds]), lambda bound: bound <= c))


def default_buckets(df: DataFrame, rows: int | None = None) -> int:
    """Shuffle-partition count, raised so that no bucket exceeds ROWS_PER_BUCKET rows."""
    spark = df.sparkSession
    base = max(2, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    if rows is None:
        return base
    return max(base, math.ceil(rows / ROWS_PER_BUCKET))


def range_parts(df: DataFrame, order_col: str, part: str, parts: int | None = None) -> DataFrame:
    """The rows with the number of their range partition: higher numbers hold larger ``order_col``.

    Equal values share a partition.  The rows are stored, so that a retried task
    finds them in the same partition again.
    """
    n = parts or default_buckets(df, df.count())
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(n, order_col).withColumn(part, F.spark_partition_id()).checkpoint(eager=True)


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
              buckets: int | None = None) -> DataFrame:
    """Add the largest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` must be unique.  Within a range partition a window gives the
    running maximum, and a table with one row per partition gives the maximum of
    all earlier ones.
    """
    b = range_parts(df, order_col, "_bucket", buckets)
    per_bucket = b.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_before"))
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    return (b.withColumn("_in", F.max(value_col).over(within))
            .join(F.broadcast(offsets), "_bucket", "left")
            .withColumn(out_col, F.greatest("_in", "_before"))
            .drop("_bucket", "_in", "_before"))


def kth_smallest(df: DataFrame, column: str, k: int, buckets: int | None = None):
    """The k-th smallest (1-based) non-NULL value of ``column``, exactly.

    The partitions' row counts locate the one holding rank k; only its rows
    are ranked.
    """
    b = range_parts(df.select(column).where(F.col(column).isNotNull()), column, "_bucket", buckets)
    counts = sorted((r["_bucket"], r["n"]) for r in
                    b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    seen = 0
    for bucket, cnt in counts:
        if seen + cnt >= k:
            rank = k - seen
            w = Window.orderBy(column)
            row = (b.where(F.col("_bucket") == bucket)
                   .select(column, F.row_number().over(w).alias("_r"))
                   .where(F.col("_r") == rank).first())
            return row[column]
        seen += cnt
    return None


def lowest_fraction_max(df: DataFrame, column: str, fraction: float):
    """Largest value among the lowest ``fraction`` of distinct non-NULL values."""
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    n = distinct.count()
    if n == 0:
        return None
    k = max(1, math.floor(fraction * n + 1e-9))
    return kth_smallest(distinct, column, k)


def numbered_within(df: DataFrame, key: str, order_col: str, value_col: str,
                    buckets: int | None = None) -> DataFrame:
    """Add ``_rank`` (1, 2, ... by ``order_col`` within ``key``) and ``_next``
    (``value_col`` of the following row of the same key, NULL for the last).

    A window partitioned by ``key`` alone would sort a key holding a large
    share of the rows in one task.  Here each key's rows are further split by
    range partitions of ``order_col``; ranks and successors are taken inside
    each (key, partition), and a summary with at most one row per partition
    of a key carries counts and first values across them.  ``order_col``
    must be unique within a key.
    """
    b = range_parts(df, order_col, "_sub", buckets)
    local = Window.partitionBy(key, "_sub").orderBy(order_col)
    rows = (b.withColumn("_local_rank", F.row_number().over(local))
            .withColumn("_local_next", F.lead(value_col).over(local)))
    summary = b.groupBy(key, "_sub").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v"))).alias("_m"))
    summary = summary.select(key, "_sub", "_n", F.col("_m.v").alias("_first"))
    across = Window.partitionBy(key).orderBy("_sub")
    summary = summary.select(
        key, "_sub", "_n",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.lead("_first").over(across).alias("_next_first"))
    joined = rows.join(summary, [key, "_sub"])
    last_in_bucket = F.col("_local_rank") == F.col("_n")
    return (joined.withColumn("_rank", (F.col("_before") + F.col("_local_rank")).cast("int"))
            .withColumn("_next", F.when(last_in_bucket, F.col("_next_first"))
                        .otherwise(F.col("_local_next")))
            .drop("_sub", "_local_rank", "_local_next", "_n", "_before", "_next_first"))
