"""Mix sources by time-varying weights into one training order.

Every source has a weight at the start and one at the end of training and moves
evenly between them.  The integral of its weight sets its share of the tokens;
a source that would have to repeat too often is held at its limit, and the rest
is shared out again.  Documents of a source queue up in a random but repeatable
order, over as many passes as the target needs.  The place in that queue is a
cumulative demand, and inverting the source's integrated schedule turns it into
a position between 0 (start of training) and 1 (end).  Sorting by position
gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.text import saved
from tablesync.operators.ordered import range_parts

#: Weight at the start and at the end of training, by rank of the source, repeating.
#: Their averages, and so the integrated weights, are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
#: Documents of a source are queued in this many stretches, so that no task sorts a whole source.
STRETCH_BITS = 14


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
                   share: float = 1.5, passes: int = 2) -> DataFrame:
    """source, source_size, start, end, target and rank from rows of source and size.

    Ranks follow the sources' code points, NULL last.  Windows here see one row
    a source.  Targets add up to ``share`` of all sizes unless every source is
    at its limit of ``passes`` times its size.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    at = F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in schedules])
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("rank", F.row_number().over(by_name))
              .withColumn("_w", F.element_at(at, (F.col("rank") - 1) % len(schedules) + 1))
              .select("source", "source_size", "rank", F.col("_w")[0].alias("start"),
                      F.col("_w")[1].alias("end"))
              .withColumn("_weight", (F.col("start") + F.col("end")) / 2)
              .withColumn("_limit", F.col("source_size") * F.lit(float(passes))))
    # Sources reach their limits in the order of limit / weight.  What is left, per
    # weight left, is largest exactly when those at their limits have been taken out.
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), "rank")
    full = F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    demand = F.sum("source_size").over(everything) * F.lit(share)
    return (ranked.withColumn("_level", (demand - full) / open_weight)
            .withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_size", "rank", "start", "end",
                    F.least("_limit", F.col("_level") * F.col("_weight")).alias("target")))


def curriculum(docs: DataFrame, size: Column, carry: Sequence[str] | None = None,
               schedules: Sequence[tuple[float, float]] = SCHEDULES, share: float = 1.5,
               passes: int = 2) -> DataFrame:
    """One row a document: doc (its carried columns), size, source_size, target, taken, positions.

    ``positions`` holds a training position for each time the document is used,
    at most ``passes``; ``taken`` is size times uses.  A source's taken total
    misses its target by at most half a document.  NULL is a source of its own,
    a document without words may be used but takes nothing, and equal rows
    share out their uses among themselves.
    """
    carried = F.struct(*(carry or docs.columns))
    rows = docs.select(carried.alias("doc"), F.col("source"), size.alias("size"))
    rows = rows.withColumn("_order", F.xxhash64("doc", "size"))
    sizes = saved(rows.groupBy("source", F.shiftrightunsigned("_order", 64 - STRETCH_BITS)
                               .alias("_stretch")).agg(F.sum("size").alias("size")))
    targets = saved(source_targets(sizes, schedules, share, passes))
    earlier = Window.partitionBy("rank").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.join(targets.withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source")))
              .select("rank", "_stretch", "source_size", "start", "end", "target", "source",
                      F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_before")))
    here = Window.partitionBy("source", "_stretch").orderBy("_order", "size")
    queued = (rows.withColumn("_stretch", F.shiftrightunsigned("_order", 64 - STRETCH_BITS))
              .withColumn("_upto", F.sum("size").over(
                  here.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    placed = queued.alias("q").join(starts.alias("s"), (F.col("q._stretch") == F.col("s._stretch"))
                                    & F.col("q.source").eqNullSafe(F.col("s.source")))
    middle = F.col("_before") + F.col("_upto") - F.col("size") / 2
    demands = F.filter(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)),
                                   lambda turn: middle + turn * F.col("source_size")),
                       lambda demand: demand < F.col("target"))
    area = F.col("start") + F.col("end")

    def position(demand: Column) -> Column:
        part = demand / F.col("target") * area
        slope = F.col("end") - F.col("start")
        return part / (F.col("start") + F.sqrt(F.col("start") * F.col("start") + slope * part))

    return (placed.select("doc", "size", "source_size", "target", "start", "end",
                          demands.alias("_demands"))
            .select("doc", "size", "source_size", "target",
                    (F.size("_demands") * F.col("size")).alias("taken"),
                    F.transform("_demands", position).alias("positions")))


def numbered_uses(mixed: DataFrame) -> DataFrame:
    """Put all uses in training order; adds ``places``, where each use of a document stands there, from 0.

    The rows' own columns stay out of the sort, so pass documents without their texts.
    """
    rows = saved(mixed.withColumn("_row", F.monotonically_increasing_id()))
    # Texts without words share positions; the hash spreads them and gives the same order in every run.
    at = F.struct("position", F.xxhash64("doc", "turn").alias("hash"), "_row")
    uses = rows.select("_row", "doc", F.posexplode("positions").alias("turn", "position")).select("_row", at.alias("_at"))
    parts = range_parts(uses, "_at", "_part")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)        # one row a partition
    starts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    here = F.row_number().over(Window.partitionBy("_part").orderBy("_at"))
    places = (parts.withColumn("_here", here).join(F.broadcast(starts), "_part").groupBy("_row")
              .agg(F.sort_array(F.collect_list(F.col("_start") + F.col("_here") - 1)).alias("_places")))
    return rows.join(places, "_row", "left").select(
        *mixed.columns, F.coalesce("_places", F.array().cast("array<long>")).alias("places"))


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents' own columns, a row for each use, range-sorted by training position."""
    return (mixed.select("doc", F.explode("positions").alias("_position"))
            .orderBy("_position").select("doc.*"))
