"""Compare the members of many groups with each other, however large a group is.

A group of up to ``TILE`` members is compared in one piece.  A larger one is
dealt into parts, and each pair of parts becomes a tile of its own, so that no
task ever holds a whole group.  Tasks report links as a star around one member
of each linked set, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE = 4096
#: Rows that a task compares at a time: whole tiles, until there are this many.
AT_ONCE = 1 << 16


def tiled(rows: DataFrame, group: Sequence[str], member: Column, tile: int = TILE) -> DataFrame:
    """Rows of groups with two members or more, once for each tile they are in, tile by tile.

    Adds _a and _b (the parts that a tile compares) and _second (whether the row
    is of part _b).  ``member`` spreads a large group's rows over its parts.
    """
    sizes = rows.groupBy(*group).agg(F.count("*").alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / tile).cast("int")
    dealt = (rows.join(sizes, list(group)).withColumn("_parts", parts)
             .withColumn("_own", F.pmod(F.xxhash64(member), F.col("_parts")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
             .withColumn("_a", F.least("_own", "_other")).withColumn("_b", F.greatest("_own", "_other"))
             .withColumn("_second", F.col("_own") > F.col("_other"))
             .drop("_n", "_parts", "_own", "_other"))
    keys = [*group, "_a", "_b"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "_second")


def whole_tiles(batches: Iterable[pa.RecordBatch], keys: Sequence[str],
                at_once: int = AT_ONCE) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """(rows, starts of the tiles in them) for runs of whole tiles of sorted rows."""
    held: list[pa.RecordBatch] = []
    count = 0

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= at_once:
            table = pa.Table.from_batches(held).combine_chunks()
            bounds = starts(table)
            last = int(bounds[-1])
            if last:
                yield table.slice(0, last), bounds[:-1]
                table = table.slice(last).combine_chunks()
            held, count = table.to_batches(), table.num_rows
    if count:
        table = pa.Table.from_batches(held)
        yield table, starts(table)


def join_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of linked members; ``roots`` maps each member to the first of its set."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


Compare = Callable[[pa.Table, np.ndarray], pa.RecordBatch]


def compare_tiles(tiles: DataFrame, group: Sequence[str], compare: Compare, schema: str) -> DataFrame:
    """Apply ``compare`` to runs of whole tiles."""
    keys = [*group, "_a", "_b"]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_tiles(batches, keys):
            yield compare(table, starts)

    return tiles.mapInArrow(work, schema)
