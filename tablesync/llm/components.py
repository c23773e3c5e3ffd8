"""Connected components of an edge table, with DataFrame operations only.

Each round lets every node tell its neighbours the smallest node it sees
(first the larger neighbours, then the smaller ones) until each component is a
star around its smallest node.  Long chains shrink by more than half a round.
The minimum per node is combined in each task before the shuffle, and edges
join it directly after theirs, so that Spark can split a node with very many
edges.  The edges of each round are stored, which keeps the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.text import saved


def _shrink(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Edges (high, low) after one half round."""
    pairs = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if larger_only:
        pairs = pairs.unionByName(pairs.select(F.col("other").alias("node"),
                                               F.col("node").alias("other")))
    least = pairs.groupBy("node").agg(F.min("other").alias("seen")).select(
        "node", F.least("node", "seen").alias("least"))
    met = pairs.join(least, "node")
    if larger_only:
        moved = met.where("other > node").select(F.col("other").alias("high"),
                                                 F.col("least").alias("low"))
    else:
        moved = met.where("other <> least").select(F.col("other").alias("high"),
                                                   F.col("least").alias("low"))
        moved = moved.unionByName(least.select(F.col("node").alias("high"),
                                               F.col("least").alias("low")))
    return moved.distinct()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node with an edge to another node; root is the smallest one reached.

    Edges with a NULL end and edges from a node to itself are ignored.
    """
    now = saved(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        now = saved(_shrink(_shrink(now, larger_only=True), larger_only=False))
    return now.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        now.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
