"""Contiguous shards of near-equal byte size, cut from a global running total.

Documents are range-partitioned in a total order (hash of the text, then
doc_id, so that copies of a text lie side by side), each partition's bytes and
rows are totalled, and the totals' running sums give every partition its start
in the corpus.  A document's place is then known from its own partition alone.
Cutting the total at equal distances yields shards whose sizes differ by no
more than about one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.text import saved

#: Bytes that a stored record needs besides its text.
RECORD_BYTES = 16


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (place in the shard, gapless from 0).

    The result depends on the rows alone, not on how they were partitioned.  A
    NULL text has no bytes, a NULL doc_id sorts first, and equal rows take
    neighbouring slots.  With fewer documents than shards, some stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                       F.xxhash64(text).alias("_text"))
    parts = saved(rows.repartitionByRange("_text", "doc_id")
                  .withColumn("_part", F.spark_partition_id()))
    # One row a partition: the only window that sees the whole corpus has that many rows.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (parts.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
              .select("_part", F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_before"),
                      F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before")))
    whole = parts.agg(F.coalesce(F.sum("size"), F.lit(1)).alias("_whole"))
    inside = Window.partitionBy("_part").orderBy("_text", "doc_id", "size", "text_crc32")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (parts.withColumn("_end", F.sum("size").over(upto))
              .withColumn("_row", F.row_number().over(inside))
              .join(F.broadcast(totals), "_part").join(F.broadcast(whole))
              .withColumn("_middle", F.col("_before") + F.col("_end") - F.col("size") / 2)
              .withColumn("shard", F.least(F.floor(F.col("_middle") * shards / F.col("_whole")),
                                           F.lit(shards - 1)).cast("int"))
              .withColumn("_place", F.col("_rows_before") + F.col("_row")))
    placed = saved(placed.select("doc_id", "size", "text_crc32", "shard", "_place"))
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))   # a row a shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_place") - F.col("_first")).alias("slot"))
