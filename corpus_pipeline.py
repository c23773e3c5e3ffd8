"""Turn raw documents into packed training sequences.

Each stage takes a SparkSession, the documents that the stage before it kept
and the folder of tables, and is written as Parquet before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.config import new_dir
from tablesync.llm import mixing, packing, quality, repeats, simhash
from tablesync.llm.text import saved, word_count

#: Passages of at least this many words are cut when they repeat.
PASSAGE_WORDS = 51
#: Most passages of so many words have at least this many bytes; the few others are searched for apart.
PASSAGE_BYTES = 200


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the plain rules or read unlike trusted text."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return quality.judge(docs, trusted, carry=docs.columns).where("kept").select("doc.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate class: the least doc_id, NULL last, and of repeated rows any one."""
    row = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.xxhash64(*docs.columns).alias("hash"))
    keyed = docs.withColumn("_row", row)
    found = simhash.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    kept = saved(found.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_row")).count())
    single = keyed.join(kept.where("count = 1"), "_row", "left_semi")
    repeated = keyed.join(kept.where("count > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    return single.unionByName(repeated).drop("_row")


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of long passages; a document of which nothing is left goes."""
    cut = repeats.without_repeats(docs, keep_first=True, length=PASSAGE_BYTES, words=PASSAGE_WORDS)
    cut = cut.where("n_removed < n_bytes OR n_bytes = 0")
    fresh = {"text": F.col("kept").alias("text"), "n_chars": F.length("kept").cast("long").alias("n_chars")}
    return cut.select(*[fresh.get(name, F.col("doc").getField(name).alias(name)) for name in docs.columns])


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents by their source's target, in training order."""
    return mixing.training_order(mixing.curriculum(docs, word_count(F.col("text"))))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences that keep the order of the stored rows."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    place = F.struct(part.alias("part"), F.col("_metadata.file_name").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    return packing.pack_in_order(docs, place)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; the stages' tables stay in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    store = new_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
