"""The corpus operators applied to whole tables.

Each function takes a SparkSession and a folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.config import new_dir
from tablesync.llm import (embeddings, lines, mixing, packing, quality, repeats, scoring, sharding, simhash,
                           urls, warc)
from tablesync.llm.text import saved, word_count

#: Which hosts and paths the crawl may use.
URL_RULES = """VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model learned from four of five documents."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    return scoring.score(_table(spark, folder, "documents"), fold == 1)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate class."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every crawled page by URL_RULES and its aliases."""
    return urls.judge_pages(_table(spark, folder, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents into one training order; how many words it takes from each, and at which places."""
    docs = _table(spark, folder, "documents")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = mixing.numbered_uses(mixing.curriculum(sized, F.col("size"), carry=["doc_id"]))
    return mixed.select("doc.doc_id", "size", "source_size", "target",
                        (F.size("places") * F.col("size")).alias("taken"), "positions", "places")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and report what they hold."""
    pages, store = _table(spark, folder, "pages"), new_dir(spark, "archives")
    records = warc.with_revisits(pages.select(F.col("page_id").alias("key"), "url", "html"), "key",
                                 F.col("html"))
    archives = warc.normalise(warc.write_monolithic(records, store), store)
    found = warc.read_records(warc.read_index(spark, archives, store), store, with_payload=False)
    kind = pages.schema["page_id"].dataType
    return found.select(F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    placed = sharding.balanced_shards(_table(spark, folder, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document; documents labelled good are the trusted text."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return quality.judge(_table(spark, folder, "documents"), trusted).select("doc.doc_id", "*").drop("doc")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without any passage of 400 bytes found elsewhere."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs, keep_first=False).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", F.col("kept").alias("text"))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and class of every embedding; one vector of a class is kept."""
    found = embeddings.near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the lines that three or more documents share."""
    kept = lines.without_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
