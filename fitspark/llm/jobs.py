"""Ready-to-run corpus jobs: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.llm import (
    bpe,
    embedding_dedup,
    language_id,
    line_dedup,
    mixing,
    nearest,
    packing,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
)
from fitspark.llm.common import table

# The largest share of words that one source, language or topic may have in the training
# mix. All three are met together; classes below their limit are not lowered on purpose.
LIMITS = {"source": 0.25, "lang": 0.5, "topic": 0.6}


def tokenizer_path() -> str:
    """The tokenizer that sequences are packed for, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line of the corpus."""
    return line_dedup.dedup_lines(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, placed in sequences of at most 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_path()).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32",
        F.col("sequence").alias("sequence_id"), "offset",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. A quarter of the labels is held out from training
    so that accuracy can be measured on it."""
    docs = table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    )
    model = language_id.train(docs.where("not held_out"), "text", "lang")
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, and how many belong to one owner only."""
    return secret_scan.secret_digest(secret_scan.secrets(table(spark, folder, "documents")))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    rows = table(spark, folder, "embeddings")
    return nearest.nearest(rows, rows.where("vec_id % 20 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier document, and what is left."""
    return substring_dedup.dedup_passages(table(spark, folder, "documents"), with_text=False).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256"
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near copies of every vector: direct links, group, and the one to keep."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept"
    )


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for a training mix within the shares in ``LIMITS``."""
    docs = table(spark, folder, "documents")
    return mixing.mix(docs, mixing.limited(docs, LIMITS))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, each with its place in the shard."""
    return sharding.shard(table(spark, folder, "documents"), 16).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again, as digests of their ids and decoded text."""
    ids = bpe.encode(table(spark, folder, "documents"), tokenizer_path())
    return bpe.decode(ids, tokenizer_path()).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
