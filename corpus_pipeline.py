"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns the columns of
``documents``; the last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.llm import language_id, line_dedup, mixing, packing, simhash
from fitspark.llm.common import join_by_size, stored, table
from fitspark.llm.jobs import LIMITS, tokenizer_path


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Label every document with its language; documents in no language go."""
    found = language_id.identify(docs, language_id.train(docs, "text", "lang"))
    return found.where("lang_pred <> 'und'").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds; documents left without a word go."""
    kept = line_dedup.dedup_lines(docs).where(F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and one row
    of each document that is there several times."""
    groups = simhash.near_duplicates(docs)
    copies = stored(groups.where("id <> component").select(F.col("id").alias("doc_id")).distinct(), "near_copies")
    kept = join_by_size(docs, copies, "doc_id", "left_anti")
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    once = join_by_size(kept, repeated, "doc_id", "left_anti")
    return once.unionByName(join_by_size(kept, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample the documents so that no source exceeds its share of the training mix."""
    return mixing.mix(docs, mixing.limited(docs, LIMITS)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack(docs, tokenizer_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("mixing to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing the result of each."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
