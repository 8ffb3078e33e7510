"""Prepare a training corpus from raw documents in five stages.

Every stage takes (spark, docs, data_dir) and works on all that the one before
kept.  All but the last return documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.llm import exact_dedup, packing, simhash, suffix_array, toxicity
from bloomscan.llm.common import new_folder, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    scored = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels"))
    return scored.where("_toxicity < 0.5").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, keep the row with the largest id."""
    kept = exact_dedup.deduplicate(docs, exact_dedup.new_index(spark)).where("kept").select("doc_id")
    return _with_ids(docs, kept)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-equal texts, keep the row with the smallest id."""
    grouped = simhash.near_duplicates(docs, words=3, distance=2)
    return _with_ids(docs, grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id"))


def _with_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    ids = kept.distinct().withColumnRenamed("doc_id", "kept_id")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 50 bytes that a document with a smaller id has too.

    A cut may fall inside a character; what is left of it goes as well.
    """
    cut = suffix_array.remove_repeated_bytes(docs, 50)
    whole = F.regexp_replace(F.make_valid_utf8(F.col("_kept").cast("string")), "�", "")
    cut = cut.withColumn("text", F.when(F.col("_removed") > 0, whole).otherwise(F.col("_kept").cast("string")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and lay the documents into sequences of 2048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, ranks, capacity=2048, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
