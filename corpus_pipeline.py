"""From raw documents to packed training sequences, in stages that are each saved.

``run`` applies the stages to the documents of a folder; each reads what the one before has written
to the shared folder, so a lost executor or a failed stage costs at most that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termgraph.llm import mixing, packing, quality_rules, simhash, substring_dedup
from termgraph.llm.encoding import vocabulary_json
from termgraph.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that a source repeats everywhere."""
    return quality_rules.keep_good_documents(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most 4 bits."""
    return simhash.keep_one_of_each_group(docs, words_per_shingle=4, max_distance=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of 20 words that occur earlier; documents left without words go."""
    return substring_dedup.remaining_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the token ids of every document into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, vocabulary_json())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
