"""The corpus operators applied to a folder of Parquet tables, with production parameters.

Each function takes a session and the folder and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgraph.llm import line_quality, mixing, neighbours, packing, quality_rules, simhash, substring_dedup, token_counts, top_products, url_rules, vector_codes
from termgraph.llm.columns import words
from termgraph.llm.encoding import vocabulary_json

#: Crawl rules by host and path; the longest that fits decides.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Words that put a host on the blocklist when they are part of its name.
BLOCKED_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")
#: A page is stuffed with key words if its title repeats each word so many times on average.
STUFFED_TITLE = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def context_limit_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit means for the documents: how many exceed it, how many tokens stay."""
    return token_counts.context_limits(token_counts.length_histogram(_table(spark, folder, "documents"), vocabulary_json()))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left when passages of 20 words that occur earlier are removed."""
    cleaned = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    kept = F.array_join(words(F.col("doc.text")), " ")
    return cleaned.select(F.col("doc.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by its lines; predicted good from a score of 0.3 on."""
    docs = _table(spark, folder, "documents")
    scored = line_quality.score_documents(docs, line_quality.train(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", line_quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 1,024 tokens: where each piece is."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary_json(), with_ids=False)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality_rules.judged(_table(spark, folder, "documents"))
    return judged.select(F.col("doc.doc_id").alias("doc_id"), "measures.*", "base_failed", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mixing.mix_plan(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def url_blocklist(pages: DataFrame) -> DataFrame:
    """Hosts whose name has a blocked word, and urls of pages whose title is one word over and over."""
    hosts = pages.select(url_rules.url_host(F.col("url")).alias("key")).where(F.col("key").rlike(rf"(^|[.-])({'|'.join(BLOCKED_HOST_WORDS)})([.-]|$)"))
    title = words(F.regexp_extract("html", "(?i)<title[^>]*>([^<]*)", 1))
    stuffed = pages.select(F.col("url").alias("key"), title.alias("title")).where(F.size("title") >= STUFFED_TITLE * F.size(F.array_distinct("title"))).where(F.size("title") > 0)
    return hosts.unionByName(stuffed.select("key"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used: by crawl rules, then by a blocklist of hosts and urls."""
    pages = _table(spark, folder, "pages")
    return url_rules.judge_urls(pages, URL_RULES, url_blocklist(pages))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), words_per_shingle=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, searched among all."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = _table(spark, folder, "embeddings")
    return top_products.top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in four bytes, with the error that this makes."""
    return vector_codes.compress(_table(spark, folder, "embeddings"))
