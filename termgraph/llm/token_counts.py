"""How many tokens a corpus holds, in total and under every context limit.

Documents are reduced to one histogram of encoded lengths. Sums over its longer end then answer
every question about a limit without reading a text again: how many documents exceed it, how many
tokens are left when longer documents are cut there, and which length a given share stays under.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgraph.llm.columns import saved
from termgraph.llm.encoding import document_encoder

#: Lengths summed together before the sums within a block, so that no task sees all lengths.
LENGTHS_PER_BLOCK = 1024


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Documents per encoded length: ``length``, ``documents``.

    ``docs`` needs ``text``. Null and empty texts have length 0; repeated rows count each time;
    an empty table gives an empty histogram. It is saved, so that no question encodes texts again.
    """

    @F.pandas_udf("long")
    def encoded_length(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = document_encoder(vocabulary)
        for batch in texts:
            yield pd.Series([len(encoder.encode(t)) for t in batch], dtype="int64")

    counts = docs.select(encoded_length("text").alias("length")).groupBy("length").agg(F.count("*").alias("documents"))
    return saved(counts, "lengths")


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length L that occurs, what a context limit of L tokens means for the corpus.

    Columns: ``length``, ``documents`` (of exactly that length), ``documents_longer``,
    ``tokens_longer`` (their tokens), ``tokens_within`` (all tokens when longer documents are cut
    at L), ``tokens_total`` and ``share_within`` (documents not longer than L, as a share).

    For a limit between two lengths take the next shorter row: ``documents_longer`` holds as it
    is and ``tokens_within`` grows by ``documents_longer`` for each further token.
    """
    blocks = histogram.withColumn("block", F.floor(F.col("length") / LENGTHS_PER_BLOCK))
    sums = blocks.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(F.col("length") * F.col("documents")).alias("t"))
    # One row for each thousand lengths, so this window stays small however large the corpus is.
    every = Window.orderBy(F.desc("block"))
    later = every.rowsBetween(Window.unboundedPreceding, -1)
    after = sums.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_documents"),
        F.sum("t").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("tokens_total"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("length") * F.col("documents")
    return (
        blocks.join(after, "block")
        .withColumn("documents_longer", F.col("later_documents") + F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("tokens_longer", F.col("later_tokens") + F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
        .select(
            "length",
            "documents",
            "documents_longer",
            "tokens_longer",
            (F.col("tokens_total") - F.col("tokens_longer") + F.col("length") * F.col("documents_longer")).alias("tokens_within"),
            "tokens_total",
            ((F.col("all_documents") - F.col("documents_longer")) / F.col("all_documents")).alias("share_within"),
        )
    )


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """The shortest length that at least ``share`` of the documents do not exceed; one row."""
    return limits.where(F.col("share_within") >= share).agg(F.min("length").alias("length"))
