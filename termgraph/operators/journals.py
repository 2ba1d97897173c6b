"""Ranking journals by the number of distinct drugs they mention.

Ties are settled by the journal whose smallest drug is smallest, then by journal name, both in
code-point order. This is the order in which a key-sorted graph meets its journals, so it also
names the first journal to reach the top count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgraph.operators.records import drop_null_keys



def _rank_order():
    return [F.col("n_drugs").desc(), F.col("first_drug").asc(), F.col("journal").asc()]


def journal_drug_stats(pairs: DataFrame) -> DataFrame:
    """Per journal: distinct drug count and smallest drug, from (journal, drug) rows.

    The pairs are deduplicated first, so the map side combines repeats before any shuffle.
    """
    distinct_pairs = pairs.select("journal", "drug").distinct()
    return distinct_pairs.groupBy("journal").agg(F.count(F.lit(1)).alias("n_drugs"), F.min("drug").alias("first_drug"))


def journal_drug_counts(mentions: DataFrame) -> DataFrame:
    """For each exact journal value, the number of distinct drugs among its mentions."""
    return journal_drug_stats(drop_null_keys(mentions)).select("journal", "n_drugs")


def journal_drug_counts_approx(mentions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drugs per journal with HyperLogLog++, in one aggregation pass."""
    kept = drop_null_keys(mentions)
    return kept.groupBy("journal").agg(F.approx_count_distinct("drug", rsd).cast("double").alias("n_drugs_est"))


def top_journals(stats: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` journals of the ranking, with ``rank`` 1..k.

    ``stats`` has one row per journal (``journal, n_drugs, first_drug``); the top-k is taken
    with a bounded sort before the rank is numbered over at most ``k`` rows.
    """
    top = stats.orderBy(*_rank_order()).limit(k)
    w = Window.orderBy(*_rank_order())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "journal", "n_drugs")


def top_journal(stats: DataFrame) -> DataFrame:
    """The single top journal, or no row when there are no journals."""
    return stats.orderBy(*_rank_order()).limit(1).select("journal", "n_drugs")


def graph_journal_stats(graph: DataFrame) -> DataFrame:
    """Journal statistics from a nested graph: drug keys per journal key."""
    pairs = graph.select("drug", F.explode(F.map_keys("journals")).alias("journal"))
    return journal_drug_stats(pairs)


def top_journals_approx(mentions: DataFrame, k: int = 10, rsd: float = 0.01) -> DataFrame:
    """Approximate top ``k`` journals by estimated distinct drugs, ties as in the exact ranking."""
    kept = drop_null_keys(mentions)
    stats = kept.groupBy("journal").agg(
        F.approx_count_distinct("drug", rsd).cast("double").alias("n_drugs_est"), F.min("drug").alias("first_drug")
    )
    order = [F.col("n_drugs_est").desc(), F.col("first_drug").asc(), F.col("journal").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "journal", "n_drugs_est")
