"""Grouping mentions into ordered record lists, edges and the nested link graph.

Record lists keep file order: each record carries its ``(source_file, line_no)`` position
while it is collected, the list is sorted on it, and the position is then dropped. Sorting
after collection is what makes the order independent of how the shuffle interleaves rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgraph.sources.graph_json import RECORDS_TYPE, flatten_graph
from termgraph.sources.tables import PUBMED, TRIAL

ORDER_COLUMNS = ("source_file", "line_no")
RECORD_COLUMNS = ("title", "date")


def drop_null_keys(df: DataFrame, keys: Sequence[str] = ("drug", "journal")) -> DataFrame:
    """Keep rows whose grouping keys are all present; empty strings count as missing."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull() & (F.col(k) != "")
        cond = c if cond is None else cond & c
    return df.where(cond)


def _positioned(order: Sequence[str], fields: Sequence[str]) -> Column:
    return F.struct(F.struct(*[F.col(c) for c in order]).alias("_pos"), *[F.col(c) for c in fields])


def ordered_records(collected: Column, fields: Sequence[str] = RECORD_COLUMNS) -> Column:
    """Sort collected positioned records by position and keep only the record fields."""
    return F.transform(F.sort_array(collected), lambda r: F.struct(*[r[f].alias(f) for f in fields]))


def collect_ordered(
    fields: Sequence[str] = RECORD_COLUMNS,
    order: Sequence[str] = ORDER_COLUMNS,
    where: Column | None = None,
) -> Column:
    """Aggregate: the group's records (optionally only rows where ``where`` holds) in file order."""
    item = _positioned(order, fields)
    if where is not None:
        item = F.when(where, item)
    return ordered_records(F.collect_list(item), fields)


def collect_records(
    mentions: DataFrame,
    by: Sequence[str] = ("drug", "journal", "kind"),
    fields: Sequence[str] = RECORD_COLUMNS,
    order: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """Per key, the mentioning publications as records in file order, repeats kept."""
    return mentions.groupBy(*by).agg(collect_ordered(fields, order).alias("records"))


def edges(mentions: DataFrame, order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per (drug, journal) with both record lists, ``[]`` for a kind without mentions.

    One aggregation builds both lists (a conditional collect per kind), so the two sources
    need no outer join. Mentions without a journal are dropped first.
    """
    kept = drop_null_keys(mentions)
    return kept.groupBy("drug", "journal").agg(
        collect_ordered(RECORD_COLUMNS, order, F.col("kind") == TRIAL).alias("trial"),
        collect_ordered(RECORD_COLUMNS, order, F.col("kind") == PUBMED).alias("pubmed"),
    )


def outer_combine(trial_lists: DataFrame, pubmed_lists: DataFrame, records: str = "records") -> DataFrame:
    """Align per-source record lists on (drug, journal); a missing side becomes ``[]``."""
    empty = F.array().cast(RECORDS_TYPE)
    t = trial_lists.select("drug", "journal", F.col(records).alias("trial"))
    p = pubmed_lists.select("drug", "journal", F.col(records).alias("pubmed"))
    return t.join(p, ["drug", "journal"], "full").select(
        "drug",
        "journal",
        F.coalesce(F.col("trial"), empty).alias("trial"),
        F.coalesce(F.col("pubmed"), empty).alias("pubmed"),
    )


def nest_graph(edge_rows: DataFrame) -> DataFrame:
    """Fold edges into one row per drug: a journal -> {trial, pubmed} map in journal order.

    Each partition, and so each written file, has its drugs in key order. There is no order
    across files, which would need a sampled second run over all record lists.
    """
    entry = F.struct(F.col("journal").alias("key"), F.struct("trial", "pubmed").alias("value"))
    nested = edge_rows.groupBy("drug").agg(F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("journals"))
    return nested.sortWithinPartitions("drug")


def link_graph_from_mentions(mentions: DataFrame, order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The nested link graph from the mentions table.

    Records are collected and sorted per (drug, journal), so a drug matched by a large share
    of all titles still spreads its sorting over many tasks; only the finished edge rows are
    then gathered per drug.
    """
    return nest_graph(edges(mentions, order))


def edge_counts(mentions: DataFrame) -> DataFrame:
    """Per (drug, journal): the number of trial and pubmed mentions; flat, no lists."""
    kept = drop_null_keys(mentions)
    return kept.groupBy("drug", "journal").agg(
        F.count(F.when(F.col("kind") == TRIAL, 1)).alias("n_trial"),
        F.count(F.when(F.col("kind") == PUBMED, 1)).alias("n_pubmed"),
    )


def edge_kind_summary(counts: DataFrame) -> DataFrame:
    """One-row size summary of a graph given its edge counts."""
    t, p = F.col("n_trial") > 0, F.col("n_pubmed") > 0
    return counts.agg(
        F.count_distinct("drug").alias("n_drugs"),
        F.count_distinct("journal").alias("n_journals"),
        F.count(F.lit(1)).alias("n_edges"),
        F.count(F.when(t & p, 1)).alias("n_both"),
        F.count(F.when(t & ~p, 1)).alias("n_trial_only"),
        F.count(F.when(~t & p, 1)).alias("n_pubmed_only"),
        F.coalesce(F.sum(F.col("n_trial") + F.col("n_pubmed")), F.lit(0)).cast("bigint").alias("n_records"),
    )


def graph_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Edges whose records differ between two graphs: ``change``, ``n_added``, ``n_removed``.

    Records are compared as bags of (kind, title, date): repeats count, their order doesn't. Both
    graphs are flattened and counted together, so no edge's lists meet in one row.
    """
    sides = [flatten_graph(graph).withColumn("side", F.lit(side)) for graph, side in ((old, "old"), (new, "new"))]
    count = lambda side: F.count(F.when(F.col("side") == side, 1))
    bags = sides[0].unionByName(sides[1]).groupBy("drug", "journal", "kind", "title", "date").agg(count("old").alias("o"), count("new").alias("n"))
    per_edge = bags.groupBy("drug", "journal").agg(
        F.sum(F.greatest(F.col("n") - F.col("o"), F.lit(0))).alias("n_added"),
        F.sum(F.greatest(F.col("o") - F.col("n"), F.lit(0))).alias("n_removed"),
        F.sum("o").alias("old"),
        F.sum("n").alias("new"),
    )
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").otherwise("changed")
    return per_edge.where("n_added + n_removed > 0").select("drug", "journal", change.alias("change"), "n_added", "n_removed")


def first_mentions(mentions: DataFrame) -> DataFrame:
    """Per (drug, kind): earliest mention date and number of mentions, journal or not."""
    return mentions.groupBy("drug", "kind").agg(
        F.min("date").alias("first_date"), F.count(F.lit(1)).alias("n_mentions")
    )


def monthly_mentions(mentions: DataFrame) -> DataFrame:
    """Per (drug, kind, month of publication): the number of mentions; undated ones under null."""
    month = F.trunc(F.col("date"), "month")
    return mentions.groupBy("drug", "kind", month.alias("month")).agg(F.count(F.lit(1)).alias("n_mentions"))


def journal_coverage(pubs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per journal: publications, publications mentioning at least one term, and their share.

    Publications are identified by (kind, source_file, line_no). The matched positions are
    deduplicated and left-joined as a flag, so a publication matched by many terms still
    counts once and the mention join runs once.
    """
    keyed = pubs.where(F.col("journal").isNotNull())
    pos = ["kind", "source_file", "line_no"]
    hits = mentions.select(*pos).distinct().withColumn("_flag", F.lit(1))
    both = keyed.join(hits, pos, "left").withColumn("_hit", F.coalesce(F.col("_flag"), F.lit(0)))
    g = both.groupBy("journal").agg(F.count(F.lit(1)).alias("n_publications"), F.sum("_hit").cast("bigint").alias("n_mentioning"))
    return g.withColumn("share", F.col("n_mentioning") / F.col("n_publications"))
