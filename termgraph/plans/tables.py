"""Normalized mention tables, the graph rebuilt from them, and backfills of new terms.

``write_mention_tables`` writes four tables under one location, replacing earlier ones:

    drugs(atccode, drug)                     distinct rows with a non-empty drug
    publications(kind, id, title, date, journal)   distinct rows
    journals(journal)                        distinct non-null journal names
    mentions(atccode, drug, kind, id, title, journal, date_mention)   distinct associations
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgraph.operators import match, records
from termgraph.session import scratch_path
from termgraph.sources.stage import load_stage, save_stage
from termgraph.sources.tables import load_inputs

TABLES = ("drugs", "publications", "journals", "mentions")
PUB_KEY = ["kind", "id", "title", "date", "journal"]


def write_mention_tables(spark: SparkSession, drugs: DataFrame, pubs: DataFrame, location: str) -> DataFrame:
    """Write the four normalized tables and return the association table as written."""
    d = drugs.where(F.col("drug").isNotNull() & (F.col("drug") != "")).select("atccode", "drug").distinct()
    p = pubs.select(*PUB_KEY).distinct()
    j = pubs.where(F.col("journal").isNotNull()).select("journal").distinct()
    m = match.mention_join(drugs, pubs)
    assoc = m.select("atccode", "drug", "kind", "id", "title", "journal", F.col("date").alias("date_mention")).distinct()
    for name, df in zip(TABLES, (d, p, j, assoc)):
        save_stage(df, f"{location}/{name}")
    return load_stage(spark, f"{location}/mentions")


def mention_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized tables of a folder of exports; returns the association table."""
    drugs, pubs = load_inputs(spark, folder)
    return write_mention_tables(spark, drugs, pubs, scratch_path(spark, "mention_tables"))


def graph_from_mention_tables(spark: SparkSession, location: str) -> DataFrame:
    """The link graph rebuilt from the normalized tables by relational joins.

    Associations join their dictionary row and publication row (ids compared null-safely) and
    the journals table, which drops mentions without a journal. Records are ordered by
    (date, title) because the normalized tables do not keep file positions.
    """
    t = {name: load_stage(spark, f"{location}/{name}") for name in TABLES}
    t["mentions"].createOrReplaceTempView("tg_assoc")
    t["drugs"].createOrReplaceTempView("tg_drugs")
    t["publications"].createOrReplaceTempView("tg_pubs")
    t["journals"].createOrReplaceTempView("tg_journals")
    joined = spark.sql(
        """
        SELECT d.drug, p.journal, p.kind, p.title, p.date
        FROM tg_assoc a
        JOIN tg_drugs d ON a.atccode <=> d.atccode AND a.drug = d.drug
        JOIN tg_pubs p ON a.kind = p.kind AND a.id <=> p.id AND a.title <=> p.title
                      AND a.date_mention <=> p.date AND a.journal = p.journal
        JOIN tg_journals j ON p.journal = j.journal
        """
    )
    return records.link_graph_from_mentions(joined, order=("date", "title"))


def graph_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the normalized tables of a folder, then rebuild the graph from them."""
    location = scratch_path(spark, "mention_tables")
    drugs, pubs = load_inputs(spark, folder)
    write_mention_tables(spark, drugs, pubs, location)
    return graph_from_mention_tables(spark, location)


def backfill_mentions(spark: SparkSession, added_drugs: DataFrame, pubs: DataFrame, mentions_path: str, staging_path: str) -> DataFrame:
    """Match terms added to the dictionary against all stored publications.

    Dictionary rows whose (atccode, drug) already occur in the mentions table were matched
    before and are skipped, so a rerun appends nothing twice; a row that only repeats a matched one
    counts as matched too. The new rows are saved beside ``staging_path``, as matching reads them
    more than once. The new mentions are written to ``staging_path`` first, then appended to the table at ``mentions_path``; the staged rows
    are returned.
    """
    existing = spark.read.parquet(mentions_path)
    known = existing.select("atccode", "drug").distinct()
    fresh = added_drugs.join(known, [added_drugs["atccode"].eqNullSafe(known["atccode"]), added_drugs["drug"] == known["drug"]], "left_anti")
    save_stage(fresh, f"{staging_path}-terms")
    new = match.mention_join(load_stage(spark, f"{staging_path}-terms"), pubs).select(*match.MENTION_COLUMNS)
    save_stage(new, staging_path)
    staged = load_stage(spark, staging_path)
    staged.write.mode("append").parquet(mentions_path)
    return staged
