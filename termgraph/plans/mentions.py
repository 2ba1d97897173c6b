"""Jobs over the mentions working table: who mentions which term, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgraph.functions.dates import normalize_date
from termgraph.operators import classes, match, records, validate
from termgraph.session import scratch_path
from termgraph.sources.stage import load_stage, save_stage
from termgraph.sources.tables import (
    PUBMED,
    TRIAL,
    load_inputs,
    read_drugs,
    read_pubmed,
    read_trials,
    spread,
    table_path,
    with_all_dates,
)


def raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Both exports as stored, with a ``kind`` column and ``title`` for the trial title."""
    t = read_trials(spark, table_path(folder, "clinical_trials")).withColumnRenamed("scientific_title", "title")
    p = read_pubmed(spark, table_path(folder, "pubmed_articles"))
    cols = ["id", "title", "date", "journal", "source_file", "line_no"]
    return t.select(F.lit(TRIAL).alias("kind"), *cols).unionByName(p.select(F.lit(PUBMED).alias("kind"), *cols))


def mentions(
    spark: SparkSession,
    folder: str,
    strategy: str = "blocked",
    max_broadcast_terms: int = match.DEFAULT_MAX_BROADCAST_TERMS,
    check_dates: bool = False,
) -> DataFrame:
    """The mentions table of a folder of exports.

    With ``check_dates`` an unparseable date fails the job on any row, mentioned or not.
    """
    drugs, pubs = load_inputs(spark, folder)
    pubs = with_all_dates(pubs) if check_dates else pubs
    return match.mention_join(drugs, pubs, strategy=strategy, max_broadcast_terms=max_broadcast_terms)


def publications_table(spark: SparkSession, folder: str) -> DataFrame:
    """Both exports as one cleaned publications table in file-order columns."""
    return load_inputs(spark, folder)[1]


def normalized_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and normalized date of every export row."""
    raw = raw_exports(spark, folder)
    return raw.select("kind", "source_file", "line_no", F.col("date").alias("raw_date"), normalize_date(F.col("date")).alias("date"))


def mentions_nested_loop(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions by a nested-loop join against the broadcast, size-checked dictionary."""
    return mentions(spark, folder, strategy="broadcast")


def mentions_default(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions by the default plan: title grams hash-joined to the broadcast term keys."""
    return mentions(spark, folder, check_dates=True)


def mentions_blocked(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions by the blocked join in its form for dictionaries too large to broadcast.

    Only (file position, gram) rows and the term keys are shuffled; candidates join back to
    the publications on file position. The result equals the broadcast forms.
    """
    return mentions(spark, folder, strategy="blocked", max_broadcast_terms=0, check_dates=True)


def mentions_with_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions whose drug and journal are both present."""
    return records.drop_null_keys(mentions(spark, folder, check_dates=True))


def dated_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicate join of dictionary and publications: mentions dated on or after 2020-01-01.

    The predicate asks for a mention among other things, so the mention join gives the candidates
    and no other pair is formed.
    """
    pairs = match.with_lower(match.with_lower(mentions(spark, folder, check_dates=True), "drug", "_term_lc"), "title", "_title_lc")
    return pairs.where(match.dated_mention_condition("2020-01-01")).select(*match.MENTION_COLUMNS)


def dated_mentions_udf(spark: SparkSession, folder: str) -> DataFrame:
    """The same predicate join with the predicate given as Python code over combined rows."""
    pairs = mentions(spark, folder, check_dates=True).select(*match.MENTION_COLUMNS)
    return match.where_udf(pairs, match.dated_mention_predicate("2020-01-01"))


def mention_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per (drug, journal, kind): the mentioning publications as records in file order."""
    return records.collect_records(records.drop_null_keys(mentions(spark, folder, check_dates=True)))


def drug_first_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per (drug, kind): first mention date and number of mentions."""
    return records.first_mentions(mentions(spark, folder, check_dates=True))


def unmentioned_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary terms that no publication mentions."""
    drugs = read_drugs(spark, table_path(folder, "drugs"))
    return validate.unmentioned_drugs(drugs, mentions(spark, folder))


def drug_monthly_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per drug, source kind and month of publication."""
    return records.monthly_mentions(mentions(spark, folder))


def journal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per journal: how many of its publications mention a dictionary term."""
    drugs, pubs = load_inputs(spark, folder)
    return records.journal_coverage(pubs, match.mention_join(drugs, pubs))


def drug_class_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """How many publications mention the drugs of each class, from anatomical group to substance."""
    listed = classes.drug_classes(read_drugs(spark, table_path(folder, "drugs")))
    terms = listed.select("drug").distinct().withColumn("atccode", F.lit(None).cast("string"))
    path = scratch_path(spark, "classed_mentions")
    save_stage(match.mention_join(terms, spread(raw_exports(spark, folder).select(*match.POSITION, "title"))).select("drug", *match.POSITION), path)
    return classes.class_mentions(listed, load_stage(spark, path))
