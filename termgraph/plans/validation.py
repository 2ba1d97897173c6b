"""Validation jobs: id checks, quarantine of unfit publications, dictionary checks, date profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termgraph.operators import validate
from termgraph.plans.mentions import raw_exports
from termgraph.session import scratch_path
from termgraph.sources.stage import load_stage, save_stage
from termgraph.sources.tables import read_drugs, table_path


def id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, blank and repeated publication ids per kind."""
    return validate.validate_ids(raw_exports(spark, folder))


def quarantine_publications(spark: SparkSession, pubs_raw: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write accepted rows and quarantined rows (with reasons) to separate tables.

    Returns the quarantine table as written.
    """
    accepted, quarantined = validate.split_publications(pubs_raw)
    save_stage(accepted, accepted_path)
    save_stage(quarantined, quarantine_path)
    return load_stage(spark, quarantine_path)


def publication_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of both exports: kind, file position and reasons of each unfit row."""
    base = scratch_path(spark, "validate_publications")
    q = quarantine_publications(spark, raw_exports(spark, folder), f"{base}/accepted", f"{base}/quarantine")
    return q.select("kind", "source_file", "line_no", "reasons")


def drug_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary terms that would distort matching."""
    return validate.validate_drugs(read_drugs(spark, table_path(folder, "drugs")))


def date_form_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which date forms each export uses and how many slash dates read both ways."""
    return validate.date_format_profile(raw_exports(spark, folder))
