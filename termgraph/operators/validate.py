"""Validation and profiling reports over the raw exports and the dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgraph.functions.dates import DATE_FORMS, first_form_name, is_blank, parse_first_form, trimmed
from termgraph.functions.text import clean_name

_WHITE_ONLY = r"^\s+$"


def _reasons(*pairs) -> F.Column:
    return F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in pairs]), lambda x: x.isNotNull())


def validate_ids(pubs_raw: DataFrame) -> DataFrame:
    """Missing, blank and repeated ids per kind.

    ``pubs_raw`` has ``kind`` and ``id`` as stored. One 'missing' row per kind counts null and
    empty ids; each white-space-only id is 'blank'; any other id on more than one row is
    'repeated'.
    """
    idn = F.when(F.col("id") == "", F.lit(None).cast("string")).otherwise(F.col("id"))
    counts = pubs_raw.groupBy("kind", idn.alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
    problem = (
        F.when(F.col("id").isNull(), F.lit("missing"))
        .when(F.col("id").rlike(_WHITE_ONLY), F.lit("blank"))
        .when(F.col("n_rows") > 1, F.lit("repeated"))
    )
    return counts.select("kind", "id", problem.alias("problem"), "n_rows").where(F.col("problem").isNotNull())


def publication_reasons(pubs_raw: DataFrame, forms: Sequence[str] = DATE_FORMS) -> F.Column:
    """Reasons a raw publication row is unfit for mention matching, in a fixed order."""
    title_bad = F.col("title").isNull() | (trimmed(F.col("title")) == "")
    return _reasons(
        ("missing_id", F.col("id").isNull() | (F.col("id") == "")),
        ("missing_title", title_bad),
        ("missing_date", is_blank(F.col("date"))),
        ("bad_date", ~is_blank(F.col("date")) & parse_first_form(F.col("date"), forms).isNull()),
        ("missing_journal", F.col("journal").isNull() | (F.col("journal") == "")),
    )


def split_publications(pubs_raw: DataFrame, forms: Sequence[str] = DATE_FORMS) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with ``reasons``); together they are the input."""
    tagged = pubs_raw.withColumn("reasons", publication_reasons(pubs_raw, forms))
    accepted = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0)
    return accepted, quarantined


def validate_drugs(drugs: DataFrame) -> DataFrame:
    """Dictionary values that would distort matching, with their problems in a fixed order."""
    per_value = drugs.groupBy("drug").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(F.col("atccode") != "", F.col("atccode"))).alias("n_codes"),
    )
    folded = per_value.where(F.col("drug").isNotNull()).select(F.lower(trimmed(F.col("drug"))).alias("_fold"))
    shared = folded.groupBy("_fold").agg(F.count(F.lit(1)).alias("_variants")).where(F.col("_variants") > 1)
    with_fold = per_value.withColumn("_fold", F.lower(trimmed(F.col("drug"))))
    joined = with_fold.join(shared, "_fold", "left")
    d = F.col("drug")
    problems = _reasons(
        ("missing", d.isNull() | (d == "")),
        ("blank", d.rlike(_WHITE_ONLY)),
        ("padded", d.rlike(r"^\s|\s$")),
        ("case_variant", F.col("_variants").isNotNull()),
        ("repeated", F.col("n_rows") > 1),
    )
    return joined.select("drug", "n_rows", "n_codes", problems.alias("problems")).where(F.size("problems") > 0)


def date_format_profile(pubs_raw: DataFrame, forms: Sequence[str] = DATE_FORMS, other_reading: str = "d/M/yyyy") -> DataFrame:
    """Rows per (kind, first fitting date form), and how many also read as another date."""
    d = F.col("date")
    first = parse_first_form(d, forms)
    alt = F.try_to_date(trimmed(d), other_reading)
    ambiguous = F.when(first.isNotNull() & alt.isNotNull() & (alt != first), 1)
    return pubs_raw.groupBy("kind", first_form_name(d, forms).alias("form")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(ambiguous).alias("n_ambiguous")
    )


def journal_names(pubs_raw: DataFrame) -> DataFrame:
    """Distinct non-null, non-empty stored journal values with their cleaned form."""
    j = pubs_raw.where(F.col("journal").isNotNull() & (F.col("journal") != "")).select("journal").distinct()
    return j.select("journal", clean_name(F.col("journal")).alias("journal_clean"))


def journal_variants(pubs_raw: DataFrame) -> DataFrame:
    """Cleaned journal names reached by two or more stored values, with their row counts."""
    per_value = pubs_raw.where(F.col("journal").isNotNull() & (F.col("journal") != "")).groupBy("journal").agg(
        F.count(F.lit(1)).alias("n")
    )
    cleaned = per_value.withColumn("journal_clean", clean_name(F.col("journal"))).where(F.col("journal_clean").isNotNull())
    g = cleaned.groupBy("journal_clean").agg(
        F.array_sort(F.collect_list("journal")).alias("variants"), F.sum("n").cast("bigint").alias("n_rows")
    )
    return g.where(F.size("variants") >= 2)


def unmentioned_drugs(drugs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Distinct non-empty terms that mention no publication, with their distinct codes."""
    listed = drugs.where(F.col("drug").isNotNull() & (F.col("drug") != "")).groupBy("drug").agg(
        F.count_distinct(F.when(F.col("atccode") != "", F.col("atccode"))).alias("n_codes")
    )
    mentioned = mentions.select("drug").distinct()
    return listed.join(mentioned, "drug", "left_anti")
