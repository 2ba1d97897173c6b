"""Loading the term dictionary and the two publication exports into working tables.

Working schemas::

    drugs         atccode STRING, drug STRING
    publications  kind STRING, id STRING, title STRING, date DATE, journal STRING,
                  source_file STRING, line_no BIGINT

``(kind, source_file, line_no)`` gives file order, which record lists keep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from termgraph.functions.dates import DATE_FORMS, normalize_date, trimmed
from termgraph.functions.text import empty_to_null


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over at least the cluster's default parallelism.

    Per-row work on publications (date parsing, title matching) is heavy, so an input with
    fewer partitions than cores (a small file with one row group, say) would leave cores idle.
    Inputs that already have enough partitions, as any large scan does, are left alone and are
    not shuffled; streaming inputs pass unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def with_all_dates(pubs: DataFrame) -> DataFrame:
    """``pubs`` with the date of every row evaluated.

    Filters on title or journal move below the date parsing, so a bad date on a row that they drop
    would go unseen. Watching the latest date makes each row's date needed.
    """
    return pubs.observe("publication_dates", F.max("date").alias("latest"))


DRUGS_SCHEMA = StructType([StructField("atccode", StringType()), StructField("drug", StringType())])

_EXPORT_TAIL = [
    StructField("date", StringType()),
    StructField("journal", StringType()),
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("ingested_at", TimestampType()),
]
TRIALS_SCHEMA = StructType([StructField("id", StringType()), StructField("scientific_title", StringType()), *_EXPORT_TAIL])
PUBMED_SCHEMA = StructType([StructField("id", StringType()), StructField("title", StringType()), *_EXPORT_TAIL])

PUBLICATION_COLUMNS = ["kind", "id", "title", "date", "journal", "source_file", "line_no"]

TRIAL, PUBMED = "trial", "pubmed"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_drugs(spark: SparkSession, path: str) -> DataFrame:
    """The term dictionary as stored, read with a fixed schema."""
    return spark.read.schema(DRUGS_SCHEMA).parquet(path)


def read_trials(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRIALS_SCHEMA).parquet(path)


def read_pubmed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PUBMED_SCHEMA).parquet(path)


def as_publications(
    export: DataFrame,
    kind: str,
    title_column: str = "title",
    forms: Sequence[str] = DATE_FORMS,
    on_bad_date: str = "raise",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Bring one export to the publications schema, followed by its ``extra`` columns.

    id, title and journal are kept as stored except that empty strings become null; the date
    is normalized; source_file and line_no carry file order. A small batch export is first
    spread over the cluster's cores, so parsing and matching do not run in one task per file.
    """
    # The date text is trimmed once in its own projection; the planner keeps it there rather
    # than repeating the trim inside every parse attempt.
    staged = spread(export).withColumn("_date_text", trimmed(F.col("date")))
    return staged.select(
        F.lit(kind).alias("kind"),
        empty_to_null(F.col("id")).alias("id"),
        empty_to_null(F.col(title_column)).alias("title"),
        normalize_date(F.col("_date_text"), forms, on_bad_date, raw=F.col("date")).alias("date"),
        empty_to_null(F.col("journal")).alias("journal"),
        F.col("source_file"),
        F.col("line_no"),
        *extra,
    )


def publications(
    trials: DataFrame,
    pubmed: DataFrame,
    forms: Sequence[str] = DATE_FORMS,
    on_bad_date: str = "raise",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Both exports as one publications table with a ``kind`` column.

    Trials carry their title as ``scientific_title``; it becomes ``title``. Works on batch and
    streaming inputs alike.
    """
    t = as_publications(trials, TRIAL, "scientific_title", forms, on_bad_date, extra)
    p = as_publications(pubmed, PUBMED, "title", forms, on_bad_date, extra)
    return t.unionByName(p)


def load_publications(spark: SparkSession, trials_path: str, pubmed_path: str, on_bad_date: str = "raise") -> DataFrame:
    """Read both Parquet exports into one cleaned publications table."""
    return publications(read_trials(spark, trials_path), read_pubmed(spark, pubmed_path), on_bad_date=on_bad_date)


def load_inputs(spark: SparkSession, folder: str, on_bad_date: str = "raise") -> tuple[DataFrame, DataFrame]:
    """The dictionary and the publications table from a folder of Parquet tables."""
    drugs = read_drugs(spark, table_path(folder, "drugs"))
    pubs = load_publications(spark, table_path(folder, "clinical_trials"), table_path(folder, "pubmed_articles"), on_bad_date)
    return drugs, pubs
