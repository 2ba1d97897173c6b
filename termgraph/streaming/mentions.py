"""Incremental matching of publication files as they arrive.

Both exports are read as file streams with fixed schemas, a bounded number of files per
micro-batch, and matched against the static dictionary (a stream-static join on the blocked
mention keys). ``stream_mentions`` appends the mentions to a Parquet table through the file
sink, whose commit log makes each batch land exactly once; ``stream_edge_counts`` keeps
per-edge mention counts in a state store and writes updated counts per batch. Both run with
``availableNow`` triggers: they process every file present, stop, and on the next run resume
from the checkpoint with the files that arrived since.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgraph.operators import match, records
from termgraph.sources.tables import PUBMED, PUBMED_SCHEMA, TRIAL, TRIALS_SCHEMA, publications, with_all_dates
from termgraph.streaming.updates import DEFAULT_SNAPSHOT_EVERY, batch_writer, current_totals

EDGE_KEYS, EDGE_VALUES = ["drug", "journal"], ["n_trial", "n_pubmed"]


def publication_stream(
    spark: SparkSession, trials_dir: str, pubmed_dir: str, max_files_per_trigger: int = 8, extra: Sequence[str] = ()
) -> DataFrame:
    """Both export folders as one streaming publications table."""
    def stream(schema, path):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)

    return publications(stream(TRIALS_SCHEMA, trials_dir), stream(PUBMED_SCHEMA, pubmed_dir), extra=extra)


def stream_mentions(
    spark: SparkSession,
    drugs: DataFrame,
    trials_dir: str,
    pubmed_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 8,
) -> None:
    """Match every export file not yet processed and append its mentions to ``table_path``."""
    pubs = with_all_dates(publication_stream(spark, trials_dir, pubmed_dir, max_files_per_trigger))
    m = match.mention_join(drugs, pubs).select(*match.MENTION_COLUMNS)
    q = (
        m.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )
    q.awaitTermination()


def stream_edge_counts(
    spark: SparkSession,
    drugs: DataFrame,
    trials_dir: str,
    pubmed_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 8,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> None:
    """Keep per-(drug, journal) trial and pubmed mention counts current as files arrive."""
    pubs = publication_stream(spark, trials_dir, pubmed_dir, max_files_per_trigger)
    m = records.drop_null_keys(match.mention_join(drugs, pubs))
    counts = m.groupBy("drug", "journal").agg(
        F.count(F.when(F.col("kind") == TRIAL, 1)).alias("n_trial"),
        F.count(F.when(F.col("kind") == PUBMED, 1)).alias("n_pubmed"),
    )
    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(batch_writer(table_path, EDGE_KEYS, EDGE_VALUES, snapshot_every))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def edge_count_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current per-edge counts written by ``stream_edge_counts``."""
    return current_totals(spark, table_path, EDGE_KEYS, EDGE_VALUES)
