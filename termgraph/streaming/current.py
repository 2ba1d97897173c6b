"""One current row per publication, kept up to date as export files arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgraph.operators.match import POSITION
from termgraph.sources.tables import with_all_dates
from termgraph.streaming.mentions import publication_stream
from termgraph.streaming.updates import DEFAULT_SNAPSHOT_EVERY, batch_writer, current_totals

KEYS, VALUES = ["kind", "id"], ["title", "date", "journal", "n_records", "last_ingested_at"]


def _latest(column: str) -> Column:
    """The last known value by ingestion time, then file position."""
    order = F.struct("ingested_at", "source_file", "line_no")
    return F.max_by(column, F.when(F.col(column).isNotNull(), order)).alias(column)


def stream_current_publications(
    spark: SparkSession,
    trials_dir: str,
    pubmed_dir: str,
    table_path: str,
    no_id_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 8,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> None:
    """Merge every export file not yet processed into the table at ``table_path``, then stop.

    A later record replaces what it knows and keeps what it leaves out. The stream's state holds
    the positions seen, so copies of a record count once in whatever batch they come, and the result
    depends on neither the order of arrival nor the batches. Records without an id can't be merged
    and are appended to ``no_id_path``.
    """

    def publications() -> DataFrame:
        return with_all_dates(publication_stream(spark, trials_dir, pubmed_dir, max_files_per_trigger, extra=("ingested_at",)))

    records = publications().where("id is not null").dropDuplicates(POSITION)
    current = records.groupBy(*KEYS).agg(
        _latest("title"), _latest("date"), _latest("journal"), F.count("*").alias("n_records"), F.max("ingested_at").alias("last_ingested_at")
    )
    merged = current.writeStream.outputMode("update").foreachBatch(batch_writer(table_path, KEYS, VALUES, snapshot_every))
    aside = publications().where("id is null").writeStream.format("parquet").outputMode("append").option("path", no_id_path)
    for writer, name in ((merged, "merged"), (aside, "no_id")):
        writer.option("checkpointLocation", f"{checkpoint_path}/{name}").trigger(availableNow=True).start().awaitTermination()


def current_publications(spark: SparkSession, table_path: str) -> DataFrame:
    """The table written by ``stream_current_publications``."""
    return current_totals(spark, table_path, KEYS, VALUES)
