"""Exactly-once tables of keyed running totals fed by a streaming aggregation.

A stateful aggregation in update mode emits, per micro-batch, the keys whose totals changed.
Each batch is written to ``<table>/updates/batch_id=<n>``, overwriting that folder, so a batch
replayed after a restart rewrites the same rows instead of adding them. The current value of
a key is its row from the highest batch id.

Every ``snapshot_every`` batches the writer also stores the full current table under
``<table>/snapshots/batch_id=<n>``. Readers take the latest snapshot and only the updates after
it (pruned by the ``batch_id`` partition column), so reading stays bounded by the table size
rather than growing with the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SNAPSHOT_EVERY = 50


def _latest_snapshot(spark: SparkSession, table_path: str, upto: int | None) -> int | None:
    try:
        snaps = spark.read.parquet(f"{table_path}/snapshots")
    except AnalysisException:
        return None
    if upto is not None:
        snaps = snaps.where(F.col("batch_id") <= upto)
    return snaps.agg(F.max("batch_id")).first()[0]


def current_totals(
    spark: SparkSession, table_path: str, keys: Sequence[str], values: Sequence[str], upto: int | None = None
) -> DataFrame:
    """Per key, the values of the latest batch (up to ``upto``) that updated it."""
    base = _latest_snapshot(spark, table_path, upto)
    updates = spark.read.parquet(f"{table_path}/updates")
    if base is not None:
        updates = updates.where(F.col("batch_id") > base)
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= upto)
    rows = updates.select(*keys, *values, "batch_id")
    if base is not None:
        snap = spark.read.parquet(f"{table_path}/snapshots").where(F.col("batch_id") == base)
        rows = rows.unionByName(snap.select(*keys, *values, "batch_id"))
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id"))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def batch_writer(table_path: str, keys: Sequence[str], values: Sequence[str], snapshot_every: int = DEFAULT_SNAPSHOT_EVERY):
    """A ``foreachBatch`` function writing each batch idempotently, with periodic snapshots."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/updates/batch_id={batch_id}")
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            snap = current_totals(batch.sparkSession, table_path, keys, values, upto=batch_id)
            snap.write.mode("overwrite").parquet(f"{table_path}/snapshots/batch_id={batch_id}")

    return write
