"""Daily revenue kept current as sales lines stream in by recording time.

Lines are grouped by their UTC sale day, not by when they were recorded, so a line recorded
days late updates its own day. The state holds one running sum per day, which the time span,
not the data volume, bounds; so no watermark is set and no late line is ever dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgraph.functions.money import line_amount, utc_day, utc_day_between
from termgraph.operators.sales import SALES_END, SALES_START
from termgraph.streaming.updates import DEFAULT_SNAPSHOT_EVERY, batch_writer, current_totals


def stream_daily_sales(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    checkpoint_path: str,
    start: dt.date | str = SALES_START,
    end: dt.date | str = SALES_END,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> None:
    """Fold every available line of the streaming ``lines`` into per-day totals, then stop."""
    kept = lines.where(utc_day_between(lines, start, end)).select(utc_day(lines).alias("date"), line_amount().alias("amount"))
    totals = kept.groupBy("date").agg(F.sum("amount").alias("ventes"))
    q = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(batch_writer(table_path, ["date"], ["ventes"], snapshot_every))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def daily_sales_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current day totals written by ``stream_daily_sales``, days ascending."""
    return current_totals(spark, table_path, ["date"], ["ventes"]).orderBy("date")
