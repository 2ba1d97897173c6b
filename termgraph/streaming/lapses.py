"""Clients who stop buying, reported while sales lines stream in.

The stream keeps the purchase days of every client, at most one a calendar day. Lapses are the long gaps
between them, read from the current table at any time. So lines recorded late correct what was reported
before, and neither their order nor a restart changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgraph.functions.money import utc_day
from termgraph.streaming.updates import DEFAULT_SNAPSHOT_EVERY, batch_writer, current_totals

VALUES = ["days", "latest"]


def stream_purchase_days(spark: SparkSession, lines: DataFrame, table_path: str, checkpoint_path: str, snapshot_every: int = DEFAULT_SNAPSHOT_EVERY) -> None:
    """Fold every available line of the streaming ``lines`` into its client's purchase days, then stop.

    A purchase is a line with a positive quantity. Other lines, and those without a client, only move the
    latest day.
    """
    day = utc_day(lines)
    clients = lines.groupBy("client_id").agg(F.collect_set(F.when(F.col("client_id").isNotNull() & (F.col("prod_qty") > 0), day)).alias("days"), F.max(day).alias("latest"))
    query = (
        clients.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(batch_writer(table_path, ["client_id"], VALUES, snapshot_every))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_lapses(spark: SparkSession, table_path: str, days: int = 180) -> DataFrame:
    """Lapses known so far: ``client_id``, ``last_purchase``, ``lapsed_on``, ``returned_on``.

    A client lapses when a purchase day is followed by ``days`` days without another, all of them past
    by the latest day of any line.
    """
    clients = current_totals(spark, table_path, ["client_id"], VALUES)
    latest = clients.agg(F.max("latest")).first()[0]
    sorted_days = clients.select("client_id", F.sort_array("days").alias("days"))
    gaps = F.transform("days", lambda d, i: F.struct(d.alias("last_purchase"), F.date_add(d, days).alias("lapsed_on"), F.get("days", i + 1).alias("returned_on")))
    each = sorted_days.select("client_id", F.explode(gaps).alias("gap")).select("client_id", "gap.*")
    return each.where((F.col("lapsed_on") <= F.lit(latest)) & (F.col("returned_on").isNull() | (F.col("returned_on") > F.col("lapsed_on"))))
