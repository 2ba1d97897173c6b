"""Sales lines that falsify revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgraph.session import scratch_path
from termgraph.sources.stage import load_stage, save_stage


def lower_median(counts: DataFrame, value: str, *keys: str) -> DataFrame:
    """The lower median of ``value`` for each group of ``keys``, and ``n_lines``, from rows with a count ``n``.

    Only distinct values are sorted. Without keys they meet in one task.
    """
    distinct = counts.groupBy(*keys, value).agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys)
    placed = distinct.withColumn("upto", F.sum("n").over(group.orderBy(value))).withColumn("n_lines", F.sum("n").over(group))
    return placed.where(2 * F.col("upto") >= F.col("n_lines")).groupBy(*keys).agg(F.min(value).alias("median"), F.first("n_lines").alias("n_lines"))


def suspect_sales(lines: DataFrame, times_usual: int = 20, least_lines: int = 5) -> DataFrame:
    """Lines with an absurd price or a return of goods that the client never bought.

    Returns ``tx_id``, ``reasons``, ``usual_price`` and ``balance``. Lines with the same ``tx_id`` are one. A
    ``price`` is absurd above ``times_usual`` times the usual one: the median of the product, or of the whole
    table if fewer than ``least_lines`` lines of it have a price. A ``return`` leaves the client with less
    than none of the product, counted over its lines by date, then ``tx_id``.
    """
    path = scratch_path(lines.sparkSession, "single_lines")
    save_stage(lines.select("tx_id", "date", "client_id", "prod_id", "prod_price", "prod_qty").dropDuplicates(["tx_id"]), path)
    single = load_stage(lines.sparkSession, path)

    counts_path = scratch_path(lines.sparkSession, "prices")
    save_stage(single.where("prod_price is not null").groupBy("prod_id", "prod_price").agg(F.count("*").alias("n")), counts_path)
    counts = load_stage(lines.sparkSession, counts_path)
    by_product = lower_median(counts.where("prod_id is not null"), "prod_price", "prod_id").where(F.col("n_lines") >= least_lines).select("prod_id", "median")
    overall = lower_median(counts, "prod_price").first()
    usual = F.coalesce("median", F.lit(overall["median"] if overall else None)).cast("decimal(12,2)")

    owned = Window.partitionBy("client_id", "prod_id").orderBy("date", "tx_id").rowsBetween(Window.unboundedPreceding, 0)
    known = F.col("client_id").isNotNull() & F.col("prod_id").isNotNull()
    # Lines without client or product would all meet in one window.
    balanced = single.where(known).withColumn("balance", F.sum("prod_qty").over(owned)).unionByName(single.where(~known).withColumn("balance", F.lit(None).cast("long")))
    judged = balanced.join(by_product, "prod_id", "left").withColumn("usual_price", usual)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("prod_price") > times_usual * F.col("usual_price"), "price"),
            F.when((F.col("prod_qty") < 0) & (F.col("balance") < 0), "return"),
        )
    )
    return judged.select("tx_id", reasons.alias("reasons"), "usual_price", "balance").where(F.size("reasons") > 0)
