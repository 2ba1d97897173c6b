"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgraph.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of the component of each linked node: ``node``, ``root``.

    ``links`` has two columns of one sortable type, ``a`` and ``b``. Nodes without a link to another
    node don't appear. Each round links the larger neighbours of every node to its smallest
    neighbour, then the smaller ones, until only stars are left; the number of rounds grows with the
    logarithm of the longest path. Every round is written to the shared folder, so lost executors
    cost at most one round. Minima are combined before they are shuffled, and a node with very many
    links is a skewed join key, which adaptive execution splits.
    """
    spark = links.sparkSession

    def saved(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "components")
        df.write.parquet(path)
        out = spark.read.parquet(path)
        mark = out.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return out, tuple(mark)

    # a > b from here on
    links, mark = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while mark[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        links = links.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        links, now = saved(links)
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
