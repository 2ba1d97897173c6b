"""The table behind the sales reports, loaded as lines are recorded."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgraph.functions.money import line_amount, utc_day
from termgraph.session import scratch_path
from termgraph.sources.stage import load_stage, save_stage

LINE_SCHEMA = "tx_id long, sale_day date, client_id long, prod_id long, prod_price decimal(12,2), prod_qty int, amount decimal(23,2)"
LINE_COLUMNS = [field.split()[0] for field in LINE_SCHEMA.split(", ")]
#: Lines of one day that are written to one file.
LINES_PER_FILE = 5_000_000


def _add_new(lines: DataFrame, path: str) -> None:
    """Append the lines whose ``tx_id`` the table at ``path`` lacks, in folders by sale day.

    A line keeps its day however often it arrives, so only the days of this load are looked up.
    """
    spark = lines.sparkSession
    days = [r.sale_day for r in lines.select("sale_day").distinct().collect()]  # one row a day
    try:
        loaded = spark.read.schema(lines.schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    else:  # not the first load
        lines = lines.join(loaded.where(F.col("sale_day").isin(days)).select("tx_id"), "tx_id", "left_anti")
    staged = scratch_path(spark, "new_lines")
    save_stage(lines, staged)
    new = load_stage(spark, staged)
    per_day = new.count() // (max(1, len(days)) * LINES_PER_FILE) + 1
    new.repartition(max(1, len(days)) * per_day, "sale_day", F.pmod("tx_id", F.lit(per_day))).write.mode("append").partitionBy("sale_day").parquet(path)


def load_lines(lines: DataFrame, table: str, quarantine: str) -> None:
    """Add recorded sales lines to ``table``, and those without a price to ``quarantine``.

    Each ``tx_id`` is kept once, whatever load it comes with, so a load can be repeated or cut
    otherwise. The table has the line's UTC sale day and its exact amount.
    """
    path = scratch_path(lines.sparkSession, "recorded_lines")
    save_stage(lines.withColumn("sale_day", utc_day(lines)).withColumn("amount", line_amount()).select(*LINE_COLUMNS).dropDuplicates(["tx_id"]), path)
    single = load_stage(lines.sparkSession, path)
    _add_new(single.where("prod_price is not null"), table)
    _add_new(single.where("prod_price is null").drop("amount"), quarantine)


def sales_table(spark: SparkSession, table: str) -> DataFrame:
    """The lines loaded so far."""
    return spark.read.schema(LINE_SCHEMA).parquet(table).select(*LINE_COLUMNS)
