"""Retail sales reports over a folder holding ``retail_transactions`` and ``product_nomenclature``.

Run standalone::

    python -m termgraph.plans.sales --lines L --products P --report daily|clients --out OUT
        [--start 2019-01-01 --end 2019-12-31]
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from termgraph.operators import baskets, forecast, sales, summaries, suspects
from termgraph.session import build_session, scratch_path
from termgraph.sources.stage import load_stage, save_stage
from termgraph.sources.tables import table_path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_lines(spark, table_path(folder, "retail_transactions")), spark.read.parquet(table_path(folder, "product_nomenclature"))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per day of 2019."""
    return sales.daily_sales(_inputs(spark, folder)[0])


def client_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Furniture and decoration revenue per client over 2019."""
    return sales.client_category_sales(*_inputs(spark, folder))


def client_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many clients of each first month buy again in later months."""
    return sales.client_retention(_inputs(spark, folder)[0])


def demand_forecast(spark: SparkSession, folder: str, first: str = "2021-10-01", last: str = "2021-12-31") -> DataFrame:
    """Furniture and decoration units expected per day of a quarter, from the sales before it."""
    types, (start, end) = (sales.FURNITURE, sales.DECORATION), map(dt.date.fromisoformat, (first, last))
    return forecast.forecast_units(forecast.daily_units(*_inputs(spark, folder), types, start).cache(), types, start, end)


def product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of products that clients buy together."""
    return baskets.product_sets(_inputs(spark, folder)[0])


def sales_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Save a summary per sale day; from these alone, the clients and amounts of every calendar period."""
    path = scratch_path(spark, "day_summaries")
    save_stage(summaries.summarize_days(_inputs(spark, folder)[0]), path)
    return summaries.summarize_periods(summaries.calendar_periods(load_stage(spark, path)), "first_day", "last_day")


def suspect_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with an absurd price, or returns of goods never bought."""
    return suspects.suspect_sales(_inputs(spark, folder)[0])


def client_forecast(spark: SparkSession, folder: str, first: str = "2021-10-01", last: str = "2021-12-31") -> DataFrame:
    """On how many days each client will buy in a quarter, from its purchases before."""
    return forecast.forecast_client_days(_inputs(spark, folder)[0], dt.date.fromisoformat(first), dt.date.fromisoformat(last))


def client_type_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Conditional revenue per (client, product type) over 2019."""
    return sales.client_type_sales(*_inputs(spark, folder))


def daily_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per day and product type over 2019."""
    return sales.daily_category_sales(*_inputs(spark, folder))


def monthly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month and product type over 2019."""
    return sales.monthly_category_sales(*_inputs(spark, folder))


def lines_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines of 2019, unchanged."""
    return sales.date_range_filter(_inputs(spark, folder)[0])


def lines_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines joined to their product, with the line amount."""
    return sales.sales_product_join(*_inputs(spark, folder))


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per product id missing from the nomenclature."""
    return sales.orphan_transactions(*_inputs(spark, folder))


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="termgraph.plans.sales", description="Sales reports.")
    ap.add_argument("--lines", required=True)
    ap.add_argument("--products", required=True)
    ap.add_argument("--report", choices=["daily", "clients"], required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--start", default=sales.SALES_START)
    ap.add_argument("--end", default=sales.SALES_END)
    args = ap.parse_args(argv)
    spark = build_session("termgraph-sales")
    lines = read_lines(spark, args.lines)
    if args.report == "daily":
        out = sales.daily_sales(lines, args.start, args.end)
    else:
        out = sales.client_category_sales(lines, spark.read.parquet(args.products), args.start, args.end)
    out.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
