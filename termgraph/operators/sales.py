"""Retail sales reports over sales lines and the product nomenclature.

Amounts are exact decimals (price times quantity, null when the price is null) and sums skip
nulls. Days are UTC calendar days. The date range is applied as timestamp bounds that reach the
Parquet scan. Aggregations are partial on the map side, so a client or day holding a large
share of the lines is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgraph.functions.money import line_amount, utc_day, utc_day_between

SALES_START = "2019-01-01"
SALES_END = "2019-12-31"
FURNITURE, DECORATION = "MEUBLE", "DECO"

# Type of a sum of line amounts (decimal(12,2) price times int quantity). Sums of partial
# sums are cast back to it; under ANSI mode an overflow fails instead of giving null.
LINE_SUM = "decimal(33,2)"


def date_range_filter(lines: DataFrame, start: dt.date | str = SALES_START, end: dt.date | str = SALES_END, column: str = "date") -> DataFrame:
    """Lines whose UTC day of ``column`` lies in [start, end], columns unchanged."""
    return lines.where(utc_day_between(lines, start, end, column))


def sales_product_join(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with a known product, its type as stored, and the line amount.

    The planner broadcasts the nomenclature when its estimated size is under the broadcast
    threshold and otherwise shuffles both sides on the product key; adaptive execution splits
    a skewed product key.
    """
    p = products.select(F.col("product_id"), F.col("product_type"))
    j = lines.join(p, lines["prod_id"] == p["product_id"], "inner")
    return j.select(
        lines["tx_id"],
        lines["date"],
        lines["client_id"],
        lines["prod_id"],
        lines["prod_price"],
        lines["prod_qty"],
        p["product_type"],
        line_amount().alias("amount"),
    )


def daily_sales(lines: DataFrame, start: dt.date | str = SALES_START, end: dt.date | str = SALES_END) -> DataFrame:
    """Revenue per UTC day over the range, ascending; every line counts, known product or not."""
    kept = date_range_filter(lines, start, end).select(utc_day(lines).alias("day"), line_amount().alias("amount"))
    return kept.groupBy("day").agg(F.sum("amount").alias("ventes")).select(F.col("day").alias("date"), "ventes").orderBy("date")


def _per_product(lines: DataFrame, products: DataFrame, keys: list) -> DataFrame:
    """Sum amounts per (keys, product) before joining the nomenclature.

    Decimal sums are exact and skip nulls at every level, so summing these partial sums later
    equals summing the lines. The join then carries one row per key and product instead of
    one per line, which keeps a popular product or a large client from flooding a join task.
    """
    partial = lines.where(F.col("prod_id").isNotNull()).groupBy(*keys, "prod_id").agg(F.sum(line_amount()).alias("amount"))
    p = products.select("product_id", "product_type")
    return partial.join(p, partial["prod_id"] == p["product_id"], "inner").select(*keys, "product_type", "amount")


def _with_type(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Client, product type and amount of each line with a known product.

    Few lines share a client and a product, so summing them before the join would only add a
    shuffle. A popular product is a skewed join key, which adaptive execution splits.
    """
    sold = lines.where(F.col("prod_id").isNotNull()).select("client_id", "prod_id", line_amount().alias("amount"))
    return sold.join(products.select("product_id", "product_type"), F.col("prod_id") == F.col("product_id"))


def daily_category_sales(
    lines: DataFrame, products: DataFrame, start: dt.date | str = SALES_START, end: dt.date | str = SALES_END
) -> DataFrame:
    """Revenue per UTC day and product type (as stored) for lines with a known product."""
    kept = date_range_filter(lines, start, end).withColumn("_day", utc_day(lines))
    j = _per_product(kept, products, ["_day"])
    out = j.groupBy("_day", "product_type").agg(F.sum("amount").cast(LINE_SUM).alias("ventes"))
    return out.select(F.col("_day").alias("date"), "product_type", "ventes").orderBy("date", "product_type")


def monthly_category_sales(
    lines: DataFrame, products: DataFrame, start: dt.date | str = SALES_START, end: dt.date | str = SALES_END
) -> DataFrame:
    """Revenue per UTC calendar month and product type (as stored) for lines with a known product."""
    kept = date_range_filter(lines, start, end).withColumn("_month", F.trunc(utc_day(lines), "month"))
    j = _per_product(kept, products, ["_month"])
    out = j.groupBy("_month", "product_type").agg(F.sum("amount").cast(LINE_SUM).alias("ventes"))
    return out.select(F.col("_month").alias("month"), "product_type", "ventes").orderBy("month", "product_type")


def _category_sum(category: str):
    return F.sum(F.when(F.col("product_type") == category, F.col("amount")).otherwise(F.lit(0)))


def client_type_sales(
    lines: DataFrame,
    products: DataFrame,
    start: dt.date | str = SALES_START,
    end: dt.date | str = SALES_END,
    categories: tuple[str, str] = (FURNITURE, DECORATION),
) -> DataFrame:
    """Per (client, product type): the conditional furniture and decoration sums."""
    j = _with_type(date_range_filter(lines, start, end), products)
    a, b = categories
    return j.groupBy("client_id", "product_type").agg(
        _category_sum(a).cast(LINE_SUM).alias("ventes_meubles"), _category_sum(b).cast(LINE_SUM).alias("ventes_deco")
    )


def client_category_sales(
    lines: DataFrame,
    products: DataFrame,
    start: dt.date | str = SALES_START,
    end: dt.date | str = SALES_END,
    categories: tuple[str, str] = (FURNITURE, DECORATION),
) -> DataFrame:
    """Per client: furniture and decoration revenue over the range.

    Summing the conditional amounts per client in one aggregation equals summing the per-type
    sums: a client with only other categories gets 0 and 0, and a value is null only when all
    of the client's joined lines are of that category with a null amount.
    """
    j = _with_type(date_range_filter(lines, start, end), products)
    a, b = categories
    return j.groupBy("client_id").agg(
        _category_sum(a).cast("decimal(38,2)").alias("ventes_meubles"),
        _category_sum(b).cast("decimal(38,2)").alias("ventes_deco"),
    )


def orphan_transactions(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per prod_id matching no product (null as one group): line count and revenue.

    Lines without a product id cannot match and skip the join: in a shuffled anti join they
    would all hash to one task.
    """
    p = products.select(F.col("product_id"))
    keyed = lines.where(F.col("prod_id").isNotNull())
    unmatched = keyed.join(p, keyed["prod_id"] == p["product_id"], "left_anti")
    orphans = unmatched.unionByName(lines.where(F.col("prod_id").isNull()))
    return orphans.groupBy("prod_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum(line_amount()).alias("ventes"))


def client_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: the clients who buy, and their share.

    A purchase is a line of a known client with a positive quantity. Each client is reduced to its
    months of purchase, combined before the only shuffle by client, so a client with very many
    lines costs no more than one who bought in every month.
    """
    month = F.trunc(utc_day(lines), "month")
    bought = lines.where(F.col("client_id").isNotNull() & (F.col("prod_qty") > 0)).select("client_id", month.alias("month"))
    clients = bought.groupBy("client_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    active = clients.select("cohort", F.explode("months").alias("month"))
    since = F.months_between("month", "cohort").cast("int")
    counts = active.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_clients"))
    all_clients = F.max("n_clients").over(Window.partitionBy("cohort"))  # every client buys in the first month
    return counts.withColumn("retention", F.col("n_clients") / all_clients)
