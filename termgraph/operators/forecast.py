"""Forecasting units sold and purchase days from the same season of earlier years."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgraph.functions.money import utc_day

#: A year of whole weeks, so that weekdays meet.
YEAR = 364


def daily_units(lines: DataFrame, products: DataFrame, types: Sequence[str], before: dt.date) -> DataFrame:
    """Units sold per product type and UTC day before ``before``, each line once."""
    sold = lines.withColumn("day", utc_day(lines)).where(F.col("day") < F.lit(before)).dropDuplicates(["tx_id"])
    typed = products.where(F.col("product_type").isin(*types)).select(F.col("product_id").alias("prod_id"), "product_type")
    return sold.join(typed, "prod_id").groupBy("product_type", F.col("day").alias("date")).agg(F.sum("prod_qty").alias("units"))


def forecast_units(daily: DataFrame, types: Sequence[str], first: dt.date, last: dt.date, around: int = 28) -> DataFrame:
    """Expected units per type and day from ``first`` to ``last``.

    A day's level is the mean of the days ``around`` it in each earlier year, raised by the yearly
    growth since. The weekday's share of all units then shapes the week. ``daily`` has units before
    ``first``; days without a row sold nothing. Types that never sold are forecast at 0.
    """
    spark = daily.sparkSession
    start = daily.agg(F.min("date")).first()[0] or first
    years = max(1, (first - start).days // YEAR)
    age = F.floor((F.datediff(F.lit(first), "date") - 1) / YEAR)
    whole = daily.withColumn("age", age).where(F.col("age") < years)
    newest, oldest = (F.sum(F.when(F.col("age") == a, F.col("units"))) for a in (0, years - 1))
    growth = F.when((newest > 0) & (oldest > 0), F.pow(newest / oldest, F.lit(1 / max(1, years - 1)))).otherwise(1.0)
    growths = whole.groupBy("product_type").agg(growth.alias("growth"), F.sum("units").alias("all_units"))
    weekdays = whole.groupBy("product_type", F.dayofweek("date").alias("weekday")).agg(F.sum("units").alias("weekday_units"))

    days = spark.createDataFrame([(t, first, last) for t in types], "product_type string, first date, last date")
    targets = days.select("product_type", F.explode(F.sequence("first", "last")).alias("day"))
    back = targets.withColumn("back", F.explode(F.sequence(F.lit(1), F.lit(years)))).withColumn("shift", F.explode(F.sequence(F.lit(-around), F.lit(around))))
    like = back.withColumn("date", F.date_add("day", (F.col("shift") - YEAR * F.col("back")).cast("int"))).where(F.col("date").between(start, first - dt.timedelta(days=1)))
    raised = F.coalesce("units", F.lit(0)) * F.pow("growth", F.col("back"))
    levels = like.join(daily, ["product_type", "date"], "left").join(growths, "product_type").groupBy("product_type", "day").agg(F.avg(raised).alias("level"))
    shaped = (
        targets.withColumn("weekday", F.dayofweek("day"))
        .join(levels, ["product_type", "day"], "left")
        .join(weekdays, ["product_type", "weekday"], "left")
        .join(growths, "product_type", "left")
    )
    expected = F.when(F.col("all_units") > 0, F.col("level") * 7 * F.coalesce("weekday_units", F.lit(0)) / F.col("all_units"))
    return shaped.select("product_type", F.col("day").alias("date"), F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("units_forecast"))


#: Weights of the last year and of the one before in a client's habit.
YEARS = (0.6, 0.4)


def forecast_client_days(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """On how many days each client will buy from ``start`` to ``end``: ``client_id``, ``days_forecast``.

    Learns from lines before ``start`` only, and lists every client with a purchase (a positive quantity)
    by then. A client's habit is the weighted mean of its purchase days in the last two years. It is
    multiplied by what all clients together did in the same part of last year, compared with their habit
    at that time, which takes in season and growth.
    """
    day = utc_day(lines)
    bought = lines.where(F.col("client_id").isNotNull() & (F.col("prod_qty") > 0) & (day < F.lit(start))).select("client_id", day.alias("day")).distinct()

    def days(first: Column, until: Column) -> Column:
        return F.count_if((F.col("day") >= first) & (F.col("day") < until))

    def ago(date: dt.date, years: int) -> Column:
        return F.add_months(F.lit(date), -12 * years)

    def habit(years_ago: int) -> Column:
        return sum(w * days(ago(start, years_ago + i + 1), ago(start, years_ago + i)) for i, w in enumerate(YEARS))

    last_year = days(ago(start, 1), F.date_add(ago(end, 1), 1))
    clients = bought.groupBy("client_id").agg(habit(0).alias("habit"), habit(1).alias("old_habit"), last_year.alias("last_year"))
    before, then = clients.agg(F.sum("old_habit"), F.sum("last_year")).first()
    length = (end - start).days + 1
    share = then / before if before else length / 365
    return clients.select("client_id", F.least(F.col("habit") * share, F.lit(float(length))).alias("days_forecast"))
