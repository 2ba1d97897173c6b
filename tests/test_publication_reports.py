"""Forecasts, graph changes, study groups, related drugs and the loaded sales table."""

import collections
import datetime as dt

from termgraph.functions.money import utc_day
from termgraph.operators.components import connected_components
from termgraph.operators.forecast import daily_units, forecast_units
from termgraph.plans.sales_table import load_lines, sales_table
from termgraph.plans.studies import group_studies

FIRST, LAST = dt.date(2021, 10, 1), dt.date(2021, 12, 31)
TYPES = ("MEUBLE", "DECO")


def test_forecast_beats_last_year(spark, data_dir):
    lines, products = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("retail_transactions", "product_nomenclature"))
    got = {(r.product_type, r.date): r.units_forecast for r in forecast_units(daily_units(lines, products, TYPES, FIRST), TYPES, FIRST, LAST).collect()}
    sold = {(r.product_type, r.date): r.units for r in daily_units(lines, products, TYPES, dt.date(2022, 1, 1)).collect()}
    assert len(got) == 184 and min(got.values()) >= 0
    for t in TYPES:
        days = [d for kind, d in got if kind == t]
        error = sum(abs(got[t, d] - sold.get((t, d), 0)) for d in days)
        assert error <= 0.95 * sum(abs(sold.get((t, d - dt.timedelta(days=364)), 0) - sold.get((t, d), 0)) for d in days)


def test_forecast_without_sales_is_zero(spark):
    none = spark.createDataFrame([], "product_type string, date date, units long")
    got = forecast_units(none, TYPES, FIRST, LAST).collect()
    assert len(got) == 184 and {r.units_forecast for r in got} == {0.0}


def test_studies_follow_chains_of_ids_and_titles(spark):
    # Made-up records.
    rows = [
        ("trial", "f", 2, "1", "Aspirin: a study"), ("pubmed", "g", 1, "1", "ASPIRIN a Study!"), ("trial", "e", 9, "1", None),
        ("trial", "f", 3, " ", "?!"), ("trial", "f", 4, " ", ""), ("pubmed", "g", 2, None, None),
    ]
    got = group_studies(spark.createDataFrame(rows, "kind string, source_file string, line_no long, id string, title string")).collect()
    study = {tuple(r)[:3]: tuple(r)[3:] for r in got}
    assert {study[r[:3]] for r in rows[:3]} == {("pubmed", "g", 1, 3)}
    assert all(study[r[:3]] == (*r[:3], 1) for r in rows[3:])


def test_components_of_named_nodes(spark):
    links = spark.createDataFrame([("c", "b"), ("b", "a"), ("x", "x"), ("y", "z")], "a string, b string")
    assert {tuple(r) for r in connected_components(links).collect()} == {("b", "a"), ("c", "a"), ("z", "y")}


def test_loads_can_be_repeated_and_cut_otherwise(spark, data_dir, tmp_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/retail_transactions.parquet").where("date < '2018-03-01'")
    for name, loads in (("one", [lines]), ("many", [lines.where("tx_id % 2 = 0"), lines.where("false"), lines, lines])):
        for load in loads:
            load_lines(load, f"{tmp_dir}/{name}", f"{tmp_dir}/{name}-without-price")
    one, many = (collections.Counter(tuple(r) for r in sales_table(spark, f"{tmp_dir}/{n}").collect()) for n in ("one", "many"))
    assert one == many and max(one.values()) == 1
    aside = spark.read.schema("tx_id long").parquet(f"{tmp_dir}/many-without-price")
    assert len(one) + aside.count() == lines.select("tx_id").distinct().count()
    assert {r[1] for r in one} <= {r.day for r in lines.select(utc_day(lines).alias("day")).collect()}
