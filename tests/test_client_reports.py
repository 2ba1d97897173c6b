"""Product sets, day summaries, suspect lines, lapses and purchase forecasts."""

import collections
import datetime as dt
import decimal
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from termgraph.operators import baskets, summaries, suspects
from termgraph.operators.forecast import forecast_client_days
from termgraph.plans import expected_sql as r, sales
from termgraph.streaming import lapses

from .helpers import duck_rows, rows

LINES = "tx_id long, date timestamp, client_id long, prod_id long, prod_price decimal(12,2), prod_qty int, recorded_at timestamp"


def _lines(spark, found):
    """Made-up lines from (day, client, product, price, quantity)."""
    start = dt.datetime(2020, 1, 1, 12)
    each = [(i, start + dt.timedelta(days=d), c, p, price and decimal.Decimal(price), q, start + dt.timedelta(days=d + i % 9)) for i, (d, c, p, price, q) in enumerate(found)]
    return spark.createDataFrame(each + each[:5], LINES)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suspect_sales_equal_expected_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    assert rows(sales.suspect_sales(spark, folder)) == duck_rows(folder, r.SUSPECT_SALES_SQL)


def test_suspect_sales_without_prices(spark):
    lines = _lines(spark, [(0, 1, 1, None, -1), (1, 1, 1, None, 2), (2, None, 1, None, -1), (3, 1, None, None, -1)])
    assert [tuple(x) for x in suspects.suspect_sales(lines).collect()] == [(0, ["return"], None, -1)]
    assert suspects.suspect_sales(lines.where("false")).count() == 0


@pytest.mark.parametrize("per_task", [200_000, 40, 1])
def test_product_sets_equal_trying_all(spark, per_task):
    # Made-up baskets: many small ones, and one account that buys nearly everything every day.
    random.seed(6)
    found = [(random.randint(0, 5), random.randint(1, 40), int(random.paretovariate(0.5)) % 9, None, random.choice([1, 1, 1, 0, -1])) for _ in range(1_000)]
    found += [(d, 99, p, None, 1) for d in range(10) for p in range(9) if random.random() < 0.9]
    found += [(0, None, 1, None, 1), (0, 5, None, None, 1)]
    held, clients = collections.defaultdict(set), set()
    for d, c, p, _, q in found:
        if q > 0 and c is not None and p is not None:
            held[c, d].add(p)
            clients.add(c)
    support = collections.defaultdict(set)
    for (c, _), products in held.items():
        for n in range(1, len(products) + 1):
            for chosen in itertools.combinations(sorted(products), n):
                support[chosen].add(c)
    least = max(2, -(-len(clients) // 10))
    want = {s: (len(c), round(len(c) / max(len(support[p,]) for p in s), 9)) for s, c in support.items() if len(s) > 1 and len(c) >= least}
    got = baskets.product_sets(_lines(spark, found), least_share=0.1, per_task=per_task).collect()
    assert {tuple(x.products): (x.n_clients, round(x.share, 9)) for x in got} == want
    assert len(got) == len(want) > 20 and max(map(len, want)) > 2


def test_product_sets_of_no_lines(spark):
    assert baskets.product_sets(_lines(spark, [(0, 1, 1, None, 1)]).where("false")).count() == 0


def test_summaries_answer_any_range_within_bounds(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/retail_transactions.parquet")
    saved = summaries.summarize_days(lines).cache()
    single = lines.dropDuplicates(["tx_id"]).withColumn("day", F.to_date("date")).withColumn("amount", (F.col("prod_price") * F.col("prod_qty")).cast("double")).toPandas()
    for first, last in (("2018-01-01", "2018-01-31"), ("2019-02-11", "2021-03-05"), ("2021-01-01", "2021-12-31")):
        got = summaries.summarize_periods(saved.where(F.col("day").between(first, last))).first()
        here = single[(single["day"] >= dt.date.fromisoformat(first)) & (single["day"] <= dt.date.fromisoformat(last))]
        assert abs(got.n_clients_est / here["client_id"].nunique() - 1) <= 0.05
        amounts = here["amount"].dropna()
        for q, estimate in ((0.5, got.median_amount_est), (0.95, got.p95_amount_est)):
            assert (amounts < estimate).mean() <= q + 0.02 and (amounts <= estimate).mean() >= q - 0.02


def test_calendar_periods_and_days_without_price_or_client(spark):
    lines = _lines(spark, [(0, None, 1, None, 1), (95, 7, 1, 5, 2)])
    got = {(x.first_day, x.last_day): tuple(x)[2:] for x in summaries.summarize_periods(summaries.calendar_periods(summaries.summarize_days(lines)), "first_day", "last_day").collect()}
    day = lambda m, d: dt.date(2020, m, d)
    assert got == {
        (day(1, 1), day(1, 31)): (0, None, None), (day(1, 1), day(3, 31)): (0, None, None),
        (day(4, 1), day(4, 30)): (1, 10, 10), (day(4, 1), day(6, 30)): (1, 10, 10), (day(1, 1), day(12, 31)): (1, 10, 10),
    }


def test_lapses_are_corrected_by_late_lines_and_survive_restarts(spark, tmp_dir):
    arrivals = [
        [(0, 1, 1, 1, 1), (0, 2, 1, 1, 1), (10, 3, 1, 1, -1), (200, None, 1, 1, 1)],
        [(100, 2, 1, 1, 1), (181, 1, 1, 1, 1), (181, 1, 1, 1, 1)],  # late: client 2 had not lapsed
        [(500, 3, 1, 1, 1), (280, 2, 1, 1, 1)],
    ]
    start, reports = dt.date(2020, 1, 1), []
    for found in arrivals:
        _lines(spark, found).write.mode("append").parquet(f"{tmp_dir}/in")
        stream = spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(f"{tmp_dir}/in")
        lapses.stream_purchase_days(spark, stream, f"{tmp_dir}/days", f"{tmp_dir}/checkpoint", snapshot_every=2)
        days = lambda x: None if x is None else (x - start).days
        reports.append({(x.client_id, *map(days, tuple(x)[1:])) for x in lapses.current_lapses(spark, f"{tmp_dir}/days").collect()})
    assert reports == [{(1, 0, 180, None), (2, 0, 180, None)}, {(1, 0, 180, 181)}, {(1, 0, 180, 181), (1, 181, 361, None), (2, 280, 460, None)}]


def test_client_forecast_beats_last_year(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/retail_transactions.parquet")
    first, last = dt.date(2021, 10, 1), dt.date(2021, 12, 31)
    got = {x.client_id: x.days_forecast for x in forecast_client_days(lines, first, last).collect()}
    assert got == {x.client_id: x.days_forecast for x in forecast_client_days(lines.where("date < '2021-10-01'"), first, last).collect()}
    bought = {tuple(x) for x in lines.where("client_id is not null and prod_qty > 0").select("client_id", F.to_date("date")).distinct().collect()}
    count = lambda a, b: collections.Counter(c for c, d in bought if a <= d <= b)
    actual, before = count(first, last), count(dt.date(2020, 10, 1), dt.date(2020, 12, 31))
    assert set(got) == {c for c, d in bought if d < first} and all(0 <= x <= 92 for x in got.values())
    assert sum(abs(got[c] - actual[c]) for c in got) <= 0.9 * sum(abs(before[c] - actual[c]) for c in got)
    assert forecast_client_days(lines.where("false"), first, last).count() == 0
