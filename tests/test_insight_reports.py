"""Misspelled terms, alike journals, centrality, bursts and drug classes on small made-up tables."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termgraph.operators import bursts, classes
from termgraph.operators.match import POSITION
from termgraph.plans import mentions, expected_sql as r

from .helpers import duck_rows, rows

TITLES = "kind string, source_file string, line_no long, title string, word string"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn, sql", [(mentions.drug_class_mentions, r.DRUG_CLASS_MENTIONS_SQL)])
def test_reports_equal_expected_sql(spark, data_dir, scale, fn, sql):
    folder = os.path.join(data_dir, scale)
    assert rows(fn(spark, folder)) == duck_rows(folder, sql)


@pytest.mark.parametrize("job", [mentions.dated_mentions, mentions.dated_mentions_udf, mentions.mentions_blocked, mentions.mentions_with_keys, mentions.mentions_default])
def test_bad_date_fails_the_job_even_without_title(spark, tmp_dir, job):
    # Made-up exports: the unreadable date stands on a row without title.
    at = dt.datetime(2021, 1, 1)
    tail = "date string, journal string, source_file string, line_no long, ingested_at timestamp"
    spark.createDataFrame([("A", "ASPIRIN")], "atccode string, drug string").write.parquet(f"{tmp_dir}/drugs.parquet")
    trials = [("1", "Aspirin in adults", "2021-01-01", "J", "f", 1, at), ("2", None, "soon", "J", "f", 2, at)]
    spark.createDataFrame(trials, f"id string, scientific_title string, {tail}").write.parquet(f"{tmp_dir}/clinical_trials.parquet")
    spark.createDataFrame([], f"id string, title string, {tail}").write.parquet(f"{tmp_dir}/pubmed_articles.parquet")
    with pytest.raises(Exception, match="unparseable date: 'soon'"):
        job(spark, tmp_dir).collect()


def _distance(a, b):
    table = [list(range(len(b) + 1))]
    for i, x in enumerate(a):
        table.append([i + 1])
        for j, y in enumerate(b):
            table[-1].append(min(table[i][j] + (x != y), table[i][j + 1] + 1, table[-1][j] + 1))
    return table[-1][-1]


def test_raised_months_equal_trying_all_assignments():
    random = np.random.default_rng(5)
    for months in (1, 4, 9):
        publications = random.integers(5, 40, months)
        table = random.binomial(publications, random.choice([0.02, 0.1, 0.3], (30, months)))
        table = table[(table.sum(axis=1) > 0) & (2 * table.sum(axis=1) < publications.sum())]
        for row, got in zip(table, bursts.raised_months(table, publications)):
            p = row.sum() / publications.sum()
            costs = []
            for chosen in itertools.product([0, 1], repeat=months):
                q = [p * (1 + c) for c in chosen]
                cost = sum(-r * math.log(x) - (d - r) * math.log(1 - x) for r, d, x in zip(row, publications, q))
                cost += math.log(months) * sum(c > b for b, c in zip((0, *chosen), chosen))
                costs.append((round(cost, 7), sum(chosen), chosen))
            assert min(costs)[2] == tuple(got.astype(int))


def test_bursts_are_runs_of_months(spark):
    # Made-up publications: 20 a month over two years, a drug named once a month and in most of two runs.
    rows = [("pubmed", "f", 100 * m + i, dt.date(2020 + m // 12, m % 12 + 1, 5)) for m in range(24) for i in range(20)]
    pubs = spark.createDataFrame([*rows, *rows[:50], ("trial", "f", 1, None)], "kind string, source_file string, line_no long, date date")
    busy = F.floor(F.col("line_no") / 100).isin(5, 6, 7, 23)
    named = pubs.where((F.col("line_no") % 100 == 0) | (busy & (F.col("line_no") % 100 < 15))).withColumn("drug", F.lit("A"))
    everywhere = pubs.withColumn("drug", F.lit("B"))
    got = [tuple(x) for x in bursts.interest_bursts(named.unionByName(everywhere), pubs).orderBy("first_month").collect()]
    assert got == [("A", dt.date(2020, 6, 1), dt.date(2020, 8, 1), 45), ("A", dt.date(2021, 12, 1), dt.date(2021, 12, 1), 15)]
    assert bursts.interest_bursts(named.where("false"), pubs.where("false")).count() == 0
    assert bursts.interest_bursts(named.where("line_no % 100 = 0"), pubs).count() == 0


def test_classes_without_mentions_are_listed(spark):
    drugs = spark.createDataFrame([("A01BC23", "x"), ("A01BC", "y"), ("a01BC", "z"), ("A01BC2", "z"), (None, "z"), ("B02CD01", "")], "atccode string, drug string")
    found = spark.createDataFrame([("x", "trial", "f", 1), ("x", "trial", "f", 1), ("y", "trial", "f", 1), ("x", "pubmed", "f", 1)], f"drug string, {POSITION[0]} string, source_file string, line_no long")
    got = {x.class_code: tuple(x) for x in classes.class_mentions(classes.drug_classes(drugs), found).collect()}
    assert got == {c: (i + 1, c, 2 - (i == 4), 2 - (i == 4), 1, 1) for i, c in enumerate(["A", "A01", "A01B", "A01BC", "A01BC23"])}
    assert {tuple(x)[3:] for x in classes.class_mentions(classes.drug_classes(drugs), found.where("false")).collect()} == {(0, 0, 0)}
