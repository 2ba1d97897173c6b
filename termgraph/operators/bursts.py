"""Periods in which publications mention a drug far more often than usual."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgraph.operators.match import POSITION

#: Costs closer than this count as equal.
SAME = 1e-9


def raised_months(mentions: np.ndarray, publications: np.ndarray, factor: float = 2.0) -> np.ndarray:
    """For each row of monthly ``mentions`` the months that the cheapest assignment raises.

    A month costs the negative log-likelihood of its mentions among its ``publications``, at the row's
    overall rate or ``factor`` times that. Raising costs the logarithm of the number of months each time
    it starts. Of equally cheap assignments the one with fewest raised months is taken. Rates must lie
    above 0, and ``factor`` times the rate below 1.
    """
    rows, months = mentions.shape
    rate = mentions.sum(axis=1, keepdims=True) / publications.sum()
    more = -mentions * np.log(factor) - (publications - mentions) * (np.log1p(-factor * rate) - np.log1p(-rate))
    start = np.log(months)
    cost, raised = np.zeros((2, rows)), np.zeros((2, rows), dtype=np.int64)  # of a normal and of a raised month
    cost[1], came = np.inf, np.empty((months, 2, rows), dtype=bool)  # whether the month before was raised

    def second(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
        with np.errstate(invalid="ignore"):
            return (b < a - SAME) | ((np.abs(a - b) <= SAME) & (n_b < n_a))

    for m in range(months):
        to_normal, to_raised = second(cost[0], cost[1], *raised), second(cost[0] + start, cost[1], *raised)
        came[m] = to_normal, to_raised
        cost = np.stack([np.where(to_normal, cost[1], cost[0]), np.where(to_raised, cost[1], cost[0] + start) + more[:, m]])
        raised = np.stack([np.where(to_normal, raised[1], raised[0]), np.where(to_raised, raised[1], raised[0]) + 1])
    out, at = np.empty((rows, months), dtype=bool), second(cost[0], cost[1], *raised)
    for m in range(months - 1, -1, -1):
        out[:, m] = at
        at = np.where(at, came[m, 1], came[m, 0])
    return out


def interest_bursts(mentions: DataFrame, pubs: DataFrame) -> DataFrame:
    """Unbroken runs of raised months: ``drug``, ``first_month``, ``last_month``, ``n_mentions``.

    Both tables have the position columns and ``date``; rows of one position count once, undated ones not
    at all. Months run from the first to the last publication. The driver holds the publications per
    month only; each drug's series has one value a month.
    """
    month = F.trunc("date", "month")
    dated = pubs.where("date is not null").select(*POSITION, month.alias("month")).distinct()
    per_month = dated.groupBy("month").count().toPandas()
    schema = "drug string, first_month date, last_month date, n_mentions long"
    if not len(per_month):
        return pubs.sparkSession.createDataFrame([], schema)
    per_month.index = pd.PeriodIndex(per_month["month"], freq="M")
    months = pd.period_range(per_month.index.min(), per_month.index.max(), freq="M")
    publications, first = per_month["count"].reindex(months, fill_value=0).to_numpy(), months[0].ordinal
    single = mentions.where("date is not null").select("drug", *POSITION, month.alias("month")).distinct()
    counts = single.groupBy("drug", ((F.year("month") - 1970) * 12 + F.month("month") - 1 - first).alias("at")).count()
    series = counts.groupBy("drug").agg(F.collect_list("at").alias("at"), F.collect_list("count").alias("n"))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = np.zeros((len(batch), len(publications)))
            for row, at, n in zip(table, batch["at"], batch["n"]):
                row[at] = n
            known = 2 * table.sum(axis=1) < publications.sum()
            table, drugs = table[known], batch["drug"].to_numpy()[known]
            padded = np.pad(raised_months(table, publications), ((0, 0), (1, 1))).astype(np.int8)
            row, begin = np.nonzero(np.diff(padded, axis=1) == 1)
            end = np.nonzero(np.diff(padded, axis=1) == -1)[1]
            total = np.pad(table.cumsum(axis=1), ((0, 0), (1, 0)))
            yield pd.DataFrame({"drug": drugs[row], "begin": begin, "end": end - 1, "n": total[row, end] - total[row, begin]})

    found = series.mapInPandas(runs, "drug string, begin int, end int, n double")
    start = F.lit(months[0].start_time.date())
    return found.select("drug", F.add_months(start, F.col("begin")).alias("first_month"), F.add_months(start, F.col("end")).alias("last_month"), F.col("n").cast("long").alias("n_mentions"))
