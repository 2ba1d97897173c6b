"""Small summaries of each sale day, from which any range of days is answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgraph.functions.money import line_amount, utc_day

#: Sketch sizes: distinct clients within about 1 % and quantiles within about 0.5 % of the ranks.
CLIENTS_LOG2, AMOUNTS_K = 14, 600


def summarize_days(lines: DataFrame) -> DataFrame:
    """One row per UTC sale day: ``day``, ``clients`` and ``amounts``, two sketches that can be merged.

    Lines with the same ``tx_id`` count once. Each summary takes some 30 kB, however many lines there are.
    """
    single = lines.select("tx_id", utc_day(lines).alias("day"), "client_id", line_amount().cast("double").alias("amount")).dropDuplicates(["tx_id"])
    return single.groupBy("day").agg(F.hll_sketch_agg("client_id", CLIENTS_LOG2).alias("clients"), F.kll_sketch_agg_double("amount", AMOUNTS_K).alias("amounts"))


def summarize_periods(summaries: DataFrame, *keys: str) -> DataFrame:
    """Distinct clients and typical line amounts of each group of day summaries, estimated.

    Amounts are null where no line has a price.
    """
    merged = summaries.groupBy(*keys).agg(F.hll_union_agg("clients").alias("clients"), F.kll_merge_agg_double("amounts").alias("amounts"))
    known = F.kll_sketch_get_n_double("amounts") > 0
    quantiles = [F.when(known, F.kll_sketch_get_quantile_double("amounts", F.lit(q))).alias(name) for q, name in ((0.5, "median_amount_est"), (0.95, "p95_amount_est"))]
    return merged.select(*keys, F.hll_sketch_estimate("clients").cast("double").alias("n_clients_est"), *quantiles)


def calendar_periods(summaries: DataFrame) -> DataFrame:
    """The summaries once for each calendar month, quarter and year they lie in: ``first_day``, ``last_day``."""
    periods = []
    for unit, months in (("month", 1), ("quarter", 3), ("year", 12)):
        first = F.trunc("day", unit)
        periods.append(F.struct(first.alias("first_day"), F.date_sub(F.add_months(first, months), 1).alias("last_day")))
    return summaries.select(F.explode(F.array(*periods)).alias("period"), "clients", "amounts").select("period.*", "clients", "amounts")
