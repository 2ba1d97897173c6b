"""Sets of products that clients buy together."""

from __future__ import annotations

import functools
import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgraph.functions.money import utc_day
from termgraph.session import scratch_path
from termgraph.sources.stage import load_stage, save_stage

#: Baskets that one task searches at once for the sets that end with the same products.
BASKETS_PER_TASK = 200_000


def sets_within(baskets: set[tuple[int, tuple[int, ...]]], least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Every set of products that at least ``least`` clients hold in one basket, with their number.

    ``baskets`` are pairs of client and products, all in one order. Each set is found from its last
    product, in the parts of the baskets before it.
    """
    clients = defaultdict(set)
    for client, products in baskets:
        for product in products:
            clients[product].add(client)
    common = {product: len(held) for product, held in clients.items() if len(held) >= least}
    before = defaultdict(set)
    for client, products in baskets:
        kept = tuple(p for p in products if p in common)
        for i, product in enumerate(kept):
            if i:
                before[product].add((client, kept[:i]))
    for product, n in common.items():
        yield (product,), n
        for more, n_more in sets_within(before.pop(product, set()), least):
            yield (product, *more), n_more


def product_sets(lines: DataFrame, least_clients: int = 2, least_share: float = 0.0001, per_task: int = BASKETS_PER_TASK) -> DataFrame:
    """Sets of two or more products in common baskets: ``products``, ``n_clients``, ``share``.

    A basket holds the products of one client and UTC day with a positive quantity. A client supports a
    set if one of its baskets holds all of it, however many do. Returned is every set, of any size, that
    enough clients support. ``share`` is their part of the clients who buy its most common product.

    Baskets list their products by falling number of clients. Every product in turn is the last of a set,
    and takes along the part of each basket before it; so common products, which are in very many baskets,
    take short parts. Up to ``per_task`` such parts are searched by one task. Larger groups are divided
    by a further product, until all are small enough.
    """
    spark = lines.sparkSession
    base = scratch_path(spark, "product_sets")

    def saved(df: DataFrame, name: str) -> DataFrame:
        save_stage(df, f"{base}/{name}")
        return load_stage(spark, f"{base}/{name}")

    sold = lines.where((F.col("prod_qty") > 0) & F.col("client_id").isNotNull() & F.col("prod_id").isNotNull())
    bought = saved(sold.select("client_id", utc_day(lines).alias("day"), "prod_id").distinct(), "bought")
    n_clients = bought.select("client_id").distinct().count()
    least = max(least_clients, math.ceil(round(n_clients * least_share, 6)))
    buyers = bought.select("client_id", "prod_id").distinct().groupBy("prod_id").agg(F.count("*").alias("n_buyers"))
    buyers = saved(buyers.where(F.col("n_buyers") >= least), "buyers")
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("n_buyers")).alias("order"), "prod_id")))
    baskets = bought.join(buyers, "prod_id").groupBy("client_id", "day").agg(ordered["prod_id"].alias("products")).where(F.size("products") > 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(last: tuple[int, ...], own: set) -> pa.RecordBatch:
            rows = [(sorted([*last, *more]), n, more[-1]) for more, n in sets_within(own, least)]
            columns = list(zip(*rows)) or [[], [], []]
            types = (pa.list_(pa.int64()), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["products", "n_clients", "first"])

        last, own = None, set()
        for batch in batches:
            for ending, client, products in zip(*[batch.column(c).to_pylist() for c in ("last", "client_id", "products")]):
                if tuple(ending) != last:
                    if own:
                        yield found(last, own)
                    last, own = tuple(ending), set()
                own.add((client, tuple(products)))
        if own:
            yield found(last, own)

    schema = "products array<long>, n_clients long, first long"
    parts, results, depth = baskets.select(F.array().cast("array<long>").alias("last"), "client_id", "products"), [], 0
    while True:
        each = parts.select("last", "client_id", "products", F.posexplode("products").alias("at", "product"))
        divided = each.select(F.array_append("last", F.col("product")).alias("last"), "client_id", F.slice("products", F.lit(1), F.col("at")).alias("products"))
        depth += 1
        parts = saved(divided if depth > 1 else divided.where(F.size("products") > 0), f"parts_{depth}")
        groups = parts.groupBy("last", "client_id").agg(F.count("*").alias("n")).groupBy("last").agg(F.count("*").alias("n_clients"), F.sum("n").alias("n"))
        groups = saved(groups.where(F.col("n_clients") >= least), f"groups_{depth}")
        if depth > 1:
            results.append(groups.select(F.sort_array("last").alias("products"), "n_clients", F.element_at("last", -1).alias("first")))
        parts = parts.where(F.size("products") > 0)
        small = parts.join(groups.where(F.col("n") <= per_task), "last", "left_semi")
        results.append(small.repartition("last").sortWithinPartitions("last").select("last", "client_id", "products").mapInArrow(search, schema))
        large = groups.where(F.col("n") > per_task)
        if not large.count():
            break
        parts = parts.join(large, "last", "left_semi")
    every = functools.reduce(DataFrame.unionByName, results)
    shares = every.join(buyers, F.col("first") == F.col("prod_id"))
    return shares.select("products", "n_clients", (F.col("n_clients") / F.col("n_buyers")).alias("share"))
