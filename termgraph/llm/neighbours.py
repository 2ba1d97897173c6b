"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree splits space by planes half-way between two random points of a bounded sample, until its
leaves are small; then every vector of the table is put into its leaf of every tree. A query
descends all trees at once: one priority queue holds the branches not taken, nearest plane first,
and leaves are opened in that order until they promise enough candidates. All candidates of the
opened leaves are compared exactly.

How many candidates are enough depends on the table's size and structure. So a bounded number of
queries is first compared with every row, which shows how far leaves must be opened to find the
wanted share of true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgraph.llm.columns import saved

#: Inner nodes are (plane, offset, left, right); leaves are (leaf number, share of the sample).
Node = tuple

#: Queries whose opened leaves are held at once by a task.
QUERIES_AT_ONCE = 32


def _grow(points: np.ndarray, leaf_points: int, random: np.random.Generator, leaves: list[int]) -> Node:
    if len(points) > leaf_points:
        for _ in range(5):
            a, b = points[random.choice(len(points), 2, replace=False)]
            plane = a - b
            if norm := np.linalg.norm(plane):
                plane /= norm
                offset = plane @ (a + b) / 2
                right = points @ plane > offset
                if 0.02 < right.mean() < 0.98:
                    return plane, offset, _grow(points[~right], leaf_points, random, leaves), _grow(points[right], leaf_points, random, leaves)
    leaves.append(len(points))
    return len(leaves) - 1, len(points)


def grow_forest(sample: np.ndarray, trees: int, leaf_points: int, seed: int = 7) -> list[Node]:
    """Trees over the sample; their leaves are numbered throughout the forest."""
    random, leaves = np.random.default_rng(seed), []
    return [_grow(sample, leaf_points, random, leaves) for _ in range(trees)]


def _leaves_of_all(node: Node, points: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
    if len(node) == 2:
        out[rows] = node[0]
    elif len(rows):
        right = points[rows] @ node[0] > node[1]
        _leaves_of_all(node[2], points, rows[~right], out)
        _leaves_of_all(node[3], points, rows[right], out)


def leaves_to_open(forest: list[Node], query: np.ndarray, enough: float) -> list[int]:
    """Leaves in the order of one queue over all trees, until they hold ``enough`` sample points."""
    queue = [(-np.inf, i, tree) for i, tree in enumerate(forest)]
    opened, promised, entries = [], 0, len(forest)
    while queue and promised < enough:
        distance, _, node = heapq.heappop(queue)
        while len(node) == 4:
            side = node[0] @ query - node[1]
            near, far = (node[3], node[2]) if side > 0 else (node[2], node[3])
            heapq.heappush(queue, (max(distance, abs(side)), entries, far))
            entries, node = entries + 1, near
        opened.append(node[0])
        promised += node[1]
    return opened


def _opening_distances(node: Node, queries: np.ndarray, distance: np.ndarray, distances: np.ndarray, sizes: np.ndarray) -> None:
    if len(node) == 2:
        distances[node[0]], sizes[node[0]] = distance, node[1]
    else:
        side = queries @ node[0] - node[1]
        far = np.maximum(distance, np.abs(side))
        _opening_distances(node[2], queries, np.where(side > 0, far, distance), distances, sizes)
        _opening_distances(node[3], queries, np.where(side > 0, distance, far), distances, sizes)


def _n_leaves(node: Node) -> int:
    return 1 if len(node) == 2 else _n_leaves(node[2]) + _n_leaves(node[3])


def promise_for_recall(forest: list[Node], queries: np.ndarray, asked_by: np.ndarray, neighbours: np.ndarray, recall: float) -> int:
    """Sample points that :func:`leaves_to_open` must reach to find a share of known neighbours.

    ``neighbours`` are vectors, each a true neighbour of the query whose row number is in
    ``asked_by``. A neighbour is found as soon as its leaf of any tree is opened.
    """
    n = sum(map(_n_leaves, forest))
    distances, sizes = np.empty((n, len(queries))), np.empty(n, dtype=np.int64)
    leaves = np.empty((len(forest), len(neighbours)), dtype=np.int64)
    for tree, own in zip(forest, leaves):
        _opening_distances(tree, queries, np.full(len(queries), -np.inf), distances, sizes)
        _leaves_of_all(tree, neighbours, np.arange(len(neighbours)), own)
    needed = np.empty(len(neighbours), dtype=np.int64)
    for query in range(len(queries)):
        order, before = np.argsort(distances[:, query], kind="stable"), np.empty(n, dtype=np.int64)
        before[order] = np.cumsum(sizes[order]) - sizes[order]
        needed[asked_by == query] = before[leaves[:, asked_by == query]].min(axis=0)
    return int(np.sort(needed)[int(np.ceil(recall * len(needed))) - 1]) + 1


def _nearest(query_id: int, vector: np.ndarray, points: np.ndarray, ids: list, k: int) -> list[tuple[float, int, int]]:
    """Distance, id and point of the ``k`` rows nearest to a query, without its own row."""
    distance = np.sqrt(((points - vector) ** 2).sum(axis=1))
    limit = np.partition(distance, k)[k] if len(distance) > k else np.inf
    return sorted((distance[j], i, j) for j in np.flatnonzero(distance <= limit) for i in ids[j] if i != query_id)[:k]


def queries_by_leaf(queries: pd.DataFrame, forest: list[Node], enough: float) -> Iterator[pd.DataFrame]:
    """Each query once for every leaf that it opens.

    Each of these rows has a copy of the query's vector, so they come a few queries at a time.
    """
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        few = queries.iloc[start : start + QUERIES_AT_ONCE]
        opened = [leaves_to_open(forest, np.asarray(v), enough) for v in few["vector"]]
        yield few.assign(leaf=opened).explode("leaf").astype({"leaf": "int64"})[["leaf", "query_id", "vector"]]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of vectors that can be compared.

    Left out are null, empty and zero vectors, vectors with null or non-finite components, those
    without an id, and those of another dimension than most.
    """
    v = F.col("embedding").cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    sound_rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select(F.col("vec_id").cast("long"), v.alias("vector"))
    most = sound_rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound_rows.where(F.size("vector") == (most["n"] if most else 0))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    trees: int = 16,
    leaf_rows: int = 100,
    candidates: int = 40_000,
    sample_rows: int = 50_000,
    recall: float = 0.95,
    measured_queries: int = 128,
) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; a row is no neighbour of its own id. ``score`` is
    the Euclidean distance in double precision; equal distances are ranked by ``vec_id``.

    Each query's leaves promise ``candidates`` points at least, counted once for each tree, and more
    where ``recall`` needs it. That is measured on up to ``measured_queries`` distinct vectors of the
    queries, chosen by hash. Tables with at most ``candidates / trees`` points are searched whole. The planes come from at most
    ``sample_rows`` distinct vectors, chosen by hash; every row is indexed.

    Equal vectors are one point with their ``k + 1`` smallest ids, as no query can use more of them.
    The planner keeps only that many of them per task before the shuffle. Leaves promise points and
    not rows, so copies take no room from other candidates.
    """
    usable = usable_vectors(vectors)
    same = Window.partitionBy("vector").orderBy("vec_id")
    first = usable.distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    points = saved(first.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "points")

    total = points.count()
    chosen = points.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(sample_rows).toPandas()["vector"]
    schema = "query_id long, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.stack(chosen.to_list())
    share = len(sample) / total
    forest = grow_forest(sample, trees, max(8, round(leaf_rows * share)))
    # One broadcast, bounded by the sample: planes have as many values as vectors.
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    asked = usable_vectors(queries).select(F.col("vec_id").alias("query_id"), "vector").distinct()
    enough = candidates * share
    if candidates < trees * total:
        some = asked.groupBy("vector").agg(F.min("query_id").alias("query_id")).orderBy(F.xxhash64("vector"), "vector").limit(measured_queries).toPandas()

        def nearest_of_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = [[] for _ in some["vector"]]
            for batch in batches:
                if len(batch):
                    at, ids = np.stack(batch["vector"].to_list()), batch["ids"].to_list()
                    for n, (query_id, vector) in enumerate(zip(some["query_id"], some["vector"])):
                        found = [(d, i, at[j].tolist()) for d, i, j in _nearest(query_id, vector, at, ids, k)]
                        best[n] = sorted(best[n] + found, key=lambda x: x[:2])[:k]
            yield pd.DataFrame([(n, *x) for n, own in enumerate(best) for x in own], columns=["n", "score", "vec_id", "vector"])

        nearest = Window.partitionBy("n").orderBy("score", "vec_id")
        every = points.mapInPandas(nearest_of_all, "n int, score double, vec_id long, vector array<double>")
        true = every.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("n", "vector").toPandas()
        if len(true):
            needed = promise_for_recall(forest, np.stack(some["vector"].to_list()), true["n"].to_numpy(), np.stack(true["vector"].to_list()), recall)
            enough = max(enough, needed)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.stack(batch["vector"].to_list()) if len(batch) else np.empty((0, 0))
            leaves = np.empty((len(shared.value), len(batch)), dtype=np.int64)
            for tree, out in zip(shared.value, leaves):
                _leaves_of_all(tree, at, np.arange(len(batch)), out)
            for own in leaves:
                yield batch.assign(leaf=own)[["leaf", "vector", "ids"]]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from queries_by_leaf(batch, shared.value, enough)

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            points, ids = np.stack(rows["vector"].to_list()), rows["ids"].to_list()
            for query_id, vector in zip(queries["query_id"], queries["vector"]):
                found += [(query_id, i, d) for d, i, _ in _nearest(query_id, vector, points, ids, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    indexed = points.mapInPandas(index, "leaf long, vector array<double>, ids array<long>")
    routed = asked.mapInPandas(search, "leaf long, query_id long, vector array<double>")
    found = routed.groupBy("leaf").cogroup(indexed.groupBy("leaf")).applyInPandas(compare, schema)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
