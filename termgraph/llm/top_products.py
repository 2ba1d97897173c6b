"""Exact search for the vectors with the largest inner products.

Vectors are sorted by length and searched in buckets of similar length. From a query's worst result so
far follows the least cosine that a vector of the bucket must reach with it: the local threshold. Above 1,
the bucket is left out. Else the bucket is pruned in the way that leaves fewer candidates: by length, keeping
those long enough, or by coordinate, keeping those that lie near enough to the query in its largest
coordinates. The products of the candidates are then computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgraph.llm.columns import saved
from termgraph.llm.integer_vectors import dimension_of, integer_vectors, matrix

#: Coordinates of a query that prune a bucket.
FOCUS = 3
#: Room for rounding where floating point decides which products are computed.
SLACK = 1e-9
#: Products of vectors below this length are exact in floating point, which is faster.
FLOAT_LENGTH = 1 << 26
#: Vectors in one task, at least as many tasks as the cluster runs at once.
VECTORS_PER_TASK = 500_000

Best = tuple[np.ndarray, np.ndarray]  # scores and ids, best first


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(axis=1))


class Bucket:
    """Vectors in order of falling length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = _lengths(vectors)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.lengths = ids[order], lengths[order]
        self.vectors = vectors[order].astype(float if self.lengths[0] < FLOAT_LENGTH else np.int64)
        self.directions = self.vectors / np.maximum(self.lengths, 1)[:, None]
        self.by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _ordered(self, f: int) -> tuple[np.ndarray, np.ndarray]:
        """The vectors' places in order of coordinate ``f``, and its values."""
        if f not in self.by_coordinate:
            places = np.argsort(self.directions[:, f])
            self.by_coordinate[f] = places, self.directions[places, f]
        return self.by_coordinate[f]

    def candidates(self, query: np.ndarray, length: float, worst: float) -> np.ndarray | slice:
        """Places of all vectors whose product with the query may reach ``worst``."""
        if worst <= 0:
            return slice(None)
        if not length * self.lengths[0]:
            return slice(0)
        threshold = worst / (length * self.lengths[0]) - SLACK
        if threshold > 1:
            return slice(0)
        long_enough = int(np.searchsorted(-self.lengths, -worst / length * (1 - SLACK), side="right"))
        direction = query / length
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        # Within an angle of the query, a coordinate is the cosine of its own angle more or less that one.
        at = direction[focus]
        room = np.sqrt(max(0.0, 1 - threshold**2) * np.maximum(0, 1 - at**2))
        low = np.where(at < -threshold, -1, threshold * at - room) - SLACK
        high = np.where(at > threshold, 1, threshold * at + room) + SLACK
        spans = []
        for f, a, b in zip(focus.tolist(), low, high):
            values = self._ordered(f)[1]
            spans.append((int(np.searchsorted(values, a)), int(np.searchsorted(values, b, side="right")), f))
        first, end, f = min(spans, key=lambda s: s[1] - s[0])
        if end - first >= long_enough:
            return slice(long_enough)
        found = self._ordered(f)[0][first:end]
        values = self.directions[found][:, focus]
        return found[((values >= low) & (values <= high)).all(axis=1) & (found < long_enough)]

    def search(self, own: int, query: np.ndarray, length: float, best: Best, worst: float, k: int) -> Best:
        """``best`` with this bucket's rows: each id once, and not the query's own."""
        if len(best[0]) == k:
            worst = max(worst, best[0][-1])
        places = self.candidates(query, length, worst)
        exact = query.astype(self.vectors.dtype if length < FLOAT_LENGTH else np.int64)
        scores = (self.vectors[places].astype(exact.dtype) @ exact).astype(np.int64)
        near = scores >= worst
        if not near.any():
            return best
        scores, ids = np.concatenate([best[0], scores[near]]), np.concatenate([best[1], self.ids[places][near]])
        chosen, seen = [], {own}
        for i in np.lexsort((ids, -scores)):
            if ids[i] not in seen:
                seen.add(ids[i])
                chosen.append(i)
                if len(chosen) == k:
                    break
        return scores[chosen], ids[chosen]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, queries_at_once: int = 20_000, first_rows: int = 5_000) -> DataFrame:
    """The ``k`` rows with the largest inner products for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. Products are taken of whole numbers, the components times
    1,024 rounded down, and are exact. Equal ones are ranked by ``vec_id``. A row is no result for its own
    id, and an id appears once for a query. Vectors that :func:`integer_vectors` leaves out take no part.

    The vectors are shuffled once, by length, and then read once for every ``queries_at_once`` queries, which
    are broadcast. Each query starts with its results among the ``first_rows`` longest vectors, so that later
    buckets are pruned and each task returns at most ``k`` rows a query.
    """
    spark = vectors.sparkSession
    dimension = dimension_of(vectors)
    whole = integer_vectors(vectors, dimension)
    squares = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    tasks = max(spark.sparkContext.defaultParallelism, whole.count() // VECTORS_PER_TASK)
    long_first = [F.desc("squares"), "vec_id"]
    ordered = saved(whole.withColumn("squares", squares).repartitionByRange(tasks, *long_first).sortWithinPartitions(*long_first), "vectors-by-length")
    asked = saved(integer_vectors(queries, dimension).distinct(), "queries")
    longest = ordered.orderBy(*long_first).limit(first_rows).select("vec_id", "v").toPandas()
    if not len(longest):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    first = spark.sparkContext.broadcast((longest["vec_id"].to_numpy(), np.stack(longest["v"].to_list()).astype(np.int64)))
    nothing = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = Bucket(*first.value)
        for batch in batches:
            rows = matrix(batch) if len(batch) else np.empty((0, 1))
            found = [bucket.search(i, q, n, nothing, -np.inf, k)[0] for i, q, n in zip(batch.column("vec_id").to_pylist(), rows, _lengths(rows))]
            worst = pa.array([int(scores[-1]) if len(scores) == k else None for scores in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), worst], names=["vec_id", "v", "worst"])

    rounds = -(-asked.count() // queries_at_once) or 1
    found = []
    for n in range(rounds):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == n)
        here = own.repartition(spark.sparkContext.defaultParallelism).mapInArrow(start, "vec_id long, v array<int>, worst long").toPandas()
        if not len(here):
            continue
        worst = here["worst"].astype(float).fillna(-np.inf).to_numpy()
        shared = spark.sparkContext.broadcast((here["vec_id"].tolist(), np.stack(here["v"].to_list()).astype(np.int64), worst))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, rows, worst = shared.value
            lengths, best = _lengths(rows), [nothing] * len(ids)
            for batch in batches:
                if len(batch):
                    bucket = Bucket(batch.column("vec_id").to_numpy(), matrix(batch))
                    best = [bucket.search(*query, k) for query in zip(ids, rows, lengths, best, worst)]
            counts = [len(scores) for scores, _ in best]
            columns = [np.repeat(np.array(ids, dtype=np.int64), counts), np.concatenate([b[1] for b in best]), np.concatenate([b[0] for b in best])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

        found.append(saved(ordered.select("vec_id", "v").mapInArrow(search, "query_id long, vec_id long, score long"), "products"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    once = every.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
