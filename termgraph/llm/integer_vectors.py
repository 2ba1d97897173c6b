"""Vectors in whole numbers, on which products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Components from this absolute value on fail the job: their squares could overflow 64 bits.
MAX_COMPONENT = 1 << 12


def _sound(vectors: DataFrame) -> DataFrame:
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))


def dimension_of(vectors: DataFrame) -> int:
    """The dimension that most usable vectors have; the smallest of equally frequent ones, 0 without vectors."""
    most = _sound(vectors).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return most["n"] if most else 0


def integer_vectors(vectors: DataFrame, dimension: int, *others: str | Column) -> DataFrame:
    """``vec_id``, ``v`` (components times 1,024, rounded down) and the columns ``others``.

    Left out are rows without an id, null and empty vectors, vectors with null or non-finite components,
    and those of another dimension.
    """
    large = F.raise_error(F.lit(f"vector components must be below {MAX_COMPONENT} in absolute value")).cast("int")
    x = F.col("embedding").cast("array<double>")
    whole = F.transform(x, lambda c: F.when(F.abs(c) < MAX_COMPONENT, F.floor(c * SCALE).cast("int")).otherwise(large))
    return _sound(vectors).where(F.size("embedding") == dimension).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"), *others)


def matrix(batch: pa.RecordBatch, column: str = "v") -> np.ndarray:
    """A column of lists of one length as rows of 64-bit integers."""
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(lists), -1)
