"""Compression of vectors to one byte a part, in whole numbers.

Vectors are cut into equal parts. Each part gets the number of the nearest entry in its codebook, and
each round moves the entries to the middle of their parts. All arithmetic is on integers, so results are
the same on every cluster.

To find the nearest entry, parts and entries are padded with zeros to a power of two and put through
the Walsh-Hadamard transform, which multiplies all squared distances by the padded length. The squared
differences are summed in sequency order (slowest changes first, where most of the distance usually lies).
Entries whose sum already exceeds the distance to a known entry are dropped early.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgraph.llm.integer_vectors import dimension_of, integer_vectors, matrix

#: Coefficients summed between looks at which entries are still possible.
STEP = 4
#: Entries are dropped one by one once no more than one in so many is left; before, whole rows are faster.
FEW = 12
#: Parts compared with a codebook at once.
AT_ONCE = 1_024


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, padded with zeros to a power of two, in sequency order."""
    width = 1 << max(0, rows.shape[1] - 1).bit_length()
    out = np.zeros((len(rows), width), dtype=np.int64)
    out[:, : rows.shape[1]] = rows
    half = 1
    while half < width:
        pairs = out.reshape(len(rows), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), width)
        half *= 2
    # Sequency s is natural position: the Gray code of s with its bits reversed.
    bits = width.bit_length() - 1
    gray = [s ^ (s >> 1) for s in range(width)]
    return out[:, [int(f"{g:0{bits}b}"[::-1], 2) if bits else 0 for g in gray]]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the first of its nearest entries and the squared distance to it."""
    a, b = walsh_hadamard(parts), walsh_hadamard(entries)
    width = a.shape[1]
    # The transform keeps lengths, times the root of the width, so no sum exceeds this square.
    furthest = width * (int(np.abs(parts).max(initial=0)) + int(np.abs(entries).max(initial=0)))
    if furthest**2 >= 1 << 63:
        raise OverflowError("vector components are too large for exact distances of parts this long")
    if furthest**2 < 1 << 31:  # half the bytes, twice the speed
        a, b = a.astype(np.int32), b.astype(np.int32)
    numbers, distances = np.empty(len(a), dtype=np.int64), np.empty(len(a), dtype=np.int64)
    for start in range(0, len(a), AT_ONCE):
        own = a[start : start + AT_ONCE]
        total, step = np.zeros((len(own), len(b)), dtype=a.dtype), np.empty((len(own), len(b)), dtype=a.dtype)
        for c in range(width):
            np.subtract(own[:, c, None], b[:, c], out=step)
            np.multiply(step, step, out=step)
            total += step
            if c % STEP == STEP - 1 or c == width - 1:
                bound = ((own - b[total.argmin(axis=1)]) ** 2).sum(axis=1, dtype=a.dtype)
                left = total <= bound[:, None]
                if np.count_nonzero(left) * FEW <= left.size:
                    break
        row, entry = np.nonzero(left)
        total = total[row, entry]
        for c in range(c + 1, width, STEP):
            total = total + ((own[row, c : c + STEP] - b[entry, c : c + STEP]) ** 2).sum(axis=1, dtype=a.dtype)
            near = total <= bound[row]
            row, entry, total = row[near], entry[near], total[near]
        order = np.lexsort((entry, total, row))
        chosen = order[np.unique(row[order], return_index=True)[1]]
        numbers[start : start + AT_ONCE], distances[start : start + AT_ONCE] = entry[chosen], total[chosen] // width
    return numbers, distances


def _cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """The vectors' parts; a dimension that ``parts`` does not divide is filled up with zeros."""
    return np.split(np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % parts))), parts, axis=1)


def _moved(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks with each entry in the middle of the parts nearest to it, rounded down."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        total = [np.zeros((len(book), book.shape[1] + 1), dtype=np.int64) for book in books]  # the last column counts
        for batch in batches:
            for own, book, found in zip(_cut(matrix(batch), len(books)) if len(batch) else [], books, total):
                np.add.at(found, nearest_entries(own, book)[0], np.pad(own, ((0, 0), (0, 1)), constant_values=1))
        for part, found in enumerate(total):
            entry, position = np.nonzero(found)
            columns = [np.full(len(entry), part), entry, position, found[entry, position]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "position", "total"])

    summed = vectors.select("v").mapInArrow(sums, "part long, entry long, position long, total long")
    rows = summed.groupBy("part", "entry", "position").agg(F.sum("total").alias("total")).toPandas()  # one row for each codebook value
    total = [np.zeros((len(book), book.shape[1] + 1), dtype=np.int64) for book in codebooks]
    for part, found in enumerate(total):
        own = rows[rows["part"] == part]
        found[own["entry"], own["position"]] = own["total"]
    return [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), book) for t, book in zip(total, codebooks)]


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """One codebook a part, learnt from all of ``vectors`` (as given by :func:`integer_vectors`).

    The entries start as the parts of the vectors with the smallest ids. Unused entries stay. The
    driver holds the codebooks only.
    """
    first = vectors.orderBy("vec_id", "v").limit(entries).select("v").toPandas()["v"]
    codebooks = _cut(np.stack(first.to_list()).astype(np.int64), parts) if len(first) else []
    for _ in range(rounds if codebooks else 0):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vectors`` with ``code`` (two hex digits a part) and ``error`` (squared distance to the entries)."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)
    kept = [f for f in vectors.schema if f.name != "v"]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [nearest_entries(own, book) for own, book in zip(_cut(matrix(batch), len(shared.value)), shared.value)]
                codes = np.stack([numbers for numbers, _ in found], axis=1).astype(np.uint8)
                columns = [pa.array([c.tobytes().hex() for c in codes]), pa.array(sum(distance for _, distance in found), pa.int64())]
                yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], *columns], names=[*[f.name for f in kept], "code", "error"])

    schema = ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in kept], "code string", "error long"])
    return vectors.mapInArrow(nearest, schema)


def compress(vectors: DataFrame, label: str = "label", parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Code and error of every vector: ``vec_id``, ``code``, ``error``, ``label_error``, ``codebooks_sha256``.

    ``vectors`` has ``vec_id``, ``embedding`` and the column named by ``label``. ``label_error`` sums the
    error over equal labels, null being one. Rows left out by :func:`integer_vectors` have no code;
    repeated rows are coded each. At most 256 entries fit a code.
    """
    whole = integer_vectors(vectors, dimension_of(vectors), F.col(label).alias("label"))
    codebooks = fit_codebooks(whole, parts, entries, rounds)
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()
    coded = encode(whole, codebooks)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
