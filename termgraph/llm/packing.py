"""Packing documents into training sequences of a fixed number of tokens.

Documents are encoded, closed by an end token and packed whole; only those longer than a sequence
are cut. Placement is best-fit in bulk-synchronous rounds, longest pieces first. In a round every
waiting piece of one length looks for its successor among the gaps, the smallest gap that holds
it; pieces that want the same gaps are told apart by rank, the gaps shrink, and the next round
begins.

Lengths and gaps are whole numbers up to the sequence length, so a round need not touch single
documents: pieces of one length form one class, and sequences with the same gap and neighbouring
numbers form one run. The rounds work on these classes, whose number depends on the sequence length
and not on the corpus. Documents take part twice, both times distributed: to be counted by length,
and to turn their rank within their length into a place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgraph.llm.encoding import document_encoder
from termgraph.session import scratch_path

#: Parts in which the pieces of one length are ranked, so that a common length is no single task.
RANK_PARTS = 1_024


def encoded_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """Cut encoded documents into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` and, if asked for, ``ids`` (little-endian unsigned 32-bit). A short
    remainder comes first, so that every later piece fills a sequence. Null texts count as empty
    and give one piece that holds the end token.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = document_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = encoder.encode(text)
                ids.append(end_id)
                end = len(ids) % capacity or capacity
                start = piece = 0
                while start < len(ids):
                    data = ids[start:end].tobytes()
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(data), data)[: 5 + with_ids])
                    start, end, piece = end, end + capacity, piece + 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def best_fit_rounds(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Place classes of equal pieces; ``counts`` has the number of pieces by length.

    Returns (length, first rank, first sequence, offset) of each placed run: the pieces of that
    length from that rank on, up to the next run's, go into as many sequences in turn.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> runs of (first sequence, sequences)
    placed, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            gap = next((g for g in range(length, capacity + 1) if gaps[g]), None)
            if gap is None:
                opened = -(-waiting // (capacity // length))
                gaps[capacity].append((sequences, opened))
                sequences += opened
                continue
            first, open_here = gaps[gap].pop()
            taken = min(waiting, open_here)
            placed.append((length, rank, first, capacity - gap))
            gaps[gap - length].append((first, taken))
            if taken < open_here:
                gaps[gap].append((first + taken, open_here - taken))
            rank, waiting = rank + taken, waiting - taken
    return placed


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Give every piece of every document its place: ``sequence_id`` and ``offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The result has the columns
    of :func:`encoded_pieces` besides. Offsets in a sequence have no gaps; no piece is lost, not
    even of repeated rows, which are packed each time. An empty table gives no rows.

    Pieces that fill a sequence, often the most frequent ones, take one each, with a negative number, where
    they are read. Only the others are ranked.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    # Encoding is the costly step, so its result is kept for the count and for the placement.
    encoded_pieces(docs, vocabulary, capacity, end_id, with_ids).write.parquet(path)
    encoded = spark.read.parquet(path)
    full = encoded.where(F.col("length") == capacity).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    pieces = encoded.where(F.col("length") < capacity).withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)))

    # At most capacity x RANK_PARTS rows, whatever the size of the corpus.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).toPandas().sort_values(["length", "part"])
    before = np.zeros((capacity + 1, RANK_PARTS), dtype=np.int64)
    before[counts["length"], counts["part"]] = counts["n"]
    by_length = {int(n): int(c) for n, c in enumerate(before.sum(axis=1)) if c}
    before = before.cumsum(axis=1) - before

    placed = np.array(best_fit_rounds(by_length, capacity), dtype=np.int64).reshape(-1, 4)
    order = np.lexsort((placed[:, 1], placed[:, 0]))
    lengths, ranks, sequences, offsets = placed[order].T
    first_run = np.searchsorted(lengths, np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, rank_in_part: pd.Series) -> pd.DataFrame:
        size = length.to_numpy()
        rank = before[size, part.to_numpy()] + rank_in_part.to_numpy() - 1
        run = np.empty(len(size), dtype=np.int64)
        for n in np.unique(size):
            own = size == n
            run[own] = first_run[n] + np.searchsorted(ranks[first_run[n] : first_run[n + 1]], rank[own], side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + rank - ranks[run], "offset": offsets[run]})

    ranked = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    shared = pieces.withColumn("rank_in_part", F.row_number().over(ranked)).withColumn("place", place("length", "part", "rank_in_part"))
    return full.unionByName(shared.select(*encoded.columns, "place.*"))
