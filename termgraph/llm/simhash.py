"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents are linked if theirs differ in few. The bits are cut into
segments, fewer than the allowed differences but so many that two linked fingerprints have a
segment in which they differ by one bit at most. Each segment is indexed once for each of its
bits, with that bit left out: fingerprints that differ by that bit, or not at all, then agree on
the variant and meet in an equality join. What meets is verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgraph.llm.columns import saved
from termgraph.llm.components import star_links
from termgraph.operators.components import connected_components
from termgraph.session import scratch_path

BITS = 64
#: Verified links held in a task before they are reduced to stars.
LINKS_AT_ONCE = 2_000_000


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text with fewer words
    than a shingle has is one shingle. A bit is set if over half of the shingles' XXH64 have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[words_per_shingle - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, last)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id`` and ``bits``, the fingerprint as a long."""

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            codes, distinct = pd.factorize(batch, use_na_sentinel=False)  # copies are hashed once
            own = np.array([text_fingerprint(None if pd.isna(t) else t, words_per_shingle) for t in distinct], dtype=np.uint64)
            yield pd.Series(own.view(np.int64)[codes])

    return docs.select(F.col("doc_id").cast("long"), fingerprint("text").alias("bits"))


def _mask(bits: int) -> Column:
    """A pattern of 64 bits as a signed long."""
    return F.lit((bits + (1 << 63)) % (1 << 64) - (1 << 63)).cast("long")


def _variants(max_distance: int) -> tuple:
    """One key per bit: the bit's number and its segment without that bit."""
    segments = max_distance // 2 + 1  # the least that leaves some segment one difference at most
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        segment = F.shiftrightunsigned("bits", low).bitwiseAND(_mask((1 << (high - low)) - 1))
        keys += [F.xxhash64(F.lit(bit), segment.bitwiseAND(_mask(~(1 << (bit - low))))) for bit in range(low, high)]
    return tuple(keys)


def _verified(rows: DataFrame, max_distance: int, most: float) -> DataFrame:
    """Compare ``bits`` with equal ``variant``: links ``a``, ``b``, reduced to stars by each task.

    Of a variant that more than ``most`` fingerprints share, ``bits`` and ``variant`` are returned
    instead, marked as ``postponed``, so a task never holds more of them than that and one batch.
    """

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found_a: list[np.ndarray] = []
        found_b: list[np.ndarray] = []

        def reduced() -> pd.DataFrame:
            a, b = star_links(np.concatenate(found_a), np.concatenate(found_b))
            found_a[:], found_b[:] = [a], [b]
            return pd.DataFrame({"a": a, "b": b, "postponed": False})

        held_keys, held_bits = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        large = None
        for batch in batches:
            own = batch["variant"] == large if large is not None else np.zeros(len(batch), dtype=bool)
            if own.any():
                yield pd.DataFrame({"a": batch["bits"][own], "b": large, "postponed": True})
                batch = batch[~own]
            keys = np.concatenate([held_keys, batch["variant"].to_numpy()])
            bits = np.concatenate([held_bits, batch["bits"].to_numpy()])
            # Each row meets the rows behind it; rows of earlier batches have met each other.
            at = np.arange(len(keys))
            step = 1
            while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
                new = at[at + step >= len(held_keys)]
                near = new[np.bitwise_count((bits[new] ^ bits[new + step]).view(np.uint64)) <= max_distance]
                if len(near):
                    found_a.append(bits[near])
                    found_b.append(bits[near + step])
                    if sum(map(len, found_a)) > LINKS_AT_ONCE:
                        reduced()
                step += 1
            last = keys == keys[-1] if len(keys) else slice(0)
            held_keys, held_bits = keys[last], bits[last]
            if len(held_keys) > most:
                large = held_keys[-1]
                yield pd.DataFrame({"a": held_bits, "b": large, "postponed": True})
                held_keys, held_bits = held_keys[:0], held_bits[:0]
        if found_a:
            yield reduced()

    return rows.repartition("variant").sortWithinPartitions("variant").mapInPandas(verify, "a long, b long, postponed boolean")


def fingerprint_links(distinct: DataFrame, max_distance: int = 4, most: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_distance`` bits.

    ``distinct`` has each fingerprint once, as ``bits``. Fingerprints with an equal variant are
    compared in the task that holds them, in blocks. Only stars leave the task, so a group of many
    near copies gives a link per member and not per pair, and no connection is lost.

    A variant of more than ``most`` fingerprints is cut into blocks of about that many, and every
    two blocks are compared in a task of their own.
    """
    variants = distinct.select("bits", F.explode(F.array(*_variants(max_distance))).alias("variant"))
    found = saved(_verified(variants, max_distance, most), "links")
    links = found.where("not postponed").select("a", "b")
    large = found.where("postponed").select(F.col("a").alias("bits"), F.col("b").alias("variant"))
    blocks = large.groupBy("variant").agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"))
    if blocks.isEmpty():
        return links
    placed = large.join(blocks, "variant").withColumn("own", F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int"))
    meeting = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = meeting.select("bits", F.xxhash64("variant", F.least("own", "other"), F.greatest("own", "other")).alias("variant"))
    return links.unionByName(_verified(pairs, max_distance, float("inf")).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``bits`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at most
    ``max_distance`` differing bits, the document's own included. Documents without words share the
    fingerprint 0 and are linked like any others. Repeated rows stay repeated; a null ``doc_id``
    gets the group of its text, which is null only if no other member has an id.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, words_per_shingle).write.parquet(path)
    found = spark.read.parquet(path)
    # Copies meet here, combined before the shuffle; everything after works on distinct fingerprints.
    distinct = found.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = connected_components(fingerprint_links(distinct.select("bits"), max_distance))
    rooted = distinct.join(roots, F.col("bits") == F.col("node"), "left").select("bits", "least", F.coalesce("root", "bits").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    names = rooted.join(named, "root").select("bits", "component_id")
    return found.join(names, "bits").select("doc_id", "bits", "component_id")


def keep_one_of_each_group(docs: DataFrame, words_per_shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest id stays.

    All columns are kept. Of rows that repeat that id, one stays. Documents without an id belong
    to no group that could name them and stay.
    """
    groups = near_duplicate_groups(docs, words_per_shingle, max_distance)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    known = rows.where("doc.doc_id is not null").join(kept, F.col("doc.doc_id") == F.col("kept_id"), "left_semi")
    single = known.select("doc", F.col("doc.doc_id").alias("id")).dropDuplicates(["id"]).select("doc")
    return single.unionByName(rows.where("doc.doc_id is null")).select("doc.*")
