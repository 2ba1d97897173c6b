"""Joining the term dictionary to publications.

A dictionary row *mentions* a publication when its non-empty term, lower-cased, is a literal
substring of the lower-cased title: no trimming, no word boundaries, no pattern syntax. Every
(dictionary row, publication row) match gives one output row, so repeated rows on either side
repeat the output; a term found twice in one title still gives one row.

Two strategies compute the same multiset:

``blocked`` (default)
    Each term is keyed by its beginning (the whole term when shorter), and each title offers the
    keys it contains. These are equi-joined, and the candidates are then compared in full. Per
    title this costs a hash probe per position instead of one substring test per dictionary term.
    While the dictionary has at most ``max_broadcast_terms`` rows the keys are broadcast and
    the publications are never shuffled; the keys are then looked up at every byte of a title.
    Above that, each title is exploded into its distinct ``k``-character substrings and the short
    terms it contains (or, with many short terms, its substrings of every shorter length). The
    distinct keys (far fewer than terms)
    are broadcast to drop grams that begin no term, the remaining narrow (file position, gram)
    rows are joined to the terms by shuffle, and the publications are joined back on their file
    position. Streams, and tables without file positions, take the keys in broadcasts of at most
    that many rows instead. The result is the same either way.

``broadcast``
    A nested-loop join of every publication against the broadcast dictionary, confirmed by
    ``contains``; only used while the dictionary has at most ``max_broadcast_terms`` rows,
    beyond which it switches to ``blocked``.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termgraph.sources.tables import PUBLICATION_COLUMNS

MENTION_COLUMNS = ["atccode", "drug", *PUBLICATION_COLUMNS]

#: Tells publications apart.
POSITION = ["kind", "source_file", "line_no"]

#: Long enough that few terms share a key; each shared one is another false candidate in every title that holds it.
DEFAULT_BLOCK = 6
DEFAULT_MAX_BROADCAST_TERMS = 200_000


def _terms(drugs: DataFrame) -> DataFrame:
    """Dictionary rows that can match: non-null, non-empty terms, with their lower case."""
    return drugs.where(F.col("drug").isNotNull() & (F.col("drug") != "")).select(
        "atccode", "drug", F.lower(F.col("drug")).alias("_term")
    )


def _titled(pubs: DataFrame) -> DataFrame:
    return pubs.where(F.col("title").isNotNull()).select(*pubs.columns, F.lower(F.col("title")).alias("_title"))


def _grams(c: Column, lengths: list[int]) -> Column:
    """Distinct substrings of ``c`` of each length in ``lengths``, one per start position."""
    parts = [F.regexp_extract_all(c, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in lengths]
    return F.array_distinct(parts[0] if len(parts) == 1 else F.concat(*parts))


def _any_of(keys: list[str]) -> str:
    """A pattern for any of the sorted ``keys``, all of one length; equal beginnings are tested once."""
    parts = []
    for first, same in itertools.groupby(keys, lambda key: key[:1]):
        if first:
            parts.append((first if first.isalnum() else f"\\x{{{ord(first):x}}}") + _any_of([key[1:] for key in same]))
    return f"(?:{'|'.join(parts)})" if len(parts) > 1 else "".join(parts)


def _short_keys(terms: DataFrame, k: int, limit: int, length: Callable[[str], Column] = F.length) -> list[str] | None:
    """Distinct lower-cased terms shorter than ``k``, or None when there are more than ``limit``."""
    rows = terms.where(length("_term") < k).select("_term").distinct().limit(limit + 1).collect()
    return None if len(rows) > limit else sorted(r["_term"] for r in rows)


def _short_lengths(terms: DataFrame, k: int) -> list[int]:
    """Lengths of terms shorter than ``k`` (at most ``k - 1`` values)."""
    return sorted(r["n"] for r in terms.where(F.length("_term") < k).select(F.length("_term").alias("n")).distinct().collect())


def _title_keys(terms: DataFrame, k: int, max_short_keys: int, max_listed_keys: int) -> Column:
    """The join keys a title offers: its distinct k-grams, plus short terms it contains.

    With at most ``max_listed_keys`` distinct keys, only k-grams that begin a term are offered. Titles
    then leave this step as a few rows each, and not as one row per character.

    A term shorter than ``k`` is its own key. When such terms are few, each is tested with
    ``contains`` and offered as a key only if present, which avoids extracting grams of every
    shorter length; otherwise the title also offers its grams of those lengths.
    """
    title = F.col("_title")
    short = _short_keys(terms, k, max_short_keys)
    if short is None:
        return _grams(title, sorted(set(_short_lengths(terms, k)) | {k}))
    begins = terms.where(F.length("_term") >= k).select(F.substring("_term", 1, k).alias("key")).distinct().limit(max_listed_keys + 1).collect()
    if len(begins) <= max_listed_keys:
        pattern = _any_of(sorted(r["key"] for r in begins))
        grams = F.array_distinct(F.regexp_extract_all(title, F.lit(f"(?=({pattern}))"), 1)) if begins else F.array().cast("array<string>")
    else:
        grams = _grams(title, [k])
    if not short:
        return grams
    present = F.filter(F.array(*[F.lit(t) for t in short]), lambda t: title.contains(t))
    return F.array_distinct(F.concat(grams, present))


def _finish(joined: DataFrame, pub_columns: list[str]) -> DataFrame:
    return joined.where(F.col("_title").contains(F.col("_term"))).select("atccode", "drug", *pub_columns)


def _by_place(titled: DataFrame, terms: DataFrame, short: list[str], k: int, pub_columns: list[str]) -> DataFrame:
    """Blocked join that looks up the ``k`` bytes from each place of a title among the broadcast term keys.

    UTF-8 text holds a term exactly where its bytes hold the term's, and bytes are reached without
    counting characters. ``short`` lists the terms of fewer bytes; these are tested one by one, and those
    a title contains get negative places, their indexes from the end of the list. A pair counts at the
    term's first place only.
    """
    at, size, title = F.col("_at"), F.octet_length("_title"), F.col("_title")
    listed = F.array(*[F.lit(t) for t in short]).cast("array<string>")
    found = F.array().cast("array<int>")
    if short:
        found = F.filter(F.sequence(F.lit(-len(short)), F.lit(-1)), lambda i: title.contains(F.element_at(listed, i)))
    starts = F.when(size >= k, F.sequence(F.lit(1), size - k + 1)).otherwise(F.array().cast("array<int>"))
    # The short terms have a column of their own: inside the explode, they would keep it from being compiled.
    places = titled.withColumn("_bytes", title.cast("binary")).withColumn("_short", found)
    places = places.withColumn("_at", F.explode_outer(F.concat(starts, F.col("_short"))))
    short_term = F.element_at(listed, at)
    piece = F.when(at > 0, F.substring("_bytes", at, F.lit(k))).otherwise(short_term.cast("binary"))
    keys = terms.withColumn("_whole", F.col("_term").cast("binary")).withColumn("_key", F.xxhash64(F.substring("_whole", 1, k)))
    length = F.octet_length("_term")
    before = F.substring("_bytes", F.lit(1), at + length - 2).cast("string")
    here = (F.substring("_bytes", at, length) == F.col("_whole")) & ~before.contains(F.col("_term"))
    joined = places.withColumn("_key", F.when(at.isNotNull(), F.xxhash64(piece))).join(F.broadcast(keys), "_key", "inner")
    return joined.where(F.when(at > 0, here).otherwise(short_term == F.col("_term"))).select("atccode", "drug", *pub_columns)


def mention_join(
    drugs: DataFrame,
    pubs: DataFrame,
    strategy: str = "blocked",
    k: int = DEFAULT_BLOCK,
    max_broadcast_terms: int = DEFAULT_MAX_BROADCAST_TERMS,
    max_short_keys: int = 1000,
    max_broadcast_keys: int = 500_000,
    max_listed_keys: int = 5000,
) -> DataFrame:
    """All (dictionary row, publication row) pairs where the title contains the term.

    ``pubs`` may be a batch or a streaming DataFrame with a ``title`` column; its other columns
    are carried through. ``drugs`` is a batch DataFrame with ``atccode`` and ``drug``.
    """
    if strategy not in ("blocked", "broadcast"):
        raise ValueError("strategy must be 'blocked' or 'broadcast'")
    terms = _terms(drugs)
    n_terms = terms.count()
    small = n_terms <= max_broadcast_terms
    pub_columns = list(pubs.columns)
    titled = _titled(pubs)
    if strategy == "broadcast" and small:
        joined = titled.join(F.broadcast(terms), F.col("_title").contains(F.col("_term")), "inner")
        return _finish(joined, pub_columns)
    short = _short_keys(terms, k, max_short_keys, F.octet_length) if small else None
    if short is not None:
        return _by_place(titled, terms, short, k, pub_columns)
    title_keys = _title_keys(terms, k, max_short_keys, max_listed_keys)
    keys = terms.withColumn("_gram", F.substring("_term", 1, k))
    if small:
        # The plain explode would find each title's keys twice: first to drop titles without any.
        exploded = titled.withColumn("_gram", F.explode_outer(title_keys))
        joined = exploded.join(F.broadcast(keys), "_gram", "inner")
        return _finish(joined, pub_columns)
    if not pubs.isStreaming and set(POSITION) <= set(pub_columns):
        return _blocked_by_shuffle(titled, keys, title_keys, pub_columns, max_broadcast_keys)
    exploded = titled.withColumn("_gram", F.explode(title_keys))
    return _finish(_union(exploded.join(F.broadcast(part), "_gram", "inner") for part in _slices(keys, n_terms, max_broadcast_terms)), pub_columns)


def _slices(df: DataFrame, rows: int, most: int) -> list[DataFrame]:
    """``df`` cut by a hash of its rows into slices of about ``most`` rows."""
    n = max(1, -(-rows // max(1, most)))
    return [df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == i) for i in range(n)]


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts)


def _blocked_by_shuffle(
    titled: DataFrame, keys: DataFrame, title_keys: Column, pub_columns: list[str], max_broadcast_keys: int
) -> DataFrame:
    """Blocked join for dictionaries too large to broadcast.

    Only narrow rows are shuffled: (file position, gram) pairs, deduplicated so that copies of
    one record (same kind, source_file and line_no) are probed once, and the dictionary keys;
    each dictionary row, repeated ones included, gives its own candidate. Candidates then join back to the publications on file position, where
    each copy of a record meets each candidate once, and ``contains`` confirms the match.

    Distinct keys are far fewer than terms (they are at most ``k`` characters long). When their
    count is within ``max_broadcast_keys`` they are broadcast and the grams are semi-joined to
    them before the shuffle, so only grams that begin some term leave their task.
    """
    pos = POSITION
    grams = titled.select(*pos, F.explode_outer(title_keys).alias("_gram"))
    distinct_keys = keys.select("_gram").distinct()
    if distinct_keys.count() <= max_broadcast_keys:
        grams = grams.join(F.broadcast(distinct_keys), "_gram", "left_semi")
    grams = grams.distinct()
    candidates = grams.join(keys, "_gram", "inner").select(*pos, "atccode", "drug", "_term")
    joined = titled.join(candidates, pos, "inner")
    return _finish(joined, pub_columns)


def theta_join(
    small: DataFrame,
    large: DataFrame,
    condition: Column,
    max_small_rows: int = DEFAULT_MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Inner join on any predicate over the combined row; a null predicate counts as false.

    For predicates without an equality or another way to candidates: every pair is tested, against
    broadcasts of at most ``max_small_rows`` rows of ``small``. Where candidate pairs are at hand,
    filter those instead, as ``plans.mentions.dated_mentions`` does.
    """
    return _union(large.join(F.broadcast(part), condition, "inner") for part in _slices(small, small.count(), max_small_rows))


def with_lower(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the lower case of ``column`` as ``name``.

    A join condition is evaluated per pair, so an expression of one side's columns inside it
    is recomputed for every pair; projecting it on that side first computes it once per row.
    """
    return df.withColumn(name, F.lower(F.col(column)))


def dated_mention_condition(since: str = "2020-01-01", title_lower: str = "_title_lc", term_lower: str = "_term_lc") -> Column:
    """Predicate used as the worked theta-join example: a dated mention.

    The publication's date is on or after ``since`` and its lower-cased title (column
    ``title_lower``) contains the lower-cased, non-empty term (column ``term_lower``).
    """
    return (
        (F.col("date") >= F.lit(since).cast("date"))
        & (F.col("drug") != "")
        & F.col(title_lower).contains(F.col(term_lower))
    )


def where_udf(pairs: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Candidate pairs for which user code holds; null counts as false.

    ``predicate`` receives a pandas DataFrame of combined rows and returns a boolean Series. It runs
    on Arrow batches, on the pairs' own partitions.
    """

    def run(batches):
        for batch in batches:
            yield batch[predicate(batch).astype("boolean").fillna(False).to_numpy(dtype=bool)]

    return pairs.mapInPandas(run, pairs.schema)


def dated_mention_predicate(since: str = "2020-01-01") -> Callable[[pd.DataFrame], pd.Series]:
    """The dated-mention test as user code over combined pandas rows; null inputs give null.

    Each distinct title and term is lower-cased once per batch.
    """
    since_day = pd.Timestamp(since).date()

    def predicate(rows: pd.DataFrame) -> pd.Series:
        lower = {text: text.lower() for name in ("title", "drug") for text in rows[name].dropna().unique()}
        known = rows[["title", "drug", "date"]].notna().all(axis=1)
        found = [
            (drug != "" and day >= since_day and lower[drug] in lower[title]) if k else None
            for k, title, drug, day in zip(known, rows["title"], rows["drug"], rows["date"])
        ]
        return pd.Series(found, index=rows.index, dtype="boolean")

    return predicate


__all__ = [
    "MENTION_COLUMNS",
    "mention_join",
    "theta_join",
    "where_udf",
    "dated_mention_condition",
    "dated_mention_predicate",
]
