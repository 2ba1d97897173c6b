"""Which pages a crawl may use: explicit rules, then exact membership in a blocklist.

The blocklist is held as a cascade of Bloom filters. The first level encodes the listed keys. Every
key that occurs in the corpus is tested against it, and those it takes for listed by mistake are
encoded in the second level, against which the listed keys are tested in turn, until a level makes
no mistake. Since every key of the corpus was tested, the cascade's answer is exact for all of them,
and a page is judged by a few bit tests: urls are never shuffled, nor joined to the list.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgraph.llm.columns import saved

#: Filter bits for each encoded key, and bits that each key sets. A level is wrong for 1 key in 270.
BITS_PER_KEY, HASHES = 12, 6
#: Keys encoded by one level, which bounds what is broadcast to about 50 MB a level.
KEYS_PER_LEVEL = 30_000_000
#: At least so many corpus keys are tested for each that the second level has to encode.
TESTED_PER_MISTAKE = 200

#: One level: its number, its number of bits and their 64-bit words.
Level = tuple[int, int, np.ndarray]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule and its verdict, or null: a struct of ``rule`` and ``verdict``.

    A rule such as ``("block", "example.com/en/")`` fits a host and its subdomains if the path
    starts with the rule's.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _positions(level: int, bits: int, key: Column) -> list[Column]:
    # The level and number come first, so keys that agree in one hash differ in the others.
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(bits)) for i in range(HASHES)]


def _set_bits(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


def _hits(keys: DataFrame, level: Level) -> DataFrame:
    """``keys`` that the level takes for encoded."""
    number, bits, words = level
    shared = keys.sparkSession.sparkContext.broadcast(words)  # BITS_PER_KEY for each of at most KEYS_PER_LEVEL

    @F.pandas_udf("boolean")
    def found(*positions: pd.Series) -> pd.Series:
        return pd.Series(np.logical_and.reduce([_set_bits(shared.value, p.to_numpy()) for p in positions]))

    return keys.where(found(*_positions(number, bits, F.col("key"))))


def build_cascade(corpus: DataFrame, listed: DataFrame) -> list[Level]:
    """The cascade that tells the ``listed`` keys from all others in ``corpus``.

    Both have one column ``key`` without nulls; ``listed`` has each key once. Only keys that pass the
    first level are compared with the list itself. Filter words come to the driver, and nothing else.
    """
    encode, test = listed, corpus
    levels: list[Level] = []
    while n := encode.count():
        number, bits = len(levels), 64 * (n * BITS_PER_KEY // 64 + 1)
        set_bits = encode.select(F.explode(F.array(*_positions(number, bits, F.col("key")))).alias("at"))
        packed = set_bits.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toPandas()
        words = np.zeros(bits // 64, dtype=np.uint64)
        words[packed["word"].to_numpy()] = packed["bits"].to_numpy().view(np.uint64)
        levels.append((number, bits, words))
        passed = _hits(test, levels[-1])
        if number == 0:
            passed = passed.distinct().join(listed, "key", "left_anti")
        encode, test = saved(passed, "mistakes"), encode
    return levels


def in_cascade(key: Column, cascade: Broadcast) -> Column:
    """Whether a key of the corpus is listed: it is if it passes an odd number of levels.

    A key leaves the cascade at the first level that doesn't hold it.
    """
    levels = cascade.value
    if not levels:
        return F.lit(False)

    @F.pandas_udf("boolean")
    def listed(hashes: pd.DataFrame) -> pd.Series:
        inside = np.ones(len(hashes), dtype=bool)
        out = np.zeros(len(hashes), dtype=bool)
        for number, _, words in cascade.value:
            for i in range(HASHES):
                inside &= _set_bits(words, hashes[f"h{number * HASHES + i}"].to_numpy())
            out ^= inside
        return pd.Series(out)

    return listed(F.struct(*[at.alias(f"h{number * HASHES + i}") for number, bits, _ in levels for i, at in enumerate(_positions(number, bits, key))]))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], blocklist: DataFrame, keys_per_level: int = KEYS_PER_LEVEL) -> DataFrame:
    """Judge every page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``pages`` needs ``page_id`` and ``url``. The longest fitting rule decides; without one, a page is
    blocked if the ``blocklist`` has its host or its whole url in its column ``key``. Hosts are listed
    in lower case and without their subdomains; null, empty and repeated entries don't matter. Urls
    that are null or have no ``://`` have an empty host and path. Repeated rows are judged alike.

    A level of the cascade encodes listed keys, or corpus keys that the level before got wrong. Where
    either could be over ``keys_per_level``, keys are cut by hash into several cascades, which judge
    the pages one after the other, so what a task holds stays bounded.
    """
    spark = pages.sparkSession
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.coalesce("url", F.lit("")).alias("url"), F.lit(False).alias("listed"))
    corpus = judged.select(F.explode(F.array("host", "url")).alias("key"))
    listed = saved(blocklist.select("key").where("key <> ''").distinct(), "blocklist")
    n_listed = listed.count()
    parts = -(-max(n_listed, corpus.count() // TESTED_PER_MISTAKE) // keys_per_level) if n_listed else 0
    for part in range(parts):
        own = lambda key: F.pmod(F.xxhash64(key), F.lit(parts)) == part
        cascade = spark.sparkContext.broadcast(build_cascade(corpus.where(own(F.col("key"))), listed.where(own(F.col("key")))))
        for key in (F.col("host"), F.col("url")):
            judged = judged.withColumn("listed", F.col("listed") | (own(key) & in_cascade(key, cascade)))
        if part + 1 < parts:
            judged = saved(judged, "judged-urls")
    decided = judged.withColumn("fitting", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("fitting.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return decided.select("page_id", "host", "path", F.col("fitting.rule").alias("rule"), verdict.alias("verdict"))
