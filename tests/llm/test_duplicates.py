"""Near duplicates and repeated passages against brute force."""

import collections
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from termgraph.llm.components import star_links
from termgraph.llm.simhash import fingerprint_links, keep_one_of_each_group, near_duplicate_groups, text_fingerprint
from termgraph.llm.substring_dedup import prefix_groups, remaining_documents, remove_repeats, remove_words
from termgraph.operators.components import connected_components

from .conftest import TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _root(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    want = {n: r for n, r in _root(links, {n for link in links for n in link}).items() if n != r}
    got = connected_components(spark.createDataFrame(links, "a long, b long").repartition(4))
    assert {r.node: r.root for r in got.collect()} == want
    a, b = star_links(*np.array(links).T)
    assert dict(zip(a.tolist(), b.tolist())) == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _fingerprint(text, width=4):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in range(max(1, len(words) - width + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(docs, no_docs):
    for _, text, _ in TEXTS:
        assert text_fingerprint(text, 4) == _fingerprint(text)
    prints = [_fingerprint(t) for _, t, _ in TEXTS]
    links = [(a, b) for a in set(prints) for b in set(prints) if a < b and (a ^ b).bit_count() <= 4]
    root = _root(links, set(prints))
    least = {}
    for (i, _, _), p in zip(TEXTS, prints):
        if i is not None:
            least[root[p]] = min(i, least.get(root[p], i))
    want = collections.Counter((i, np.uint64(p).astype(np.int64).item(), least.get(root[p])) for (i, _, _), p in zip(TEXTS, prints))
    assert collections.Counter(tuple(r) for r in near_duplicate_groups(docs).collect()) == want
    assert near_duplicate_groups(no_docs).count() == 0


def test_no_link_within_the_distance_is_lost(spark):
    random.seed(5)
    bits = {random.getrandbits(64) for _ in range(60)}
    for b in list(bits):  # chains of up to five differing bits, and a dense group
        for n in range(1, 6):
            bits.add(b ^ sum(1 << i for i in random.sample(range(64), n)))
    bits |= {sum(1 << i for i in random.sample(range(64), 2)) for _ in range(150)}
    signed = [np.uint64(b).astype(np.int64).item() for b in bits]
    for most in (0, 1, 3, 4):
        links = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= most]
        found = fingerprint_links(spark.createDataFrame([(b,) for b in signed], "bits long"), most).collect()
        assert _root([tuple(r) for r in found], signed) == _root(links, signed)


def test_frequent_variants_are_compared_in_blocks(spark):
    random.seed(6)
    bits = sorted({sum(1 << i for i in random.sample(range(63), 4)) for _ in range(120)})
    links = [(a, b) for a in bits for b in bits if a < b and (a ^ b).bit_count() <= 4]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    found = fingerprint_links(spark.createDataFrame([(b,) for b in bits], "bits long"), 4, most=40).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert _root([tuple(r) for r in found], bits) == _root(links, bits)


def test_one_document_of_each_group_stays(docs):
    kept = keep_one_of_each_group(docs)
    assert kept.schema == docs.schema
    ids = [r.doc_id for r in kept.collect()]
    assert 1 in ids and 2 not in ids and ids.count(8) == 1 and None in ids
    assert len(ids) == len(set(ids))


def _without_repeats(rows, n):
    """Kept words and numbers of removed ones, from all windows of the table."""
    order = [(-1 if i is None else i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, words in order:
        for p in range(len(words) - n + 1):
            key = tuple(words[p : p + n])
            first[key] = min(first.get(key, (i, p)), (i, p))
    for i, words in order:
        gone = {q for p in range(len(words) - n + 1) if first[tuple(words[p : p + n])] != (i, p) for q in range(p, p + n)}
        yield i, len(words), len(gone), tuple(w for q, w in enumerate(words) if q not in gone)


def test_removed_words_equal_brute_force(docs, no_docs):
    for words, per_group in ((20, 1_000_000), (20, 500), (3, 200), (2, 50)):
        got = collections.Counter(
            (-1 if r.doc.doc_id is None else r.doc.doc_id, r.n_words, r.n_removed, tuple(WORD.findall(r.doc.text or "")))
            for r in remove_repeats(docs, words, per_group).collect()
        )
        assert got == collections.Counter(_without_repeats([(i, t) for i, t, _ in TEXTS], words))
    assert remove_repeats(no_docs).count() == 0


def test_frequent_prefixes_are_extended(docs):
    group, shares, groups = prefix_groups(docs, 3, 500)
    assert groups > 50 and (group + shares).max() == groups
    assert prefix_groups(docs, 3, 10**9)[2] == 1


def test_a_prefix_of_three_frequent_words_is_split_among_groups(spark):
    rows = [(i, f"one of the {i % 40} a{i % 40} b{i % 40}") for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    _, shares, _ = prefix_groups(frame, 5, 50)
    assert shares.max() == 8
    got = collections.Counter((r.doc.doc_id, r.n_words, r.n_removed, tuple(WORD.findall(r.doc.text))) for r in remove_repeats(frame, 5, 50).collect())
    assert got == collections.Counter(_without_repeats(rows, 5))


def test_remaining_text_keeps_its_lines(docs):
    assert remove_words(" a b\nc  d", np.array([False, True, False, False])) == " a c  d"
    left = remaining_documents(docs)
    assert left.schema == docs.schema
    rows = {r.doc_id: r for r in left.where("doc_id in (3, 4, 5, 6)").collect()}
    assert rows[3].text == TEXTS[2][1] and rows[4].text == "other words, end" and rows[4].n_chars == len(rows[4].text)
    assert rows[5].text is None and rows[6].text == ""
    assert left.where(F.col("doc_id") == 10).first().text == TEXTS[12][1]
