"""The corpus queries over whole tables, and the pipeline over small made-up documents."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from termgraph.llm import queries

from .test_duplicates import WORD, _fingerprint, _without_repeats

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_digests_of_what_repeats_leave(spark, folder, texts):
    got = {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_passages_removed(spark, folder).collect()}
    assert got == {(i, n, gone, hashlib.sha256(" ".join(kept).encode()).hexdigest()) for i, n, gone, kept in _without_repeats(texts.items(), 20)}


def test_fingerprints_are_16_hex_digits_and_near_ones_share_a_group(spark, folder, texts):
    got = {r.doc_id: r for r in queries.near_duplicates(spark, folder).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{_fingerprint(t):016x}" for i, t in texts.items()}
    values = {int(r.fingerprint, 16): r.component_id for r in got.values()}
    assert all(values[a] == values[b] for a in values for b in values if (a ^ b).bit_count() <= 4)
    assert all(r.component_id <= i and got[r.component_id].component_id == r.component_id for i, r in got.items())


def test_every_text_is_scored_and_predicted_from_its_score(spark, folder, texts):
    got = queries.document_quality(spark, folder).collect()
    assert len(got) == len(texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)


def test_the_mix_takes_whole_documents_at_most_twice(spark, folder, texts):
    got = queries.source_mix(spark, folder).collect()
    assert {(r.doc_id, r.size) for r in got} == {(i, len(WORD.findall(t or ""))) for i, t in texts.items()}
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)


def _run(spark, path, rows):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    return corpus_pipeline.run(spark, path).collect()


def test_pipeline_drops_copies_and_junk(spark, tmp_dir):
    # Made-up documents: 40 of different words, a copy, a near copy, one that is too short, and empty ones.
    texts = [" ".join(f"t{i}w{k}" for k in range(80 + i)) for i in range(40)]
    odd = [texts[3], texts[4] + " end", "too short", "", None, "again and again " * 50]
    pieces = _run(spark, tmp_dir, [(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts + odd)])
    assert {p.doc_id for p in pieces} <= set(range(40)) and len({p.doc_id for p in pieces}) > 20
    assert all(len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32 for p in pieces)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 1024


def test_pipeline_of_an_empty_table(spark, tmp_dir):
    assert _run(spark, tmp_dir, []) == []
