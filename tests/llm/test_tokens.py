"""Encoding, token counts and packing against the tokenizers library and sequential best fit."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from termgraph.llm.encoding import VOCABULARY_FILE, document_encoder, vocabulary_json
from termgraph.llm.packing import best_fit_rounds, pack_documents
from termgraph.llm.token_counts import context_limits, length_histogram, length_quantile

from .conftest import TEXTS


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_json()


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_library(vocabulary, ids):
    encoder = document_encoder(vocabulary)
    odd = ["a  b", "a\n\n b", " lead", "end ", "it's  I'LL we'll", "x y　 z", "<|endoftext|> plain", "a  <|endoftext|><|endoftext|>\n\n b <|endoftext", "日本語 🙂‍↔️", "a\r\nb\tc", "12345 6"]
    for text in [*odd, *(t for _, t, _ in TEXTS)]:
        assert list(encoder.encode(text)) == ids(text), text
    for run in (" " * 20_000, "\n" * 20_000, " " * 15_000 + "\n"):
        for text in (run, f"a{run}", f"{run}a", f"a  b{run}c\n\n{run} d"):
            assert list(encoder.encode(text)) == ids(text), (len(text), text[:3])
    assert list(encoder.encode("<|endoftext|>")) == [50256]
    assert len(encoder.encode("a" + " " * 3_000_000 + "b")) > 2


def test_every_context_limit_is_answered(docs, no_docs, vocabulary, ids):
    lengths = [len(ids(t)) for _, t, _ in TEXTS]
    limits = context_limits(length_histogram(docs, vocabulary)).cache()
    rows = {r.length: r for r in limits.collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r.documents == lengths.count(limit)
        assert r.documents_longer == sum(n > limit for n in lengths)
        assert r.tokens_longer == sum(n for n in lengths if n > limit)
        assert r.tokens_within == sum(min(n, limit) for n in lengths)
        assert r.tokens_total == sum(lengths)
    assert length_quantile(limits, 0.5).first().length == sorted(lengths)[(len(lengths) - 1) // 2]
    assert context_limits(length_histogram(no_docs, vocabulary)).count() == 0


def test_packed_sequences_hold_every_document(docs, no_docs, vocabulary, ids):
    capacity = 64
    pieces = pack_documents(docs, vocabulary, capacity, end_id=2).collect()
    whole = collections.Counter((i, tuple([*ids(t), 2])) for i, t, _ in TEXTS)
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        got = np.frombuffer(p.ids, dtype="<u4")
        assert len(got) == p.length and p.ids_crc32 == zlib.crc32(p.ids)
        by_doc[p.doc_id].append((p.piece, p.start, tuple(got.tolist())))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for (doc_id, want), times in whole.items():
        if sum(n for (i, _), n in whole.items() if i == doc_id) == 1:
            assert sum((x[2] for x in sorted(by_doc[doc_id])), ()) == want
    assert sum(p.length for p in pieces) == sum(len(x) * n for (_, x), n in whole.items())
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert pack_documents(no_docs, vocabulary).count() == 0


def test_rounds_use_as_few_sequences_as_sequential_best_fit():
    random.seed(3)
    for capacity in (10, 64, 200):
        lengths = [random.randint(1, capacity) for _ in range(700)] + [capacity // 3] * 300
        gaps: list[int] = []
        for n in sorted(lengths, reverse=True):
            fitting = [g for g in gaps if g >= n]
            if fitting:
                gaps.remove(min(fitting))
            gaps.append((min(fitting) if fitting else capacity) - n)
        placed = best_fit_rounds(dict(collections.Counter(lengths)), capacity)
        runs = sorted(placed)
        used = set()
        for (n, rank, first, _), after in zip(runs, [*runs[1:], None]):
            end = after[1] if after and after[0] == n else lengths.count(n)
            used |= set(range(first, first + end - rank))
        assert len(used) <= len(gaps)
