"""Vector codes, largest inner products and conversation repair against brute force."""

import collections
import hashlib
import random

import numpy as np
import pandas as pd
import pytest

from termgraph.llm import conversations, neighbours, top_products, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, v string, squares int, worst long"


def _vectors(spark, n=700, width=10, seed=5):
    """Made-up vectors: groups, copies, lengths from short to long, and rows that can't take part."""
    random = np.random.default_rng(seed)
    middle = random.normal(size=(6, width))
    found = [(middle[i % 6] + 0.4 * random.normal(size=width)) * random.choice([0.2, 1, 3]) for i in range(n)]
    found[50:250] = [found[50]] * 200
    rows = [(i, x.tolist(), i % 4 or None) for i, x in enumerate(found)]
    rows += [(n, None, 1), (n + 1, [1.0] * (width - 1) + [None], 1), (n + 2, [float("nan")] * width, 2), (n + 3, [float("inf")] * width, 2)]
    rows += [(n + 4, [], 1), (n + 5, [1.0], 1), (None, [1.0] * width, 1), (n + 6, [0.0] * width, None)]
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(5)


def _usable(frame, width=10):
    rows = [r for r in frame.distinct().collect() if r.vec_id is not None and r.embedding and len(r.embedding) == width]
    rows = sorted((r for r in rows if all(x is not None and np.isfinite(x) for x in r.embedding)), key=lambda r: r.vec_id)
    return rows, np.floor(np.array([r.embedding for r in rows]) * 1024).astype(np.int64)


@pytest.mark.parametrize("at_once, first_rows", [(20_000, 5_000), (3, 20)])
def test_largest_products_equal_brute_force(spark, at_once, first_rows):
    frame = _vectors(spark)
    rows, whole = _usable(frame)
    ids = np.array([r.vec_id for r in rows])
    want = set()
    for i, q in zip(ids, whole):
        if i % 50 == 0:
            scores = whole @ q
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:10]
            want |= {(i, n + 1, ids[j], scores[j]) for n, j in enumerate(best)}
    repeated = frame.unionByName(frame.where("vec_id in (50, 100, 101)"))
    got = top_products.top_products(repeated, frame.where("vec_id % 50 = 0"), queries_at_once=at_once, first_rows=first_rows)
    assert {tuple(r) for r in got.collect()} == want
    assert top_products.top_products(frame.where("false"), frame.where("vec_id = 0")).count() == 0
    assert top_products.top_products(frame, frame.where("false")).count() == 0
    assert top_products.top_products(frame, frame.where("size(embedding) = 1")).count() == 0
    assert top_products.top_products(frame.where("vec_id < 4"), frame.where("vec_id = 0")).count() == 3


def test_pruning_leaves_out_most_products():
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(40, 1, 16)) + 0.1 * random.normal(size=(40, 100, 16))).reshape(-1, 16)
    whole = (1000 * vectors / np.sqrt((vectors**2).sum(axis=1))[:, None]).astype(np.int64)
    bucket = top_products.Bucket(np.arange(len(whole)), whole)
    scores = whole @ whole[0]
    worst = np.sort(scores)[-10]
    places = bucket.candidates(whole[0], float(np.sqrt(scores[0])), worst)
    assert set(np.flatnonzero(scores >= worst)) <= set(bucket.ids[places])
    assert len(bucket.ids[places]) < len(whole) / 4


def test_transform_multiplies_squared_distances_and_sorts_by_sequency():
    rows = np.random.default_rng(1).integers(-50, 50, (20, 6))
    done = vector_codes.walsh_hadamard(rows)
    assert done.shape == (20, 8)
    assert ((done[0] - done[1]) ** 2).sum() == 8 * ((rows[0] - rows[1]) ** 2).sum()
    patterns = vector_codes.walsh_hadamard(np.eye(8, dtype=np.int64)).T
    assert [int((np.diff(p) != 0).sum()) for p in patterns] == list(range(8))


@pytest.mark.parametrize("width", [10, 8, 1])
def test_codes_equal_brute_force(spark, width):
    frame = _vectors(spark, width=width) if width > 1 else spark.createDataFrame([(i, [i / 7], 1, "x", 1, 2) for i in range(40)], SCHEMA)
    rows, whole = _usable(frame, width)
    parts = np.split(np.pad(whole, ((0, 0), (0, -width % 4))), 4, axis=1)
    books = [p[:256].copy() for p in parts]

    def nearest(part, book):
        distance = ((part[:, None] - book[None]) ** 2).sum(axis=2)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(4):
        for part, book in zip(parts, books):
            chosen = nearest(part, book)[0]
            for entry in set(chosen):
                own = part[chosen == entry]
                book[entry] = own.sum(axis=0) // len(own)
    found = [nearest(*pair) for pair in zip(parts, books)]
    errors = sum(f[1] for f in found)
    by_label = collections.Counter()
    for r, error in zip(rows, errors):
        by_label[r.label] += int(error)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    want = {(r.vec_id, "".join(f"{f[0][i]:02x}" for f in found), errors[i], by_label[r.label], digest) for i, r in enumerate(rows)}
    assert {tuple(r) for r in vector_codes.compress(frame).collect()} == want
    assert vector_codes.compress(frame.where("false")).count() == 0


def test_components_too_large_for_exact_sums_fail(spark):
    with pytest.raises(Exception, match="vector components must be below"):
        vector_codes.compress(spark.createDataFrame([(1, [1e30] * 4, 1, "x", 1, 2)], SCHEMA)).collect()


def _every_repair(turns, before="", inserts=0):
    """Cost and audit of every repair with few inserts, by trying all edits."""
    expected = "a" if before == "u" else "u"
    if not turns and before in ("", "a"):
        yield 0, ""
    edits = [(2, "I", expected, 0)] if inserts < 4 else []
    if turns:
        role, cut = turns[0].lower(), turns[0].isupper()
        edits.append((3, "D", before, 1))
        if role != "-":
            edits.append((2 + cut, "R", expected, 1))
            if role == expected or (role == "s" and before == ""):
                edits.append((0 + cut, "K", role, 1))
    for cost, letter, after, taken in edits:
        for more, audit in _every_repair(turns[taken:], after, inserts + (letter == "I")):
            yield cost + more, letter + audit


@pytest.mark.parametrize("block", [10, 2])
def test_cheapest_repair_equals_trying_all(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    conversations._block.cache_clear()
    random.seed(4)
    for _ in range(250):
        turns = "".join(random.choice("suaxSUA-ua") for _ in range(random.randint(0, 5)))
        assert conversations.cheapest_repair(turns) == min(_every_repair(turns)), turns
    conversations._block.cache_clear()


def test_conversation_report_and_digest(spark):
    # Made-up turns: a sound conversation, one with every fault, one without turns, nulls and repeated rows.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So.")]
    rows += [(2, 3, "user", "Hello!"), (2, 3, "user", "Hello!"), (2, 5, "assistant", " \n"), (2, 7, "assistant", "cut off"), (2, 9, "user", "Thanks.")]
    rows += [(None, None, None, None), (4, None, "user", "First?"), (4, 2, "other", "Second. ")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, audit string, place int").repartition(3)
    listed = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repaired_with_digest(turns, listed).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Why?", "assistant:So.")),
        2: (3, 1, 1, 1, 2, 9, "KDDKKI", digest("user:Hello!", "assistant:cut off", "user:Thanks.", "assistant:")),
        3: (0, 0, 0, 0, 0, 0, "", digest()),
        4: (0, 0, 0, 0, 1, 2, "KR", digest("user:First?", "assistant:Second. ")),
        None: (0, 1, 0, 0, 0, 3, "D", digest()),
    }
    assert conversations.repaired_with_digest(turns.where("false"), listed.where("false")).count() == 0


def test_long_conversation_keeps_its_order(spark):
    # Made-up turns of one conversation over many batches; every tenth text is empty.
    rows = [(7, i, ("user", "assistant")[i % 2], f"turn {i}." * (i % 10 > 0)) for i in range(25_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)
    report = conversations.repair_report(turns)
    audit = report.first().audit
    assert report.first().blank == 2_500
    repaired = [tuple(r) for r in conversations.repaired_turns(turns, report).collect()]
    assert [r[1] for r in repaired] == list(range(len(repaired)))
    assert len(repaired) == len(audit) - audit.count("D")
    assert all(r[2] == ("user", "assistant")[i % 2] for i, r in enumerate(repaired))


def test_queries_leave_for_their_leaves_a_few_at_a_time():
    points = np.random.default_rng(1).normal(size=(400, 4))
    forest = neighbours.grow_forest(points, trees=2, leaf_points=8)
    queries = pd.DataFrame({"query_id": range(400), "vector": list(points)})
    parts = list(neighbours.queries_by_leaf(queries, forest, enough=200))
    assert max(part["query_id"].nunique() for part in parts) <= neighbours.QUERIES_AT_ONCE
    found = pd.concat(parts).groupby("query_id")["leaf"].agg(list)
    assert found.to_list() == [neighbours.leaves_to_open(forest, point, 200) for point in points]
