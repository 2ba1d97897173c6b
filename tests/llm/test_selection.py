"""Quality rules, source mix, line model, url rules, revisits and neighbours."""

import collections
import datetime as dt
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from termgraph.llm import line_quality, mixing, quality_rules
from termgraph.llm.neighbours import nearest_neighbours
from termgraph.llm.revisits import canonical_url, resolve_revisits
from termgraph.llm.url_rules import judge_urls

from .conftest import TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    times = collections.Counter(windows)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_base_measures(spark, docs):
    odd = ["a a a a a", "x y z x y z x", "l\nl\n \nl", "#|<>&% $*", "a b c"]
    frame = docs.select("text").unionByName(spark.createDataFrame([(t,) for t in odd], "text string"))
    got = frame.select("text", quality_rules.base_measures(F.col("text")).alias("m")).collect()
    assert all(tuple(r.m) == _measures(r.text) for r in got)
    assert len(got) == len(odd) + len(TEXTS)


def _host_docs(spark):
    """Made-up pages of a host: a menu line on all, own words on most, and one page of menu only."""
    menu = "Home | About | Contact us today"
    own = lambda i: " ".join(f"word{i}n{k}" for k in range(60))
    rows = [(i, f"{menu}\n{own(i)}", "host") for i in range(20)]
    filler = "\n".join(f"every page has footer line {k} with a few words {k}" for k in range(8))
    rows += [(100 + i, f"{filler}\n{own(100 + i)}\n{own(500 + i)}\n{own(900 + i)}", "host") for i in range(20)]
    rows += [(200, filler, "host"), (201, own(201), None), (202, None, "host")]
    rows += [(300 + i, own(77), "host") for i in range(30)]  # exact copies are one document
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("frequent", F.lit(1))


def test_frequent_lines_go_and_depleted_documents_too(spark):
    docs = _host_docs(spark)
    kept = {r.doc_id: r for r in quality_rules.keep_good_documents(docs).collect()}
    assert all("About" not in kept[i].text for i in range(20))
    assert 200 not in kept and 202 not in kept and 201 in kept
    assert all(i in kept for i in range(300, 330))
    assert quality_rules.judged(docs.where("false")).count() == 0
    assert quality_rules.judged(docs).count() == docs.count()


def test_lines_are_frequent_by_number_and_near_copies_stay(spark):
    own = lambda i: "\n".join(" ".join(f"word{i}n{k}n{j}" for j in range(10)) for k in range(8))
    # Made-up pages: a licence line on 15 of 400 pages, and 30 near copies of one page.
    rows = [(i, own(i) + "\nUnder the free licence" * (i < 15), "host") for i in range(400)]
    rows += [(1000 + i, f"{own(1000)}\ncopy {i}", "host") for i in range(30)]
    kept = {r.doc_id: r.text for r in quality_rules.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i: t.replace("\nUnder the free licence", "") for i, t, _ in rows}


def test_menus_go_even_if_they_fill_most_of_a_page(spark):
    # Made-up pages of one host: a menu of 160 words, 40 words of their own, and one page with the menu only.
    menu = "\n".join(" ".join(f"item{k}n{j}" for j in range(20)) for k in range(8))
    own = lambda i: " ".join(f"word{i}n{k}" for k in range(40))
    rows = [(i, f"{menu}\n{own(i)}", "host") for i in range(200)] + [(500, menu, "host"), (501, f"{menu}\n{own(501)}", "other")]
    judged = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_left=0.1)
    assert {r.doc.doc_id: (r.kept, r.frequent and len(r.frequent)) for r in judged.collect()} == {i: (i != 500, None if i == 501 else 8) for i, _, _ in rows}
    strict = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc.doc_id for r in strict.where("kept").collect()} == {501}


def _kept_by_brute_force(rows, min_documents=5, min_new_words=20, edge=5):
    """The verdict of each text of a host, by comparing all documents."""
    lines = {(host, text): [" ".join(line.lower().split()) for line in (text or "").split("\n") if line.strip()] for _, text, host in rows}
    held = collections.Counter((host, line) for (host, _), own in lines.items() for line in set(own))
    repeated = {key for key, n in held.items() if n >= min_documents}
    ends = lambda line: {tuple(line.split()[:edge]), tuple(line.split()[-edge:])}
    holders = {key: own for key, own in lines.items() if any((key[0], line) in repeated for line in own)}
    edges = collections.Counter((host, e) for (host, _), own in holders.items() for e in set().union(*map(ends, own)))
    new = lambda host, line: all(edges[host, e] < min_documents for e in ends(line))
    n_words = lambda found: sum(len(line.split()) for line in found)
    fresh = {key: n_words(line for line in own if new(key[0], line)) for key, own in holders.items()}
    pages = {key for key, n in fresh.items() if n >= min_new_words and 10 * n >= n_words(holders[key])}
    counted = collections.Counter((host, line) for host, text in pages for line in set(lines[host, text]))
    frequent = {key for key, n in counted.items() if n >= min_documents and 4 * n >= held[key]}
    kept = set()
    for i, text, host in rows:
        n, _, _, _, repeats = _measures(text)
        left = sum(len(line.split()) for line in lines[host, text] if (host, line) not in frequent)
        if n >= 50 and repeats <= 0.5 * n and left >= 0.5 * n:
            kept.add(i)
    return kept


def test_verdicts_equal_brute_force(spark):
    random.seed(8)
    menus = [" ".join(f"Menu{m}n{k}" for k in range(random.choice([2, 9, 30]))) for m in range(6)]
    article = [[f"text{k}n{j}" for j in range(25)] for k in range(6)]
    rows = []
    for i in range(260):
        if i % 3:  # made-up pages with menus, some twice, and lines of their own
            own = [" ".join(f"w{i}n{k}n{j}" for j in range(random.randint(1, 40))) for k in range(random.randint(0, 4))]
            found = random.choices(menus, k=random.randint(0, 4)) + own
        else:  # near copies of one article, each with some words changed
            found = [" ".join(w if random.random() > 0.03 else f"edit{i}" for w in line) for line in article]
        random.shuffle(found)
        rows.append((i, "\n".join(found), random.choice(["a", "a", "a", None])))
    rows += [(900, None, "a"), (901, " \n ", "a"), (902, rows[1][1], rows[1][2])]
    judged = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")).select("doc.doc_id", "kept").collect()
    want = _kept_by_brute_force(rows)
    assert {r.doc_id for r in judged if r.kept} == want and len(judged) == len(rows)
    assert want >= {i for i in range(0, 260, 3)} and 50 < len(want) < 250


def test_repeated_windows_of_very_long_texts(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "LONG_TEXT", 4)
    texts = ["x y z x y z x", "a a a a a", "a b c", "", "p q r s p q r t p q r"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quality_rules.base_measures(F.col("text")).alias("m")).collect()
    assert all(tuple(r.m) == _measures(r.text) for r in got)


def test_mix_meets_its_targets(spark, docs, no_docs):
    random.seed(1)
    sizes = {"a": 4000, "b": 3000, "c": 50, "d": 900, None: 2000}
    rows = [(i, "w " * random.randint(0, 12), s) for s, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    total = collections.Counter()
    for _, t, s in rows:
        total[s] += len(t.split())
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    want, rest, open_sources = {}, 1.5 * sum(total.values()), set(total)
    while True:
        level = rest / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > 2 * total[s]}
        if not full:
            break
        for s in full:
            want[s], rest = 2 * total[s], rest - 2 * total[s]
        open_sources -= full
    want |= {s: level * weight[s] for s in open_sources}
    plan = mixing.mix_plan(frame).collect()
    taken = collections.Counter()
    for r in plan:
        taken[r.source] += r.size * r.times
        assert r.target == pytest.approx(want[r.source]) and r.source_size == total[r.source] and 0 <= r.times <= 2
    assert all(abs(taken[s] - want[s]) <= 12 for s in want)
    mixed = mixing.mix_documents(frame)
    assert mixed.count() == sum(r.times for r in plan)
    assert mixing.mix_documents(docs).schema == docs.schema and mixing.mix_plan(docs).count() == len(TEXTS)
    assert mixing.mix_plan(no_docs).count() == 0


def test_line_model_on_held_out_documents(spark, docs, data_dir):
    table = lambda name: spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
    model = line_quality.train(table("documents"), table("labels"), max_documents=300)
    scored = line_quality.score_documents(table("documents"), model).where(line_quality.held_out(F.col("doc_id"))).join(table("labels"), "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in scored]) > 0.9
    own = line_quality.score_documents(docs, model).collect()
    assert len(own) == len(TEXTS) and all(0 <= r.score <= 1 for r in own)
    neutral = line_quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {round(r.score, 6) for r in line_quality.score_documents(docs, neutral).collect()} == {0.5}


def test_long_documents_are_scored_but_not_learned_from(spark):
    # Made-up texts: tables are bad and sentences good, but the labels of long documents say the opposite.
    rows = [(i, "\n".join(["| # |" if i % 2 else "Some words in a sentence."] * (3 if i < 40 else 50))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2 if i < 40 else i % 2) for i in range(80)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in line_quality.score_documents(docs, line_quality.train(docs, labels, max_lines=10)).collect()}
    assert all((s > 0.5) == (i % 2 == 0) for i, s in scores.items()) and len(scores) == 80


def test_chain_marginals_equal_all_labelings():
    random_scores = np.random.default_rng(0)
    scores, links, counts = random_scores.normal(size=6), random_scores.normal(size=(2, 2)), np.array([2, 1, 3])
    got, _ = line_quality.chain_marginals(scores, counts, links)
    start = 0
    for n in counts:
        weights = np.zeros((n, 2))
        for code in range(1 << n):
            labels = [code >> i & 1 for i in range(n)]
            w = np.exp(sum(scores[start + i] * y for i, y in enumerate(labels)) + sum(links[a, b] for a, b in zip(labels, labels[1:])))
            for i, y in enumerate(labels):
                weights[i, y] += w
        assert got[start : start + n] == pytest.approx(weights[:, 1] / weights.sum(axis=1))
        start += n


def test_url_verdicts(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = ["http://WWW.Example.com/en/1?x=/a", "https://a.example.com/en/2#t", "http://example.com", "http://notexample.com/en/", None, "no scheme", ""]
    urls += [f"http://{'spam' if i % 3 else 'fine'}{i}.org/p" for i in range(500)]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate([*urls, urls[-1]])], "page_id long, url string, key int")
    listed = spark.createDataFrame([(f"spam{i}.org",) for i in range(600)] + [(None,), ("",), ("spam1.org",)], "key string")
    got = {r.page_id: r for r in judge_urls(pages, rules, listed).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(7)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("a.example.com", "/en/2", "example.com/en/", "block"),
        ("example.com", "", None, "allow"),
        ("notexample.com", "/en/", "com/", "allow"),
        *[("", "", None, "allow")] * 3,
    ]
    assert all((r.verdict == "block") == r.host.startswith("spam") for r in got.values() if r.page_id > 6)
    assert judge_urls(pages.where("false"), rules, listed).count() == 0
    assert {r.verdict for r in judge_urls(pages, (), listed.where("false")).collect()} == {"allow"}


@pytest.mark.parametrize("keys_per_level", [1_000_000, 700])
def test_blocklist_equals_a_join(spark, keys_per_level):
    # Made-up hosts and urls; a third of the pages are on one host, and most listed keys are on no page.
    chance = random.Random(8)
    urls = [f"http://{'hot' if i % 3 == 0 else f'h{chance.randrange(9000)}'}.org/{chance.randrange(4000)}?q" for i in range(20_000)]
    listed = {f"h{chance.randrange(30_000)}.org" for _ in range(1500)} | {url for url in urls if chance.random() < 0.02}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = judge_urls(pages, (), spark.createDataFrame([(k,) for k in listed], "key string"), keys_per_level)
    blocked = {r.page_id for r in got.where("verdict = 'block'").collect()}
    assert blocked == {i for i, u in enumerate(urls) if u in listed or u.split("/")[2] in listed}
    assert got.count() == len(urls)


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    # Made-up captures of one page under several spellings, and of others.
    rows = [
        (1, "http://www.a.org/x/?utm_source=f", day(1), 200, {"ETag": '"1"', "Content-Length": "9"}, "d1"),
        (2, "https://A.org/x", day(2), 304, {"etag": 'W/"1"', "Content-Length": "0", "Date": "new"}, None),
        (3, "https://a.org/x#top", day(3), 200, {"ETag": '"2"'}, "d3"),
        (4, "https://a.org/x", day(4), 304, {"ETag": '"1"'}, None),
        (5, "https://a.org/x", day(5), 304, {}, None),
        (6, "https://b.org/", day(1), 304, {"ETag": '"1"'}, None),
        (7, None, day(1), 304, None, None),
        (8, "https://a.org/x", None, 304, {"ETag": '"2"'}, None),
        (9, "https://a.org/x", day(9), 404, {}, None),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, payload_digest string")
    got = {r.record_id: r for r in resolve_revisits(captures.withColumn("part", F.lit(0))).collect()}
    assert {i: (r.outcome, r.refers_to) for i, r in got.items()} == {
        2: ("resolved", 1), 4: ("changed", None), 5: ("unverified", None), 6: ("missing", None), 7: ("missing", None), 8: ("missing", None),
    }
    assert got[2].payload_digest == "d1" and got[2].headers == {"etag": 'W/"1"', "content-length": "9", "date": "new"}
    many = spark.range(1, 3001).select(
        F.col("id").alias("record_id"), F.lit("http://hot.org/").alias("url"), F.timestamp_seconds("id").alias("captured_at"),
        F.when(F.col("id") % 10 == 1, 200).otherwise(304).alias("status"), F.create_map(F.lit("etag"), F.lit("e")).alias("headers"), F.lit("d").alias("payload_digest"),
    )
    assert resolve_revisits(many).where("refers_to <> record_id - (record_id - 1) % 10 or outcome <> 'resolved'").count() == 0
    assert resolve_revisits(many.where("false")).count() == 0
    plain = spark.createDataFrame([("http://x.org:80/a?b=2&ref=q&a=1",)], "u string").select(canonical_url(F.col("u")).alias("u"))
    assert plain.first().u == "x.org/a?a=1&b=2"


def test_neighbours_against_brute_force(spark):
    random_points = np.random.default_rng(2)
    points = random_points.normal(size=(3000, 12)).round(3)
    points[500:900] = points[500]  # many copies of one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9001, [0.0] * 12), (9002, [float("nan")] * 12), (9003, [None] * 12), (9004, [1.0]), (None, [1.0] * 12), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("ids", F.lit(1))
    found = collections.defaultdict(list)
    for r in nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), candidates=9000, trees=12).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 50))
    hits = 0
    for q, near in found.items():
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        assert len(near) == 10 and near == sorted(near, key=lambda x: (x[1], x[0])) and all(s == pytest.approx(distance[i]) for i, s in near)
        hits += len(set(best) & {i for i, _ in near})
    assert hits / len(found) / 10 >= 0.9
    assert [i for i, _ in found[550]] == [*range(500, 510)]
    assert nearest_neighbours(frame.where("false"), frame).count() == 0
    assert nearest_neighbours(frame.where("vec_id < 4"), frame.where("vec_id = 1")).count() == 3


def _recall(points, queries, found, k=10):
    """Share of each query's ``k`` nearest rows that was found."""
    near = collections.defaultdict(set)
    for r in found.collect():
        near[r.query_id].add(r.vec_id)
    hits = 0
    for q in queries:
        order = np.lexsort((np.arange(len(points)), ((points - points[q]) ** 2).sum(axis=1)))
        hits += len(near[q] & set(order[order != q][:k].tolist()))
    return hits / len(queries) / k


def _vector_table(spark, points):
    return spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")


def test_copies_of_a_vector_leave_room_for_other_candidates(spark):
    points = np.random.default_rng(5).normal(size=(6000, 8)).round(3)
    points[3000:] = points[0] * 1.5  # half of the table is one vector at the edge
    around = np.argsort(((points[:3000] - points[3000]) ** 2).sum(axis=1))[:60].tolist()
    frame = _vector_table(spark, points)
    found = nearest_neighbours(frame, frame.where(F.col("vec_id").isin(around)), candidates=3000)
    assert _recall(points, around, found) >= 0.9


def test_more_candidates_are_taken_where_recall_needs_them(spark):
    points = np.random.default_rng(6).normal(size=(6000, 16))
    frame = _vector_table(spark, points)
    asked = list(range(0, 6000, 60))
    found = nearest_neighbours(frame, frame.where("vec_id % 60 = 0"), candidates=600, leaf_rows=50, measured_queries=50)
    assert _recall(points, asked, found) >= 0.9
