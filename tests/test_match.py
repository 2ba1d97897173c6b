import collections

from pyspark.sql import functions as F

from termgraph.operators import match
from termgraph.sources.tables import publications

from . import fixture_rows as fx


def _pubs(spark):
    drugs, trials, pubmed = fx.frames(spark)
    return drugs, publications(trials, pubmed)


def _bag(df):
    return collections.Counter(tuple(r) for r in df.select(*match.MENTION_COLUMNS).collect())


def test_every_strategy_equals_brute_force(spark):
    drugs, pubs = _pubs(spark)
    want = collections.Counter(fx.mentions())
    assert _bag(match.mention_join(drugs, pubs, strategy="broadcast")) == want
    assert _bag(match.mention_join(drugs, pubs, strategy="blocked")) == want
    assert _bag(match.mention_join(drugs, pubs, strategy="blocked", max_broadcast_terms=0)) == want
    assert _bag(match.mention_join(drugs, pubs, strategy="broadcast", max_broadcast_terms=0)) == want
    assert _bag(match.mention_join(drugs, pubs, max_broadcast_terms=0, max_broadcast_keys=0)) == want
    for k in (1, 2, 5, 12):
        assert _bag(match.mention_join(drugs, pubs, k=k)) == want
        assert _bag(match.mention_join(drugs, pubs, k=k, max_short_keys=0)) == want
        assert _bag(match.mention_join(drugs, pubs, k=k, max_short_keys=0, max_broadcast_terms=0)) == want


def test_matching_rules(spark):
    drugs, pubs = _pubs(spark)
    m = match.mention_join(drugs, pubs).collect()
    terms_of = collections.defaultdict(list)
    for r in m:
        terms_of[(r.kind, r.line_no, r.source_file)].append(r.drug)
    assert sorted(terms_of[("trial", 4, "trials/a.csv")]) == ["ALPHAZOL", "BETAMIX", "BETAMIX", "OL", "alphazol"]
    assert sorted(terms_of[("pubmed", 2, "pubmed/b.csv")]) == ["100%"]
    assert sorted(terms_of[("pubmed", 3, "pubmed/b.csv")]) == ["A.B"]
    assert "   " in terms_of[("trial", 2, "trials/b.csv")] and "ÉTHER" in terms_of[("trial", 2, "trials/b.csv")]
    assert all(r.title is not None for r in m)
    assert not any(r.drug in ("", None) for r in m)


def test_repeats_overlaps_and_long_titles(spark):
    # Made-up titles with terms repeated at every offset, overlapping and inside a long title.
    words = ["abcab", "bcabc", "cabca", "aaaaa", "xyz", "abcabcabc", "zz"]
    drugs = spark.createDataFrame([(f"T{i}", w) for i, w in enumerate(words)], "atccode string, drug string")
    titles = ["abcabcabcabcabc", "aaaaaaaaaaaa", "xabcabcab", "zzz" * 400 + "abcab", "ab", "cabc aaaa aaaaa"]
    pubs = spark.createDataFrame(
        [("trial", str(i), t, None, "J", "f", i) for i, t in enumerate(titles)],
        "kind string, id string, title string, date date, journal string, source_file string, line_no long",
    )
    want = collections.Counter(
        (f"T{i}", w, "trial", str(j), t, None, "J", "f", j) for i, w in enumerate(words) for j, t in enumerate(titles) if w in t
    )
    for options in ({}, {"strategy": "broadcast"}, {"max_broadcast_terms": 0}, {"k": 4}, {"max_short_keys": 0}):
        assert _bag(match.mention_join(drugs, pubs, **options)) == want


def test_result_does_not_depend_on_partitioning(spark):
    drugs, pubs = _pubs(spark)
    want = collections.Counter(fx.mentions())
    assert _bag(match.mention_join(drugs.repartition(7), pubs.repartition(5))) == want


def test_theta_join_and_udf_agree(spark):
    drugs, pubs = _pubs(spark)
    since = fx.dt.date(2020, 1, 1)
    want = collections.Counter(m for m in fx.mentions() if m[5] is not None and m[5] >= since)
    terms, titles = match.with_lower(drugs, "drug", "_term_lc"), match.with_lower(pubs, "title", "_title_lc")
    built_in = match.theta_join(terms, titles, match.dated_mention_condition("2020-01-01"))
    udf = match.where_udf(match.mention_join(drugs, pubs), match.dated_mention_predicate("2020-01-01"))
    assert _bag(built_in) == want
    assert _bag(udf) == want
    sliced = match.theta_join(terms, titles, match.dated_mention_condition("2020-01-01"), max_small_rows=3)
    assert _bag(sliced) == want


def test_large_dictionaries_need_no_file_positions(spark):
    drugs, pubs = _pubs(spark)
    titles = pubs.select("title")
    want = collections.Counter(tuple(r) for r in match.mention_join(drugs, titles).collect())
    assert collections.Counter(tuple(r) for r in match.mention_join(drugs, titles, max_broadcast_terms=5).collect()) == want


def test_blocked_plan_has_no_nested_loop(spark, capsys):
    drugs, pubs = _pubs(spark)
    match.mention_join(drugs, pubs).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_null_titles_and_empty_terms_match_nothing(spark):
    drugs = spark.createDataFrame([("X", ""), ("Y", None), ("Z", "a")], "atccode string, drug string")
    pubs = spark.createDataFrame([("trial", None, None, None, "J", "f", 1)], "kind string, id string, title string, date date, journal string, source_file string, line_no long")
    assert match.mention_join(drugs, pubs).count() == 0
    assert match.mention_join(drugs, pubs.withColumn("title", F.lit("abc"))).count() == 1


def test_titles_leave_as_few_rows_and_terms_are_taken_literally(spark):
    # Made-up terms with pattern syntax; the last two titles differ from a term in one character.
    terms = ["a.b+c|d", "(abc)[d]", "\\\\x41bcd", "a^b$c*d", "été 12é"]
    titles = [*terms, "aXb+c|d", "(abc)(d]"]
    drugs = spark.createDataFrame([("T", t) for t in terms], "atccode string, drug string")
    pubs = spark.createDataFrame([(t,) for t in titles], "title string")
    assert sorted((r.drug, r.title) for r in match.mention_join(drugs, pubs).collect()) == sorted((t, t) for t in terms)
    keys = pubs.withColumn("_title", F.lower("title")).select(F.size(match._title_keys(match._terms(drugs), 6, 1000, 5000)).alias("n"))
    assert sorted(r.n for r in keys.collect()) == [0, 0, 1, 1, 1, 1, 1]


def test_terms_are_looked_up_by_compiled_code(spark, capsys):
    # Made-up terms of few characters but many bytes, repeated and overlapping in the titles.
    terms = ["ÉÉÉ", "ÉÉÉÉ", "aÉÉÉa", "ééaéé", "ab", "abcdef", "abcdefabcdef"]
    titles = ["éééééé", "AÉÉÉA aéééa", "ééaééaéé", "abcdefabcdefabcdef", "ab", "b", ""]
    drugs = spark.createDataFrame([("T", t) for t in terms], "atccode string, drug string")
    found = match.mention_join(drugs, spark.createDataFrame([(t,) for t in titles], "title string"))
    want = [(term, title) for term in terms for title in titles if term.lower() in title.lower()]
    assert sorted((r.drug, r.title) for r in found.collect()) == sorted(want)
    found.explain("codegen")
    stages = capsys.readouterr().out.split("== Subtree")
    assert any("Generate explode" in s and "BroadcastHashJoin" in s.split("Generated code:")[0] for s in stages)
    assert "regexp" not in "".join(stages)
