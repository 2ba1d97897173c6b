import datetime as dt
import glob
import json

from termgraph.operators import journals, match, records
from termgraph.plans.tables import graph_from_mention_tables, write_mention_tables
from termgraph.sources.tables import  publications

from . import fixture_rows as fx


def _as_dict(graph_df):
    out = {}
    for r in graph_df.collect():
        out[r.drug] = {
            j: {"trial": [(x.title, x.date) for x in p.trial], "pubmed": [(x.title, x.date) for x in p.pubmed]}
            for j, p in r.journals.items()
        }
    return out


def _inputs(spark):
    drugs, trials, pubmed = fx.frames(spark)
    return drugs, publications(trials, pubmed)


def test_top_journal_tie_goes_to_smallest_first_drug(spark):
    rows = [("A", "J2"), ("B", "J2"), ("A", "J1"), ("C", "J1"), ("B", "J0"), ("C", "J0")]
    pairs = spark.createDataFrame(rows, "drug string, journal string")
    stats = journals.journal_drug_stats(pairs)
    assert [tuple(r) for r in journals.top_journal(stats).collect()] == [("J1", 2)]
    ranked = journals.top_journals(stats, 10).collect()
    assert [(r.rank, r.journal) for r in ranked] == [(1, "J1"), (2, "J2"), (3, "J0")]
    empty = journals.journal_drug_stats(pairs.limit(0))
    assert journals.top_journal(empty).count() == 0


def test_edge_counts_and_summary(spark):
    drugs, pubs = _inputs(spark)
    counts = records.edge_counts(match.mention_join(drugs, pubs))
    want = {(d, j, len(p["trial"]), len(p["pubmed"])) for d, js in fx.graph().items() for j, p in js.items()}
    assert {tuple(r) for r in counts.collect()} == want
    s = records.edge_kind_summary(counts).collect()[0]
    assert s.n_edges == len(want) and s.n_records == sum(a + b for _, _, a, b in want)
    empty = records.edge_kind_summary(counts.limit(0)).collect()
    assert [tuple(r) for r in empty] == [(0, 0, 0, 0, 0, 0, 0)]


def test_graph_from_tables_keeps_repeats_once(spark, tmp_dir):
    drugs, pubs = _inputs(spark)
    write_mention_tables(spark, drugs, pubs, f"{tmp_dir}/t")
    write_mention_tables(spark, drugs, pubs, f"{tmp_dir}/t")
    g = _as_dict(graph_from_mention_tables(spark, f"{tmp_dir}/t"))
    want = {}
    seen = set()
    for a, d, kind, i, t, day, j, f, n in fx.mentions():
        key = (a, d, kind, i, t, day, j)
        if not j or key in seen:
            continue
        seen.add(key)
        want.setdefault(d, {}).setdefault(j, {"trial": [], "pubmed": []})[kind].append((t, day))
    norm = {d: {j: {k: sorted(v, key=str) for k, v in p.items()} for j, p in js.items()} for d, js in g.items()}
    want = {d: {j: {k: sorted(v, key=str) for k, v in p.items()} for j, p in js.items()} for d, js in want.items()}
    assert norm == want
