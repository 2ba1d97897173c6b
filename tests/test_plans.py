"""Physical-plan checks: what runs in Python, what is broadcast, and how often data is shuffled."""

from termgraph.operators import match, records, sales
from termgraph.plans import mentions
from termgraph.sources.tables import publications, spread

from . import fixture_rows as fx
from .test_sales import _lines, _products


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def _inputs(spark):
    drugs, trials, pubmed = fx.frames(spark)
    return drugs, publications(trials, pubmed)


def test_no_python_outside_the_user_code_join(spark, capsys):
    drugs, pubs = _inputs(spark)
    plans = [
        _plan(records.link_graph_from_mentions(match.mention_join(drugs, pubs)), capsys),
        _plan(match.mention_join(drugs, pubs, max_broadcast_terms=0), capsys),
        _plan(sales.client_category_sales(_lines(spark), _products(spark)), capsys),
    ]
    for p in plans:
        assert "Python" not in p and "ArrowEval" not in p and "MapInPandas" not in p
    udf = match.where_udf(match.mention_join(drugs, pubs), match.dated_mention_predicate())
    assert "MapInPandas" in _plan(udf, capsys)


def test_shuffle_form_broadcasts_only_distinct_keys(spark, capsys):
    drugs, pubs = _inputs(spark)
    p = _plan(match.mention_join(drugs, pubs, max_broadcast_terms=0), capsys)
    assert p.count("BroadcastExchange") == 1
    assert "LeftSemi" in p
    no_keys = _plan(match.mention_join(drugs, pubs, max_broadcast_terms=0, max_broadcast_keys=0), capsys)
    assert "LeftSemi" not in no_keys


def test_graph_shuffles_once_per_grouping_level(spark, capsys):
    drugs, pubs = _inputs(spark)
    p = _plan(records.link_graph_from_mentions(match.mention_join(drugs, pubs)), capsys)
    after_match = p.split("BroadcastHashJoin")[0]
    assert after_match.count("Exchange hashpartitioning(drug") == 2
    assert "rangepartitioning" not in p  # it would evaluate every edge twice


def test_client_reports_group_once(spark, capsys):
    p = _plan(sales.client_category_sales(_lines(spark), _products(spark)), capsys)
    assert p.count("Aggregate") == 2  # partial and final


def test_dated_mentions_form_no_other_pairs(spark, data_dir, capsys):
    for job in (mentions.dated_mentions, mentions.dated_mentions_udf):
        p = _plan(job(spark, f"{data_dir}/sf0.001"), capsys)
        assert "NestedLoop" not in p and "Cartesian" not in p


def test_planning_the_mention_join_only_checks_the_dictionary(spark):
    drugs, pubs = _inputs(spark)
    seen = spark.sparkContext.accumulator(0)
    watched = pubs.mapInPandas(lambda batches: (b for b in batches if seen.add(len(b)) is None), pubs.schema)
    match.mention_join(drugs, watched.repartition(3))
    assert seen.value == 0


def test_spread_leaves_partitioned_inputs_alone(spark):
    many = spark.range(1000).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(many) is many
    one = spark.range(10).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
