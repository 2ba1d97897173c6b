import collections

from pyspark.sql import functions as F

from termgraph.operators import match, records, sales
from termgraph.sources.tables import publications
from termgraph.streaming import mentions as stream_jobs
from termgraph.streaming import sales as stream_sales

from . import fixture_rows as fx
from .test_sales import _lines


def _arrive(df, path, cond):
    df.where(cond).repartition(2).write.mode("append").parquet(path)


def test_incremental_mentions_and_edges_survive_restarts(spark, tmp_dir):
    drugs, trials, pubmed = fx.frames(spark)
    t_dir, p_dir = f"{tmp_dir}/in/trials", f"{tmp_dir}/in/pubmed"
    first = F.col("source_file").endswith("a.csv")
    for cond in (first, ~first):
        _arrive(trials, t_dir, cond)
        _arrive(pubmed, p_dir, cond)
        stream_jobs.stream_mentions(spark, drugs, t_dir, p_dir, f"{tmp_dir}/m", f"{tmp_dir}/mck", 1)
        stream_jobs.stream_edge_counts(spark, drugs, t_dir, p_dir, f"{tmp_dir}/e", f"{tmp_dir}/eck", 1, snapshot_every=2)
    stream_jobs.stream_mentions(spark, drugs, t_dir, p_dir, f"{tmp_dir}/m", f"{tmp_dir}/mck", 1)
    got = collections.Counter(tuple(r) for r in spark.read.parquet(f"{tmp_dir}/m").select(*match.MENTION_COLUMNS).collect())
    assert got == collections.Counter(fx.mentions())
    batch = records.edge_counts(match.mention_join(drugs, publications(trials, pubmed)))
    edges = stream_jobs.edge_count_table(spark, f"{tmp_dir}/e")
    assert {tuple(r) for r in edges.collect()} == {tuple(r) for r in batch.collect()}


def test_large_dictionaries_work_in_streams(spark, tmp_dir, monkeypatch):
    drugs, trials, pubmed = fx.frames(spark)
    trials.write.parquet(f"{tmp_dir}/t")
    pubmed.write.parquet(f"{tmp_dir}/p")
    join = match.mention_join
    monkeypatch.setattr(match, "mention_join", lambda d, p: join(d, p, max_broadcast_terms=5))
    stream_jobs.stream_edge_counts(spark, drugs, f"{tmp_dir}/t", f"{tmp_dir}/p", f"{tmp_dir}/e", f"{tmp_dir}/eck")
    batch = records.edge_counts(join(drugs, publications(trials, pubmed)))
    assert {tuple(r) for r in stream_jobs.edge_count_table(spark, f"{tmp_dir}/e").collect()} == {tuple(r) for r in batch.collect()}


def test_streaming_daily_sales_equals_batch(spark, tmp_dir):
    lines = _lines(spark)
    for cond in (F.col("recorded_at") < F.lit("2019-06-02"), F.col("recorded_at") >= F.lit("2019-06-02")):
        lines.where(cond).write.mode("append").parquet(f"{tmp_dir}/in")
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_dir}/in")
        stream_sales.stream_daily_sales(spark, stream, f"{tmp_dir}/totals", f"{tmp_dir}/ck", snapshot_every=3)
    import os

    assert os.path.isdir(f"{tmp_dir}/totals/snapshots")
    got = [tuple(r) for r in stream_sales.daily_sales_table(spark, f"{tmp_dir}/totals").collect()]
    assert got == [tuple(r) for r in sales.daily_sales(lines).collect()]
