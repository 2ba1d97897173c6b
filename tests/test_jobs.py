import collections
import datetime as dt

from pyspark.sql import functions as F

from termgraph.operators import match, validate
from termgraph.plans.tables import backfill_mentions
from termgraph.plans.validation import quarantine_publications
from termgraph.sources.stage import roundtrip_stage
from termgraph.sources.tables import PUBMED_SCHEMA, publications

from . import fixture_rows as fx


def test_stage_roundtrip_keeps_rows_and_types(spark, tmp_dir):
    # Made-up export rows for the test.
    ts = dt.datetime(2021, 3, 4, 5, 6, 7, 123456, tzinfo=dt.timezone.utc)
    rows = [("1", "line one\nline two ™", None, "", "f", 1, ts), ("1", "line one\nline two ™", None, "", "f", 1, ts), (None, "é", "2020-01-01", "J", "f", 2, ts)]
    df = spark.createDataFrame(rows, PUBMED_SCHEMA)
    for fmt, codec in (("parquet", "zstd"), ("parquet", "snappy"), ("orc", "zlib")):
        path = f"{tmp_dir}/{fmt}-{codec}"
        roundtrip_stage(spark, df, path, fmt, codec)
        back = roundtrip_stage(spark, df, path, fmt, codec)
        assert back.schema == df.schema
        assert collections.Counter(tuple(r) for r in back.collect()) == collections.Counter(tuple(r) for r in df.collect())


def test_backfill_appends_new_terms_once(spark, tmp_dir):
    drugs, trials, pubmed = fx.frames(spark)
    pubs = publications(trials, pubmed)
    added = F.coalesce(F.col("atccode").startswith("A"), F.lit(False))
    match.mention_join(drugs.where(~added), pubs).write.parquet(f"{tmp_dir}/m")
    backfill_mentions(spark, drugs.where(added), pubs, f"{tmp_dir}/m", f"{tmp_dir}/new1")
    again = backfill_mentions(spark, drugs.where(added), pubs, f"{tmp_dir}/m", f"{tmp_dir}/new2")
    assert again.count() == 0
    table = spark.read.parquet(f"{tmp_dir}/m").select(*match.MENTION_COLUMNS)
    assert collections.Counter(tuple(r) for r in table.collect()) == collections.Counter(fx.mentions())


def test_quarantine_and_accepted_rows_cover_the_input(spark, tmp_dir):
    _, trials, pubmed = fx.frames(spark)
    raw = trials.withColumnRenamed("scientific_title", "title").select(F.lit("trial").alias("kind"), "*").unionByName(
        pubmed.select(F.lit("pubmed").alias("kind"), "*")
    )
    q = quarantine_publications(spark, raw, f"{tmp_dir}/ok", f"{tmp_dir}/q")
    accepted = spark.read.parquet(f"{tmp_dir}/ok")
    assert accepted.count() + q.count() == raw.count()
    reasons = {(r.kind, r.source_file, r.line_no): list(r.reasons) for r in q.collect()}
    assert reasons[("trial", "trials/b.csv", 1)] == ["missing_id", "missing_title", "missing_date"]
    assert reasons[("trial", "trials/a.csv", 4)] == ["missing_journal"]
    assert reasons[("pubmed", "pubmed/a.csv", 9)] == ["missing_date"]
    assert ("pubmed", "pubmed/b.csv", 1) not in reasons
    bad = spark.createDataFrame([("trial", "x", "t", "31/02/2021", "J", "f", 1)], "kind string, id string, title string, date string, journal string, source_file string, line_no long")
    assert [list(r.reasons) for r in validate.split_publications(bad)[1].collect()] == [["bad_date"]]


def test_case_variants_ignore_all_white_space(spark):
    df = spark.createDataFrame([("A", "X"), ("B", "x\t")], "atccode string, drug string")
    got = {r.drug: r.problems for r in validate.validate_drugs(df).collect()}
    assert "case_variant" in got["X"] and "case_variant" in got["x\t"]
