import os
import tempfile
from types import SimpleNamespace

import pytest

from termgraph.__main__ import main
from termgraph.plans import mentions
from termgraph.session import shared_dir
from termgraph.streaming.mentions import stream_mentions
from .test_sales import _lines, _products


def test_sales_job(spark, tmp_dir):
    _lines(spark).write.parquet(f"{tmp_dir}/lines")
    _products(spark).write.parquet(f"{tmp_dir}/products")
    args = ["sales", "--lines", f"{tmp_dir}/lines", "--products", f"{tmp_dir}/products"]
    assert main([*args, "--report", "daily", "--out", f"{tmp_dir}/daily"]) == 0
    assert main([*args, "--report", "clients", "--out", f"{tmp_dir}/clients"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/daily").count() == 6
    assert spark.read.parquet(f"{tmp_dir}/clients").count() == 5
    assert os.path.isdir(f"{tmp_dir}/clients")


def test_unknown_job_prints_usage(capsys):
    assert main(["nope"]) == 2
    assert "Jobs:" in capsys.readouterr().out


def _stream_mentions(spark, folder):
    table = tempfile.mkdtemp(prefix="termgraph-test-")
    drugs = spark.read.parquet(f"{folder}/drugs.parquet")
    stream_mentions(spark, drugs, f"{folder}/clinical_trials.parquet", f"{folder}/pubmed_articles.parquet", f"{table}/m", f"{table}/ck")
    return spark.read.parquet(f"{table}/m")


def test_staged_mentions_from_csv(spark, tmp_dir):
    # Made-up export of one row.
    os.makedirs(f"{tmp_dir}/t")
    with open(f"{tmp_dir}/t/a.csv", "w", encoding="utf-8") as f:
        f.write("id,scientific_title,date,journal\nN1,Alpha tea,2021-02-03,J\n")
    spark.createDataFrame([("A1", "ALPHA")], "atccode string, drug string").write.parquet(f"{tmp_dir}/d")
    assert main(["staged", "drugs", "--drugs", f"{tmp_dir}/d", "--stage", f"{tmp_dir}/s"]) == 0
    assert main(["staged", "mentions", "--kind", "trial", "--export", f"{tmp_dir}/t", "--format", "csv", "--stage", f"{tmp_dir}/s"]) == 0
    row = spark.read.parquet(f"{tmp_dir}/s/trial").first()
    assert (row.drug, row.journal, row.records[0].title) == ("ALPHA", "J", "Alpha tea")


def test_clusters_need_a_shared_folder():
    conf = SimpleNamespace(get=lambda *_: None)
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://head:7077")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf=conf, sparkContext=context))
