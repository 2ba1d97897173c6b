"""Which export records describe the same study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgraph.functions.dates import trimmed
from termgraph.functions.text import title_key
from termgraph.operators.components import connected_components
from termgraph.operators.match import POSITION
from termgraph.plans.mentions import raw_exports
from termgraph.session import scratch_path
from termgraph.sources.stage import load_stage, save_stage


def group_studies(records: DataFrame) -> DataFrame:
    """One row per record with the first record of its study and the study's size.

    Records of one kind are linked by equal ids, records of any kind by equal title keys. All that
    share an id or a title are linked to the first of them only, so a frequent title gives one link
    per record. ``records`` has the position columns, ``id`` and ``title``.
    """
    record = F.struct(*POSITION)
    known_id = F.when(trimmed(F.col("id")) != "", F.struct("kind", F.col("id").alias("value")))
    known_title = F.when(title_key(F.col("title")) != "", F.struct(F.lit("").alias("kind"), title_key(F.col("title")).alias("value")))
    keyed = records.select(record.alias("a"), F.explode(F.array(known_id, known_title)).alias("key")).where("key is not null")
    first = keyed.groupBy("key").agg(F.min("a").alias("b"))
    roots = connected_components(keyed.join(first, "key").select("a", "b"))
    rooted = records.select(record.alias("node")).join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("study"))
    sizes = rooted.groupBy("study").agg(F.count("*").alias("n_records"))
    return rooted.join(sizes, "study").select(
        "node.*", F.col("study.kind").alias("study_kind"), F.col("study.source_file").alias("study_file"), F.col("study.line_no").alias("study_line"), "n_records"
    )


def study_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Studies among the records of both exports, copies of a record counting once."""
    path = scratch_path(spark, "study_records")
    save_stage(raw_exports(spark, folder).select(*POSITION, "id", "title").dropDuplicates(POSITION), path)
    return group_studies(load_stage(spark, path))
