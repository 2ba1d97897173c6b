"""Publications by drug class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgraph.operators.match import POSITION
from termgraph.sources.tables import PUBMED, TRIAL

#: Codes of a substance (A01BC23) or of a subgroup (A01BC), and the length of each level's code.
CLASS_CODE = r"\A[A-Z][0-9]{2}[A-Z]{2}([0-9]{2})?\z"
LEVELS = (1, 3, 4, 5, 7)


def drug_classes(drugs: DataFrame) -> DataFrame:
    """Distinct ``drug`` and ``class_code`` for every level of the codes of the dictionary's terms."""
    listed = drugs.where((F.col("drug") != "") & F.col("atccode").rlike(CLASS_CODE))
    codes = F.array(*[F.when(F.length("atccode") >= n, F.substring("atccode", 1, n)) for n in LEVELS])
    return listed.select("drug", F.explode(F.array_compact(codes)).alias("class_code")).distinct()


def class_mentions(classes: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per class: its terms, those mentioned, and the publications of each kind that mention any of them.

    ``mentions`` has ``drug`` and the position columns; repeated rows change nothing. Each publication is
    first reduced to its distinct classes, so that the few top classes are counted before the shuffle.
    """
    by_drug = classes.groupBy("drug").agg(F.collect_list("class_code").alias("codes"))
    held = mentions.join(by_drug, "drug").groupBy(*POSITION).agg(F.array_distinct(F.flatten(F.collect_set("codes"))).alias("codes"))
    each = held.select("kind", F.explode("codes").alias("class_code"))
    counts = each.groupBy("class_code").agg(*[F.count_if(F.col("kind") == kind).alias(name) for kind, name in ((TRIAL, "n_trials"), (PUBMED, "n_articles"))])
    found = classes.join(mentions.select("drug").distinct().withColumn("mentioned", F.lit(True)), "drug", "left")
    drugs = found.groupBy("class_code").agg(F.count("*").alias("n_drugs"), F.count("mentioned").alias("n_mentioned"))
    level = F.element_at(F.create_map(*[F.lit(x) for i, n in enumerate(LEVELS) for x in (n, i + 1)]), F.length("class_code"))
    known = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_trials", "n_articles")]
    return drugs.join(counts, "class_code", "left").select(level.alias("level"), "class_code", "n_drugs", "n_mentioned", *known)
