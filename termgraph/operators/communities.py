"""Groups of journals and drugs that are linked more often than their sizes explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgraph.session import scratch_path
from termgraph.sources.stage import roundtrip_stage


def communities(edges: DataFrame, least_gain: float = 0.003) -> DataFrame:
    """Split a graph of drugs and journals by modularity: ``kind``, ``name``, ``community``.

    ``edges`` has ``drug``, ``journal`` and a positive ``weight``, each pair once. Modularity is the share of
    weight inside communities, less the share expected if every node spread its weight over the other
    side by size alone. A community is named after its first journal.

    Journals start alone. Drugs only neighbour journals, so all drugs can move to their best community at
    once, then all journals: no move spoils another's gain, and modularity only rises. When it stalls,
    communities that are each other's best partner merge, which moves of single nodes can't do. The work ends
    when merging doesn't raise modularity by ``least_gain`` either, which bounds the number of rounds.
    Candidates come from edges, never from all pairs, and are summed before they are shuffled.
    """
    spark = edges.sparkSession
    base = scratch_path(spark, "communities")
    steps = iter(range(1 << 30))
    saved = lambda df: roundtrip_stage(spark, df, f"{base}/{next(steps)}")

    edges = saved(edges.select("drug", "journal", F.col("weight").cast("long").alias("weight")))
    total = edges.agg(F.sum("weight")).first()[0]
    if not total:
        return spark.createDataFrame([], "kind string, name string, community string")
    sizes = {side: saved(edges.groupBy(side).agg(F.sum("weight").alias("size"))) for side in ("drug", "journal")}

    def held(members: DataFrame, side: str) -> DataFrame:
        return members.join(sizes[side], side).groupBy("community").agg(F.sum("size").alias("held"))

    def moved(members: DataFrame, side: str, other: str) -> DataFrame:
        """Each node of ``other`` in its best community, given the ``members`` on its other ``side``."""
        near = edges.join(members, side).groupBy(other, "community").agg(F.sum("weight").alias("near"))
        near = near.join(held(members, side), "community").join(sizes[other], other)
        gain = (F.col("near") - F.col("size") * F.col("held") / total) / total
        best = F.max(F.struct(gain.alias("gain"), "community")).alias("best")
        return saved(near.groupBy(other).agg(best).select(other, "best.community", "best.gain"))

    def merges(journals: DataFrame, drugs: DataFrame) -> DataFrame:
        """Communities to rename, ``community`` to ``into``: those that are each other's best partner."""
        held_by = held(journals, "journal").withColumnRenamed("held", "j").join(held(drugs, "drug").withColumnRenamed("held", "d"), "community", "full").na.fill(0)
        ends = edges.join(journals.select("journal", F.col("community").alias("a")), "journal").join(drugs.select("drug", F.col("community").alias("b")), "drug")
        pairs = ends.where("a <> b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("weight").alias("between"))
        for end in ("a", "b"):
            pairs = pairs.join(held_by.select(F.col("community").alias(end), F.col("j").alias(f"j{end}"), F.col("d").alias(f"d{end}")), end)
        gain = F.col("between") - (F.col("ja") * F.col("db") + F.col("jb") * F.col("da")) / total
        gaining = pairs.select(F.struct(gain.alias("gain"), "a", "b").alias("pair")).where("pair.gain > 0")
        best = gaining.select("pair", F.explode(F.array("pair.a", "pair.b")).alias("end")).groupBy("end").agg(F.max("pair").alias("pair"))
        return saved(best.groupBy("pair").count().where("count = 2").select(F.col("pair.b").alias("community"), F.col("pair.a").alias("into")))

    journals = sizes["journal"].select("journal", F.col("journal").alias("community"))
    reached, stalled = -1.0, False
    while True:
        drugs = moved(journals, "journal", "drug")
        modularity = drugs.agg(F.sum("gain")).first()[0]
        rose, reached = modularity >= reached + least_gain, modularity
        if rose:
            stalled = False
            journals = moved(drugs, "drug", "journal").select("journal", "community")
            continue
        if stalled:
            break
        renamed, stalled = merges(journals, drugs), True
        journals = saved(journals.join(renamed, "community", "left").select("journal", F.coalesce("into", "community").alias("community")))
    names = journals.groupBy("community").agg(F.min("journal").alias("first"))
    named = [df.join(names, "community").select(F.lit(kind).alias("kind"), F.col(kind).alias("name"), F.col("first").alias("community")) for df, kind in ((drugs, "drug"), (journals, "journal"))]
    return named[0].unionByName(named[1])
