"""Mixing sources to target weights.

Every source gets a budget of words, and documents are chosen by a hash of their own, so a rerun
chooses alike and no document needs to know the others. The hash below which a source's documents
fill its budget is found without sorting: words are summed by the hash's first bits, the bucket in
which the budget ends is summed again by the next bits, and so on. The mix is then a plain filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgraph.llm.columns import n_words, saved

WEIGHTS = (5, 2, 1)
BITS_PER_LEVEL = 12
LEVELS = 4


def document_hash() -> Column:
    """The hash by which a document is chosen; equal rows are chosen together."""
    return F.xxhash64("doc_id", "text")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = 1.5, max_repeats: float = 2) -> DataFrame:
    """Budgets of sources: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take the weights in turn and share ``total_share`` of
    all words. No target exceeds ``max_repeats`` times its source; what is above goes to the others
    by weight. Sources sorted by limit per weight reach theirs in that order, so running sums give
    the level at which the rest is shared.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = per_source.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place)).withColumn("most", max_repeats * F.col("source_size"))
    # One row per source in these windows.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    full_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (total_share * F.sum("source_size").over(every) - full_before) / weight_left
    levelled = weighed.withColumn("level", level).withColumn("level", F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level")))
    shared = levelled.withColumn("level", F.min_by("level", F.when(F.col("level").isNotNull(), F.col("most") / F.col("weight"))).over(every))
    return shared.select(
        "source", "source_size", F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("most").cast("double"))).alias("target")
    )


def _digits(level: int) -> Column:
    """The hash's first bits as a non-negative number, ``level`` levels deep."""
    return F.shiftrightunsigned("hash", 64 - BITS_PER_LEVEL * level)


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """What each source's budget allows: ``of_source``, its sizes, ``copies`` and ``below``.

    Every document is taken ``copies`` times, and once more if the first bits of its hash are less
    than ``below``. ``sizes`` has ``source``, ``hash`` and ``size`` of each document.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    now = saved(
        targets.select(F.col("source").alias("of_source"), "source_size", "target", whole.cast("int").alias("copies"), F.lit(0).cast("long").alias("bucket"))
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")),
        "budgets",
    )
    for level in range(1, LEVELS + 1):
        inside = sizes.join(now, F.col("source").eqNullSafe(F.col("of_source")) & (_digits(level - 1) == F.col("bucket") if level > 1 else F.lit(True)))
        sums = inside.groupBy("of_source", _digits(level).alias("next")).agg(F.sum("size").alias("words"))
        until = Window.partitionBy("of_source").orderBy("next").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ends = (
            sums.withColumn("until", F.sum("words").over(until))
            .join(now.select(F.col("of_source").alias("s"), "rest"), F.col("of_source").eqNullSafe(F.col("s")))
            .where("until > rest")
            .groupBy("of_source")
            .agg(F.min(F.struct("next", (F.col("until") - F.col("words")).alias("used"), "words")).alias("end"))
        )
        # A budget that no bucket exceeds takes all of them: the bucket behind the last one.
        behind = F.shiftleft(F.col("bucket") + 1, BITS_PER_LEVEL) if level > 1 else F.lit(1 << BITS_PER_LEVEL).cast("long")
        now = saved(
            now.join(ends.withColumnRenamed("of_source", "s"), F.col("of_source").eqNullSafe(F.col("s")), "left").select(
                "of_source", "source_size", "target", "copies",
                F.coalesce("end.next", behind).alias("bucket"),
                (F.col("rest") - F.coalesce("end.used", F.lit(0))).alias("rest"),
                F.coalesce("end.words", F.lit(0)).alias("words"),
            ),
            "budgets",
        )
    # The last bucket, mostly one document, is taken if that comes nearer to the budget.
    nearer = (F.col("words") > 0) & (2 * F.col("rest") > F.col("words"))
    partly = F.col("target") > F.col("copies") * F.col("source_size")
    below = F.when(partly, F.col("bucket") + nearer.cast("long")).otherwise(0)
    return saved(now.select("of_source", "source_size", "target", "copies", below.alias("below")), "thresholds")


def mix_plan(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns ``doc_id``, ``source``, ``size`` in
    words, ``source_size``, ``target`` and ``times``. Null texts have size 0; rows that are equal in
    id and text are taken alike; an empty table gives no rows.
    """
    sizes = saved(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), document_hash().alias("hash")), "sizes")
    limits = thresholds(sizes, source_targets(sizes))
    return sizes.join(limits, F.col("source").eqNullSafe(F.col("of_source"))).select("doc_id", "source", "size", "source_size", "target", _times())


def _times() -> Column:
    return (F.col("copies") + (_digits(LEVELS) < F.col("below")).cast("int")).alias("times")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated or left out as :func:`mix_plan` says."""
    sizes = saved(docs.select("source", n_words(F.col("text")).alias("size"), document_hash().alias("hash")), "sizes")
    limits = thresholds(sizes, source_targets(sizes))
    rows = docs.select(F.struct("*").alias("doc"), document_hash().alias("hash"))
    taken = rows.join(limits, F.col("doc.source").eqNullSafe(F.col("of_source"))).select("doc", _times()).where("times > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")
