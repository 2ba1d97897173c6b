"""Rule-based quality filter with cross-document line frequency.

Two kinds of rules judge a document. Base rules look at the text alone: too few words, or too many
words inside repeated three-word windows. The cross-document rule finds lines that many different
documents of one host share, such as menus and licence notes, takes them out, and rejects documents
of which too little is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgraph.llm.columns import bound, saved, words

SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
#: Words at each end of a line that tell an edited line from a new one.
EDGE = 5
#: From so many words on, window hashes are compared in full.
LONG_TEXT = 100_000


def repeated_window_words(word_list: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more in the list.

    Window hashes are sorted with their positions. Equal neighbours give the positions of repeated
    windows, and the distances between those the number of words covered. Positions stand in the lowest
    bits of the hashes, which is fastest; in very long texts, where the bits left could be equal by
    accident, they stand beside them.
    """

    def repeated(windows: Column, same: Callable[[Column, Column], Column], place: Callable[[Column], Column]) -> Column:
        def equal(x: Column, other: Column) -> Column:
            return F.coalesce(same(x, other), F.lit(False))

        return bound(F.sort_array(windows), lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: equal(x, F.get(s, i + 1)) | equal(x, F.get(s, i - 1))), place)))

    def covered(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        bits = F.length(F.bin(F.size(hashes).cast("long")))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

        def window(i: Column) -> Column:
            return F.xxhash64(*[F.get(hashes, i + k) for k in range(width)])

        short = repeated(
            F.transform(starts, lambda _, i: F.call_function("shiftleft", window(i), bits).bitwiseOR(i.cast("long"))),
            lambda a, b: F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0,
            lambda x: x.bitwiseAND(mask),
        )
        long = repeated(
            F.transform(starts, lambda _, i: F.struct(window(i).alias("hash"), i.cast("long").alias("place"))),
            lambda a, b: a["hash"] == b["hash"],
            lambda x: x["place"],
        )
        steps = bound(
            F.when(F.size(hashes) < LONG_TEXT, short).otherwise(long),
            lambda p: F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(width)), F.lit(width)).cast("long")),
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return bound(F.transform(word_list, lambda w: F.xxhash64(w)), covered)


def base_measures(text: Column) -> Column:
    """A struct of the measures that the base rules use, for a text that may be null.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line) and ``n_repeat_words``.
    """
    known = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(known, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(known, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_window_words(w).alias("n_repeat_words"),
        ),
    )


def plain_line(line: Column) -> Column:
    """A line without regard to case and spacing; empty if it has no word."""
    return F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))


def _lines(docs: DataFrame, host: str) -> DataFrame:
    """Every distinct line of every distinct document, as hashes, with its words over all occurrences.

    Equal documents of a host are one, ``content``. ``opening`` and ``closing`` are the hashes of the line's
    first and last words.
    """
    plain = F.sort_array(F.filter(F.transform(F.split("text", "\n"), plain_line), lambda x: x != ""))

    def line(lines: Column) -> Column:
        return F.transform(
            lines,
            lambda x, i: F.struct(
                F.xxhash64(F.col(host), x).alias("line"),
                F.xxhash64(F.col(host), F.substring_index(x, " ", EDGE)).alias("opening"),
                F.xxhash64(F.col(host), F.substring_index(x, " ", -EDGE)).alias("closing"),
                (F.length(x) - F.length(F.replace(x, F.lit(" "))) + 1).alias("words"),
                F.coalesce(x != F.get(lines, i - 1), F.lit(True)).alias("first"),
            ),
        )

    each = docs.select(F.xxhash64(F.col(host), "text").alias("content"), F.explode(bound(plain, line)).alias("key")).select("content", "key.*")
    copies = F.count_if("first")
    return each.groupBy("content", "line").agg(F.max("opening").alias("opening"), F.max("closing").alias("closing"), (F.sum("words") / copies).cast("long").alias("words"))


def frequent_lines(docs: DataFrame, host: str = "source", min_documents: int = 5, min_new_words: int = 20) -> DataFrame:
    """Lines that at least ``min_documents`` distinct documents of a host share, by document.

    Returns ``content`` (hash of host and text), ``frequent`` (hashes of host and line) and
    ``frequent_words`` of each distinct document that holds such lines. The limit is a number and no
    share, so a menu does not pass because its host is large.

    Near copies share their own content too, which is no menu. So a line counts only through pages: documents
    with at least ``min_new_words`` words, and a tenth of all, in new lines. A line is new if fewer than
    ``min_documents`` documents share its opening and its closing words. An edited line of a near copy mostly
    keeps one of the two. The few copies that pass as pages nevertheless don't make their lines frequent, as
    a quarter of the documents that hold a line must be pages.
    """
    lines = saved(_lines(docs, host), "lines")

    def shared(found: DataFrame, key: str, name: str) -> DataFrame:
        return saved(found.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select(key), name)

    repeated = shared(lines, "line", "repeated-lines")
    holders = saved(lines.join(repeated, "line", "left_semi").select("content").distinct(), "holders")
    held = saved(lines.join(holders, "content", "left_semi"), "lines-of-holders")
    edges = held.select("content", "line", "words", F.explode(F.array_distinct(F.array("opening", "closing"))).alias("edge"))
    known = shared(edges.select("content", "edge").distinct(), "edge", "shared-edges").withColumn("known", F.lit(1))
    judged_lines = edges.join(known, "edge", "left").groupBy("content", "line").agg(F.max("words").alias("words"), F.max("known").alias("known"))
    new_words = F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("words"))), F.lit(0))
    is_page = (new_words >= min_new_words) & (10 * new_words >= F.sum("words"))
    pages = saved(judged_lines.groupBy("content").agg(is_page.alias("page")).where("page"), "pages")
    common = held.join(repeated, "line", "left_semi")
    counts = common.join(pages, "content", "left").groupBy("line").agg(F.count("*").alias("n"), F.count("page").alias("pages"))
    frequent = saved(counts.where((F.col("pages") >= min_documents) & (4 * F.col("pages") >= F.col("n"))).select("line"), "frequent-lines")
    by_document = common.join(frequent, "line", "left_semi").groupBy("content").agg(F.collect_list("line").alias("frequent"), F.sum("words").alias("frequent_words"))
    return saved(by_document, "frequent-lines-by-document")


def judged(docs: DataFrame, host: str = "source", min_documents: int = 5, min_left: float = 0.5, by_shuffle: bool = False) -> DataFrame:
    """Every document with its measures and verdict.

    Columns: ``doc`` (the row as a struct, so its columns can have any names), ``measures``,
    ``frequent`` (hashes of its frequent lines, or null), ``base_failed`` and ``kept``. A document is kept if it
    passes the base rules and at least ``min_left`` of its words are left without frequent lines. Null and
    empty texts fail the base rules. Repeated rows are judged alike; a null host counts as a host of its own.

    Texts are measured where they are read. Only the columns used afterwards are joined to the lines, which
    grow with the corpus; ``by_shuffle`` keeps the planner from sending them to every task.
    """
    frequent = frequent_lines(docs, host, min_documents)
    measured = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(host), "text").alias("content"), base_measures(F.col("text")).alias("measures"))
    n_words = F.col("measures.n_words")
    failed = (n_words < MIN_WORDS) | (F.col("measures.n_repeat_words") > MAX_REPEATED_SHARE * n_words)
    left = n_words - F.coalesce("frequent_words", F.lit(0))
    frequent = frequent.hint("merge") if by_shuffle else frequent
    return measured.join(frequent, "content", "left").select("doc", "measures", "frequent", failed.alias("base_failed"), (~failed & (left >= min_left * n_words)).alias("kept"))


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without rejected documents, and the others without frequent lines.

    All columns are kept; ``n_chars``, if there is one, follows the text.
    """
    verdict = F.struct("doc", "frequent", "kept")
    # A plain filter would be moved below the measures, which would then be taken once for each use.
    kept = judged(docs, host, by_shuffle=True).select(F.explode_outer(F.filter(F.array(verdict), lambda v: v["kept"])).alias("row")).where("row is not null")
    text = F.col("row.doc.text")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("row.frequent", F.xxhash64(F.col(f"row.doc.{host}"), plain_line(line)))), "\n")
    changed = kept.select("row", F.when(F.col("row.frequent").isNull(), text).otherwise(left).alias("left_text"))
    new = {"text": F.col("left_text"), "n_chars": F.length("left_text")}
    return changed.select(*[(new[c].cast(t) if c in new else F.col(f"row.doc.`{c}`")).alias(c) for c, t in docs.dtypes])
