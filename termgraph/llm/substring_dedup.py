"""Removing passages that repeat across a corpus, by prefix-partitioned suffix trees.

Every word starts a suffix, and a passage that occurs twice is the common beginning of two
suffixes, that is, an inner node of the corpus's suffix tree. The tree is never built whole.
Suffixes are split by their first words into groups that fit in a task's memory, with as many words
as it takes: a rare first word is a prefix of its own, a frequent one is extended by the second and
the third word, and one that is frequent even then by all words of the shortest passage worth
removing. Below its prefixes, a group's subtree is needed only down to the length of such a passage.
A path to that depth is held as a fingerprint of its words, so suffixes with equal fingerprints are
the leaves below one deep inner node. All but the earliest begin a repeat, and repeats that overlap
in a document add up to maximal ones.

Fingerprints have 56 bits and are compared within a group only, so the chance that a document loses
words by an accidental match stays at about one in 10^10 per suffix, however large the corpus is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Suffixes in a group, which take about 100 MB while they are sorted.
SUFFIXES_PER_GROUP = 1_000_000
#: Words that a task looks at before it hands on their suffixes.
WORDS_AT_ONCE = 1_000_000
#: A prefix has up to three words, each in one of 64 classes.
CLASS_BITS, PREFIX_WORDS = 6, 3
PREFIXES = 1 << (CLASS_BITS * PREFIX_WORDS)

_SPACES = re.compile(r"([\x20\x09-\x0D]+)")
_FACTOR = 0x9E3779B97F4A7C15
NO_ID = np.iinfo(np.int64).min


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word of all texts, and the number of words in each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    split = pa.concat_arrays(split.chunks) if isinstance(split, pa.ChunkedArray) else split
    flat, ends = split.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
    named = flat.dictionary_encode()
    codes = np.array([xxhash.xxh64_intdigest(w) for w in named.dictionary.cast(pa.binary()).to_pylist()], dtype=np.uint64)
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate([[0], np.cumsum(filled)])
    return codes[named.indices.to_numpy(zero_copy_only=False)[filled]] if len(codes) else codes, np.diff(before[ends.astype(np.int64)])


def path_fingerprints(codes: np.ndarray, words: int) -> np.ndarray:
    """Fingerprint of the ``words`` words from each position on, except the last positions.

    Fingerprints of twice the length come from two neighbours, so this takes few passes.
    """
    if len(codes) < words:
        return np.empty(0, dtype=np.uint64)

    def power(n: int) -> np.uint64:
        return np.uint64(pow(_FACTOR, n, 1 << 64))

    done, out, part, size = 0, None, codes, 1
    while True:
        if words & size:
            rest = part[done : len(part)] if done else part
            out = part if out is None else out[: len(rest)] * power(size) + rest[: len(out)]
            done += size
        if done == words:
            break
        part = part[:-size] * power(size) + part[size:]
        size *= 2
    out = out[: len(codes) - words + 1]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(_FACTOR)
    return out ^ (out >> np.uint64(29))


def _suffixes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start, fingerprint and prefix of each suffix that is at least ``words`` long."""
    codes, counts = word_codes(texts)
    paths = path_fingerprints(codes, words)
    row = np.repeat(np.arange(len(counts)), counts)[: len(paths)]
    start = np.arange(len(paths)) - (np.cumsum(counts) - counts)[row]
    whole = start <= counts[row] - words
    prefix = np.zeros(len(paths), dtype=np.int64)
    for i in range(min(PREFIX_WORDS, words)):
        prefix = prefix << CLASS_BITS | (codes[i : i + len(paths)] >> np.uint64(64 - CLASS_BITS)).astype(np.int64)
    return row[whole], start[whole], paths[whole], prefix[whole]


def prefix_groups(docs: DataFrame, words: int, per_group: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Split all suffixes by variable-length prefixes: the first group of each longest prefix.

    Suffixes are counted over the whole corpus. Prefixes are taken in order while their group has
    room; one that is too frequent for a group is extended by a word first. Three words that are
    still too frequent get several groups, among which whole paths are dealt out. Returns the number
    of groups that each prefix has, and that of all groups, as well.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PREFIXES, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_suffixes(batch.column(0), words)[3], minlength=PREFIXES)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["prefix", "n"])

    # At most PREFIXES rows, whatever the size of the corpus.
    counted = docs.select("text").mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n")).toPandas()
    sizes = np.zeros(PREFIXES, dtype=np.int64)
    sizes[counted["prefix"]] = counted["n"]
    group, shares = np.zeros(PREFIXES, dtype=np.int32), np.ones(PREFIXES, dtype=np.int32)
    current, room = 0, per_group

    def assign(first: int, width: int) -> None:
        nonlocal current, room
        size = int(sizes[first : first + width].sum())
        if size > per_group and width > 1:
            for child in range(first, first + width, width >> CLASS_BITS):
                assign(child, width >> CLASS_BITS)
            return
        if size > room and room < per_group:
            current, room = current + 1, per_group
        group[first : first + width] = current
        if size > per_group:
            shares[first] = -(-size // per_group)
            current += int(shares[first]) - 1
        room -= size

    for first in range(0, PREFIXES, PREFIXES >> CLASS_BITS):
        assign(first, PREFIXES >> CLASS_BITS)
    return group, shares, current + 1


def _pack(values: np.ndarray) -> bytes:
    """Differences between neighbours, compressed; they are small, as values come in order."""
    return pa.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), "zstd", asbytes=True)


def _unpack(blobs: pa.ChunkedArray, sizes: list[int], kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.concatenate([np.cumsum(np.frombuffer(pa.decompress(b.as_buffer(), n * width, "zstd"), dtype=kind), dtype=kind) for b, n in zip(blobs, sizes)])


_PARTS = "key int, n int, ids binary, starts binary, paths binary"
_PARTS_ARROW = pa.schema([("key", pa.int32()), ("n", pa.int32()), ("ids", pa.binary()), ("starts", pa.binary()), ("paths", pa.binary())])


def _parts(key: np.ndarray, ids: np.ndarray, starts: np.ndarray, paths: np.ndarray, width: int) -> Iterator[tuple]:
    """Suffixes by key, in their order, with ``width`` bytes of each fingerprint."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    edges = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]]) if len(key) else [0]
    for a, b in zip(edges, edges[1:]):
        own = order[a:b]
        path = paths[own].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
        yield int(key[a]), int(b - a), _pack(ids[own]), _pack(starts[own].astype(np.int32)), path


def _read_parts(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = table["n"].to_pylist()
    paths = np.zeros((sum(sizes), 8), dtype=np.uint8)
    paths[:, :width] = np.frombuffer(b"".join(table["paths"].to_pylist()), dtype=np.uint8).reshape(-1, width)
    return _unpack(table["ids"], sizes, np.int64), _unpack(table["starts"], sizes, np.int32), paths.view("<u8").ravel()


def _table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, _PARTS_ARROW)], schema=_PARTS_ARROW)


def _later_leaves(paths: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Suffixes that share a deep inner node with one that starts earlier, as a mask."""
    order = np.argsort(paths)
    same = paths[order[1:]] == paths[order[:-1]]
    inner = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    inner = inner[np.lexsort((starts[inner], ids[inner], paths[inner]))]
    first = np.concatenate([[True], paths[inner[1:]] != paths[inner[:-1]]])[: len(inner)]
    node = inner[first][np.cumsum(first) - 1]
    later = np.zeros(len(paths), dtype=bool)
    later[inner] = (ids[inner] != ids[node]) | (starts[inner] != starts[node])
    return later


#: Bytes of a fingerprint that groups compare, and that tell rows with the same id apart.
PATH_BYTES, CHECK_BYTES = 7, 2


def repeats(docs: DataFrame, words: int, per_group: int = SUFFIXES_PER_GROUP) -> tuple[DataFrame, int]:
    """Where repeats start, packed by block of documents, and the number of blocks.

    Suffixes that a task finds to be repeats among its own documents are settled there, so a passage
    that very many documents share reaches its group at most once per task.
    """
    group, shares, groups = prefix_groups(docs, words, per_group)
    shared = docs.sparkSession.sparkContext.broadcast((group, shares))  # two numbers for each of PREFIXES

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def dealt() -> list[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            ids = pc.fill_null(table["doc_id"], NO_ID).to_numpy()
            order = np.argsort(ids, kind="stable")
            row, starts, paths, prefix = _suffixes(table["text"].take(pa.array(order)), words)
            ids = ids[order][row]
            settled = _later_leaves(paths, ids, starts)
            first, among = (numbers[prefix] for numbers in shared.value)
            key = np.where(settled, -1 - block_of(ids, groups), first + (paths % among.astype(np.uint64)).astype(np.int64))
            rows = [*_parts(key[~settled], ids[~settled], starts[~settled], paths[~settled], PATH_BYTES)]
            rows += _parts(key[settled], ids[settled], starts[settled], paths[settled], CHECK_BYTES)
            held.clear()
            return _table(rows).to_batches()

        for batch in batches:
            for at in range(0, len(batch), 500):
                held.append(batch.slice(at, 500))
                size += held[-1].column("text").nbytes // 6
                if size > WORDS_AT_ONCE:
                    yield from dealt()
                    size = 0
        if held:
            yield from dealt()

    def subtree(part: pa.Table) -> pa.Table:
        key = part["key"][0].as_py()
        if key < 0:  # settled before
            return part
        ids, starts, paths = _read_parts(part, PATH_BYTES)
        later = np.flatnonzero(_later_leaves(paths, ids, starts))
        later = later[np.lexsort((starts[later], ids[later]))]
        return _table([*_parts(-1 - block_of(ids[later], groups), ids[later], starts[later], paths[later], CHECK_BYTES)])

    suffixes = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(split, _PARTS)
    return suffixes.groupBy("key").applyInArrow(subtree, _PARTS), groups


def block_of(ids: np.ndarray, blocks: int) -> np.ndarray:
    """The block of documents that an id belongs to."""
    mixed = ids.view(np.uint64) * np.uint64(_FACTOR)
    return ((mixed >> np.uint64(33)) % np.uint64(blocks)).astype(np.int64)


def remove_words(text: str, removed: np.ndarray) -> str:
    """``text`` without the words that ``removed`` marks and the white space behind them."""
    parts = _SPACES.split(text)  # words at even places, with an empty one if white space leads
    lead = "" if parts[0] else "".join(parts[:2])
    parts = parts if parts[0] else parts[2:]
    return lead + "".join(w + s for w, s, gone in zip(parts[::2], [*parts[1::2], ""], removed) if not gone)


def remove_repeats(docs: DataFrame, words: int = 20, per_group: int = SUFFIXES_PER_GROUP) -> DataFrame:
    """Remove each word that lies in a passage of ``words`` words which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same document. Passages
    are judged on the input, so one occurrence of each stays. ``docs`` needs ``doc_id`` and
    ``text``. Returns ``doc`` (the row as a struct, with the remaining text), ``n_words`` and
    ``n_removed`` for every row. Null texts stay null; texts of fewer words stay as they are; rows
    that repeat id and text don't count against each other; a null id counts as the smallest.
    """
    marks, blocks = repeats(docs, words, per_group)
    rows = docs.select(F.struct("*").alias("doc"))

    @F.arrow_udf("int")
    def key(ids: pa.Array) -> pa.Array:
        return pa.array((-1 - block_of(pc.fill_null(ids, NO_ID).to_numpy(zero_copy_only=False), blocks)).astype(np.int32))

    def clean(documents: pa.Table, found: pa.Table) -> pa.Table:
        column = pa.concat_arrays(documents["doc"].chunks) if len(documents) else pa.array([], documents.schema.field("doc").type)
        names = [f.name for f in column.type]
        texts = column.field(names.index("text"))
        ids = pc.fill_null(column.field(names.index("doc_id")).cast(pa.int64()), NO_ID).to_numpy(zero_copy_only=False)
        if len(found):
            at, starts, checks = _read_parts(found, CHECK_BYTES)
            order = np.lexsort((starts, at))
            at, starts, checks = at[order], starts[order], checks[order]
        else:
            at = starts = checks = np.empty(0, dtype=np.int64)
        repeated_ids = len(np.unique(ids)) < len(ids)
        codes, counts = word_codes(texts)
        ends, out, gone = np.cumsum(counts), texts.to_pylist(), np.zeros(len(ids), dtype=np.int64)
        for i in np.flatnonzero(np.isin(ids, at)):
            own = slice(np.searchsorted(at, ids[i]), np.searchsorted(at, ids[i], side="right"))
            begin = starts[own]
            if repeated_ids:  # another row's marks don't fit this row's words
                paths = path_fingerprints(codes[ends[i] - counts[i] : ends[i]], words) & np.uint64((1 << 8 * CHECK_BYTES) - 1)
                inside = begin < len(paths)
                begin = begin[inside][paths[begin[inside]] == checks[own][inside]]
            change = np.zeros(counts[i] + 1, dtype=np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + words, -1)
            removed = np.cumsum(change[:-1]) > 0
            gone[i] = removed.sum()
            if gone[i]:
                out[i] = remove_words(out[i], removed)
        fields = [pa.array(out, f.type) if f.name == "text" else column.field(j) for j, f in enumerate(column.type)]
        doc = pa.StructArray.from_arrays(fields, fields=list(column.type))
        return pa.table({"doc": doc, "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(gone)})

    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, n_words long, n_removed long"
    dealt = rows.withColumn("key", key(F.col("doc.doc_id").cast("long")))
    return dealt.groupBy("key").cogroup(marks.groupBy("key")).applyInArrow(clean, schema)


def remaining_documents(docs: DataFrame, words: int = 20) -> DataFrame:
    """``docs`` without repeated passages, and without documents of which no word is left.

    All columns are kept; ``n_chars``, if there is one, follows the text.
    """
    cleaned = remove_repeats(docs, words).where("n_removed = 0 or n_removed < n_words")
    columns = [F.length("doc.text").cast(t) if c == "n_chars" else F.col(f"doc.`{c}`") for c, t in docs.dtypes]
    return cleaned.select(*[new.alias(c) for new, c in zip(columns, docs.columns)])
