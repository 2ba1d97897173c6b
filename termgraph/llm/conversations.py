"""Repair of the turn structure of conversations.

A sound conversation starts with at most one system turn, followed by one or more pairs of a user and
an assistant turn; an empty one is sound too. The repair with the least cost keeps, reroles, deletes
and inserts turns. It is written as an audit, one letter an edit: ``K``, ``R``, ``D`` and ``I``.

The roles of a sound conversation follow from their number alone. So the turns are aligned with the
role sequence of each length that may be cheapest (Wagner-Fischer), in a table that is only filled
where a path can still cost no more than the best found so far (Ukkonen). Long conversations are
aligned in blocks, once for each role that may come before a block and end it, and the blocks are
joined at least cost. That gives the same audit in time proportional to the number of turns.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgraph.llm.columns import saved

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Roles that may follow a role, by initials; "" is the start.
_NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
_NAMES = {"u": "user", "a": "assistant"}
#: Turns aligned at once.
BLOCK = 10
_SPACE = " \t\n\x0b\f\r"
#: A turn that must be deleted, as a symbol; others are their role's initial, in upper case if truncated.
_UNFIT = "-"

REPORT = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _roles(before: str, n: int, system: bool) -> str:
    """The ``n`` roles that follow ``before``, which may be a system turn at the start."""
    found = "s" if system else ""
    while len(found) < n:
        found += _NEXT[found[-1:] or before]
    return found[:n]


def _align(turns: str, target: str, limit: float, last: bool) -> tuple[float, str]:
    """Least cost and least audit that turn ``turns`` into ``target``; infinite above ``limit``.

    Cell (i, j) has the cost of turning the turns from i on into the roles from j on. Only the last
    block of a conversation may end with inserted turns, so that every audit has one form.
    """
    n, m = len(turns), len(target)
    excess = n - m
    wide = DELETE * n + INSERT * m if limit == math.inf else int(limit)
    least = min(0, excess, -((wide - DELETE * excess) // (DELETE + INSERT)))
    most = max(0, excess, (wide + INSERT * excess) // (DELETE + INSERT))
    cost = [[math.inf] * (m + 2) for _ in range(n + 2)]
    cost[n][m] = 0
    steps = []
    for i in range(n, -1, -1):
        here, after = cost[i], cost[i + 1]
        turn = turns[i : i + 1]
        role, extra = turn.lower(), TRUNCATED * turn.isupper()
        for j in range(min(m, i - least), max(0, i - most) - 1, -1):
            best = here[j]
            if j < m:
                if target[j] != "s" and (last or i < n):
                    best = min(best, INSERT + here[j + 1])
                if i < n and turn != _UNFIT:
                    if role == target[j]:
                        best = min(best, KEEP + extra + after[j + 1])
                    elif target[j] != "s":
                        best = min(best, REROLE + extra + after[j + 1])
            if i < n:
                best = min(best, DELETE + after[j])
            here[j] = best
    if cost[0][0] > limit or cost[0][0] == math.inf:
        return math.inf, ""
    i = j = 0
    while i < n or j < m:  # the first letter in ASCII order that keeps the cost
        here = cost[i][j]
        if i < n and here == DELETE + cost[i + 1][j]:
            steps.append("D")
            i += 1
        elif j < m and target[j] != "s" and (last or i < n) and here == INSERT + cost[i][j + 1]:
            steps.append("I")
            j += 1
        else:
            steps.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return cost[0][0], "".join(steps)


@functools.lru_cache(maxsize=200_000)
def _block(turns: str, before: str, end: str, last: bool) -> tuple[float, str]:
    """Least cost and least audit of a block between two roles, over every length that may be cheapest."""
    best = (math.inf, "")
    n = len(turns)
    for system in (False, True) if before == "" else (False,):
        for far in range(2 * n + 4):
            bounds = []
            for m in {n - far, n + far}:
                if m < system:
                    continue
                bounds.append(DELETE * (n - m) if m < n else INSERT * (m - n))
                target = _roles(before, m, system)
                if bounds[-1] <= best[0] and (target[-1:] or before) == end:
                    found = _align(turns, target, best[0], last)
                    if found[0] < math.inf:
                        best = min(best, found)
            if bounds and min(bounds) > best[0]:
                break
    return best


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; among equals the audit that is least in ASCII order.

    ``turns`` has one symbol a turn: the role's initial (anything for other roles), in upper case if the
    turn is truncated, or ``-`` if it must be deleted.
    """
    # By role at the end of the block: cost, place of the audit in ASCII order, audit as a linked list.
    # Audits of the same turns are no prefix of one another, so their order never changes later.
    states = {"": (0, 0, None)}
    blocks = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)] or [""]
    for k, block in enumerate(blocks):
        last = k == len(blocks) - 1
        found = {}
        for before, (cost, place, link) in states.items():
            for end in ("", "a") if last else ("", "s", "u", "a"):
                more, audit = _block(block, before, end, last)
                if more < math.inf:
                    found[end] = min(found.get(end, (math.inf,)), (cost + more, place, audit, before))
        order = sorted(found, key=lambda end: found[end][1:3])
        states = {end: (found[end][0], order.index(end), (found[end][2], states[found[end][3]][2])) for end in found}
    cost, _, link = min(states.values(), key=lambda s: s[:2])
    parts = []
    while link:
        parts.append(link[0])
        link = link[1]
    return int(cost), "".join(reversed(parts))


def _plain(turns: DataFrame) -> DataFrame:
    """The columns of a turn, null role and text as empty, and its key for order and comparison."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat_ws("\n", role, text)))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), key.alias("key"))


def _symbol(text: Column) -> Column:
    """``-`` for a blank text, ``t`` for a truncated one, else empty."""
    end = F.right(F.rtrim(text, F.lit(_SPACE)), F.lit(1))
    return F.when(end == "", _UNFIT).when(end.isin(".", "!", "?"), "").otherwise("t")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    taken by ``turn``, nulls first; equal ones by role, then by a hash of the text. A turn's first fault
    counts: ``blank`` (no word), ``duplicate`` (role and text seen earlier) or ``truncated`` (no full
    stop, exclamation or question mark at its end). Blank and duplicate turns must go. ``gaps`` are
    the numbers missing between the first and the last turn, ``illegal`` the neighbours whose roles
    must not follow each other. Null roles and texts count as empty, a null ``conv_id`` as a
    conversation of its own. Conversations listed in ``conversations`` that have no turn get zeros.

    A conversation's turns meet in one task as some 40 bytes each, without their texts. The audit
    needs one row with a letter a turn in any case.
    """
    plain = _plain(turns)
    one = F.struct("turn", "role", "key", _symbol(F.col("text")).alias("fault"))
    grouped = plain.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))

    def inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for listed in batch.column("turns").to_pylist():
                seen, symbols, counts = set(), [], {_UNFIT: 0, "d": 0, "t": 0, "": 0}
                for t in listed:
                    fault = t["fault"]
                    if fault != _UNFIT and t["key"] in seen:
                        fault = "d"
                    seen.add(t["key"])
                    counts[fault] += 1
                    initial = t["role"][:1] if t["role"][:1] in ("s", "u", "a") else "x"
                    symbols.append(_UNFIT if fault in (_UNFIT, "d") else initial.upper() if fault else initial)
                initials = [t["role"][:1] for t in listed]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                numbers = {t["turn"] for t in listed} - {None}
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                rows.append((gaps, counts[_UNFIT], counts["d"], counts["t"], illegal, *cheapest_repair("".join(symbols))))
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:6]] + [pa.array([r[6] for r in rows], pa.string())]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=[f.split()[0] for f in REPORT.split(", ")])

    report = grouped.mapInArrow(inspect, REPORT.format(id=turns.schema["conv_id"].dataType.simpleString()))
    if conversations is None:
        return report
    listed = conversations.select(F.col("conv_id").alias("listed")).distinct()
    joined = listed.join(report, F.col("listed").eqNullSafe(F.col("conv_id")), "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in report.columns[1:-1]]
    return joined.select(F.col("listed").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"))


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns after the repairs of ``report``: ``conv_id``, ``place`` (from 0), ``role``, ``text``, ``edit``.

    Each conversation's audit is sorted ahead of its turns, which then pass one by one, so a long
    conversation needs no more memory than a short one. Each partition holds whole conversations in order.
    """
    nothing = F.lit(None)
    audits = report.where("audit <> ''").select(
        "conv_id", "audit", *[nothing.cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"), ("key", "binary"))]
    )
    both = audits.unionByName(_plain(turns).withColumn("audit", nothing.cast("string")))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "key").drop("key", "turn")
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, turns_end, place, before = "", 0, 0, 0, ""
        for batch in batches:
            source, out = [], []
            columns = [batch.column(c).to_pylist() for c in ("audit", "role", "text")]
            for row, (new, role, text) in enumerate(zip(*columns)):
                if new is not None:
                    audit, at, turns_end, place, before = new, 0, len(new.rstrip("I")), 0, ""
                    continue
                done = False
                while at < len(audit) and (not done or at >= turns_end):
                    letter = audit[at]
                    at, done = at + 1, done or letter != "I"
                    if letter != "D":
                        name = role if letter == "K" else _NAMES[_NEXT[before]]
                        before = name[:1]
                        source.append(row)
                        out.append((place, name, "" if letter == "I" else text, letter))
                        place += 1
            if out:
                place_column, *others = zip(*out)
                ids = batch.column("conv_id").take(pa.array(source, pa.int64()))
                arrays = [ids, pa.array(place_column, pa.int64()), *[pa.array(c, pa.string()) for c in others]]
                yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", "place", "role", "text", "edit"])

    return ordered.mapInArrow(edit, f"conv_id {id_type}, place long, role string, text string, edit string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the partitions of :func:`repaired_turns`.

    A digest must read its text in order, so a conversation passes through one task, a batch at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, found = None, None
        for batch in batches:
            ids, done = batch.column("conv_id"), []
            for i, (place, role, text) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("place", "role", "text")])):
                if place == 0:
                    if found:
                        done.append((own, found.hexdigest()))
                    own, found = ids[i].as_py(), hashlib.sha256()
                found.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], ids.type), pa.array([d[1] for d in done])], names=["conv_id", "sha256"])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([own], ids.type), pa.array([found.hexdigest()])], names=["conv_id", "sha256"])

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, f"conv_id {id_type}, sha256 string")


def repaired_with_digest(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of every conversation with the digest of its repaired turns."""
    report = saved(repair_report(turns, conversations), "conversation-repairs")
    digests = conversation_digests(repaired_turns(turns, report)).withColumnRenamed("conv_id", "repaired")
    joined = report.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired")), "left").drop("repaired")
    return joined.withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256")
