"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. What speaks for either are measures of the line itself and of the lines
before and after it, and the label of the line before. Forward and backward sums over the chain
give each line's probability of being good, and a document's score is their mean, weighted by the
lines' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of bytes whose share of a line is a measure. Bytes above 127 belong to letters.
BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"|", b"#*$%&<>", b"()[]{}=+/\\_@\"'~^`-")
FEATURES = len(BYTE_KINDS) + 6


def line_measures(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of all lines, their lengths, and how many lines each text has.

    Null and empty texts have one empty line, so each text has a score.
    """
    per_text = [(t or "").encode("utf-8", "replace").split(b"\n") for t in texts]
    counts = np.array([len(x) for x in per_text], dtype=np.int64)
    lines = [line for x in per_text for line in x]
    lengths = np.array([len(x) + 1 for x in lines], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"\n".join(lines) + b"\n", dtype=np.uint8)
    out = np.zeros((len(lines), FEATURES), dtype=np.float32)
    for i, kind in enumerate(BYTE_KINDS):
        table = np.zeros(256, dtype=np.int32)
        table[list(kind)] = 1
        out[:, i] = np.add.reduceat(table[data], starts) / lengths
    i, row = len(BYTE_KINDS), 0
    for x in per_text:
        seen: set[bytes] = set()
        for line in x:
            words = line.split()
            n = len(words) or 1
            out[row, i : i + 4] = len(set(words)) / n, sum(a == b for a, b in zip(words, words[1:])) / n, line in seen, not words
            seen.add(line)
            row += 1
    out[:, i + 4] = np.log(lengths) / 5
    out[:, i + 5] = np.repeat(np.log(counts) / 5, counts)
    return out, lengths, counts


def with_neighbours(measures: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Measures of each line, of the line before and of the line after; zeros beyond the text."""
    before, after = np.zeros_like(measures), np.zeros_like(measures)
    before[1:], after[:-1] = measures[:-1], measures[1:]
    ends = np.cumsum(counts)
    before[ends - counts], after[ends - 1] = 0, 0
    return np.hstack([measures, before, after, np.ones((len(measures), 1), dtype=np.float32)])


def chain_marginals(scores: np.ndarray, counts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each pair of labels.

    ``scores`` favour good over bad; ``links[a, b]`` scores label b behind label a. All chains
    advance together, longest first, so a step handles those that have a line there.
    """
    order = np.argsort(-counts, kind="stable")
    first, own = (np.cumsum(counts) - counts)[order], counts[order]
    emit = np.stack([np.zeros_like(scores), scores], axis=1)
    forward, backward = np.empty_like(emit), np.zeros_like(emit)
    alive = np.searchsorted(-own, -np.arange(1, own[0] + 1), side="right") if len(own) else []

    def over(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)

    pairs = np.zeros((2, 2))
    for t, n in enumerate(alive):
        at = first[:n] + t
        forward[at] = emit[at] + (over(forward[at - 1][:, :, None] + links, 1) if t else 0)
        forward[at] -= forward[at].max(axis=1, keepdims=True)
    for t in range(len(alive) - 1, 0, -1):
        at = first[: alive[t]] + t
        behind = links + (emit[at] + backward[at])[:, None, :]
        both = forward[at - 1][:, :, None] + behind
        both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at - 1] = over(behind, 2)
        backward[at - 1] -= backward[at - 1].max(axis=1, keepdims=True)
    total = forward + backward
    return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -50, 50))), pairs


@dataclass
class LineModel:
    """Weights of the measures, scores of neighbouring labels, and the scale of document scores."""

    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def good_share(self, measures: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The mean probability of each document's lines, weighted by length."""
        good, _ = chain_marginals(with_neighbours(measures, counts) @ self.weights, counts, self.links)
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts)

    def document_scores(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        return 1 / (1 + np.exp(-self.slope * _log_odds(self.good_share(*line_measures(texts))) - self.shift))


def _log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def fit_lines(measures: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 120, penalty: float = 1e-3) -> LineModel:
    """Maximise the likelihood of the labels by gradient steps of adapted size (Adam)."""
    x, y = with_neighbours(measures, counts), np.repeat(labels, counts).astype(np.float64)
    inner = np.ones(len(y), dtype=bool)
    inner[np.cumsum(counts) - counts] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1][inner[1:]].astype(int), y[1:][inner[1:]].astype(int)), 1)
    size = x.shape[1]
    at, mean, square = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, steps + 1):
        good, pairs = chain_marginals(x @ at[:size], counts, at[size:].reshape(2, 2))
        slope = np.concatenate([x.T @ (y - good), (seen - pairs).ravel()]) / len(counts) - penalty * at
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at = at + 0.2 * (1 - step / steps / 1.1) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(at[:size], at[size:].reshape(2, 2))


def calibrated(model: LineModel, measures: np.ndarray, lengths: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> LineModel:
    """Scale document scores to the probability of label 1, by logistic regression (Newton steps).

    A bad document may hold good lines, so its share of good lines alone says too much for it.
    """
    x = np.stack([_log_odds(model.good_share(measures, lengths, counts)), np.ones(len(counts))], axis=1)
    at = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ at))
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + 1e-3 * np.eye(2)
        at += np.linalg.solve(curve, x.T @ (labels - p) / len(x) - 1e-3 * at)
    return LineModel(model.weights, model.links, *map(float, at))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a fifth, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 6_000, max_lines: int = 1_000) -> LineModel:
    """Learn from at most ``max_documents`` labelled documents, chosen by hash.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); every line takes its document's
    label. Held-out documents, null labels and contradictory labels of one document are left out.
    So are documents of over ``max_lines`` lines, which bounds what the driver learns from; texts of
    any length are scored.
    Without labels of both kinds the model is neutral and scores every text 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    single = known.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    chosen = single.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            measures, lengths, counts = line_measures(batch["text"].to_list())
            split = np.split(np.hstack([measures, lengths[:, None].astype(np.float32)]), np.cumsum(counts)[:-1]) if len(batch) else []
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "measures": [m.tobytes() for m in split]})

    short = docs.select("doc_id", "text").where(F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) < max_lines)
    texts = short.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    rows = texts.mapInPandas(measure, "doc_id long, quality int, measures binary").toPandas().sort_values(["doc_id", "measures"])
    if rows["quality"].nunique() < 2:
        return LineModel(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)))
    split = [np.frombuffer(m, dtype=np.float32).reshape(-1, FEATURES + 1) for m in rows["measures"]]
    lines, counts, quality = np.concatenate(split), np.array([len(m) for m in split]), rows["quality"].to_numpy()
    measures, lengths = lines[:, :-1], lines[:, -1]
    return calibrated(fit_lines(measures, counts, quality), measures, lengths, counts, quality)


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better) of every document.

    Only the text is judged. Null and empty texts are scored as one empty line; repeated rows are
    scored alike.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            # Slices bound the memory for the lines of long texts.
            yield pd.Series(np.concatenate([np.empty(0), *(model.document_scores(batch[i : i + 1000].to_list()) for i in range(0, len(batch), 1000))]))

    return docs.select("doc_id", score("text").alias("score"))
