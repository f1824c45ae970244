"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its state depends on features of the line and of both
neighbours, and on the states next to it. Forward-backward gives each line's
probability of being good; their mean, weighted by length, is the good share of a
document, and a logistic curve turns that into a probability.

Forward and backward messages are products of 2 x 2 matrices, one per line. They are
built by doubling, for all documents of a batch at once: a document's first matrix
has equal rows, so nothing before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.text import BASE, LOWER, mixed, slabs, span_hashes, words

#: Labelled documents of each class that training reads, and the longest of them in bytes.
SAMPLE, LONGEST = 1000, 50_000
#: Limits between the levels of each line feature.
LEVELS = {
    "bytes": (1, 20, 60, 150, 400, 1000, 4000),
    "upper-case share": (0.02, 0.1, 0.2, 0.4, 0.7),
    "symbol share": (0.005, 0.02, 0.05, 0.1, 0.2),
    "digit share": (0.01, 0.05, 0.15, 0.4),
    "words equal to the one before": (0.02, 0.1, 0.3, 0.6),
    "different words": (0.1, 0.3, 0.5, 0.7, 0.9),
    "word length": (2, 4, 6, 9, 14, 25),
    "repeats another line": (0.5,),
    "ends a sentence": (0.5,),
}
#: Level of a neighbour that does not exist.
NONE = max(map(len, LEVELS.values())) + 1


def _marks(characters: str) -> np.ndarray:
    """True at the bytes of these characters."""
    return np.isin(np.arange(256), list(characters.encode()))


UPPER = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTER = UPPER | np.roll(UPPER, 32)
DIGIT = _marks("0123456789")
SYMBOL = _marks("!#$%&*+/<=>@[\\]^_`{|}~")
SENTENCE_END = _marks(".!?:;\"")


@dataclass
class Model:
    """Weights of the good state, by (line before, own line, line after), feature and level."""

    weights: np.ndarray
    moves: np.ndarray  # log weight of each pair of neighbouring states
    slope: float  # from the log odds of a document's good share to those of its label
    bias: float


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first line of each row and the end); an empty row is one empty line."""
    breaks = np.flatnonzero(data == 10)
    row = np.searchsorted(offsets, breaks, "right") - 1
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    starts, ends = np.zeros((2, first[-1]), dtype=np.int64)
    place = np.arange(len(breaks)) + row
    starts[first[:-1]], ends[first[1:] - 1] = offsets[:-1], offsets[1:]
    starts[place + 1], ends[place] = breaks + 1, breaks
    return starts, ends, first


def line_levels(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(levels of each line's features, its length in bytes, first line of each row and the end)."""
    starts, ends, first = split_lines(data, offsets)
    length, count = ends - starts, len(starts)
    sums, kinds = np.zeros(len(data) + 1, dtype=np.int32), []
    for kind in (UPPER, LETTER, DIGIT, SYMBOL):
        np.cumsum(kind[data], out=sums[1:])
        kinds.append(sums[ends] - sums[starts])
    upper, letters, digits, symbols = kinds
    word_starts, word_ends, _ = words(data, offsets)
    line = np.searchsorted(starts, word_starts, "right") - 1  # the last of lines that start there holds the word
    hashes = span_hashes(LOWER[data], word_starts, word_ends)
    number = np.bincount(line, minlength=count)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])) + 1
    _, different = np.unique(mixed(hashes + line.astype(np.uint64) * np.uint64(BASE)), return_index=True)
    own = span_hashes(data, starts, ends) + np.repeat(np.arange(len(offsets) - 1), np.diff(first)).astype(np.uint64)
    _, group, size = np.unique(own, return_inverse=True, return_counts=True)
    last = data[np.maximum(ends - 1, 0)] if len(data) else np.zeros(count, dtype=np.uint8)
    some = np.maximum(number, 1)
    values = (
        length, upper / np.maximum(letters, 1), symbols / np.maximum(length, 1), digits / np.maximum(length, 1),
        np.bincount(line[again], minlength=count) / some, np.bincount(line[different], minlength=count) / some,
        np.bincount(line, word_ends - word_starts, minlength=count) / some, (size[group] > 1) & (length > 0),
        SENTENCE_END[last] & (length > 0),
    )
    levels = [np.searchsorted(limits, value, "right") for limits, value in zip(LEVELS.values(), values)]
    return np.stack(levels, axis=1).astype(np.int8), length, first


def with_neighbours(levels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Levels of the line before, the line itself and the line after, within a row."""
    found = np.full((3, *levels.shape), NONE, dtype=np.int8)
    found[0, 1:], found[1], found[2, :-1] = levels[:-1], levels, levels[1:]
    found[0, first[:-1]] = NONE
    found[2, first[1:] - 1] = NONE
    return found


def _evidence(weights: np.ndarray, levels: np.ndarray) -> np.ndarray:
    total = np.zeros(levels.shape[1])
    for side in range(3):
        for feature in range(levels.shape[2]):
            total += weights[side, feature][levels[side, :, feature]]
    return total


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products of 2 x 2 matrices along the last axis, scaled to a largest entry of 1."""
    found = np.stack([left[0] * right[0] + left[1] * right[2], left[0] * right[1] + left[1] * right[3],
                      left[2] * right[0] + left[3] * right[2], left[2] * right[1] + left[3] * right[3]])
    return found / found.max(axis=0)


def line_marginals(evidence: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and those of all four pairs of states with the line before.

    Pairs are (bad, bad), (bad, good), (good, bad), (good, good), 0 for first lines.
    """
    evidence = np.clip(evidence, -30, 30)
    most = np.maximum(evidence, 0)
    step = np.exp(moves.reshape(4, 1) + np.stack([0 * evidence, evidence] * 2) - most)
    step[:, first[:-1]] = np.exp(np.stack([0 * evidence, evidence] * 2) - most)[:, first[:-1]]
    before, after, width = step.copy(), step.copy(), 1
    while width < np.diff(first).max(initial=1):
        before[:, width:] = _product(before[:, :-width], before[:, width:])
        after[:, :-width] = _product(after[:, :-width], after[:, width:])
        width *= 2
    alpha = before[:2]
    beta = np.ones_like(alpha)
    beta[:, :-1] = np.stack([after[0] + after[1], after[2] + after[3]])[:, 1:]
    both = alpha * beta
    pairs = np.zeros_like(step)
    pairs[:, 1:] = alpha[[0, 0, 1, 1], :-1] * step[:, 1:] * beta[[0, 1, 0, 1], 1:]
    pairs[:, first[:-1]] = 0
    return both[1] / both.sum(axis=0), pairs / np.maximum(pairs.sum(axis=0), 1e-300)


def _fit_chain(levels: np.ndarray, good: np.ndarray, weight: np.ndarray, first: np.ndarray, alone: bool,
               steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights and moves of the highest likelihood (Adam); ``alone`` looks at single lines only."""
    weights, moves = np.zeros((3, len(LEVELS), NONE + 1)), np.zeros((2, 2))
    state = good.astype(np.int64)
    inner = np.ones(len(good), dtype=bool)
    inner[first[:-1]] = False
    seen = np.zeros((4, len(good)))
    seen[2 * np.roll(state, 1) + state, np.arange(len(good))] = inner
    values = [weights, moves]
    speed, scale = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        found, pairs = line_marginals(_evidence(weights, levels), moves, first)
        error = (good - found) * weight
        slope = np.zeros_like(weights)
        for side in (1,) if alone else (0, 1, 2):
            for feature in range(len(LEVELS)):
                slope[side, feature] = np.bincount(levels[side, :, feature], error, minlength=NONE + 1)
        change = 0 if alone else (seen - pairs) @ weight
        for i, gradient in enumerate((slope - 1e-4 * weights, change - 1e-4 * moves.ravel())):
            gradient = np.reshape(gradient, values[i].shape)
            speed[i] += 0.1 * (gradient - speed[i])
            scale[i] += 0.01 * (gradient ** 2 - scale[i])
            values[i] += 0.1 * (speed[i] / (1 - 0.9 ** step)) / (np.sqrt(scale[i] / (1 - 0.99 ** step)) + 1e-8)
    return weights, moves


def _good_odds(good: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log odds of the good share of each row, its lines weighted by length."""
    weight = length + 1.0
    total = np.add.reduceat(weight, first[:-1])
    share = np.add.reduceat(weight * good, first[:-1]) / total
    return np.log((share + 1e-3) / (1 - share + 1e-3))


def train(texts: list[str], labels: list[int], prior: float = 0.5) -> Model:
    """Fit the chain on whole documents that are good (1) or bad (0).

    Only documents have labels. Lines of good ones are good. Lines of bad ones start as
    bad; those that look like lines of good documents are then taken as good, all but
    the worst. ``prior`` is the true share of good documents. Without both classes the
    model gives every text the only class seen, and class 0 without any text.
    """
    y = np.array(labels, dtype=float)
    if not len(y) or y.min() == y.max():
        return Model(np.zeros((3, len(LEVELS), NONE + 1)), np.zeros((2, 2)), 0.0, 20.0 if len(y) and y[0] else -20.0)
    pieces = [line_levels(data, offsets) for _, data, offsets in slabs(pa.array(texts, pa.string()))]
    shifts = np.cumsum([0, *(len(p[0]) for p in pieces)])
    first = np.concatenate([[0], *(p[2][1:] + shift for p, shift in zip(pieces, shifts))])
    levels = with_neighbours(np.concatenate([p[0] for p in pieces]), first)
    length, label = np.concatenate([p[1] for p in pieces]), np.repeat(y, np.diff(first))
    # each class weighs one half, and each document of a class the same
    per_row = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    weight = np.repeat(per_row / np.diff(first), np.diff(first))
    weights, moves = _fit_chain(levels, label, weight, first, alone=True)
    looks = _evidence(weights, levels)
    worst = np.repeat(np.minimum.reduceat(looks, first[:-1]), np.diff(first))
    weights, moves = _fit_chain(levels, np.where((looks > 0) & (looks > worst), 1.0, label), weight, first, alone=False)
    odds = _good_odds(line_marginals(_evidence(weights, levels), moves, first)[0], length, first)
    slope, bias = _curve(odds, y, per_row)
    return Model(weights, moves, slope, bias + float(np.log(prior / (1 - prior))))


def _curve(odds: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression on one value, by Newton's method with a small ridge."""
    x, beta = np.stack([odds, np.ones_like(odds)], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 1e-3 * beta
        beta += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 1e-3 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def score(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability that each row of a piece of text is good."""
    levels, length, first = line_levels(data, offsets)
    good, _ = line_marginals(_evidence(model.weights, with_neighbours(levels, first)), model.moves, first)
    return 1 / (1 + np.exp(-np.clip(model.slope * _good_odds(good, length, first) + model.bias, -30, 30)))


def train_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit a model on labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1; others are
    ignored). Training reads at most ``sample`` documents of each class, those with
    the smallest id hashes, and none longer than ``LONGEST`` bytes.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    counts = dict(known.groupBy("quality").count().collect())
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("quality") == c).orderBy(order, "doc_id").limit(sample) for c in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most twice ``sample`` rows
    rows = (docs.select("doc_id", "text").where(F.octet_length("text") <= LONGEST).join(ids, "doc_id")
            .select("doc_id", "text", "quality").limit(4 * sample).collect())
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.text))
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return train([r.text for r in rows], [r.quality for r in rows], min(max(prior, 0.001), 0.999))


def score_quality(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) of every row: the probability that its whole text is good.

    A null or empty text is judged as one empty line. Repeated rows and null ids are
    kept; an empty table gives an empty result; other columns are ignored.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(model, data, offsets) for _, data, offsets in slabs(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0), *found]))], names=["doc_id", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(each, "doc_id long, score double")
