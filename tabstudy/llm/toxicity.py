"""Toxicity scores from subword-bag embeddings.

A word is the bag of its character n-grams. The embeddings of a bag are averaged
into a linear softmax over two classes, and embeddings and softmax are trained
jointly, so misspelt and unseen words share n-grams with known ones. A document
is as toxic as its worst words: words are pooled with weights that sharpen during
training, so a few insults count in texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.text import LOWER, slabs, span_hashes, words

#: Labelled documents of each class that training reads, and the longest of them in bytes.
SAMPLE, LONGEST = 1000, 50_000
GRAMS = (3, 4, 5)
BUCKET_BITS = 18
SHARPEST = 8.0


@dataclass
class Model:
    """Evidence of each n-gram bucket (its embedding under the softmax weights), and the bias."""

    evidence: np.ndarray
    bias: float


def _vocabulary(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct words of a piece: hashes, bytes, offsets; then the word number of each word and the rows' ends."""
    low = LOWER[data]
    starts, ends, rows = words(data, offsets)
    hashes, first, number = np.unique(span_hashes(low, starts, ends), return_index=True, return_inverse=True)
    ends_of = np.concatenate([[0], np.cumsum(ends[first] - starts[first])])
    place = np.arange(ends_of[-1]) + np.repeat(starts[first] - ends_of[:-1], np.diff(ends_of))
    return hashes, low[place], ends_of, number, rows


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word, bucket) of the n-grams of each word with a blank before and after it."""
    count = len(offsets) - 1
    owner = np.repeat(np.arange(count), np.diff(offsets) + 2)
    text = np.full(len(owner), 32, dtype=np.uint64)
    text[np.arange(len(data)) + 2 * np.repeat(np.arange(count), np.diff(offsets)) + 1] = data
    value = text.copy()
    for n in range(2, max(GRAMS) + 1):
        if len(text) < n:
            return
        value = value[:len(text) - n + 1] * np.uint64(0x100000001B3) + text[n - 1:]
        if n in GRAMS:
            inside = np.flatnonzero(owner[:len(value)] == owner[n - 1:])
            yield owner[inside], ((value[inside] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
                                  >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = list(_grams(data, offsets)) or [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _pooled(scores: np.ndarray, rows: np.ndarray, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
    """Weighted mean score of each row's words, and the weights; 0 without words."""
    count = np.diff(rows)
    full = np.flatnonzero(count)
    total, weight = np.zeros(len(count)), np.zeros(len(scores))
    if len(full):
        at, own = rows[full], count[full]
        weight = np.exp(sharpness * (scores - np.repeat(np.maximum.reduceat(scores, at), own)))
        weight /= np.repeat(np.add.reduceat(weight, at), own)
        total[full] = np.add.reduceat(weight * scores, at)
    return total, weight


def train(texts: list[str], labels: list[int], prior: float = 0.5, dimensions: int = 8, steps: int = 60,
          seed: int = 0) -> Model:
    """Fit embeddings and softmax jointly by Adam on whole documents.

    Classes weigh the same in training; ``prior`` is the true share of class 1,
    to which the probabilities are then set. Without both classes the model gives
    every text the only class seen, and class 0 without any text.
    """
    y = np.array(labels, dtype=float)
    if not len(y) or y.min() == y.max():
        return Model(np.zeros(1 << BUCKET_BITS, dtype=np.float32), 20.0 if len(y) and y[0] else -20.0)
    pieces = [_vocabulary(data, offsets) for _, data, offsets in slabs(pa.array(texts, pa.string()))]
    shifts = np.cumsum([0, *(len(piece[3]) for piece in pieces)])
    rows = np.concatenate([[0], *(piece[4][1:] + shift for piece, shift in zip(pieces, shifts))])
    known, first = np.unique(np.concatenate([piece[0] for piece in pieces]), return_index=True)
    number = np.concatenate([np.searchsorted(known, piece[0])[piece[3]] for piece in pieces])
    fresh = np.zeros(sum(len(piece[0]) for piece in pieces), dtype=bool)
    fresh[first] = True
    word, bucket, at = [], [], 0
    for hashes, data, offsets, _, _ in pieces:
        owner, own_bucket = _bags(data, offsets)
        new = fresh[at:at + len(hashes)][owner]
        word.append(np.searchsorted(known, hashes)[owner[new]])
        bucket.append(own_bucket[new])
        at += len(hashes)
    word, bucket = np.concatenate(word), np.concatenate(bucket)
    size = np.maximum(np.bincount(word, minlength=len(known)), 1)
    seen, bucket = np.unique(bucket, return_inverse=True)
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (len(seen), dimensions))
    softmax = rng.normal(0, 0.1, (dimensions, 2))
    bias = np.zeros(2)
    values = [embedding, softmax, bias]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    weight_of = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    for step in range(1, steps + 1):
        direction = softmax[:, 1] - softmax[:, 0]
        evidence = embedding @ direction
        scores = np.bincount(word, evidence[bucket], minlength=len(known)) / size
        pooled, share = _pooled(scores[number], rows, SHARPEST * min(1.0, max(0.0, 2 * step / steps - 0.3)))
        error = (1 / (1 + np.exp(-np.clip(pooled + bias[1] - bias[0], -30, 30))) - y) * weight_of
        per_word = np.bincount(number, np.repeat(error, np.diff(rows)) * share, minlength=len(known)) / size
        slope = np.bincount(bucket, per_word[word], minlength=len(seen))
        pull = slope @ embedding
        gradients = [slope[:, None] * direction, np.stack([-pull, pull], axis=1), np.array([-1, 1]) * error.sum()]
        for i, (value, gradient) in enumerate(zip(values, gradients)):
            first[i] += 0.1 * (gradient - first[i])
            second[i] += 0.01 * (gradient ** 2 - second[i])
            value -= 0.05 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
    evidence = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    evidence[seen] = embedding @ (softmax[:, 1] - softmax[:, 0])
    return Model(evidence, float(bias[1] - bias[0] + np.log(prior / (1 - prior))))


def score(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each row of a piece of text."""
    _, letters, ends, number, rows = _vocabulary(data, offsets)
    word, bucket = _bags(letters, ends)
    count = len(ends) - 1
    scores = np.bincount(word, model.evidence[bucket], minlength=count) / np.maximum(
        np.bincount(word, minlength=count), 1)
    return 1 / (1 + np.exp(-np.clip(_pooled(scores[number], rows, SHARPEST)[0] + model.bias, -30, 30)))


def train_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit a model on labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; others are
    ignored). Training reads at most ``sample`` documents of each class, those
    with the smallest id hashes, and none longer than ``LONGEST`` bytes.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    counts = dict(known.groupBy("toxic").count().collect())
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(sample) for c in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most twice ``sample`` rows
    rows = (docs.select("doc_id", "text").where(F.octet_length("text") <= LONGEST).join(ids, "doc_id")
            .select("doc_id", "text", "toxic").limit(4 * sample).collect())
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.text))
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return train([r.text for r in rows], [r.toxic for r in rows], min(max(prior, 0.001), 0.999))


def score_documents(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) of every row: the probability that its whole text is toxic.

    Null and empty texts get the model's answer to no evidence. Repeated rows and
    null ids are kept; an empty table gives an empty result; other columns are
    ignored.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(model, data, offsets) for _, data, offsets in slabs(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0), *found]))], names=["doc_id", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(each, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, limit: float = 0.5, text_column: str = "text") -> DataFrame:
    """The documents with a score below ``limit``, all columns kept."""
    place = docs.columns.index(text_column)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(model, data, offsets) for _, data, offsets in slabs(batch.column(place))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *found]) < limit))

    return docs.mapInArrow(each, docs.schema)
