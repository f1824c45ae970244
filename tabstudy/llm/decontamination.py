"""Benchmark decontamination by n-gram seeds and word alignment.

Benchmark items are split into word n-grams, and the rare ones are seeds: they join
passages of training documents to the items. A copy with few enough edits keeps a
known number k of its n-grams, so the k - 1 that are most common in the text at hand
can be left out without loss. Passages that hold enough of the item's words are then
aligned with it by Smith-Waterman over words, so edited copies are found as well as
exact ones.

The benchmark is the query side: it is read in blocks of bounded size, and each
block goes to all tasks, which scan every document. Documents are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.text import LOWER, slabs, span_hashes, window_hashes, words

#: Words per seed.
SEED_WORDS = 3
#: Bytes of benchmark text that go to the tasks at once, and of document text that is joined to it at once.
BLOCK_BYTES, SCAN_BYTES = 8 << 20, 1 << 18
#: Seed hits, and words of their items, that are looked at together.
HITS = 1 << 20
#: Lower-case letters, digits and all non-ASCII bytes; anything else separates words.
PLAIN = np.where([chr(b).isalnum() or b > 127 for b in range(256)], LOWER, 32).astype(np.uint8)


@dataclass
class Items:
    """Word hashes of benchmark items one after another, and their seeds sorted by hash."""

    ids: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    places: np.ndarray


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    plain = PLAIN[data]
    starts, ends, rows = words(plain, offsets)
    return span_hashes(plain, starts, ends), rows


def _windows(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams inside rows, and where they start."""
    starts = np.arange(max(0, len(hashes) - SEED_WORDS + 1))
    inside = starts + SEED_WORDS <= np.repeat(rows[1:], np.diff(rows))[:len(starts)]
    return window_hashes(hashes, SEED_WORDS)[inside], starts[inside]


def read_items(rows: list[tuple[int, str]]) -> Items:
    """Items of at least one seed's length, with every n-gram as a seed."""
    parts = [(first, *_word_hashes(data, offsets)) for first, data, offsets in slabs(
        pa.array([text for _, text in rows], pa.string()))]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(p[1] for p in parts)])
    shifts = np.cumsum([0, *(len(p[1]) for p in parts)])
    ends = np.concatenate([[0], *(p[2][1:] + shift for p, shift in zip(parts, shifts))]).astype(np.int64)
    seeds, places = _windows(hashes, ends)
    order = np.argsort(seeds, kind="stable")
    return Items(np.array([i for i, _ in rows], dtype=np.int64), ends, hashes, seeds[order], places[order])


def fewest_seeds(length: np.ndarray, least: float) -> np.ndarray:
    """Seeds that a passage shares at least with an item of ``length`` words if it scores ``least``.

    With m matches and e edits the score is (m - e) / length, and the matches stand
    in at most e + 1 runs, each of which holds all but two of its words as seeds.
    """
    return np.maximum(1, np.ceil((2 * least - 1) * length - (SEED_WORDS - 1) - 1e-9))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman over words: best local score, and where it ends in the passage.

    A match counts 1, a mismatch and a gap -1 each; the score is divided by the
    item's length.
    """
    steps = np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, dtype=np.int64), 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(passage == word, 1, -1), above[1:] - 1)
        row = np.maximum.accumulate(np.maximum(row, 0) + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
        above = row
    return best / max(1, len(item)), end


def _spread(first: np.ndarray, number: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each entry, ``number`` of them."""
    return np.arange(number.sum()) + np.repeat(first - np.cumsum(number) + number, number)


def rare_seeds(items: Items, windows: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place) of the seeds that a piece of text is searched for, sorted by hash.

    Of each item these are its n-grams in the text without the most common ones, one
    less than a copy must share.
    """
    found, count = np.unique(windows, return_counts=True)
    low, high = np.searchsorted(items.seeds, found, "left"), np.searchsorted(items.seeds, found, "right")
    places = _spread(low, high - low)
    hashes, common = np.repeat(found, high - low), np.repeat(count, high - low)
    item = np.searchsorted(items.ends, items.places[places], "right") - 1
    order = np.lexsort((-common, item))
    starts = np.flatnonzero(np.diff(item[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    kept = np.sort(order[rank >= fewest_seeds(np.diff(items.ends)[item[order]], least) - 1])
    return hashes[kept], items.places[places[kept]]


def passages(items: Items, hashes: np.ndarray, rows: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, item, first word, last word + 1) of passages with a rare seed and enough of the item's words."""
    windows, starts = _windows(hashes, rows)
    seeds, places = rare_seeds(items, windows, least)
    low = np.searchsorted(seeds, windows, "left")
    number = np.searchsorted(seeds, windows, "right") - low
    hit = np.flatnonzero(number)
    if not len(hit):
        return
    vocabulary, code = np.unique(hashes, return_inverse=True)
    order = np.argsort(code, kind="stable")
    spots = code[order] * len(hashes) + order  # all places of each word, in order
    parts = np.searchsorted(np.cumsum(number[hit]), np.arange(0, number.sum(), HITS), "right")
    for own in filter(len, np.split(hit, parts[1:])):  # a common phrase of many items has many hits
        place, word = places[_spread(low[own], number[own])], np.repeat(starts[own], number[own])
        item = np.searchsorted(items.ends, place, "right") - 1
        row = np.searchsorted(rows, word, "right") - 1
        length = items.ends[item + 1] - items.ends[item]
        begin = word - (place - items.ends[item]) - length // 4
        finish = np.minimum(begin + length + 2 * (length // 4), rows[row + 1])
        begin = np.maximum(begin, rows[row])
        order = np.lexsort((begin, item, row))
        row, item, begin, finish = row[order], item[order], begin[order], finish[order]
        fresh = np.ones(len(row), dtype=bool)  # passages of an item that touch become one
        fresh[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > finish[:-1])
        last = np.append(np.flatnonzero(fresh)[1:], len(row)) - 1
        row, item, begin, finish = row[fresh], item[fresh], begin[fresh], finish[last]
        length = items.ends[item + 1] - items.ends[item]
        for some in np.array_split(np.arange(len(row)), length.sum() // HITS + 1):
            wanted = items.words[_spread(items.ends[item[some]], length[some])]
            known = np.minimum(np.searchsorted(vocabulary, wanted), len(vocabulary) - 1)
            near = np.searchsorted(spots, known * len(hashes) + np.repeat(begin[some], length[some]))
            held = (vocabulary[known] == wanted) & (near < len(spots))
            held &= spots[np.minimum(near, len(spots) - 1)] < known * len(hashes) + np.repeat(finish[some], length[some])
            share = np.add.reduceat(held, np.cumsum(length[some]) - length[some]) if len(some) else np.zeros(0)
            good = some[share >= least * length[some] - 1e-9]
            yield row[good], item[good], begin[good], finish[good]


def matches(items: Items, hashes: np.ndarray, rows: np.ndarray, least: float) -> Iterator[tuple[int, int, float, int, int]]:
    """(row, item id, score, first word, last word + 1) of aligned passages, the best of each row and item."""
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for found in passages(items, hashes, rows, least):
        for row, item, low, high in zip(*(f.tolist() for f in found)):
            own = items.words[items.ends[item]:items.ends[item + 1]]
            score, end = align(own, hashes[low:high])
            if score >= least and score > best.get((row, item), (0.0,))[0]:
                _, back = align(own[::-1], hashes[low:low + end][::-1])
                best[row, item] = score, low + end - back - int(rows[row]), low + end - int(rows[row])
    for (row, item), found in best.items():
        yield (row, int(items.ids[item]), *found)


def find_contamination(docs: DataFrame, benchmark: DataFrame, least: float = 0.6, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, score, first_word, end_word.

    ``score`` is the alignment score over the item's length, 1 for an exact copy;
    rows below ``least`` are left out. A document has one row per item, with its
    best passage. Case and punctuation do not count. Null and empty texts and items
    of fewer than three words match nothing, nor do items with a null id. Copies of
    items of up to ten words are found if three words in a row are unchanged. Repeated
    rows each give their matches. An empty table on either side gives an empty
    result; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, item_id long, score double, first_word long, end_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        found = found.unionByName(_scan(rows, items, least, schema))
    return found


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items in blocks of about ``BLOCK_BYTES``."""
    known = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = known.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks if size else 0):
        part = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        yield read_items([tuple(r) for r in part.orderBy("item_id", "text").collect()])


def _scan(rows: DataFrame, items: Items, least: float, schema: str) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            found = []
            for first, data, offsets in slabs(batch.column(1), SCAN_BYTES):
                found += [(ids[first + row], *rest) for row, *rest in matches(items, *_word_hashes(data, offsets), least)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*found), (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "item_id", "score", "first_word", "end_word"])

    return rows.mapInArrow(each, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept.

    Every row is judged by its own text, so null and repeated ids make no difference.
    Null and empty texts stay; an empty table on either side removes nothing.
    """
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.ones(len(batch), dtype=bool)
            for first, data, offsets in slabs(batch.column(place), SCAN_BYTES):
                kept[[first + row for row, *_ in matches(items, *_word_hashes(data, offsets), least)]] = False
            yield batch.filter(pa.array(kept))

    for items in item_blocks(benchmark):
        docs = docs.mapInArrow(lambda batches, own=items: clean(batches, own), docs.schema)
    return docs
