"""Removal of repeated word windows by fixed-block anchors.

Every document is a reference: its words are cut into non-overlapping blocks,
and the blocks are indexed. Every rolling window of one block's length probes the
index. A repeat of ``window`` words always covers a whole block of the document
it came from, so no repeat escapes. Hits are extended to all windows around them,
which are compared in full; touching ones merge into maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabstudy.llm.chunks import ANSWER, QUESTION, answered, answers, in_chunks, questions, texts_of
from tabstudy.llm.text import slabs, span_hashes, window_hashes, words

#: Bits of a probe's hash that need not travel; full windows are compared by all 64.
SPARED_BITS = 16
LAST = np.iinfo(np.int64).max


class Chunk:
    """Word hashes of a chunk's documents, and its windows."""

    def __init__(self, table: pa.Table, window: int) -> None:
        parts = [(span_hashes(data, *spans[:2]), np.diff(spans[2])) for array in texts_of(table)
                 for _, data, offsets in slabs(array) for spans in [words(data, offsets)]]
        self.window, self.block = window, (window + 1) // 2
        self.words = np.concatenate([np.zeros(0, np.uint64), *(p[0] for p in parts)])
        self.ends = np.concatenate([[0], *(p[1] for p in parts)]).cumsum().astype(np.int64)
        self.ids = table["doc_id"].fill_null(LAST).to_numpy()

    def rolling(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and document of each window of ``width`` words."""
        document = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))
        starts = np.arange(max(0, len(self.words) - width + 1))
        starts = starts[document[starts] == document[starts + width - 1]]
        return starts, document[starts]

    def probes(self) -> tuple[np.ndarray, ...]:
        """Distinct hashes of rolling blocks; whether indexed; whether in two documents here; starts; numbers."""
        starts, document = self.rolling(self.block)
        hashes = window_hashes(self.words, self.block)[starts] >> np.uint64(SPARED_BITS) << np.uint64(SPARED_BITS)
        distinct, number = np.unique(hashes, return_inverse=True)
        indexed = np.zeros(len(distinct), dtype=bool)
        indexed[number[(starts - self.ends[document]) % self.block == 0]] = True
        low, high = np.full(len(distinct), LAST), np.zeros(len(distinct), dtype=np.int64)
        np.minimum.at(low, number, document)
        np.maximum.at(high, number, document)
        return distinct, indexed, low < high, starts, number

    def candidates(self, replies: pa.Table, ranges: int) -> tuple[np.ndarray, ...]:
        """Windows around hits: distinct hashes, smallest document id of each here, starts, documents, numbers."""
        distinct, indexed, local, starts, number = self.probes()
        hit = np.zeros(len(self.words) + 1, dtype=np.int64)
        hit[starts] = ((indexed & local) | answered(replies, 1, distinct, ranges))[number]
        hits = np.concatenate([[0], np.cumsum(hit)])
        starts, document = self.rolling(self.window)
        near = hits[starts + self.window - self.block + 1] > hits[starts]
        starts, document = starts[near], document[near]
        distinct, number = np.unique(window_hashes(self.words, self.window)[starts], return_inverse=True)
        first = np.full(len(distinct), LAST)
        np.minimum.at(first, number, self.ids[document])
        return distinct, first, starts, document, number

    def repeated(self, replies: pa.Table, ranges: int) -> np.ndarray:
        """Whether each word lies in a window that a document with a smaller id has too."""
        distinct, first, starts, document, number = self.candidates(replies, ranges)
        earlier = answered(replies, 2, distinct, ranges)[number]
        starts = starts[earlier | (self.ids[document] > first[number])]
        cover = np.zeros(len(self.words) + 1, dtype=np.int64)
        np.add.at(cover, starts, 1)
        np.subtract.at(cover, starts + self.window, 1)
        return np.cumsum(cover[:-1]) > 0


def drop_repeated_windows(docs: DataFrame, window: int = 13, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The documents without repeated windows: doc_id, text, n_words and n_removed.

    A word goes if some ``window`` consecutive words around it also stand in a
    document with a smaller id. Windows are judged on the input, not on what is
    left. ``text`` holds the kept words joined by one space. Words are separated by
    the blanks 0x20 and 0x09 to 0x0D. Null and blank texts have no words. A null id
    counts as the largest; rows with equal ids do not remove from each other. An
    empty table gives an empty result; other columns are ignored.
    """
    chunked, ranges = in_chunks(docs, id_column, text_column)

    def probe(table: pa.Table) -> pa.Table:
        distinct, indexed, *_ = Chunk(table, window).probes()
        return questions(table["chunk"][0].as_py(), distinct, indexed, ranges, SPARED_BITS)

    def look_up(asked: pa.Table) -> pa.Table:
        def judge(number: np.ndarray, indexed: np.ndarray, count: np.ndarray) -> np.ndarray:
            return ((np.bincount(number, indexed, minlength=len(count)) > 0) & (count > 1))[number]
        return answers(asked, 1, judge)

    def extend(table: pa.Table, replies: pa.Table) -> pa.Table:
        distinct, first, *_ = Chunk(table, window).candidates(replies, ranges)
        return questions(table["chunk"][0].as_py(), distinct, first, ranges)

    def compare(asked: pa.Table) -> pa.Table:
        def judge(number: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
            first = first.view(np.int64)
            smallest = np.full(len(count), LAST)
            np.minimum.at(smallest, number, first)
            return smallest[number] < first
        return answers(asked, 2, judge)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = Chunk(table, window)
        gone, ends, texts, removed = chunk.repeated(replies, ranges), chunk.ends.tolist(), [], []
        for row, text in enumerate(t for array in texts_of(table) for t in array.to_pylist()):
            parts, own = text.encode().split(), gone[ends[row]:ends[row + 1]]
            removed.append(int(own.sum()))
            texts.append(b" ".join([p for p, g in zip(parts, own.tolist()) if not g] if removed[-1] else parts).decode())
        return pa.table([table["doc_id"], pa.array(texts, pa.string()), pa.array(np.diff(chunk.ends)),
                         pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    hits = chunked.groupBy("chunk").applyInArrow(probe, QUESTION).groupBy("range").applyInArrow(look_up, ANSWER)
    repeats = (chunked.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(extend, QUESTION)
               .groupBy("range").applyInArrow(compare, ANSWER))
    return (chunked.groupBy("chunk").cogroup(hits.unionByName(repeats).groupBy("chunk"))
            .applyInArrow(cut, "doc_id long, text string, n_words long, n_removed long"))
