"""Removal of repeated byte strings by merging Burrows-Wheeler transforms.

The corpus is dealt out so that equal strings of ``length`` bytes meet: each such
string is led by the smallest hash among its shorter substrings, its leader, which
depends on nothing but its bytes. A leader that occurs once cannot belong to a
repeat. For all others, every chunk of documents sends the text around them. A leader
at very many places would bring too much text to one task: its strings are compared by
their own hashes instead, which spread over all tasks.

Where these texts meet they form shards. Each shard is transformed on its own, and
the transforms are merged by iterative interleave refinement: a pass moves every
suffix to the place that its preceding symbols give it, so every pass interleaves
the shards by some symbols more. Blocks that are still together after ``length``
symbols have a common prefix of that length: they are the repeated intervals. The suffixes of all shards together are never sorted.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabstudy.llm.chunks import (
    ANSWER, QUESTION, answered, answers, in_chunks, packed, questions, range_slices, texts_of, unpacked)
from tabstudy.llm.text import mixed, rolling_hashes, slabs, span_hashes

TEXTS = "range int, chunk int, leaders binary, windows binary, body binary"
#: Shards that meet in one merge, and text bytes of a chunk and of the text behind one hash range.
SHARDS, CHUNK_BYTES = 2, 2 << 20
#: Places of a leader up to which the text around them meets in one task.
MOST_PLACES = 4096
#: Steps of the answers: shared leaders, crowded leaders, texts around leaders, strings of crowded leaders.
SHARED, CROWDED, AROUND, STRINGS = 1, 2, 3, 4
#: Bits that the numbers of several symbols may fill when they are read as one.
WORD_BITS = 63
#: Symbols are widened so many times before a merge, up to so many steps at once.
WIDENINGS, MOST_STEPS = 3, 5


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, piece: int = 1 << 14) -> np.ndarray:
    """``pick`` over every ``width`` consecutive values; pieces stay in the processor's cache."""
    found = np.empty(max(0, len(values) - width + 1), dtype=values.dtype)
    for s in range(0, len(found), piece):
        own, reach, count = values[s:s + piece + width - 1], 1, min(piece, len(found) - s)
        while 2 * reach <= width:
            own = pick(own[:-reach], own[reach:])
            reach *= 2
        pick(own[:count], own[width - reach:width - reach + count], out=found[s:s + count])
    return found


class Chunk:
    """Bytes of a chunk's documents, and the leader of every string of ``length`` bytes.

    A shuffle brings rows in any order, but places in a chunk must mean the same
    each time it is read. So its documents are sorted, by text where ids are equal.
    """

    def __init__(self, table: pa.Table, length: int) -> None:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = table["doc_id"]
        parts = [(data, np.diff(offsets)) for array in texts_of(table) for _, data, offsets in slabs(array)]
        self.data = np.concatenate([np.zeros(0, np.uint8), *(p[0] for p in parts)])
        self.ends = np.concatenate([[0], *(p[1] for p in parts)]).cumsum().astype(np.int64)
        self.length, part = length, length // 2
        self.grams = np.maximum(rolling_hashes(self.data, part), np.uint64(1))
        self.leaders = _sliding(self.grams, length - part + 1, np.minimum)
        crossing = np.maximum(self.ends[1:] - length + 1, self.ends[:-1])  # from here to its end, strings leave a document
        crossing = _spread(crossing, self.ends[1:] - crossing)
        self.leaders[crossing[crossing < len(self.leaders)]] = 0

    def known(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct leaders, and the number of places where each stands here."""
        reach = self.length - self.length // 2
        around = np.concatenate([np.zeros(reach, np.uint64), self.leaders, np.zeros(reach, np.uint64)])
        highest = _sliding(around, reach + 1, np.maximum)
        found = mixed(self.grams[self.grams == highest[:len(self.grams)]])  # smallest hashes would crowd the first range
        return np.unique(found, return_counts=True)

    def runs(self, replies: pa.Table, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs that may repeat: first string, number of strings and leader, sorted by leader.

        Runs of crowded leaders are left out; the starts of their strings come last.
        """
        starts = np.flatnonzero(np.diff(self.leaders, prepend=~self.leaders[:1]))
        number, leader = np.diff(np.append(starts, len(self.leaders))), mixed(self.leaders[starts])
        distinct = np.unique(leader[self.leaders[starts] > 0])  # the same as in ``known``
        asked = answered(replies, SHARED, distinct, ranges)
        shared, crowded = distinct[asked], answered(replies, CROWDED, distinct, ranges)[asked]
        if not len(shared):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), shared, np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(shared, leader), len(shared) - 1)
        kept, many = shared[place] == leader, crowded[place]
        order = np.flatnonzero(kept & ~many)
        order = order[np.argsort(leader[order], kind="stable")]
        return starts[order], number[order], leader[order], _spread(starts[kept & many], number[kept & many])

    def distinct_strings(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct hashes of the strings that start at ``at``, the number of each string's hash, and their counts."""
        return np.unique(span_hashes(self.data, at, at + self.length), return_inverse=True, return_counts=True)


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given spans, one span after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _onward(sizes: np.ndarray, step: int) -> np.ndarray:
    """The place ``step`` symbols after each symbol, in strings that are read in a circle."""
    own, ends = step % sizes, np.cumsum(sizes)
    places = np.arange(ends[-1]) + np.repeat(own, sizes)
    places[_spread(ends - own, own)] -= np.repeat(sizes, own)
    return places


def _joined(symbols: np.ndarray, sizes: np.ndarray, step: int, times: int) -> np.ndarray:
    """Each symbol and those 1, 2, ... ``times`` - 1 steps after it as one number, in the order of their sequences."""
    bits, joined = int(symbols.max()).bit_length(), symbols.astype(np.int64)
    for k in range(1, times):
        joined = joined << bits | symbols[_onward(sizes, k * step)]
    return joined


def rotations(text: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Order of all rotations of several strings, each closed by the symbol 0 and read in a circle.

    Rotations that agree on ``length`` symbols may stand in any order.
    """
    rank, known = text, 1
    while known < length:
        times = min(WORD_BITS // max(1, int(rank.max()).bit_length()), -(-length // known))
        _, rank = np.unique(_joined(rank, sizes, known, times), return_inverse=True)
        known *= times
    return np.argsort(rank)


def wide_symbols(text: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """(symbols, step): ``step`` successive symbols from each place on as one, so that a merge takes fewer passes.

    ``step`` divides ``length``.
    """
    symbols, step = text, 1
    for k in range(WIDENINGS):
        if k:
            _, symbols = np.unique(symbols, return_inverse=True)
        most = min(MOST_STEPS, WORD_BITS // max(1, int(symbols.max()).bit_length()))
        times = max(t for t in range(1, most + 1) if length % (step * t) == 0)
        symbols, step = _joined(symbols, sizes, step, times), step * times
    return symbols, step


def transform(text: np.ndarray, sizes: np.ndarray, order: np.ndarray, step: int = 1) -> np.ndarray:
    """Burrows-Wheeler transform: the symbol ``step`` places before each rotation, in the rotations' order."""
    before = np.empty_like(text)
    before[_onward(sizes, step)] = text
    return before[order]


def merge(transforms: list[np.ndarray], passes: int) -> list[np.ndarray]:
    """Interleave transforms; number of the block of equal symbols for each rotation of each shard."""
    _, symbols = np.unique(np.concatenate(transforms), return_inverse=True)
    edges = np.cumsum(np.bincount(symbols))[:-1]  # every pass sorts the same symbols
    shards = np.split(symbols << 32, np.cumsum([len(own) for own in transforms])[:-1])
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(own) for own in shards])
    block, blocks = np.zeros(len(symbols), dtype=np.int32), 1
    before, places, fresh = np.empty_like(symbols), np.arange(len(symbols)), np.zeros(len(symbols), dtype=bool)
    for _ in range(passes):
        for shard, own in enumerate(shards):
            before[source == shard] = own  # a shard's rotations keep their order
        order = np.sort(before | places) & 0xFFFFFFFF  # by symbol, then by place
        source, block = source[order], block[order]
        np.not_equal(block[1:], block[:-1], out=fresh[1:])
        fresh[edges] = True
        block = np.cumsum(fresh, dtype=np.int32)
        if block[-1] + 1 == blocks:
            break
        blocks = int(block[-1]) + 1
    return [block[source == shard] for shard in range(len(shards))]


def repeated_strings(body: np.ndarray, windows: np.ndarray, leaders: np.ndarray, length: int) -> np.ndarray:
    """Whether each string of ``length`` bytes in the given texts occurs more than once among them.

    Text i has ``windows[i]`` such strings. Equal texts enter the merge once, with
    their number; a leader with one distinct text in several copies needs no merge.
    """
    sizes = windows + length - 1
    starts = np.cumsum(sizes) - sizes
    _, first, same, copies = np.unique(span_hashes(body, starts, starts + sizes), return_index=True,
                                       return_inverse=True, return_counts=True)
    _, group, rivals = np.unique(leaders[first], return_inverse=True, return_counts=True)
    open_ones = np.flatnonzero((rivals[group] > 1) | (copies == 1))
    offsets = np.cumsum(windows[first]) - windows[first]
    repeated = np.ones(windows[first].sum(), dtype=bool)
    if len(open_ones):
        own, inner = sizes[first[open_ones]] + 1, windows[first[open_ones]]
        begins = np.cumsum(own) - own
        text = np.zeros(own.sum(), dtype=np.int64)
        text[_spread(begins, own - 1)] = body[_spread(starts[first[open_ones]], own - 1)] + np.int64(1)
        symbols, step = wide_symbols(text, own, length)
        parts = np.array_split(own, min(SHARDS, len(own)))
        cuts = np.cumsum([part.sum() for part in parts])[:-1]
        where = [rotations(t, part, length) for t, part in zip(np.split(text, cuts), parts)]
        blocks = [transform(s, part, order, step) for s, part, order in zip(np.split(symbols, cuts), parts, where)]
        numbers = np.empty(len(text), dtype=np.int64)
        for at, block, order in zip(np.split(numbers, cuts), merge(blocks, length // step), where):
            at[order] = block
        numbers = numbers[_spread(begins, inner)]
        found = np.bincount(numbers, np.repeat(copies[open_ones], inner))
        repeated[_spread(offsets[open_ones], inner)] = found[numbers] > 1
    return repeated[_spread(offsets[same], windows)]


def drop_repeated_strings(docs: DataFrame, length: int = 200, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The documents without repeated strings: doc_id, kept, n_bytes, n_removed and n_spans.

    A byte goes if some string of ``length`` bytes around it also starts anywhere
    else, in the same document or another; overlaps count. Strings are judged on the
    input, not on what is left. ``kept`` holds the remaining bytes and may cut
    characters in two; ``n_spans`` counts the removed runs. Null texts count as
    empty. Repeated rows remove each other's text. An empty table gives an empty
    result; other columns are ignored.
    """
    chunked, ranges = in_chunks(docs, id_column, text_column, CHUNK_BYTES, CHUNK_BYTES)

    def lead(table: pa.Table) -> pa.Table:
        return questions(table["chunk"][0].as_py(), *Chunk(table, length).known(), ranges)

    def more_than(most: int) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
        return lambda number, places, count: (np.bincount(number, places, minlength=len(count)) > most)[number]

    def look_up(asked: pa.Table) -> pa.Table:
        return pa.concat_tables([answers(asked, SHARED, more_than(1)), answers(asked, CROWDED, more_than(MOST_PLACES))])

    def send(table: pa.Table, replies: pa.Table) -> pa.Table:
        chunk, rows = Chunk(table, length), []
        starts, number, leaders, crowded = chunk.runs(replies, ranges)
        for k, own in range_slices(leaders, ranges).items():
            body = chunk.data[_spread(starts[own], number[own] + length - 1)]
            rows.append((k, table["chunk"][0].as_py(), packed(leaders[own]), packed(number[own]), body.tobytes()))
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 3]
        if len(crowded):
            hashes, _, count = chunk.distinct_strings(crowded)
            rows += [(*row.values(), None) for row in questions(table["chunk"][0].as_py(), hashes, count, ranges).to_pylist()]
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                        names=["range", "chunk", "leaders", "windows", "body"])

    def compare(sent: pa.Table) -> pa.Table:
        """Judge texts around leaders, and strings, which come as hashes and counts without a body."""
        texts, strings = sent.filter(pc.is_valid(sent["body"])), sent.filter(pc.is_null(sent["body"]))
        found = [around(texts)] if len(texts) else []
        if len(strings):
            found.append(answers(strings.rename_columns(["range", "chunk", "hashes", "values", "body"]), STRINGS, more_than(1)))
        return pa.concat_tables([part.select(["chunk", "range", "step", "bits"]) for part in found])

    def around(texts: pa.Table) -> pa.Table:
        leaders, windows = (np.concatenate([unpacked(x) for x in texts[c].to_pylist()]) for c in ("leaders", "windows"))
        body = np.frombuffer(b"".join(texts["body"].to_pylist()), dtype=np.uint8)
        found = repeated_strings(body, windows.astype(np.int64), leaders, length)
        counts = [int(unpacked(x).sum()) for x in texts["windows"].to_pylist()]
        bits = [np.packbits(part).tobytes() for part in np.split(found, np.cumsum(counts)[:-1])]
        return pa.table([texts["chunk"], texts["range"], pa.array([AROUND] * len(bits), pa.int32()), pa.array(bits, pa.binary())],
                        names=["chunk", "range", "step", "bits"])

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = Chunk(table, length)
        starts, number, leaders, crowded = chunk.runs(replies, ranges)
        slices, cover = range_slices(leaders, ranges), np.zeros(len(chunk.data) + 1, dtype=np.int64)
        for key, step, bits in zip(*(replies[c].to_pylist() for c in ("range", "step", "bits"))):
            if step == AROUND:
                at = _spread(starts[slices[key]], number[slices[key]])
                at = at[np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=len(at)) > 0]
                cover[at] += 1
                cover[at + length] -= 1
        if len(crowded):
            hashes, place, _ = chunk.distinct_strings(crowded)
            at = crowded[answered(replies, STRINGS, hashes, ranges)[place]]
            cover[at] += 1
            cover[at + length] -= 1
        gone, kept, removed, spans = np.cumsum(cover[:-1]) > 0, [], [], []
        for low, high in zip(chunk.ends[:-1].tolist(), chunk.ends[1:].tolist()):
            own = gone[low:high]
            kept.append(chunk.data[low:high][~own].tobytes())
            removed.append(int(own.sum()))
            spans.append(int((own[1:] & ~own[:-1]).sum() + own[:1].sum()))
        return pa.table([chunk.ids, pa.array(kept, pa.binary()), pa.array(np.diff(chunk.ends)),
                         pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                        names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    shared = chunked.groupBy("chunk").applyInArrow(lead, QUESTION).groupBy("range").applyInArrow(look_up, ANSWER)
    repeats = (chunked.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(send, TEXTS)
               .groupBy("range").applyInArrow(compare, ANSWER))
    return (chunked.groupBy("chunk").cogroup(shared.unionByName(repeats).groupBy("chunk"))
            .applyInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))
