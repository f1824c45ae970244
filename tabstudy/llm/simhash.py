"""SimHash near-duplicates by anchor-point covering.

Anchors are the codewords of a covering code on the first 46 bits of a
fingerprint: two binary Golay codes of 23 bits each. That code is perfect with
covering radius 3 per half, so every fingerprint has exactly one nearest anchor
within the radius. Two fingerprints at most ``d`` bits apart have a point
between them at most ceil(d / 2) bits from each, and the anchor of that point
lies within the covering radius plus ceil(d / 2) of both. Each fingerprint is
therefore copied to every anchor that close, and only fingerprints that meet at
an anchor are compared, on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.components import UNNAMED, connected_components, labels_of
from tabstudy.session import stored

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
HALF_BITS = 23
#: Most fingerprints of one anchor that are compared in one piece.
BLOCK = 2048


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of ``text``, an unsigned 64-bit number.

    Letters A-Z count as lower case; words are separated by the blanks 0x20 and
    0x09 to 0x0D. A text shorter than one shingle gives one shingle of all its
    words; null and blank texts give 0.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(parts))
    starts, ends = starts[:len(parts) - width + 1].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 1 << 16):  # bounds the memory of very long texts
        shingles = [joined[a:b] for a, b in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), dtype=np.uint64, count=len(shingles))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for s in range(0, len(bits), 255):
            ones += bits[s:s + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed long."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(each, "doc_id long, fingerprint long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    rest = words.astype(np.uint32)
    for bit in range(HALF_BITS - 1, 10, -1):
        rest = np.where(rest >> np.uint32(bit) & np.uint32(1), rest ^ np.uint32(GOLAY << (bit - 11)), rest)
    return rest


def _leaders() -> np.ndarray:
    """Error pattern of at most 3 bits for each syndrome of the Golay code."""
    table = np.zeros(1 << 11, dtype=np.uint32)
    for weight in (1, 2, 3):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(HALF_BITS), weight)],
                          dtype=np.uint32)
        table[_syndrome(errors)] = errors
    return table


LEADERS = _leaders()


def _nearest(halves: np.ndarray) -> np.ndarray:
    """Nearest codeword of each 23-bit word, as its 12 information bits."""
    return ((halves.astype(np.uint32) ^ LEADERS[_syndrome(halves)]) >> np.uint32(11)).astype(np.int64)


def anchors(values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor within the covering radius plus ``reach``."""
    mask = np.uint64((1 << HALF_BITS) - 1)
    halves = (values & mask).astype(np.uint32), (values >> np.uint64(HALF_BITS) & mask).astype(np.uint32)
    near = []
    for half in halves:
        by_flips = []
        for flips in range(reach + 1):
            patterns = [sum(1 << b for b in bits) for bits in combinations(range(HALF_BITS), flips)]
            by_flips.append(np.stack([_nearest(half ^ np.uint32(p)) for p in patterns], axis=1))
        near.append(by_flips)
    found = [(left[:, a, None] << 12) | right
             for i, left in enumerate(near[0]) for right in near[1][:reach + 1 - i] for a in range(left.shape[1])]
    both = np.sort(np.concatenate(found, axis=1), axis=1)
    keep = np.ones(both.shape, dtype=bool)
    keep[:, 1:] = both[:, 1:] != both[:, :-1]
    rows = np.nonzero(keep)[0]
    return rows, both[keep]


def _links(values: np.ndarray, ids: np.ndarray, keys: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of one key that are near each other.

    ``keys`` is sorted. Short runs give each near pair; long ones a star for each
    group of connected fingerprints, so the links never outgrow the rows much.
    """
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    lengths = np.diff(np.concatenate([starts, [len(keys)]]))
    room = np.repeat(starts + lengths, lengths) - np.arange(len(keys))  # rows from here to the end of the run
    long_run = np.repeat(lengths > 16, lengths)
    at = np.flatnonzero(~long_run)
    a, b = [], []
    for step in range(1, 16):
        at = at[room[at] > step]
        near = at[np.bitwise_count(values[at] ^ values[at + step]) <= distance]
        a.append(ids[near])
        b.append(ids[near + step])
    for start, length in zip(starts[lengths > 16], lengths[lengths > 16]):
        own, own_ids = values[start:start + length], ids[start:start + length]
        label = labels_of(np.concatenate([
            np.bitwise_count(own[s:s + 256, None] ^ own) <= distance for s in range(0, length, 256)]))
        star = np.flatnonzero(label != np.arange(length))
        a.append(own_ids[star])
        b.append(own_ids[label[star]])
    return np.concatenate(a), np.concatenate(b)


def near_links(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``distinct`` holds each fingerprint once: (id, fingerprint), both long.
    Anchors with more than ``BLOCK`` fingerprints are compared block by block,
    each pair of blocks in a group of its own.
    """
    reach = (distance + 1) // 2

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(s, 8192) for s in range(0, len(batch), 8192)):
                ids, values = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                rows, anchor = anchors(values.view(np.uint64), reach)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(ids[rows]), pa.array(values[rows])],
                                                 names=["anchor", "id", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            keys = np.stack([table.column(i).to_numpy() for i in (0, 1, 2)])
            changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
            cut = int(changes[-1]) + 1 if len(changes) else 0  # the last run may go on in the next batch
            rest = table.slice(cut)
            if cut:
                yield linked(table.slice(0, cut))
        if rest is not None and len(rest):
            yield linked(rest)

    def linked(table: pa.Table) -> pa.RecordBatch:
        keys = np.stack([table.column(i).to_numpy() for i in (0, 1, 2)])
        run = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])
        a, b = _links(table.column(4).to_numpy().view(np.uint64), table.column(3).to_numpy(), run, distance)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    copies = distinct.select("id", "fingerprint").mapInArrow(replicate, "anchor long, id long, fingerprint long")
    crowded = (copies.groupBy("anchor").count().where(F.col("count") > BLOCK)
               .select("anchor", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = (copies.join(crowded, "anchor", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("anchor", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "id", "fingerprint"))
    return (pairs.repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j")
            .mapInArrow(compare, "a long, b long"))


def simhash_groups(docs: DataFrame, words: int = 3, distance: int = 2, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable by links, itself
    included. ``fingerprint`` has 16 hexadecimal digits. Null and blank texts have
    fingerprint 0 and are linked like any other. Repeated rows are kept. A null id
    never becomes a component id while its group has another id; a group of null ids
    alone has a null component id. An empty table gives an empty result; other columns
    are ignored. Ids from 2^62 on stand for null ones.
    """
    found = _grouped(docs.select(row_key(docs, id_column, text_column).alias("doc_id"), text_column), words, distance, text_column)
    named = [F.when(F.col(c) < UNNAMED, F.col(c)).alias(c) for c in ("doc_id", "component_id")]
    return found.select(named[0], F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), named[1])


def row_key(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Column:
    """The id, or for a null id a number beyond all ids that depends on the text."""
    return F.coalesce(docs[id_column].cast("long"), F.lit(UNNAMED) + F.shiftrightunsigned(F.xxhash64(docs[text_column]), 2))


def _grouped(docs: DataFrame, words: int, distance: int, text_column: str) -> DataFrame:
    """(doc_id, fingerprint, component_id) of documents without null ids."""
    marked = stored(fingerprints(docs, words, "doc_id", text_column), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, distance))
    groups = (distinct.join(roots, F.col("id") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("root", "id").alias("component_id")))
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """The documents without near copies: one row of each group stays, all columns kept.

    The row with the group's smallest ``doc_id`` stays, of repeated rows only one. A
    row with a null id stays if its group has no other id. Null and blank texts are one
    group. An empty table gives an empty result.
    """
    rows = docs.select(row_key(docs).alias("key"), F.xxhash64("text").alias("digest"), F.struct(*docs.columns).alias("document"))
    groups = _grouped(docs.select(row_key(docs).alias("doc_id"), "text"), words, distance, "text")
    kept = stored(groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct(), "kept-ids")
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key", "digest"]).select("document.*")
