"""Questions between chunks of a corpus and ranges of a hash space.

Operators that look for repeated pieces of text hash very many of them. Instead
of a row for each piece, every chunk of documents sends one packed, sorted list
of distinct hashes to each hash range. The range compares the lists of all
chunks and answers with one bit per hash, in the order in which it was asked.
A piece that occurs in very many documents is therefore one entry per chunk.

Chunks and ranges are sized for executors with little memory. A list gets shorter
as the corpus grows, so for corpora of many terabytes both sizes should grow with
the executors, to some hundred megabytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes of a chunk, and of the text whose hashes one range compares.
CHUNK_BYTES, RANGE_BYTES = 6 << 20, 16 << 20
QUESTION = "range int, chunk int, hashes binary, values binary"
ANSWER = "chunk int, range int, step int, bits binary"


def in_chunks(docs: DataFrame, id_column: str, text_column: str, chunk_bytes: int = CHUNK_BYTES,
              range_bytes: int = RANGE_BYTES) -> tuple[DataFrame, int]:
    """(doc_id, text, chunk) of all documents, and the number of hash ranges for their size."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = max(least, size // chunk_bytes)
    return (rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(chunks)).cast("int")),
            max(least, size // range_bytes))


def packed(values: np.ndarray) -> bytes:
    """Sorted or small integers as byte planes, which compress well where high bytes are zero."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint64)[:, 0]


def range_slices(hashes: np.ndarray, ranges: int) -> dict[int, slice]:
    """The ranges that occur in sorted hashes, by their high bits, and where."""
    number = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    return {k: slice(*own) for k, *own in zip(number[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(hashes)])}


def questions(chunk: int, hashes: np.ndarray, values: np.ndarray, ranges: int, dropped: int = 0) -> pa.Table:
    """Rows that ask every range about a chunk's sorted distinct hashes.

    ``values`` go along; the lowest ``dropped`` bits of the hashes do not.
    """
    short = hashes >> np.uint64(dropped)
    rows = [(k, chunk, packed(np.diff(short[own], prepend=np.uint64(0))), packed(values[own]))
            for k, own in range_slices(hashes, ranges).items()]
    return _table(rows, ["range", "chunk", "hashes", "values"], [pa.int32(), pa.int32(), pa.binary(), pa.binary()])


def answers(asked: pa.Table, step: int, judge: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> pa.Table:
    """Answer the questions of one range.

    ``judge`` gets the number of each entry's hash, counted from 0, the entry's
    value, and the number of entries per hash; it returns a boolean per entry.
    """
    lists = [np.cumsum(unpacked(h), dtype=np.uint64) for h in asked["hashes"].to_pylist()]
    values = np.concatenate([unpacked(v) for v in asked["values"].to_pylist()])
    _, number, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    bits, at, rows = judge(number, values, count), 0, []
    for chunk, key, own in zip(asked["chunk"].to_pylist(), asked["range"].to_pylist(), lists):
        rows.append((chunk, key, step, np.packbits(bits[at:at + len(own)]).tobytes()))
        at += len(own)
    return _table(rows, ["chunk", "range", "step", "bits"], [pa.int32(), pa.int32(), pa.int32(), pa.binary()])


def answered(replies: pa.Table, step: int, hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The answers to a chunk's questions, one boolean per sorted distinct hash."""
    found, slices = np.zeros(len(hashes), dtype=bool), range_slices(hashes, ranges)
    for key, own, bits in zip(*(replies[c].to_pylist() for c in ("range", "step", "bits"))):
        if own == step:
            at = slices[key]
            found[at] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=at.stop - at.start)
    return found


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)], names=names)


def texts_of(table: pa.Table) -> Iterator[pa.Array]:
    yield from table["text"].chunks
