"""Sharding of documents by a minimax contiguous partition.

Equal texts form atomic groups. The groups stand in the order of their text
hash; consecutive groups share one of ``CELLS`` hash cells, whose summed sizes
are all that the planning step sees. A binary search finds the smallest shard
capacity for which a greedy pass over the ordered cells needs no more than the
wanted number of shards, and the cuts are made under that capacity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstudy.session import stored


#: Hash cells, and so the most rows that planning brings to the Spark driver.
CELLS = 1 << 16
#: Independent numbering ranges per shard.
RANGES = 1024


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """First position of every shard but the first, for ordered atomic sizes.

    The largest shard is as small as a contiguous partition allows. Among the
    cuts that keep to it, each is the one nearest to an even split. Without
    sizes all shards are empty.
    """
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))])
    low, high = int(max(sizes, default=0)), int(ends[-1])
    while low < high:
        capacity, at = (low + high) // 2, 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        low, high = (low, capacity) if at == len(sizes) else (capacity + 1, high)
    latest = [len(sizes)]  # the earliest start from which the last k shards still hold everything
    for _ in range(shards - 1):
        latest.append(int(np.searchsorted(ends, ends[latest[-1]] - low, "left")))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        ideal = int(np.searchsorted(ends, ends[at] + (ends[-1] - ends[at]) / (left + 1), "left"))
        if ideal > at and 2 * ends[at] + 2 * (ends[-1] - ends[at]) / (left + 1) < ends[ideal] + ends[ideal - 1]:
            ideal -= 1
        most = int(np.searchsorted(ends, ends[at] + low, "right")) - 1
        at = min(max(ideal, latest[left], at), most)
        cuts.append(at)
    return cuts


def _cell(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 48).cast("int")


def _shard(cell: Column, cuts: list[int]) -> Column:
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (cell >= cut).cast("int")
    return shard


def _plan(measured: DataFrame, shards: int) -> list[int]:
    cells = measured.groupBy("_cell").agg(F.sum("size").alias("size")).collect()
    sizes = np.zeros(CELLS, dtype=np.int64)
    for cell, size in cells:
        sizes[cell] = size
    return minimax_cuts(sizes.tolist(), shards)


def assign_shards(docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 length plus 8. Equal texts share a shard, and a
    null text counts as empty. ``slot`` numbers the documents of a shard from 0
    without gaps. Repeated rows and null ids get slots of their own. An empty
    table gives an empty result; other columns are ignored.

    Slots come from many small ranges per shard, placed one after another by
    their counts, so that no task sorts a whole shard.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    measured = stored(docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        _cell(F.col(text_column)).alias("_cell"),
    ), "document-sizes")
    cuts = _plan(measured, shards)
    placed = measured.select(
        "doc_id", "size", "text_crc32", _shard(F.col("_cell"), cuts).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(RANGES)).cast("int").alias("_range"))
    counts = placed.groupBy("shard", "_range").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_range").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("_row", F.row_number().over(within))
            .join(F.broadcast(offsets), ["shard", "_range"])  # at most shards x RANGES rows
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_offset") + F.col("_row") - 1).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 24, text_column: str = "text", files: int = 8) -> None:
    """Write the documents, all columns kept, to ``path/shard=<n>/``.

    A shard is written by up to ``files`` tasks. The column ``shard`` must be free.
    """
    measured = docs.select((F.octet_length(F.coalesce(F.col(text_column), F.lit(""))) + 8).alias("size"),
                           _cell(F.col(text_column)).alias("_cell"))
    cuts = _plan(measured, shards)
    spread = F.pmod(F.xxhash64(*docs.columns), F.lit(files))
    (docs.withColumn("shard", _shard(_cell(F.col(text_column)), cuts))
     .repartition(shards * files, "shard", spread).write.partitionBy("shard").parquet(path))
