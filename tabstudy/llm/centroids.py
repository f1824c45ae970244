"""Clusters around centroids with heap-ordered bounds.

A vector stays with its centroid as long as the gap between its distances to the
nearest and the second nearest one is larger than what the centroids have moved
since. Each cluster keeps these gaps in a heap, offset by the drift that the cluster
had accumulated when the vector came in. So a round pops the vectors whose gap is
used up, compares them with all centroids again, and never looks at the others.

Vectors are packed into chunks, each with heaps of its own. The chunks stay where
they are; only sums per cluster travel. All numbers are integers, so neither the
order of additions nor the number of tasks changes the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.vectors import scaled_rows
from tabstudy.session import stored

#: Rounding may not make a gap look wider, or a drift smaller, than it is.
SLACK = 1e-12
CHUNK = ("ids binary, valid binary, points binary, owner binary, heaps array<struct<gaps: binary, members: binary>>, "
         "sums array<long>, rescanned long")


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to each centre."""
    found = np.empty((len(points), len(centres)), dtype=np.int64)
    for number, centre in enumerate(centres):
        away = points - centre
        np.einsum("ij,ij->i", away, away, out=found[:, number])
    return found


class Chunk:
    """A piece of the vectors, their clusters, and one heap of gaps per cluster."""

    def __init__(self, ids: pa.Array, points: np.ndarray, clusters: int) -> None:
        self.valid, self.ids = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
        self.points, self.owner = points.astype(np.int32), np.full(len(points), -1, dtype=np.int32)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(clusters)]
        self.sums = np.zeros((clusters, points.shape[1] + 1), dtype=np.int64)  # the last column counts
        self.rescanned = 0

    def move(self, centres: np.ndarray, drift: np.ndarray) -> None:
        """Give every vector whose gap the drift has used up to its nearest centre."""
        if (self.owner < 0).any():
            expired = np.arange(len(self.points))
        else:
            popped = []
            for heap, limit in zip(self.heaps, drift.tolist()):
                while heap and heap[0][0] <= limit:
                    popped.append(heappop(heap)[1])
            expired = np.array(popped, dtype=np.int64)
        self.rescanned = len(expired)
        points = self.points[expired].astype(np.int64)
        squares = _distances(points, centres)
        nearest = squares.argmin(axis=1)  # the first of equal ones
        lengths = np.sqrt(np.sort(squares, axis=1)[:, :2])
        second = lengths[:, 1] if len(centres) > 1 else np.inf
        gaps = second * (1 - SLACK) - lengths[:, 0] * (1 + SLACK) + drift[nearest]
        rows = np.column_stack([points, np.ones(len(points), dtype=np.int64)])
        before = self.owner[expired]
        for cluster, heap in enumerate(self.heaps):
            self.sums[cluster] += rows[nearest == cluster].sum(axis=0) - rows[before == cluster].sum(axis=0)
            entries = zip(gaps[nearest == cluster].tolist(), expired[nearest == cluster].tolist())
            if heap:
                for entry in entries:
                    heappush(heap, entry)
            else:
                heap.extend(entries)
                heapify(heap)
        self.owner[expired] = nearest

    def row(self) -> dict:
        heaps = [(np.array([g for g, _ in heap]), np.array([m for _, m in heap], dtype=np.int32)) for heap in self.heaps]
        return {"ids": self.ids.tobytes(), "valid": self.valid.tobytes(), "points": self.points.tobytes(),
                "owner": self.owner.tobytes(),
                "heaps": [{"gaps": g.tobytes(), "members": m.tobytes()} for g, m in heaps],
                "sums": self.sums.ravel().tolist(), "rescanned": self.rescanned}

    @classmethod
    def of(cls, row: dict) -> Chunk:
        chunk = cls.__new__(cls)
        chunk.ids, chunk.valid = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["valid"], bool)
        chunk.points = np.frombuffer(row["points"], np.int32).reshape(len(chunk.ids), -1)
        chunk.owner = np.frombuffer(row["owner"], np.int32).copy()
        chunk.heaps = [list(zip(np.frombuffer(h["gaps"]).tolist(), np.frombuffer(h["members"], np.int32).tolist()))
                       for h in row["heaps"]]
        chunk.sums = np.array(row["sums"], dtype=np.int64).reshape(len(chunk.heaps), -1)
        chunk.rescanned = row["rescanned"]
        return chunk


def _rows(batch: pa.RecordBatch) -> Iterator[Chunk]:
    for place in range(len(batch)):
        yield Chunk.of(batch.slice(place, 1).to_pylist()[0])


def _first_centres(vectors: DataFrame, clusters: int, size: int, scale: int, seed: int) -> np.ndarray:
    """The usable vectors with the smallest digests of seed and id."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = scaled_rows(batch.column(1), size, scale)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), pa.array(list(values), pa.list_(pa.int64()))], names=["id", "point"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = vectors.mapInArrow(usable, "id long, point array<long>").orderBy(
        digest.asc_nulls_last(), "point").limit(clusters).collect()
    return np.array([r.point for r in chosen], dtype=np.int64).reshape(len(chosen), size)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    seed: int = 3, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, cluster, distance (squared, to its final centroid),
    cluster_inertia, inertia and centroid_sha256.

    Components become floor(scale * c). A round gives every vector to its nearest
    centroid (the smaller number of equally near ones) and moves each centroid to the
    rounded-down mean of its vectors; a centroid without vectors stays. After all
    rounds the vectors are given away once more. ``centroid_sha256`` digests the
    centroid's numbers, joined by commas.

    Only vectors of ``size`` finite components take part (see ``scaled_rows`` for
    huge ones); the others are not in the result. With fewer vectors than clusters
    each starts a cluster of its own. Repeated rows count as vectors of their own, and
    null ids are kept but start no cluster before others do. An empty table gives an
    empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    centres = _first_centres(rows, clusters, size, scale, seed)
    if not len(centres):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    clusters, drift = len(centres), np.zeros(len(centres))

    def pack(batches: Iterator[pa.RecordBatch], centres: np.ndarray, drift: np.ndarray) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = scaled_rows(batch.column(1), size, scale)
            if len(places):
                chunk = Chunk(batch.column(0).take(pa.array(places)), values, clusters)
                chunk.move(centres, drift)
                yield _packed(chunk)

    def again(batches: Iterator[pa.RecordBatch], centres: np.ndarray, drift: np.ndarray) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _rows(batch):
                chunk.move(centres, drift)
                yield _packed(chunk)

    state = None
    for _ in range(rounds + 1):
        step, source = (pack, rows) if state is None else (again, state)
        # a lost executor costs a replay of its chunks, from the vectors on
        moved = source.mapInArrow(lambda b, f=step, c=centres, d=drift: f(b, c, d), CHUNK).persist(StorageLevel.DISK_ONLY)
        sums = moved.select(F.posexplode("sums").alias("place", "total")).groupBy("place").agg(F.sum("total")).collect()
        if state is not None:
            state.unpersist()
        state, final = moved, centres
        table = np.zeros(clusters * (size + 1), dtype=object)
        for place, total in sums:  # one row a cluster and component
            table[place] = total
        table = table.reshape(clusters, size + 1)
        centres = np.array([[int(t) // int(row[-1]) for t in row[:-1]] if row[-1] else old.tolist()
                            for row, old in zip(table, centres)], dtype=np.int64).reshape(clusters, size)
        away = np.sqrt(((centres - final) ** 2).sum(axis=1)) * (1 + SLACK)
        others = [np.delete(away, c).max(initial=0) for c in range(clusters)]
        drift = (drift + away + others) * (1 + SLACK)

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _rows(batch):
                away = chunk.points - final[chunk.owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunk.ids, mask=~chunk.valid), pa.array(chunk.owner), pa.array((away * away).sum(axis=1))],
                    names=["vec_id", "cluster", "distance"])

    found = stored(state.mapInArrow(distances, "vec_id long, cluster int, distance long"), "clusters")
    state.unpersist()
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, final[c].tolist())).encode()).hexdigest())
             for c in inertia]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select(  # one row a cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _packed(chunk: Chunk) -> pa.RecordBatch:
    kinds = pa.schema([("ids", pa.binary()), ("valid", pa.binary()), ("points", pa.binary()), ("owner", pa.binary()),
                       ("heaps", pa.list_(pa.struct([("gaps", pa.binary()), ("members", pa.binary())]))),
                       ("sums", pa.list_(pa.int64())), ("rescanned", pa.int64())])
    return pa.RecordBatch.from_pylist([chunk.row()], schema=kinds)
