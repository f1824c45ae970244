"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has a codebook of its own, and the pairs of codes form a
grid of cells. A vector is stored in the cell of its two nearest codes. As a
query it walks through the cells from the nearest one outwards, by the sum of
both halves' distances, until the target recall is reached. That depth is fitted on
vectors placed exactly at the similarity threshold from a sample. Cosines are
then computed in double precision for all pairs that meet in a cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.components import UNNAMED, connected_components
from tabstudy.session import stored

#: Most vectors that codebooks and depth are fitted on; wanted vectors per cell; most codes per half.
SAMPLE, PER_CELL, MOST_CODES = 20_000, 1000, 1024
RECALL = 0.9995
#: Most stored vectors and most queries of a cell that one task compares at once.
BLOCK = 2048


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares of tiny and huge numbers finite
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class Grid:
    """Codebooks of both halves and the depth of the walk."""

    def __init__(self, sample: np.ndarray, codes: int, threshold: float, recall: float = RECALL, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.middle = (sample.shape[1] + 1) // 2
        self.books = [_codebook(half, codes, rng) for half in self._halves(sample)]
        side = rng.normal(size=sample.shape)
        side -= (side * sample).sum(axis=1, keepdims=True) * sample
        length = np.sqrt((side * side).sum(axis=1, keepdims=True))
        near = threshold * sample + np.sqrt(1 - threshold ** 2) * np.divide(side, length, where=length > 0, out=side * 0)
        cells = self.cells(near)
        depth = sum(d[np.arange(len(sample)), c] for d, c in zip(self._distances(sample), cells))
        self.depth = float(np.quantile(depth, recall))

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.middle], vectors[:, self.middle:]

    def cells(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Nearest code of each half."""
        return [_squares(half, book).argmin(axis=1) for half, book in zip(self._halves(vectors), self.books)]

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each half to the border of every code's region, 0 in its own."""
        found = []
        for half, book in zip(self._halves(vectors), self.books):
            squares = _squares(half, book)
            home = squares.argmin(axis=1)
            between = np.sqrt(_squares(book, book))[home]
            gap = squares - squares[np.arange(len(half)), home][:, None]
            found.append(np.divide(gap, 2 * between, where=between > 1e-9, out=np.zeros_like(gap)) ** 2)
        return found

    def walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) of all cells that each vector visits.

        Both halves' codes are sorted by distance. The walk takes the first codes of
        one half with ever later ones of the other and turns back where the summed
        distance passes the depth.
        """
        left, right = self._distances(vectors)
        orders = np.argsort(left, axis=1), np.argsort(right, axis=1)
        left, right = (np.take_along_axis(d, o, axis=1) for d, o in zip((left, right), orders))
        rows, cells, codes = [], [], len(self.books[1])
        for i in range(left.shape[1]):
            live = np.flatnonzero(left[:, i] <= self.depth)
            if not len(live):
                break
            for j in range(codes):
                live = live[left[live, i] + right[live, j] <= self.depth]
                if not len(live):
                    break
                rows.append(live)
                cells.append(orders[0][live, i] * codes + orders[1][live, j])
        return np.concatenate(rows), np.concatenate(cells)


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    found = (points * points).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres * centres).sum(axis=1)
    return np.maximum(found, 0)


def _codebook(points: np.ndarray, codes: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """k-means centres of the points."""
    points = np.unique(points, axis=0)
    centres = points[rng.choice(len(points), min(codes, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(axis=1)
        number = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, minlength=len(centres)) for column in points.T], axis=1)
        centres = np.where(number[:, None] > 0, sums / np.maximum(number, 1)[:, None], centres)
    return centres


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _compare(threshold: float, stored_rows: pa.Table, queries: pa.Table) -> pa.Table:
    """Links of one block of stored vectors with one block of queries.

    Every query gets the number of vectors it links with. The links themselves
    shrink to one row per vector: the smallest id that it reaches in the block.
    """
    ids, seekers = stored_rows["id"].to_numpy(), queries["id"].to_numpy()
    found = []
    if len(ids) and len(seekers):
        linked = unit(_matrix(queries["vector"])) @ unit(_matrix(stored_rows["vector"])).T >= threshold
        linked &= seekers[:, None] != ids
        copies = linked @ stored_rows["copies"].to_numpy()
        label, most = np.minimum(seekers, np.iinfo(np.int64).max), np.iinfo(np.int64).max
        while True:
            across = np.where(linked, label[:, None], most).min(axis=0)
            across = np.minimum(across, np.where(linked.any(axis=0), ids, most))
            new = np.minimum(label, np.where(linked, across, most).min(axis=1))
            if (new == label).all():
                break
            label = new
        active, reached = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        found = [np.concatenate([seekers[active], ids[reached]]),
                 np.concatenate([copies[active], np.zeros(len(reached), dtype=copies.dtype)]).astype(np.int64),
                 np.concatenate([label[active], across[reached]])]
    return pa.table([pa.array(f, pa.int64()) for f in found or ([], [], [])], names=["id", "links", "root"])


def link_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = RECALL, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors link if their cosine is at least ``threshold``. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest id reachable by
    links, itself included, and ``kept`` marks the vector with that id. Vectors that
    are null, empty or zero, or hold null or non-finite components, link with
    nothing; vectors of different lengths never link. Repeated rows count as
    vectors of their own. A vector with a null id links like any other, but never names
    a component; different vectors with one id count as that id's copies of themselves
    and don't link. An empty table gives an empty result; other columns are ignored.

    Equal vectors are compared once. Cells with many vectors are split into blocks.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.when(usable, F.col(vector_column)).alias("vector"),
    ).withColumns({"_a": F.xxhash64("vector"), "_b": F.hash("vector"), "_size": F.coalesce(F.size("vector"), F.lit(0))})
    distinct = stored(rows.where("vector IS NOT NULL").groupBy("_size", "_a", "_b").agg(
        F.coalesce(F.min("vec_id"), F.lit(UNNAMED) + F.shiftrightunsigned("_a", 2)).alias("id"),
        F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    found = None
    for size, count in distinct.groupBy("_size").count().collect():
        own = distinct.where(F.col("_size") == size)
        part = _links_of(own, count, threshold, recall)
        found = part if found is None else found.unionByName(part)
    marks = rows.select("vec_id", "_size", "_a", "_b", F.col("vector").isNotNull().alias("_usable"))
    if found is None:
        return marks.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (distinct.drop("vector").join(links, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
              .select("_size", "_a", "_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
                      F.coalesce("root", "id").alias("_root"), F.lit(True).alias("_usable")))
    component = F.coalesce(F.when(F.col("_root") < UNNAMED, F.col("_root")), "vec_id")
    return marks.join(groups, ["_size", "_a", "_b", "_usable"], "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _links_of(distinct: DataFrame, count: int, threshold: float, recall: float) -> DataFrame:
    sample = distinct.orderBy("_a", "_b").select("vector").limit(SAMPLE).toArrow()
    codes = min(MOST_CODES, max(1, round((count / PER_CELL) ** 0.5)))
    grid = Grid(unit(_matrix(sample["vector"])), codes, threshold, recall)
    width = len(grid.books[1])

    def place(batches: Iterator[pa.RecordBatch], queries: bool) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(s, 1024) for s in range(0, len(whole), 1024)):
                points = unit(_matrix(batch.column(2)))
                if queries:
                    at, cells = grid.walk(points)
                else:
                    at, (left, right) = np.arange(len(points)), grid.cells(points)
                    cells = left * width + right
                kept = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int64)), *kept.columns],
                                                 names=["cell", "id", "copies", "vector"])

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows with a column ``own``, their block, and the number of blocks of crowded cells."""
        crowded = rows.groupBy("cell").count().where(F.col("count") > BLOCK).select(
            "cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
        placed = rows.join(crowded, "cell", "left").withColumn(
            "own", F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).cast("int")).drop("blocks")
        return placed, crowded

    def facing(rows: DataFrame, crowded: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for every block on the other side of its cell."""
        return (rows.join(crowded, "cell", "left").withColumn(
            other, F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
            .withColumnRenamed("own", own).drop("blocks"))

    rows = distinct.select("id", "copies", "vector")
    schema = f"cell long, id long, copies long, vector {distinct.schema['vector'].dataType.simpleString()}"
    homes = stored(rows.mapInArrow(lambda b: place(b, False), schema), "vector-cells")
    visits = stored(rows.mapInArrow(lambda b: place(b, True), schema), "vector-visits")
    (homes, many_homes), (visits, many_visits) = split(homes), split(visits)
    keys = ["cell", "i", "j"]
    return (facing(homes, many_visits, "i", "j").groupBy(*keys)
            .cogroup(facing(visits, many_homes, "j", "i").groupBy(*keys))
            .applyInArrow(lambda a, b: _compare(threshold, a, b), "id long, links long, root long"))
