"""Whitening of embeddings with covariances from sums of squares alone.

The covariance of two dimensions follows from three variances, as
2 cov(a, b) = var(a + b) - var(a) - var(b). So one pass adds up the exact squared
centred values of every dimension and of every sum of two dimensions. These are
integers: their total is the same in any order and on any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.vectors import scaled_rows
from tabstudy.session import stored

#: Variances below this share of the total are rounding errors of the solver, not directions.
FLAT = 1e-12
LOW = (1 << 32) - 1


@dataclass
class Fit:
    """What the whole table says about its vectors."""

    count: int
    totals: list[int]  # per dimension, of the shifted values
    axes: np.ndarray  # one unit eigenvector a column, by falling variance
    variances: np.ndarray
    trace: float

    @property
    def floors(self) -> np.ndarray:
        """Whole part of each dimension's mean."""
        return np.array([t // self.count for t in self.totals], dtype=np.int64)

    @property
    def rests(self) -> np.ndarray:
        """What the whole part leaves of each total."""
        return np.array([t % self.count for t in self.totals], dtype=np.int64)


def _shifted(column: pa.Array, size: int, scale: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    places, values = scaled_rows(column, size, scale)
    return places, values + shift


def _count_and_totals(vectors: DataFrame, size: int, scale: int, shift: int) -> tuple[int, list[int]]:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(size, dtype=np.int64)
        for batch in batches:
            _, values = _shifted(batch.column(0), size, scale, shift)
            count, total = count + len(values), total + values.sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size + 1)), pa.array(np.append(total, count))], names=["place", "total"])

    sums = dict(vectors.mapInArrow(each, "place long, total long").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)"))).collect())  # one row a dimension
    return int(sums.get(size, 0)), [int(sums.get(i, 0)) for i in range(size)]


def _squares(vectors: DataFrame, size: int, scale: int, shift: int, floors: np.ndarray) -> dict[tuple[int, int], int]:
    """Sum of the squares of each dimension (i, i) and of each sum of two (i, j), centred by ``floors``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros((2, size, size), dtype=np.int64)
        for batch in batches:
            _, values = _shifted(batch.column(0), size, scale, shift)
            centred = np.ascontiguousarray((values - floors).T)
            for i in range(size):
                square = centred[i:] + centred[i]
                square[0] = centred[i]
                square *= square
                high[i, i:] += (square >> 32).sum(axis=1)
                low[i, i:] += (square & LOW).sum(axis=1)
        left, right = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(left), pa.array(right), pa.array(high[left, right]), pa.array(low[left, right])],
            names=["i", "j", "high", "low"])

    sums = vectors.mapInArrow(each, "i long, j long, high long, low long").groupBy("i", "j").agg(
        *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")])
    return {(r.i, r.j): (int(r.high) << 32) + int(r.low) for r in sums.collect()}  # one row a pair of dimensions


def fit_whitening(vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 0,
                  vector_column: str = "embedding") -> tuple[int, Fit | None]:
    """The common length of the vectors, and the axes of largest variance; None without usable vectors."""
    column = vectors.select(F.col(vector_column).alias("vector"))
    lengths = column.where("vector IS NOT NULL AND size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return 0, None
    size = common["size"]
    count, totals = _count_and_totals(column, size, scale, shift)
    if not count:
        return size, None
    fit = Fit(count, totals, np.zeros((size, 0)), np.zeros(0), 0.0)
    squares, rests = _squares(column, size, scale, shift, fit.floors), [t % count for t in totals]

    def variance(i: int, j: int) -> int:
        """count * sum of squares around the true mean, as the rest of the mean is still in the squares."""
        return count * squares[i, j] - (rests[i] + (rests[j] if i != j else 0)) ** 2

    covariance = np.zeros((size, size))
    own = [variance(i, i) for i in range(size)]
    for i in range(size):
        covariance[i, i] = Fraction(own[i], count * count)
        for j in range(i + 1, size):
            covariance[i, j] = covariance[j, i] = Fraction(variance(i, j) - own[i] - own[j], 2 * count * count)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > FLAT * max(np.trace(covariance), 1e-300)]
    axes = axes[:, order]
    heaviest = axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]
    return size, Fit(count, totals, axes * np.where(heaviest < 0, -1, 1), variances[order], float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 0, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """One row per vector and component: its coordinate with mean 0 and variance 1.

    Components become the integers floor(scale * c) + shift first. Columns: vec_id,
    component (from 1, by falling variance), n (vectors in the fit), deviation (sum
    over dimensions of (n * x - total)^2, exact), whitened, explained (share of the
    total variance) and identity_error (largest entry of the whitened vectors'
    covariance minus the identity, measured on the result).

    Left out are vectors that are null, hold null, non-finite or huge components
    (see ``scaled_rows``), or differ in length from most others. Directions without
    variance give no component, so equal vectors alone give an empty result, like an
    empty table. Repeated rows and null ids are kept; other columns are ignored.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    size, fit = fit_whitening(vectors, components, scale, shift, vector_column)
    if fit is None or not len(fit.variances):
        return spark.createDataFrame([], schema)
    count, floors, rests = fit.count, fit.floors, fit.rests
    weights = fit.axes / np.sqrt(fit.variances)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = _shifted(batch.column(1), size, scale, shift)
            centred = values - floors
            white = (centred - rests / count) @ weights
            widest = int(np.abs(centred).max(initial=0)) * count + count
            if widest ** 2 * size < 1 << 63:
                distance = ((centred * count - rests) ** 2).sum(axis=1)
            else:
                distance = ((centred.astype(object) * count - rests.astype(object)) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(places)),
                pa.array([Decimal(int(d)) for d in distance], pa.decimal128(38, 0)),
                pa.array(list(white), pa.list_(pa.float64())),
            ], names=["vec_id", "deviation", "white"])

    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    white = stored(rows.mapInArrow(each, "vec_id long, deviation decimal(38,0), white array<double>"), "whitened")
    found = range(len(fit.variances))
    error = white.agg(F.greatest(F.lit(0.0), *[
        F.abs(F.covar_pop(F.col("white")[i], F.col("white")[j]) - (1.0 if i == j else 0.0))
        for i in found for j in found if i <= j])).first()[0]
    explained = F.array(*[F.lit(float(v / fit.trace)) for v in fit.variances])
    return white.select("vec_id", "deviation", F.posexplode("white").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).cast("int").alias("component"), F.lit(count).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("_at")].alias("explained"), F.lit(float(error)).alias("identity_error"))
