"""Connected components of a link table, by hooking and contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.session import stored

#: Rows without an id get numbers from here on, so that no other row is named after them.
UNNAMED = 1 << 62


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has long columns ``a`` and ``b``; order, repeats and self links do
    not matter, and rows with a null end are ignored. Returns (node, root) for
    every id that occurs in a link between two different ids; no links give an
    empty table.

    Every pass hooks each id to its smallest neighbour, shortens the resulting
    chains, and rewrites the links between the ids that remain. A pass aggregates
    with partial minima, so an id with very many links is no hot spot, and the
    number of passes grows with the logarithm of the longest chain.
    """
    edges = stored(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = None
    while not edges.isEmpty():
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        parents = ends.groupBy("node").agg(F.min("other").alias("other")).select(
            "node", F.least("node", "other").alias("parent"))
        for _ in range(2):
            parents = stored(parents, "parents")
            parents = _follow(parents, "parent", parents)
        parents = stored(parents, "parents")
        labels = parents.withColumnRenamed("parent", "root") if labels is None else _follow(labels, "root", parents)
        labels = stored(labels, "labels")
        edges = _follow(_follow(edges, "a", parents), "b", parents)
        edges = stored(edges.where("a <> b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels


def _follow(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` by their parents, where they have one."""
    step = parents.select(F.col("node").alias("_from"), F.col("parent").alias("_to"))
    return (df.join(step, F.col(column) == F.col("_from"), "left")
            .withColumn(column, F.coalesce("_to", column)).drop("_from", "_to"))


def labels_of(linked: np.ndarray) -> np.ndarray:
    """Smallest reachable row number of each row of a symmetric boolean matrix."""
    n = len(linked)
    label = np.arange(n)
    while n:
        new = np.empty_like(label)
        for s in range(0, n, 512):
            new[s:s + 512] = np.where(linked[s:s + 512], label, n).min(axis=1)
        new = np.minimum(new, label)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label
