"""Reading the source tables.

Each table is one parquet dataset ``{base}/{name}.parquet`` read with its
declared schema. Column pruning and filter pushdown reach the scan because the
readers return plain DataFrames and every job selects its columns lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstudy.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the source tables of one data folder.

    ``Tables(spark, base).chartevents`` is a DataFrame over
    ``{base}/chartevents.parquet``; nothing is read until an action runs.
    Any table can be replaced (``with_table``) to run a job on other rows.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._overrides = dict(overrides or {})

    def get(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if self.base is None:
            raise KeyError(f"table {name!r} has no source")
        return read_table(self.spark, self.base, name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        return Tables(self.spark, self.base, {**self._overrides, name: df})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)
