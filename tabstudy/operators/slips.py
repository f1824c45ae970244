"""Bedside values recorded a thousand times too large.

A value is a slip if a thousandth of it is nearer to its item's median, in ratio,
than the value itself. Medians are exact: values are counted first, and running
counts over key ranges find the middle, so no task holds all values of an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.functions.exprs import row_digest
from tabstudy.functions.ordering import ordered_running_sums

FACTOR = 1000.0


def _finite(v: str) -> Column:
    return (F.col(v) > float("-inf")) & (F.col(v) < float("inf"))  # NaN is above infinity


def item_medians(events: DataFrame, n_ranges: int = 32) -> DataFrame:
    """Exact median per itemid of the finite values; repeated rows count once.

    Rows are told apart by their item, value and a 128-bit digest of all columns,
    so long texts are not shuffled."""
    rows = events.where(_finite("valuenum")).select("itemid", "valuenum", *row_digest(events.columns)).distinct()
    counts = rows.groupBy("itemid", "valuenum").agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy("itemid").agg(F.sum("_n").alias("_all"))
    below = ordered_running_sums(counts, ["itemid"], ["valuenum"], ["_n"], n_ranges, inclusive=False).join(sizes, "itemid")

    def holds(place: Column) -> Column:
        return F.when((F.col("cum__n") <= place) & (place < F.col("cum__n") + F.col("_n")), F.col("valuenum"))

    middle = [holds(F.floor((F.col("_all") - 1) / 2)), holds(F.floor(F.col("_all") / 2))]
    return below.groupBy("itemid").agg(((F.max(middle[0]) + F.max(middle[1])) / 2).alias("median_value"))


def _slipped() -> Column:
    return F.coalesce(_finite("valuenum") & (F.col("median_value") > 0)
                      & (F.col("valuenum") > F.col("median_value") * F.sqrt(F.lit(FACTOR))), F.lit(False))


def unit_slips(events: DataFrame, medians: DataFrame) -> DataFrame:
    """One row per distinct event with a slip: the value, its mended form and the number of copies."""
    slips = events.join(medians, "itemid").where(_slipped()).groupBy(*events.columns, "median_value").agg(
        F.count(F.lit(1)).alias("n_copies"))
    return slips.select("subject_id", "hadm_id", "itemid", "charttime", "storetime", "valuenum", "median_value",
                        (F.col("valuenum") / FACTOR).alias("mended"), "n_copies")


def mend_slips(events: DataFrame, medians: DataFrame) -> DataFrame:
    """All events, copies included, with slipped values divided by a thousand."""
    mended = F.when(_slipped(), F.col("valuenum") / FACTOR).otherwise(F.col("valuenum"))
    return events.join(medians, "itemid", "left").withColumn("valuenum", mended).select(*events.columns)
