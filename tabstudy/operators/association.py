"""Association between binary flags: 2x2 contingency counts and Yule's Q.

Rows are first reduced to one count per flag combination (at most 2^flags
rows, partially aggregated before the shuffle), and every ordered pair's four
cells are sums over those combinations, so the cost of the pair table does not
depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.functions.rules import TARGETS


def flag_contingency(features: DataFrame, flags: Sequence[str] = TARGETS) -> DataFrame:
    """n_ff, n_ft, n_tf, n_tt for every ordered pair of flags (diagonal
    included); first letter is flag_a."""
    flags = list(flags)
    combos = features.groupBy(*flags).agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.array(*[
        F.struct(F.lit(a).alias("flag_a"), F.lit(b).alias("flag_b"),
                 F.coalesce(F.col(a), F.lit(False)).alias("va"), F.coalesce(F.col(b), F.lit(False)).alias("vb"))
        for a in flags for b in flags
    ])
    long = combos.select("_n", F.inline(pairs))
    return long.groupBy("flag_a", "flag_b").agg(
        F.sum(F.when(~F.col("va") & ~F.col("vb"), F.col("_n")).otherwise(0)).cast("long").alias("n_ff"),
        F.sum(F.when(~F.col("va") & F.col("vb"), F.col("_n")).otherwise(0)).cast("long").alias("n_ft"),
        F.sum(F.when(F.col("va") & ~F.col("vb"), F.col("_n")).otherwise(0)).cast("long").alias("n_tf"),
        F.sum(F.when(F.col("va") & F.col("vb"), F.col("_n")).otherwise(0)).cast("long").alias("n_tt"),
    )


def yule_q(contingency: DataFrame) -> DataFrame:
    """Q = (ff*tt - ft*tf) / (ff*tt + ft*tf) rounded to 2 decimals (halves
    away from zero), NULL for a zero denominator; dissimilarity = 1 - |Q|."""
    ad = F.col("n_ff").cast("double") * F.col("n_tt").cast("double")
    bc = F.col("n_ft").cast("double") * F.col("n_tf").cast("double")
    q = F.round(F.when(ad + bc != 0, (ad - bc) / (ad + bc)), 2)
    return contingency.select("flag_a", "flag_b", q.alias("q"), (F.lit(1.0) - F.abs(q)).alias("dissimilarity"))
