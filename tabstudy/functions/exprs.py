"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabstudy.functions.rules import PrefixRule


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL, so that min / avg / max / ranking skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def scaled(value: Column, lo: Column, hi: Column) -> Column:
    """(value - lo) / (hi - lo); NULL when the range is empty or a part is NULL."""
    return F.when(hi > lo, (value - lo) / (hi - lo))


def rule_matches(code: Column, rule: PrefixRule) -> Column:
    """TRUE when a stored code belongs to the rule's group; FALSE for NULL."""
    cond = F.substring(code, 1, 3).isin(list(rule.codes3))
    for prefix in rule.codes5:
        cond = cond | (F.substring(code, 1, 5) == F.lit(prefix))
    return F.coalesce(cond, F.lit(False))


def row_digest(columns: Sequence[str]) -> list[Column]:
    """A 128-bit digest of a row as columns ``_a`` and ``_b``, to tell rows apart without moving long texts.

    Hashes skip missing values, so the places of these are hashed too."""
    whole = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*whole).alias("_a"), F.xxhash64(F.lit("second"), *whole).alias("_b")]


def array_mean(arr: Column, field: str) -> Column:
    """Mean of one field over an array of structs; NULL for an empty array."""
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x[field])
    return F.when(F.size(arr) > 0, total / F.size(arr))
