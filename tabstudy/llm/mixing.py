"""Mixing of sources, languages and topics to target weights by raking.

Iterative proportional fitting multiplies the probabilities of the (source, language,
topic) cells by target over actual tokens, margin after margin, until the tokens of
all three margins meet their targets. The size of the sample is set beforehand. What
is too rare for its target is kept whole, and the rest makes up for it.

Everything here is DataFrame work: the cells are a small table of sums, and the
documents are only read, never shuffled with their texts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.session import stored


MARGINS = ("source", "lang", "topic")
#: Topics by the first pattern found in a text.
TOPICS = (
    ("legal", r"(?i)licen[sc]ed?\b|copyright"),
    ("contact", r"[\w.]@[\w.]|\(\d{3}\) ?\d{3}"),
    ("table", r" \| "),
)
#: Share of the tokens to keep, and the least part of it that flattening leaves of any cell.
KEPT, LEAST = 0.75, 0.25
#: Given targets may shrink the sample, but not for values with less than this share of the tokens.
SCARCE = 0.01
#: Target shares are observed shares to these powers, brought to a sum of 1.
FLATTENING = {"source": 0.8, "lang": 0.8, "topic": 1.0}
SWEEPS, TOLERANCE = 50, 1e-6


def topic(text: Column) -> Column:
    """Topic of a text: the first of ``TOPICS`` whose pattern it holds, else ``general``."""
    return F.coalesce(*(F.when(text.rlike(pattern), name) for name, pattern in TOPICS), F.lit("general"))


def token_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _margins(docs: DataFrame) -> dict[str, Column]:
    return {"source": F.coalesce(docs["source"], F.lit("")), "lang": F.coalesce(docs["lang"], F.lit("")),
            "topic": topic(docs["text"])}


def _level(values: DataFrame, size: float) -> float:
    """Factor of the targets at which the values give ``size`` tokens, none more than it has."""
    level = size
    while True:
        spent = F.col("_target") * level >= F.col("_all")
        whole, rest = values.agg(F.sum(F.when(spent, F.col("_all"))), F.sum(F.when(~spent, F.col("_target")))).first()
        raised = (size - (whole or 0)) / rest if rest else level
        if raised <= level * (1 + 1e-9):
            return level
        level = raised


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Sampling probabilities that bring the tokens of all margins to their targets.

    ``cells`` has source, lang, topic and tokens. ``targets`` may give shares by
    margin and value; cells of values that it leaves out are dropped. Other margins
    are flattened by ``FLATTENING``. The sample holds ``KEPT`` of the tokens, or less
    if given shares need it. Returns the cells with a column ``probability``.
    """
    targets = {margin: given for margin, given in (targets or {}).items() if given}
    cells = cells.where("tokens > 0")
    for margin, given in targets.items():
        shares = cells.sparkSession.createDataFrame(
            [(value, float(share)) for value, share in given.items() if share > 0], f"{margin} string, _given_{margin} double")
        cells = cells.join(shares, margin)
    cells = stored(cells, "cells")
    everything = float(cells.agg(F.sum("tokens")).first()[0] or 1)
    size, margins = KEPT * everything, {}
    for margin in MARGINS:
        total = F.sum("tokens")
        target = F.first(f"_given_{margin}") if margin in targets else F.pow(total, F.lit(FLATTENING[margin]))
        values = stored(cells.groupBy(margin).agg(total.alias("_all"), target.alias("_target")), "margin")
        margins[margin] = values.withColumn("_target", F.col("_target") / (values.agg(F.sum("_target")).first()[0] or 1.0))
        if margin in targets:
            scarcest = margins[margin].where(F.col("_all") >= SCARCE * everything).agg(F.min(F.col("_all") / F.col("_target")))
            size = min(size, scarcest.first()[0] or size)
    for margin, values in margins.items():
        goal = F.least(F.col("_all"), F.col("_target") * _level(values, size))
        cells = cells.join(values.select(margin, goal.alias(f"_{margin}")), margin)
    lowest = 0.0 if targets else LEAST * size / everything
    cells = stored(cells.withColumn("probability", F.lit(size / everything)), "cells")
    for _ in range(SWEEPS):
        cells = cells.withColumn("_before", F.col("probability"))
        for margin in sorted(MARGINS, key=lambda m: m in targets):  # given shares have the last word
            whole, goal = F.col("probability") >= 1, F.col(f"_{margin}")
            sums = cells.groupBy(margin).agg(
                F.sum(F.when(whole, F.col("tokens")).otherwise(0)).alias("_whole"),
                F.sum(F.when(whole, 0.0).otherwise(F.col("tokens") * F.col("probability"))).alias("_part"))
            now = F.col("_whole") + F.col("_part")
            factor = F.when(goal <= now, goal / now).when(F.col("_part") > 0, (goal - F.col("_whole")) / F.col("_part")).otherwise(1.0)
            cells = cells.join(sums, margin).withColumn("probability", F.greatest(
                F.lit(lowest), F.least(F.lit(1.0), F.col("probability") * factor))).drop("_whole", "_part")
        cells = stored(cells, "cells")
        moved = cells.agg(F.max(F.abs(F.col("probability") - F.col("_before")))).first()[0]
        cells = cells.drop("_before")
        if (moved or 0.0) < TOLERANCE:
            break
    return cells.select(*MARGINS, "tokens", "probability")


def with_probability(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Each document, packed into a column ``document``, with source, lang, topic and probability.

    No document is repeated: a source, language or topic with fewer tokens than its
    target is kept whole, and the others share what it leaves.
    """
    margins = [column.alias(name) for name, column in _margins(docs).items()]
    cells = rake(docs.select(*margins, token_count(docs["text"]).alias("tokens"))
                 .groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), targets)
    rows = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("document"), *margins)
    return rows.join(cells.select(*MARGINS, "probability"), list(MARGINS), "left").fillna(0.0, ["probability"])


def drawn(seed: int = 0) -> Column:
    """Whether a packed document is in the sample; the same in every run.

    The id decides, or the text where the id is null.
    """
    number, text = F.col("document.doc_id"), F.col("document.text")
    draw = F.when(number.isNull(), F.xxhash64(text, F.lit(seed))).otherwise(F.xxhash64(number, F.lit(seed)))
    return F.shiftrightunsigned(draw, 11) / float(1 << 53) < F.col("probability")


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 0) -> DataFrame:
    """Sampling decision of every document: doc_id, source, lang, topic, tokens, probability, sampled.

    Null sources and languages form a class of their own, shown as an empty string.
    Null and blank texts have no tokens to weigh; their probability is that of
    their cell, or 0 if the whole cell is blank. Rows with equal ids share one decision,
    and so do equal texts with null ids. An empty table gives an empty result; other
    columns are ignored.
    """
    return with_probability(docs.select("doc_id", "text", "source", "lang"), targets).select(
        "document.doc_id", *MARGINS, token_count(F.col("document.text")).alias("tokens"), "probability",
        drawn(seed).alias("sampled"))


def sample_mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 0) -> DataFrame:
    """The documents that ``mix`` samples, all their columns kept."""
    return with_probability(docs, targets).where(drawn(seed)).select("document.*")
