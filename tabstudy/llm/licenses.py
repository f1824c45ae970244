"""Licence scan of every paragraph by a trained classifier.

A sparse logistic regression over single words and word pairs tells licence
families from ordinary prose. It learns from notices of each family with words
left out, and from paragraphs of the corpus. A paragraph that looks like a licence
is given a family only if the family's probability passes a cut-off calibrated on
notices kept out of training, and if comparing it with the family's notices confirms
it; otherwise its licence is unknown.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.session import stored


#: Public notices of each licence family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "creative-commons": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to "
        "the warranties of merchantability, fitness for a particular purpose and noninfringement.",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
    ),
}
#: Sentences that speak of licences without granting one, made up for training.
OTHER_SENSES = (
    "The officer wrote down the license plate of the car.",
    "You must renew your driving licence at the town office every ten years.",
    "The restaurant lost its liquor license after the inspection.",
    "The painter took some poetic licence with the scene.",
    "Her fishing license is valid until the end of the season.",
    "The council will license new taxis and street traders from next year.",
)
#: Altered copies of each notice; documents and paragraphs of prose that training reads.
VARIANTS, PROSE_DOCUMENTS, PROSE = 60, 500, 3000
FEATURES = 1 << 14
#: Shares of kept-out notices and of kept-out prose by which the probability cut-offs are calibrated.
PASSED, MISTAKEN = 0.98, 0.999
#: Least likeness to a family's notices that confirms it.
LIKENESS = 0.5


@dataclass
class Scanner:
    """Classifier, its classes in order, and the least probabilities of a named family and of any licence."""

    model: LogisticRegressionModel
    classes: list[str]
    cut: float
    least: float


def _features(rows: DataFrame) -> DataFrame:
    """Add ``_words``, ``_pairs`` and the hashed ``features`` of the column ``paragraph``."""
    tokens = F.filter(F.split(F.lower("paragraph"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    rows = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(rows.withColumn("_words", tokens))
    terms = rows.withColumn("_terms", F.concat("_words", "_pairs"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="features").transform(terms).drop("_terms")


def _notice_pairs() -> dict[str, list[str]]:
    """Distinct word pairs of each family's notices."""
    found = {}
    for family, notices in NOTICES.items():
        words = ["".join(c if c.isalnum() else " " for c in notice.lower()).split() for notice in notices]
        found[family] = sorted({f"{a} {b}" for own in words for a, b in zip(own, own[1:])})
    return found


def _likeness(family: str) -> Column:
    """Share of a paragraph's distinct word pairs that the family's notices hold."""
    known = F.array(*(F.lit(pair) for pair in _notice_pairs()[family]))
    pairs = F.size(F.array_distinct("_pairs"))
    return F.when(pairs > 0, F.size(F.array_intersect("_pairs", known)) / pairs).otherwise(0.0)


def paragraphs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, position, paragraph) of all non-blank lines; position counts from 0."""
    lines = F.split(F.col(text_column), r"\r?\n")
    return (docs.select(F.col(id_column).alias("doc_id"), F.posexplode(lines).alias("position", "paragraph"))
            .where(F.trim("paragraph") != ""))


def train_scanner(spark: SparkSession, docs: DataFrame) -> Scanner:
    """Fit the classifier on altered notices and on a bounded sample of prose.

    Prose comes from the ``PROSE_DOCUMENTS`` different texts with the smallest
    hashes, without the paragraphs that resemble a notice.
    """
    classes = ["none", *NOTICES]
    notices = spark.createDataFrame(
        [(float(classes.index(family)), notice) for family, own in {"none": OTHER_SENSES, **NOTICES}.items()
         for notice in own],
        "label double, notice string")
    left_out = F.pmod(F.xxhash64("notice", "variant", F.col("_i")), F.lit(10)) < F.pmod("variant", F.lit(4))
    altered = (notices.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
               .select("label", "notice", "variant", F.posexplode(F.split("notice", " ")).alias("_i", "_word"))
               .where(~left_out).groupBy("label", "notice", "variant")
               .agg(F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.struct("_i", "_word"))),
                                                 lambda x: x["_word"])).alias("paragraph")))
    hashed = docs.where(F.octet_length("text") < 100_000).select(F.xxhash64("text").alias("doc_id"), "text")
    bound = hashed.select("doc_id").distinct().orderBy("doc_id").limit(PROSE_DOCUMENTS).agg(F.max("doc_id")).first()[0]
    some = hashed.where(F.col("doc_id") <= F.lit(bound)).groupBy("doc_id").agg(F.min("text").alias("text"))
    prose = _features(paragraphs(some).orderBy(F.xxhash64("paragraph")).limit(PROSE)).where(
        F.greatest(*(_likeness(family) for family in NOTICES)) < 0.3)
    rows = stored(altered.select("label", "paragraph", "variant").unionByName(
        prose.select(F.lit(0.0).alias("label"), "paragraph",
                     F.pmod(F.xxhash64("paragraph"), F.lit(VARIANTS)).cast("int").alias("variant"))), "licence-training")
    learner = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40)
    model = learner.fit(_features(rows.where("variant % 5 <> 0")).select("label", "features"))
    kept_out = model.transform(_features(rows.where("variant % 5 = 0"))).select(
        "label", _family_probability(F.col("label").cast("int")).alias("family"), _licence_probability().alias("any"))
    cut, least = kept_out.agg(F.percentile(F.when(F.col("label") > 0, F.col("family")), F.lit(1 - PASSED)),
                              F.percentile(F.when(F.col("label") == 0, F.col("any")), F.lit(MISTAKEN))).first()
    return Scanner(model, classes, float(cut), max(0.5, float(least or 0.0)))


def _licence_probability() -> Column:
    return 1 - F.get(vector_to_array("probability"), F.lit(0))


def _family_probability(number: Column) -> Column:
    """Probability of one family among all licences."""
    p = vector_to_array("probability")
    return F.get(p, number) / F.greatest(_licence_probability(), F.lit(1e-9))


def scan_licences(docs: DataFrame, scanner: Scanner, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The paragraphs that hold a licence: doc_id, position, family, probability, likeness, paragraph.

    ``family`` is ``unknown`` where the classifier is unsure between families or the
    notices do not confirm it. ``probability`` is that of being any licence. Null
    and blank texts have no paragraphs. Repeated rows are each scanned. An empty
    table gives an empty result; other columns are ignored.
    """
    rows = _features(paragraphs(docs, id_column, text_column))
    scored = scanner.model.transform(rows).where(_licence_probability() > scanner.least)
    families = F.slice(vector_to_array("probability"), 2, len(NOTICES))
    number = F.array_position(families, F.array_max(families)).cast("int")  # the likeliest of the families
    family = F.element_at(F.array(*(F.lit(c) for c in scanner.classes)), number + 1)
    likeness = F.coalesce(*(F.when(family == name, _likeness(name)) for name in NOTICES))
    sure = (_family_probability(number) >= scanner.cut) & (likeness >= LIKENESS)
    return scored.select("doc_id", "position", F.when(sure, family).otherwise("unknown").alias("family"),
                         _licence_probability().alias("probability"),
                         likeness.alias("likeness"), "paragraph")
