"""Licence notices in wordings that training has not seen, and texts that grant nothing. Prose is made up."""

import random

from tabstudy.llm.licenses import scan_licences, train_scanner

NOTICES = {
    "mit": ["SPDX-License-Identifier: MIT", "// This file is released under the MIT License.",
            'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
            "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."],
    "apache": ["# Licensed under the Apache License, Version 2.0 (the \"License\");"],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}
HARMLESS = ["He noted the license plate of the van.", "Bring your driving licence to the office.", "", " "]


def test_families_and_other_senses(spark):
    rng = random.Random(1)
    prose = [" ".join("".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(30)) for _ in range(200)]
    lines = [(family, line) for family, own in NOTICES.items() for line in own] + [(None, line) for line in HARMLESS]
    rows = [(i, t) for i, t in enumerate(prose)] + [(1000 + i, f"{prose[i]}\n{line}") for i, (_, line) in enumerate(lines)]
    docs = spark.createDataFrame([*rows, (None, None), rows[0]], "doc_id long, text string")
    found = {(r.doc_id, r.position): r.family for r in scan_licences(docs, train_scanner(spark, docs)).collect()}
    assert found == {(1000 + i, 1): family for i, (family, _) in enumerate(lines) if family}
    empty = docs.limit(0)
    assert scan_licences(empty, train_scanner(spark, empty)).count() == 0
