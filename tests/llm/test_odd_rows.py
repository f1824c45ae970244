"""Null ids, clashing columns and crowded cases of the corpus operators, on made-up rows."""

import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabstudy.llm import decontamination, embeddings
from tabstudy.llm.components import labels_of
from tabstudy.llm.decontamination import align, drop_contaminated, find_contamination, matches, read_items
from tabstudy.llm.embeddings import link_vectors
from tabstudy.llm.mixing import mix, sample_mix
from tabstudy.llm.sharding import assign_shards
from tabstudy.llm.simhash import drop_near_copies, fingerprint, simhash_groups
from tabstudy.llm.substrings import drop_repeated_windows
from tabstudy.llm.text import slabs
from tabstudy.llm.toxicity import drop_toxic, train

SCHEMA = "doc_id long, text string, lang string, source string, _kept string, _source string, probability string, document string"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", "a", "b", "c", "d") for i, t in rows], SCHEMA)


def test_near_copies_without_ids(spark):
    rng = random.Random(1)
    one, two, three = (prose(rng, 60) for _ in range(3))
    docs = table(spark, [(5, one), (None, one), (7, one), (None, two), (None, two), (None, three), (9, None), (None, "")])
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(5, one), (0, two), (0, three), (9, "")])
    near = next(t for t in (f"{one} {prose(rng, 1)}" for _ in range(1000))
                if 0 < (fingerprint(t) ^ fingerprint(one)).bit_count() <= 2)
    groups = simhash_groups(table(spark, [(5, one), (None, near), (None, two)])).collect()
    assert sorted(r.component_id or 0 for r in groups) == [0, 5, 5]
    assert {r.component_id for r in simhash_groups(table(spark, [(None, one), (None, near)])).collect()} == {None}
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_windows_of_a_row_without_id_come_last(spark):
    text = prose(random.Random(2), 30)
    large = (1 << 60) + 1  # needs more digits than a double has
    rows = table(spark, [(5, text), (None, text), (large, text + " end"), (large - 1, "x " + text)])
    got = {r.doc_id: r.n_removed for r in drop_repeated_windows(rows).collect()}
    assert got == {5: 0, None: 30, large: 30, large - 1: 30}


def test_mixing_draws_rows_without_id_one_by_one(spark):
    rng = random.Random(3)
    docs = table(spark, [(None, prose(rng, 20)) for _ in range(400)] + [(i, prose(rng, 20)) for i in range(400)] + [(3, None)])
    rows = mix(docs).collect()
    assert all(abs(sum(r.sampled for r in rows if (r.doc_id is None) == none) - 300) < 50 for none in (True, False))
    kept = sample_mix(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.sampled for r in rows)
    assert {(r._source, r.probability, r.document) for r in kept.collect()} == {("b", "c", "d")}
    assert sample_mix(docs.limit(0)).count() == 0


def test_leaks_and_toxic_rows_without_id_go(spark):
    rng = random.Random(4)
    item, clean = prose(rng, 30), prose(rng, 50)
    docs = table(spark, [(None, clean + " " + item), (None, clean), (1, item), (1, clean), (2, None)])
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(0, clean), (1, clean), (2, "")])
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5
    # The insult is made up for the test.
    words = prose(rng, 200).split()
    texts = [" ".join(rng.sample(words, 40)) for _ in range(300)]
    model = train(texts[:150] + [t + " zorgwump quizzlok" for t in texts[150:]], [0] * 150 + [1] * 150)
    kept = drop_toxic(table(spark, [(None, texts[0]), (None, texts[0] + " zorgwump"), (1, None)]), model)
    assert kept.columns == docs.columns and [r.text for r in kept.collect()] == [texts[0], None]


def test_leaks_match_aligning_everything():
    """All pairs of rows and items, with random edits and words that many items share."""
    rng = random.Random(5)
    common = [prose(rng, 1) for _ in range(12)]
    items = [" ".join(rng.choice(common) if rng.random() < 0.3 else prose(rng, 1) for _ in range(rng.randint(12, 40))) for _ in range(30)]
    texts = []
    for _ in range(150):
        words = rng.choice(items).split()
        for _ in range(rng.randint(0, len(words) // 3)):
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 1)] = [rng.choice(common)] * rng.randint(0, 1)
        texts.append(prose(rng, rng.randint(0, 30)) + " " + " ".join(words) + " " + prose(rng, rng.randint(0, 30)))
    known = read_items(list(enumerate(items)))
    (_, data, offsets), = slabs(pa.array(texts))
    hashes, rows = decontamination._word_hashes(data, offsets)
    got = {(row, item): score for row, item, score, *_ in matches(known, hashes, rows, 0.6)}
    want = {}
    for row in range(len(texts)):
        for item in range(len(items)):
            score, _ = align(known.words[known.ends[item]:known.ends[item + 1]], hashes[rows[row]:rows[row + 1]])
            if score >= 0.6:
                want[row, item] = score
    assert len(want) > 80 and got == want


def test_a_phrase_of_many_items_costs_little():
    rng = random.Random(6)
    phrase = "which of the following statements is"
    items = read_items([(i, f"{prose(rng, 12)} {phrase} {prose(rng, 12)}") for i in range(200)])
    text = " ".join(f"{phrase} {prose(rng, 60)}" for _ in range(500))
    (_, data, offsets), = slabs(pa.array([text]))
    began = time.process_time()
    assert not list(matches(items, *decontamination._word_hashes(data, offsets), 0.6))
    assert time.process_time() - began < 10  # aligning each occurrence with each item takes minutes


@pytest.mark.parametrize("per_cell", [10, 3])
def test_vectors_over_many_cells(spark, monkeypatch, per_cell):
    """At least 49 cells: the walk through the grid finds all links."""
    monkeypatch.setattr(embeddings, "PER_CELL", per_cell)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16))
    rows = np.concatenate([base, base[:200] + rng.normal(scale=0.2, size=(200, 16))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    df = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>, id string")
    got = sorted(link_vectors(df).collect())
    found, there = sum(r.n_links for r in got), int(linked.sum()) - 500
    assert there > 100 and 0.98 * there <= found <= there
    if found == there:
        assert [r.component_id for r in got] == labels_of(linked).tolist()


def test_vectors_without_ids(spark):
    rows = [(None, [1.0, 0.0]), (4, [1.0, 0.01]), (None, [0.0, 1.0]), (None, [0.0, 1.01])]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.n_links, r.component_id or 0) for r in got) == [(1, 0), (1, 0), (1, 4), (1, 4)]


def test_shards_are_even_and_keep_sizes(spark):
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(1, 80)) + "é" for _ in range(3000)] + [None, ""]
    rows = assign_shards(table(spark, list(enumerate(texts))), 6)
    sizes = defaultdict(int)
    for r in rows.collect():
        own = (texts[r.doc_id] or "").encode()
        assert r["size"] == len(own) + 8
        assert r.text_crc32 == zlib.crc32(own)
        sizes[r.shard] += r["size"]
    assert set(sizes) == set(range(6)) and max(sizes.values()) < 1.02 * min(sizes.values())
