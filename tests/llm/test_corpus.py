"""Corpus operators against brute-force versions on small made-up rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tabstudy.llm import suffixes
from tabstudy.llm.components import connected_components, labels_of
from tabstudy.llm.decontamination import find_contamination
from tabstudy.llm.embeddings import link_vectors
from tabstudy.llm.licenses import scan_licences, train_scanner
from tabstudy.llm.mixing import mix
from tabstudy.llm.sharding import assign_shards, minimax_cuts
from tabstudy.llm.simhash import simhash_groups
from tabstudy.llm.substrings import drop_repeated_windows
from tabstudy.llm.suffixes import drop_repeated_strings, merge, repeated_strings, rotations, transform
from tabstudy.llm.toxicity import score_documents, train
from tabstudy.llm.urls import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def made_up_texts(seed=0):
    """Invented words with copies, edits, shared passages, nulls, blanks and one long text."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base = [text(rng.randint(5, 120)) for _ in range(40)]
    passage = text(60)
    edited = [" ".join(w if i != 30 else "Edited" for i, w in enumerate(t.split())) for t in base[:10]]
    wrapped = [text(20) + "\n" + passage + "\t" + text(9) for _ in range(8)]
    return base + base[:5] + edited + wrapped + [None, "", " \n", "one", "ab " * 400, text(5000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_components(spark):
    links = [(i + 1, i) for i in range(50)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups(spark, docs):
    got = {r.doc_id: r for r in simhash_groups(docs).collect()}
    prints = {}
    for i, text in enumerate(made_up_texts()):
        own = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[k:k + 3]).encode(), 42) for k in range(max(1, len(own) - 2))]
        prints[i] = sum(1 << b for b in range(64) if own and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i].fingerprint == f"{prints[i]:016x}"
    values = np.array(list(prints.values()), dtype=np.uint64)
    labels = labels_of(np.bitwise_count(values[:, None] ^ values) <= 2)
    assert [got[i].component_id for i in prints] == labels.tolist()
    assert simhash_groups(docs.limit(0)).count() == 0


def test_near_fingerprints_meet():
    from tabstudy.llm.simhash import anchors
    rng = np.random.default_rng(0)
    values = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flipped = values ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)) ^ (
        np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
    places = []
    for own in (values, flipped):
        found = defaultdict(set)
        for row, anchor in zip(*anchors(own, 1)):
            found[row].add(anchor)
        places.append(found)
    assert all(places[0][i] & places[1][i] for i in range(300))


def test_repeated_windows(spark, docs):
    first, texts = {}, [words(t) for t in made_up_texts()]
    for i, own in enumerate(texts):
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k:k + 13]), i)
    got = {r.doc_id: r for r in drop_repeated_windows(docs).collect()}
    for i, own in enumerate(texts):
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for j in range(13)}
        assert got[i].text == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
    assert drop_repeated_windows(docs.limit(0)).count() == 0


@pytest.mark.parametrize("length", [20, 200])
def test_repeated_strings(spark, docs, length):
    texts = [(t or "").encode() for t in made_up_texts()]
    texts.append(texts[0])  # the repeated row
    count = defaultdict(int)
    for own in texts:
        for k in range(len(own) - length + 1):
            count[own[k:k + length]] += 1
    got = {r.doc_id: r for r in drop_repeated_strings(docs, length).collect()}
    for i, own in enumerate(texts[:-1]):
        gone = np.zeros(len(own), dtype=bool)
        for k in range(len(own) - length + 1):
            if count[own[k:k + length]] > 1:
                gone[k:k + length] = True
        assert hashlib.sha256(got[i].kept).digest() == hashlib.sha256(
            np.frombuffer(own, dtype=np.uint8)[~gone].tobytes()).digest()
        assert got[i].n_removed == gone.sum()


def test_repeated_strings_do_not_depend_on_row_order(spark, docs):
    """Every read of the documents brings them in another order, as a shuffle between machines may."""
    def dealt(batches):
        rows = pa.Table.from_batches(batches)
        yield from rows.take(np.random.default_rng().permutation(len(rows))).to_batches()

    want = sorted(drop_repeated_strings(docs, 20).collect())
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = sorted(drop_repeated_strings(docs.coalesce(1).mapInArrow(dealt, docs.schema), 20).collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    assert got == want


def test_strings_around_a_common_passage_meet_in_many_tasks(spark, monkeypatch):
    def bounded(body, windows, leaders, length):
        assert np.unique(leaders, return_counts=True)[1].max() <= 4096
        return repeated_strings(body, windows, leaders, length)

    monkeypatch.setattr(suffixes, "repeated_strings", bounded)
    # Made up for the test: one passage in 6,000 different surroundings, the last of them twice, and 6,000 equal texts.
    rows = spark.range(12001).selectExpr("id AS doc_id", """CASE WHEN id > 6000 THEN repeat('all the same ', 9) ELSE
        concat(md5(string(least(id, 5999))), ' a passage that is everywhere ', md5(string(-least(id, 5999)))) END AS text""")
    got = {r.doc_id: (r.n_removed, r.n_bytes) for r in drop_repeated_strings(rows, 50).collect()}
    assert {i for i, (removed, _) in got.items() if removed} == set(range(5999, 12001))
    assert all(removed in (0, size) for removed, size in got.values())


def test_merged_transforms_group_equal_strings():
    texts = [b"banana bandana", b"a cabana band"]
    parts = [(np.frombuffer(t, dtype=np.uint8).astype(np.uint16) + 1, len(t)) for t in texts]
    closed = [(np.append(t, 0).astype(np.uint16), np.array([n + 1])) for t, n in parts]
    made = [(transform(t, n, order), order) for t, n in closed for order in [rotations(t, n, 4)]]
    groups = defaultdict(set)
    for text, (_, order), block in zip(texts, made, merge([m[0] for m in made], 4)):
        for at, number in zip(order, block):
            groups[number].add((text + b"\0" + text)[at:at + 4])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set.union(*groups.values()))


def test_shards(spark, docs):
    assert minimax_cuts([1, 1, 1, 9, 1, 1], 3) == [3, 4]
    rows = assign_shards(docs, 4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts, places = made_up_texts(), defaultdict(set)
    for r in rows:
        places[texts[r.doc_id] or ""].add(r.shard)
    assert all(len(s) == 1 for s in places.values())
    assert assign_shards(docs.limit(0)).count() == 0


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    wanted = {
        "http://A.Example.com/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://b.net/es/#t": ("b.net", "/es/", "net/es/", "block"),
        "http://b.net": ("b.net", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(wanted)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(rows, rules).collect()}
    assert [got[i] for i in range(len(wanted))] == list(wanted.values())


def test_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 8))
    rows = np.concatenate([base, base[:20] + rng.normal(scale=0.05, size=(20, 8)), base[:5] * 3])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist() + odd)], "vec_id long, embedding array<double>")
    got = sorted(link_vectors(df, recall=1.0).collect())
    assert [r.n_links for r in got] == (linked.sum(axis=1) - 1).tolist() + [0] * 5
    assert [r.component_id for r in got] == labels_of(linked).tolist() + [85, 86, 87, 88, 89]
    assert link_vectors(df.limit(0)).count() == 0


def test_benchmark_leaks(spark):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(n))
    item, other = text(30), text(25)
    edited = " ".join(w if i % 10 else "changed" for i, w in enumerate(item.split()))
    docs = spark.createDataFrame([(1, text(50) + " " + item.upper() + "! " + text(9)), (2, edited), (3, text(200)),
                                  (4, " ".join(item.split()[:8])), (5, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "a b")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_contamination(docs, benchmark).collect()}
    assert set(got) == {(1, 7), (2, 7)}
    assert got[1, 7].score == 1 and (got[1, 7].first_word, got[1, 7].end_word) == (50, 80) and got[2, 7].score < 1
    assert find_contamination(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("every, edit", [(5, "{0} changed"), (3, "{0} {1} added"), (4, "{0} {1} added")])
def test_evenly_edited_leaks_are_found(spark, every, edit):
    # The edits are made up for the test: each fifth word replaced, or a word put in after each third or fourth.
    rng = random.Random(4)
    item = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(40)]
    parts = [item[k:k + every] for k in range(0, len(item), every)]
    copy = " ".join(edit.format(" ".join(p[:-1]), p[-1]) for p in parts)
    docs = spark.createDataFrame([(1, copy), (2, " ".join(item))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in find_contamination(docs, benchmark).collect()} == {1, 2}


def test_mix_reaches_targets(spark, docs):
    rows = mix(docs, {"source": {"s0": 0.4, "s1": 0.2, "s2": 0.2, "s3": 0.2}}).collect()
    weight = defaultdict(float)
    for r in rows:
        weight[r.source] += r.tokens * r.probability
    assert len(rows) == docs.count() and abs(weight["s0"] / sum(weight.values()) - 0.4) < 1e-3
    assert max(r.probability for r in rows) == 1 and mix(docs.limit(0)).count() == 0


def test_a_tiny_source_does_not_shrink_the_mix(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('word ', 50) AS text", "concat('s', id % 3 % 2) AS source",
                                        "if(id % 5 = 0, 'de', 'en') AS lang")
    tiny = spark.createDataFrame([(2000, "five words from somewhere else", "new", "xx")], docs.schema)
    rows = mix(docs.unionByName(tiny)).collect()
    kept = sum(r.tokens * r.probability for r in rows) / sum(r.tokens for r in rows)
    assert abs(kept - 0.75) < 1e-3 and [r.probability for r in rows if r.source == "new"] == pytest.approx([1], abs=1e-3)


def test_toxicity_knows_misspellings(spark):
    # The insults are made up for the test.
    rng = random.Random(5)
    clean = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(200)]
    text = lambda *more: " ".join(rng.sample(clean, 40) + list(more))
    model = train([text() for _ in range(150)] + [text("zorgwump", "quizzlok") for _ in range(150)], [0] * 150 + [1] * 150)
    rows = [(0, text()), (1, text("zorgwumpp")), (2, None), (3, "")]
    got = dict(score_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).collect())
    assert got[1] > 0.5 > max(got[0], got[2], got[3])


def test_licences(spark):
    rng = random.Random(6)
    prose = [" ".join("".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(30)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(prose)] + [(100, prose[0] + "\nReleased under the MIT License."), (101, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = scan_licences(docs, train_scanner(spark, docs)).where("family <> 'unknown'").collect()
    assert [(r.doc_id, r.position, r.family) for r in got] == [(100, 1, "mit")]
