"""Line states against enumeration, and held-out accuracy on made-up documents."""

import itertools
import random

import numpy as np
import pyarrow as pa

from tabstudy.llm import quality
from tabstudy.llm.text import slabs


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    first, evidence, moves = np.array([0, 1, 5, 11]), rng.normal(0, 2, 11), rng.normal(0, 1, (2, 2))
    good, pairs = quality.line_marginals(evidence, moves, first)
    for start, end in itertools.pairwise(first):
        total, states, steps = 0.0, np.zeros(end - start), np.zeros((4, end - start))
        for path in itertools.product((0, 1), repeat=end - start):
            weight = np.exp(sum(e * s for e, s in zip(evidence[start:end], path))
                            + sum(moves[a, b] for a, b in itertools.pairwise(path)))
            total += weight
            states += weight * np.array(path)
            for place, (a, b) in enumerate(itertools.pairwise(path), 1):
                steps[2 * a + b, place] += weight
        np.testing.assert_allclose(good[start:end], states / total)
        np.testing.assert_allclose(pairs[:, start:end], steps / total, atol=1e-12)


def test_long_rows_stay_finite():
    good, _ = quality.line_marginals(np.tile([40.0, -900.0], 50_000), np.array([[3.0, -3.0], [-3.0, 3.0]]), np.array([0, 100_000]))
    assert np.isfinite(good).all()


def test_lines_of_rows():
    texts = ["a\nbc", None, "", "\n", "d\n"]
    (_, data, offsets), = slabs(pa.array(texts, pa.string()))
    starts, ends, first = quality.split_lines(data, offsets)
    found = [bytes(data[s:e]).decode() for s, e in zip(starts, ends)]
    assert [found[a:b] for a, b in itertools.pairwise(first)] == [["a", "bc"], [""], [""], ["", ""], ["d", ""]]


def _document(rng, good):
    """Invented prose; bad documents hold shouted, littered or repeated lines between good ones."""
    def line(n):
        return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9))) for _ in range(n)).capitalize() + "."

    lines = [line(rng.randint(4, 15)) for _ in range(rng.randint(2, 8))]
    if not good:
        junk = rng.choice([lambda: line(12).upper().replace(" ", "!! "), lambda: line(12).replace(" ", "$$$ "),
                           lambda: " ".join([line(1)] * 20), lambda: line(12).replace(" ", " | ")])
        lines[1:1] = [junk() for _ in range(rng.randint(2, 6))]
    return "\n".join(lines)


def test_held_out_documents(spark):
    rng = random.Random(5)
    rows = [(i, _document(rng, i % 3 > 0), "x") for i in range(600)]
    rows += [(None, rows[1][1], "x"), (1000, None, None), (1001, "", None), (1, rows[1][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None), (None, 1), (302, 7)],
                                   "doc_id long, quality int")
    model = quality.train_on(docs, labels)
    found = quality.score_quality(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found if r.doc_id and 300 <= r.doc_id < 600]
    assert sum(held) / len(held) > 0.97
    assert len({r.score for r in found if r.doc_id in (1, None)}) == 1


def test_one_class_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    only = quality.score_quality(docs, quality.train_on(docs, labels)).collect()
    assert all(r.score > 0.99 for r in only)
    none = quality.train_on(docs.limit(0), labels)
    assert quality.score_quality(docs, none).where("score > 0.01").count() == 0
    assert quality.score_quality(docs.limit(0), none).count() == 0
