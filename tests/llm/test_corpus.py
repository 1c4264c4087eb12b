"""Operators that relate documents to each other, against brute force on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from chillcast.llm import mixing, shingles, vectors
from chillcast.llm.linking import connected

DOCS = "doc_id long, text string, lang string, source string, n_chars long, root string, id int"


def prose(seed, n):
    """Made-up prose of numbered words."""
    rng = random.Random(seed)
    return " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(n))


def documents(spark, texts):
    """Documents with two more columns, named like some that the operators make."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "r", 1) for i, t, s in texts], DOCS)


def grouped(links):
    """The smallest id connected to each."""
    root = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            if (j := todo.pop()) not in root:
                root[j] = i
                todo += links[j]
    return root


def test_connected_finds_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.id: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_shingle_join_equals_brute_force(spark):
    texts = [(1000, None), (1001, ""), (1002, "Two words"), (1003, "two, WORDS!"), (1004, "?"),
             (1005, "!"), (None, "no id")]
    for k in range(12):
        words = prose(k, 120).split()
        for j in range(5):  # up to four edits, so some pairs lie on either side of the threshold
            changed = list(words)
            for e in range(j):
                changed[25 * e + 7] = f"new{j}{e}"
            texts.append((10 * k + j, " ".join(changed)))
    docs = documents(spark, [(i, t, "s") for i, t in texts])
    got = {r.id: (r.links, r.root) for r in shingles.shingle_join(docs).collect()}
    sets = {i: set(shingles.shingles(t or "").tolist()) for i, t in texts if i is not None}
    links = {i: [j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
             for i in sets}
    root = grouped(links)
    assert got == {i: (len(x), root[i]) for i, x in links.items() if x}
    assert got[1003] == (1, 1002) and got[1001] == (1, 1000) and 1004 not in got


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 16))
    rows = [(i, (centres[i % 20] + 0.12 * rng.standard_normal(16)).tolist(), i % 2)
            for i in range(300)]
    rows += [(400, rows[0][1], 0), (401, rows[0][1], None), (402, None, 0), (403, [0.0] * 16, 0),
             (404, [float("nan")] * 16, 0), (405, [1.0, None] * 8, 0), (406, [float("inf")] * 16, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.id: (r.links, r.root) for r in vectors.near_vectors(frame, window=32).collect()}
    unit = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:301]}
    links = {i: [j for j, (y, b) in unit.items() if i != j and a == b and x @ y >= 0.93]
             for i, (x, a) in unit.items()}
    root = grouped(links)
    assert got == {i: (len(x), root[i]) for i, x in links.items() if x}


def edit_distance(x, y):
    row = list(range(len(y) + 1))
    for i, c in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return row[-1]


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    texts = [(i, prose(i, rng.randrange(5, 90)), ["a", "b", "c", None][i % 4 if i % 3 else 0])
             for i in range(400)] + [(500, None, "a"), (501, "", "empty"), (None, "x y", "b")]
    docs = documents(spark, texts)
    rows = mixing.mix(docs).select("row.doc_id", "row.source", "size", "source_size", "target",
                                   "copies").collect()
    again = {r.doc_id: r.copies for r in mixing.mix(docs.repartition(7)).select(
        "row.doc_id", "copies").collect()}
    assert len(rows) == len(texts) and again == {r.doc_id: r.copies for r in rows}
    totals, taken = {}, {}
    for r in rows:
        assert 0 <= r.copies <= 3
        assert r.size == len((dict((i, t) for i, t, _ in texts)[r.doc_id] or "").split())
        totals[r.source] = (r.source_size, r.target)
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    # plain reference: share by weight, cap, share the rest again
    weight = dict(zip(["a", "b", "c", "empty", None], [1, 2, 3, 1, 2]))
    want, full = {}, set()
    while True:
        rest = sum(s for s, _ in totals.values()) - sum(3 * totals[s][0] for s in full)
        open_ = {s: w for s, w in weight.items() if s not in full}
        want = {s: 3 * totals[s][0] if s in full else rest * weight[s] / sum(open_.values())
                for s in weight}
        over = {s for s in open_ if want[s] > 3 * totals[s][0]}
        if not over:
            break
        full |= over
    for s, (_, target) in totals.items():
        assert target == pytest.approx(want[s])
        assert abs(taken[s] - target) <= 5
