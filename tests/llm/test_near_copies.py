"""Groups of near copies against all pairs. All texts are made up for the test."""

import random
from collections import Counter

import numpy as np

from pitwall.llm import near_copies, shingles


def all_pairs(rows, n, percent):
    """Each row's set size and the least id that links lead to, by comparing every pair."""
    words = [t.lower().split() if t else [] for _, t in rows]
    sets = [{tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set() for w in words]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    least = lambda g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None)
    return Counter((rows[k][0], len(sets[k]), least(group[k])) for k in range(len(rows)))


def test_groups_against_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(300)}" for _ in range(150)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "!"), (7, "one"), (None, "no id here at all")]
    for k in range(120):  # versions of one text, among them many at the least similarity
        words = list(base)
        for _ in range(rng.randint(0, 7)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
        rows.append((1000 - k, " ".join(words)))
    rows += [(2000 + k, " ".join(f"w{rng.randrange(300)}" for _ in range(rng.randint(1, 40)))) for k in range(30)]
    rows += [(3000, "long " + " ".join(map(str, range(30000)))), (3001, " ".join(map(str, range(30000))))]
    rows += [rows[20], rows[20], (5000, rows[20][1])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, size int, digest string").repartition(4)
    for block_chars in (60_000, 2_000_000):
        found = near_copies.group_copies(docs, block_chars=block_chars).collect()
        assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == all_pairs(rows, 3, 85)
        assert all(r["kept"] == (r["doc_id"] is not None and r["doc_id"] == r["component_id"]) for r in found)


def test_no_documents(spark):
    assert near_copies.group_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_fill_and_estimate_similarity():
    rng = np.random.default_rng(5)
    for size in (1, 2, 40, 3000):
        errors = []
        for _ in range(60):
            values = shingles.mix(rng.integers(0, 1 << 62, 2 * size).astype(np.uint64))
            shared = rng.integers(0, size + 1)
            a, b = values[:size], values[size - shared : 2 * size - shared]
            x, y = near_copies.sketch(a, 256), near_copies.sketch(b, 256)
            assert x.max() < near_copies.EMPTY
            errors.append((x == y).mean() - shared / (2 * size - shared))
        assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.035


def test_recall_at_the_least_similarity():
    rng = np.random.default_rng(6)
    bands = near_copies.bands_for(0.85, 0.9999)
    missed = 0
    for _ in range(3000):
        values = shingles.mix(rng.integers(0, 1 << 62, 200).astype(np.uint64))
        a, b = near_copies.sketch(values[:185], bands * 8), near_copies.sketch(values[15:], bands * 8)
        missed += not (a == b).reshape(bands, 8).all(axis=1).any()
    assert missed <= 3
