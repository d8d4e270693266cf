"""Spelling variants against all pairs of words. All words are made up for the test."""

import random
from collections import Counter

import pytest

from pitwall.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k:] == b[k + 1 :] or len(a) == len(b) and a[k + 1 :] == b[k + 1 :]


def expected(texts, min_chars, min_count):
    found = Counter(w for t in texts if t for w in spelling.WORD.findall("".join(c.lower() if c < "\x80" else c for c in t)))
    words = {w: n for w, n in found.items() if len(w) >= min_chars and n >= min_count}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 2 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_against_all_pairs(spark):
    rng = random.Random(8)
    texts = [None, "", "12 !?", "Été ÉTÉ été"]
    for _ in range(150):
        words = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(12)]
        texts.append(" ".join(w.upper() if rng.random() < 0.2 else w for w in words * rng.choice([1, 1, 2, 9])))
    texts += texts[-3:]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    for min_chars, min_count in ((1, 1), (4, 3)):
        got = spelling.group_variants(docs, min_chars, min_count)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert {tuple(r) for r in got.collect()} == expected(texts, min_chars, min_count)


def test_chains_end_at_the_most_frequent_word(spark):
    counts = {"lantern": 400, "lanter": 100, "lantr": 25, "latr": 6, "ltr": 1}
    text = " ".join(w for w, n in counts.items() for _ in range(n))
    rows = spelling.group_variants(spark.createDataFrame([(text,)], "text string"), 1, 1).collect()
    assert {r["word"]: r["root"] for r in rows} == dict.fromkeys(counts, "lantern")


def test_no_words_and_wrong_ratio(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.group_variants(empty).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(empty, ratio=1)


def test_neighbours_share_a_signature():
    rng = random.Random(1)
    for _ in range(3000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 9)))
        k = rng.randrange(len(word))
        other = word[:k] + rng.choice(["", "x", "ax", word[k] * 2]) + word[k + 1 :]
        if one_edit(word, other):
            assert set(spelling.signatures(word)) & set(spelling.signatures(other)), (word, other)
