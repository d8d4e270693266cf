"""Spelling variants in a corpus: rare words one edit away from a much more frequent one.

A word's letters form a binary vector with one place for each occurrence of each letter. One edit
changes at most two places, so of three parts that the places are dealt into, one or more stay alike;
one edit also falls into one stretch of the word and leaves what lies before and after it alone. Words
that agree in a part and outside a stretch are joined, and every pair is checked by its edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import store

#: Latin letters up to U+00FF, after lower-casing A to Z.
WORD = re.compile("[a-zÀ-ÿ]+")
LOWER = bytes(range(256)).lower()

#: Parts of the letter vector. Two edited places lie in at most two of them.
PARTS = 3

#: Stretches of a word, of which an edit falls into one.
STRETCHES = 4

#: Different words that a task counts before it hands the counts on.
MAX_WORDS = 200_000


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every word in the column text; a null text has no words. Returns word and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    found.update(WORD.findall(text.as_buffer().to_pybytes().translate(LOWER).decode()))
                if len(found) > MAX_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str) -> list[int]:
    """Keys of a word; two words that are one inserted, deleted or replaced letter apart share at least one."""
    seen: Counter[str] = Counter()
    parts = [0] * PARTS
    for letter in word:
        seen[letter] += 1
        place = xxhash.xxh64_intdigest(f"{letter}{seen[letter]}")
        parts[place % PARTS] += place
    outside = []
    for shorter in (len(word) - 1, len(word)):  # the length of the shorter word of a pair
        cuts = [shorter * k // STRETCHES for k in range(STRETCHES + 1)]
        outside += [f" {shorter} {word[:a]} {word[len(word) - shorter + b :]}" for a, b in pairwise(cuts)]
    return [xxhash.xxh64_intdigest(f"{part} {parts[part]}{o}") - (1 << 63) for part in range(PARTS) for o in outside]


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of different words that one inserted, deleted or replaced letter sets apart, in both orders.

    words: word (unique) and n. Returns word, near and near_n.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array([signatures(w) for w in batch["word"].to_pylist()], pa.list_(pa.int64()))
            yield pa.record_batch([*batch.columns, keys], [*batch.schema.names, "keys"])

    signed = words.select("word", "n").mapInArrow(sign, "word string, n long, keys array<long>")
    keyed = store.stored(signed.select("word", "n", F.explode("keys").alias("key")), "signatures")
    other = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("key").alias("near_key"))
    one_edit = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    pairs = keyed.join(other, (F.col("key") == F.col("near_key")) & one_edit).select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: from word and form, without cycles, to word and root.

    Every step doubles how far a word has come, so a chain takes as many steps as the logarithm of its length.
    """
    reached = store.stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(onward, "root", "left")
        further = store.stored(moved.select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "forms")
        reached = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return reached


def group_variants(docs: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each word's more usual spelling.

    docs: text, of which null is empty; other columns are ignored. Words are runs of Latin letters, A to Z
    in lower case, with at least min_chars letters and min_count occurrences. Returns one row per word:
    word, form (of the words one edit away the most frequent one, of several the first in code-point order,
    if it occurs at least ratio times as often; else null), root (the end of the chain of forms, the word
    itself if it has none), n (occurrences), n_near (words one edit away) and form_n (the form's occurrences).
    A ratio of 1 or less could send forms in circles and is refused.
    """
    if ratio <= 1:
        raise ValueError("ratio must be more than 1")
    counted = word_counts(docs).filter((F.length("word") >= min_chars) & (F.col("n") >= min_count))
    words = store.stored(counted, "words")
    near = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    usual = -F.col("best.rank") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n"),
    )
    formed = store.stored(formed, "formed")
    roots = last_forms(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
