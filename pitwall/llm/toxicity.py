"""Toxic passages as maximum-scoring segments over word log-odds, with calibrated document scores.

Words and word stems get log-odds between toxic and clean labelled documents, smoothed by a Dirichlet
prior from both. Words that mark toxicity score high, all others slightly below zero; a linear scan
finds every segment whose total no extension or cut improves. Segments count by how far they exceed
what the text's length explains by chance (extreme-value statistics), and a logistic curve turns
their sum into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import store

#: A word with its combining marks, which many scripts write vowels with; Spark and regex read it alike.
LETTERS = r"[\p{L}\p{M}\p{N}_]+"
WORD = regex.compile(LETTERS)

#: Letters of a stem. A stem stands for the inflected and compound forms that have no weight of their own.
STEM = 4


@dataclass
class Model:
    """What a score needs; plain values, a few thousand words at most.

    weights: log-odds of marking words; stems: of the stems of all other words. step: the score of any
    other word. scale: expected number of chance segments a word, at score 0. curve: the logistic
    curve's constant and slope.
    """

    weights: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    step: float = -0.1
    scale: float = 0.01
    curve: tuple[float, float] = (-4.0, 0.0)

    def segments(self, text: str | None) -> tuple[int, list[tuple[float, int, int]]]:
        """Number of words, and each maximum-scoring segment: score, first word, end."""
        weights, stems = self.weights, self.stems
        words = WORD.findall(text.lower()) if text else []
        marks = [(k, weights.get(w) or stems[w[:STEM]]) for k, w in enumerate(words) if w in weights or w[:STEM] in stems]
        # Each candidate: first word, end, and the running total before and after it.
        found: list[tuple[int, int, float, float]] = []
        total, at = 0.0, 0
        for k, weight in marks:
            total += self.step * (k - at)
            new = (k, k + 1, total, total + weight)
            total, at = total + weight, k + 1
            while True:
                j = len(found) - 1
                while j >= 0 and found[j][2] >= new[2]:
                    j -= 1
                if j < 0 or found[j][3] >= new[3]:
                    found.append(new)
                    break
                new = (found[j][0], new[1], found[j][2], new[3])
                del found[j:]
        return len(words), [(after - before, a, b) for a, b, before, after in found]

    def chance(self, text: str | None) -> tuple[int, int]:
        """Number of words, and of segments that score 1 or more."""
        words, found = self.segments(text)
        return words, sum(score >= 1 for score, _, _ in found)

    def evidence(self, text: str | None) -> float:
        """Sum over segments of what their score exceeds the chance level of a text this long by."""
        words, found = self.segments(text)
        chance = math.log1p(self.scale * words)
        return sum(max(0.0, score - chance) for score, _, _ in found)

    def probability(self, text: str | None) -> float:
        constant, slope = self.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, constant + slope * self.evidence(text)))))


def log_odds(toxic: np.ndarray, clean: np.ndarray, totals: tuple[float, float], prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of words between two sets of texts, and by how many standard deviations the sets differ.

    The Dirichlet prior gives each word half an occurrence and its share of prior more ones, as in
    both sets together. The deviation is the root of the likelihood ratio, which holds for rare words.
    """
    both, size = toxic + clean, sum(totals)
    alpha = 0.5 + prior * both / size
    a, b = toxic + alpha, clean + alpha
    odds = np.log(a / (totals[0] + prior - a)) - np.log(b / (totals[1] + prior - b))
    ratio = 0.0
    for count, total in ((toxic, totals[0]), (clean, totals[1])):
        ratio = ratio + count * np.log(np.maximum(count, 1e-9) * size / (both * total))
    return odds, np.sign(odds) * np.sqrt(2 * np.maximum(ratio, 0))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Constant and slope of a logistic curve by Newton steps."""
    data, beta = np.stack((np.ones(len(x)), x), axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ beta, -30, 30)))
        step = np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + ridge * np.eye(2), data.T @ (y - p) - ridge * beta)
        beta += np.clip(step, -5, 5)
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = 500_000, prior: float = 1000.0, least_z: float = 4.0) -> Model:
    """Learn from labelled documents: docs has doc_id and text, labels has doc_id and toxic (0 or 1).

    At most about max_labels labels are used, chosen by a hash of doc_id; this bounds the model. Rows
    without an id or a label are left out; a document labelled twice is toxic if either says so. With
    no toxic or no clean document, every text gets the same score.
    """
    labels = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_labels / max(1, labels.count())
    if share < 1:
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    known = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(labels), "doc_id")
    known = store.stored(known.select("text", "toxic"), "labelled")

    words = F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), 0)
    counts = store.stored(
        known.select("toxic", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")),
        "word-counts",
    )

    def marking(table: DataFrame) -> dict[str, float]:
        totals = table.agg(F.sum("toxic"), F.sum("clean")).first()
        if not totals[0] or not totals[1]:
            return {}
        # Only words several times as common in toxic texts can mark them, so few rows reach the driver.
        often = F.col("toxic") * totals[1] > 3 * F.col("clean") * totals[0]
        rows = table.filter((F.col("toxic") >= 4) & often).toPandas()
        odds, z = log_odds(rows["toxic"].to_numpy(float), rows["clean"].to_numpy(float), totals, prior)
        sure = z >= least_z
        return dict(zip(rows["word"][sure], odds[sure].tolist(), strict=True))

    # A stem counts its forms: those that only toxic documents hold, and all others.
    forms = counts.filter(F.length("word") >= STEM).groupBy(F.substring("word", 1, STEM).alias("word"))
    only = (F.col("clean") == 0).cast("long")
    model = Model(marking(counts), marking(forms.agg(F.sum(only).alias("toxic"), F.sum(1 - only).alias("clean"))))
    if not model.weights and not model.stems:
        return model

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*model.chance(t), model.evidence(t)) for t in batch["text"]]
            yield pd.DataFrame(rows, columns=["words", "segments", "evidence"]).assign(toxic=batch["toxic"].to_numpy())

    schema = "words long, segments long, evidence double, toxic int"
    clean = known.filter("toxic = 0").mapInPandas(score, schema).agg(F.sum("words"), F.sum("segments")).first()
    model.scale = (clean[1] + 0.5) * math.e / (clean[0] + 1)
    scored = known.select("text", F.col("toxic").cast("int")).mapInPandas(score, schema).select("evidence", "toxic").toPandas()
    model.curve = logistic(scored["evidence"].to_numpy(), scored["toxic"].to_numpy(float))
    return model


def probability(model: Model, text: Column) -> Column:
    """The probability that a whole text is toxic; a null or empty text has the lowest one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.probability)

    return score(text)


def passages(docs: DataFrame, model: Model) -> DataFrame:
    """Every passage that scores above the chance level of its text: doc_id, first word, end and score."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                words, found = model.segments(text)
                rows += [(row, a, b, s) for s, a, b in found if s > math.log1p(model.scale * words)]
            out = pd.DataFrame(rows, columns=["row", "first", "end", "score"])
            yield out.assign(doc_id=batch["doc_id"].iloc[out.pop("row").astype(int)].to_numpy())[["doc_id", "first", "end", "score"]]

    given = docs.select(F.col("doc_id").cast("string"), "text")
    found = given.mapInPandas(find, "doc_id string, first long, end long, score double")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
