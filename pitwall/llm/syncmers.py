"""Fingerprints of texts from closed syncmers, which stay in place when other parts of a text change.

A run of k characters is an anchor if its least inner run of s characters stands at one of its edges.
That depends on nothing outside the run, so equal passages have equal anchors wherever they stand. Two
texts are compared by all their anchors and the places of these. A stored fingerprint is a sample for
lookups: it keeps the anchors with the least hashes, in the order of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shingles import mix

#: Characters of an anchor and of the inner runs that choose it.
K, S = 12, 4

#: If the shorter of two compared texts has under SHORT characters, every run of SHORT_K is an anchor.
SHORT, SHORT_K = 120, 5

#: Anchors in a fingerprint, eight hexadecimal digits each.
SIZE = 64


def run_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of n characters."""
    out = np.zeros(len(codes) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(0x100000001B3) + codes[k : k + len(out)]
    return mix(out)


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def anchors(codes: np.ndarray, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all closed syncmers; a text too short for one has its first run, or itself, as anchor."""
    if len(codes) < k:
        k = s = max(1, len(codes))
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inner = run_hashes(codes, s)
    n, span = len(codes) - k + 1, k - s + 1
    least, width = inner, 1
    while 2 * width <= span:
        least, width = np.minimum(least[: len(least) - width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[span - width : span - width + n])
    at = np.flatnonzero((inner[:n] == least) | (inner[span - 1 : span - 1 + n] == least))
    at = at if len(at) else np.zeros(1, np.int64)
    # The whole run's hash from its inner ones, the last of which may overlap.
    whole = np.zeros(len(at), np.uint64)
    for offset in [*range(0, k - s, s), k - s]:
        whole = mix(whole + inner[at + offset])
    return at, whole


class Anchored:
    """A text with its anchors."""

    def __init__(self, text: str | None):
        self.codes = codes_of(text or "")
        self.found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def anchors(self, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
        if (k, s) not in self.found:
            self.found[k, s] = anchors(self.codes, k, s)
        return self.found[k, s]

    def sketch(self) -> np.ndarray:
        """The SIZE least distinct anchor hashes, 32 bits each, in the order of their first places."""
        hashes = (self.anchors()[1] >> np.uint64(32)).astype(np.uint32)
        _, first = np.unique(hashes, return_index=True)
        return hashes[np.sort(first[:SIZE])]


def stretches(a: Anchored, b: Anchored) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages that two texts share: where each begins in a and in b, and its length.

    An anchor that b has several times goes with its neighbours in a, else with the copy of its rank.
    """
    none = np.zeros(0, np.int64)
    size = min(len(a.codes), len(b.codes))
    if not size:
        return none, none, none
    k, s = (K, S) if size >= SHORT else (min(SHORT_K, size),) * 2
    (at_a, own), (at_b, other) = a.anchors(k, s), b.anchors(k, s)
    order = np.argsort(other, kind="stable")
    ranked = other[order]
    low = np.searchsorted(ranked, own)
    shared = np.flatnonzero(ranked[np.minimum(low, len(ranked) - 1)] == own)
    if not len(shared):
        return none, none, none
    at_a, own, low = at_a[shared], own[shared], low[shared]
    copies = np.searchsorted(ranked, own, "right") - low
    if copies.max() == 1:
        shift = at_b[order[low]] - at_a
    else:
        same = np.argsort(own, kind="stable")
        rank = np.empty(len(own), np.int64)
        rank[same] = np.arange(len(own)) - np.searchsorted(own[same], own[same])
        shift = at_b[order[low + np.minimum(rank, copies - 1)]] - at_a
        single, places = copies == 1, np.arange(len(own))
        hash_at = np.zeros(len(b.codes), np.uint64)
        hash_at[at_b] = other
        after = np.minimum.accumulate(np.where(single, places, len(own))[::-1])[::-1]
        before = np.maximum.accumulate(np.where(single, places, -1))
        known = shift.copy()
        for near in (after, before):
            has = ~single & (near >= 0) & (near < len(own))
            moved = at_a + known[np.where(has, near, 0)]
            has &= (moved >= 0) & (moved < len(b.codes))
            has &= hash_at[np.where(has, moved, 0)] == own
            shift = np.where(has, moved - at_a, shift)
    # Anchors that touch and are equally far apart in both texts are one stretch.
    new = np.flatnonzero(np.concatenate(([True], (np.diff(shift) != 0) | (np.diff(at_a) > k))))
    first, end = at_a[new], at_a[np.append(new[1:], len(at_a)) - 1] + k
    shift = shift[new]
    # Equal characters before the first and after the last anchor belong to it too.
    edge = np.arange(k)
    padded_a = np.concatenate((np.full(k, 1 << 32, np.uint64), a.codes, np.full(k, 1 << 32, np.uint64)))
    padded_b = np.concatenate((np.full(k, 1 << 33, np.uint64), b.codes, np.full(k, 1 << 33, np.uint64)))
    left = (first + k - 1)[:, None] - edge
    right = (end + k)[:, None] + edge
    first = first - np.logical_and.accumulate(padded_a[left] == padded_b[left + shift[:, None]], axis=1).sum(axis=1)
    end = end + np.logical_and.accumulate(padded_a[right] == padded_b[right + shift[:, None]], axis=1).sum(axis=1)
    return first, first + shift, end - first


def covered(first: np.ndarray, length: np.ndarray, size: int) -> int:
    """How many of size characters lie in any of the stretches."""
    edges = np.bincount(first, minlength=size + 1) - np.bincount(first + length, minlength=size + 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def likeness(a: Anchored, b: Anchored) -> float:
    """The share of both texts' characters that lie in shared stretches; 1 for equal texts."""
    total = len(a.codes) + len(b.codes)
    if not total:
        return 1.0
    in_a, in_b, length = stretches(a, b)
    return 2 * min(covered(in_a, length, len(a.codes)), covered(in_b, length, len(b.codes))) / total


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two fingerprints are: the share of common anchors among the least ones that both could hold."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    # A full fingerprint says nothing about anchors above its greatest one.
    known = min([f.max() for f in (a, b) if len(f) >= SIZE], default=np.iinfo(a.dtype).max)
    a, b = np.unique(a[a <= known]), np.unique(b[b <= known])
    return len(np.intersect1d(a, b, assume_unique=True)) / max(1, len(np.union1d(a, b)))


def as_text(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u4").tobytes().hex()


def with_next_half(text: str, following: str) -> str:
    """The text with its second half replaced by as many characters from the beginning of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, shared_edited double, shared_next double"
)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, the next one in ascending doc_id order, and a mixture of both.

    docs: doc_id and text; other columns are ignored, a null text is empty. The last document is
    followed by the first. Rows without an id come first; rows that share one are ordered by their
    texts. Returns the columns of COMPARED, one row per document: near_edited and near_next compare the
    fingerprints, shared_edited and shared_next the whole texts by all their anchors. Documents are dealt out by ranges of
    their ids; the first of each range also goes to the range before, so that every document meets
    its successor in one task.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ids = texts.select("doc_id")
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least = ids.agg(F.min("doc_id")).first()[0]
    if least is None:
        cuts = []
    else:  # each cut is an id that occurs, so no range is empty
        cuts = sorted({c for c in ids.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.2 / ranges) if c > least})
    placed = texts.withColumn("key", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    if cuts:
        split = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="key", outputCol="range")
        placed = split.transform(placed).withColumn("range", F.col("range").cast("long"))
    else:
        placed = placed.withColumn("range", F.lit(0).cast("long"))
    placed = placed.select("range", F.lit(False).alias("again"), "doc_id", "text")
    heads = placed.groupBy("range").agg(F.min(F.struct("doc_id", "text")).alias("head")).select(
        F.pmod(F.col("range") - 1, F.lit(len(cuts) + 1)).alias("range"), F.lit(True).alias("again"), "head.doc_id", "head.text"
    )
    ordered = placed.unionByName(heads).repartition("range").sortWithinPartitions("range", "again", "doc_id", "text")
    return ordered.mapInArrow(compare, COMPARED)


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it in its range."""
    names = [part.split()[0] for part in COMPARED.split(", ")]
    last = None
    for batch in batches:
        rows = []
        for place, again, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            now = (place, again, doc_id, text, Anchored(text))
            if last and last[0] == place:
                edited = with_next_half(last[3], text)
                changed = Anchored(edited)
                own, other, following = last[4].sketch(), changed.sketch(), now[4].sketch()
                rows.append((
                    last[2],
                    len(last[3]),
                    hashlib.sha256(edited.encode()).hexdigest(),
                    as_text(own),
                    as_text(other),
                    resemblance(own, other),
                    resemblance(own, following),
                    likeness(last[4], changed),
                    likeness(last[4], now[4]),
                ))
            last = now
        if rows:
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            columns[0] = columns[0].cast(pa.int64())
            yield pa.record_batch(columns, names)
