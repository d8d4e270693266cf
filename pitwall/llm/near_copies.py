"""Near copies among documents: similarity sketches filled in rounds, banding, and exact comparison.

A sketch has one coordinate for each of a fixed number of bins. In every round each shingle falls into a
bin by its hash, and a bin keeps its least value of the first round that reached it. After as many rounds
as there are bins, each further round fills one bin from all shingles, so every coordinate is filled, for
small sets too. Two sketches agree in a share of coordinates that is close to the similarity of their sets,
and a text costs about as many steps as it has shingles, however many coordinates the bands need.

Texts that agree in a whole band form groups. Each group is compared on full shingle sets in blocks of
bounded size, which return which texts belong together, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import store
from pitwall.llm.components import components
from pitwall.llm.ngram_join import overlaps
from pitwall.llm.shingles import mix, shingles

#: Coordinates that agree in a band; more of them leave fewer dissimilar texts to compare.
ROWS = 8

EMPTY = np.iinfo(np.uint64).max
VALUE_BITS = np.uint64(48)


def words_of(text: str | None) -> bytes:
    """The text's words between ASCII white space, A to Z in lower case, a space between two."""
    return b" ".join(text.encode().lower().split()) if text else b""


def sketch(hashes: np.ndarray, bins: int) -> np.ndarray:
    """The similarity sketch of a set of 64-bit hashes, which may not be empty.

    A value holds its round above its hash, so the least value of a bin is from its first round.
    """
    found = np.full(bins, EMPTY, np.uint64)
    step = max(1, 2 * bins // len(hashes))
    for first in range(0, 2 * bins, step):
        rounds = np.arange(first, min(first + step, 2 * bins), dtype=np.uint64)[:, None]
        drawn = mix(hashes + mix(rounds + np.uint64(1)))
        at = np.where(rounds < bins, drawn % np.uint64(bins), rounds - np.uint64(bins))
        np.minimum.at(found, at.ravel().astype(np.int64), ((rounds << VALUE_BITS) | (drawn >> np.uint64(16))).ravel())
        if found.max() != EMPTY:
            break
    return found


def bands_for(similarity: float, recall: float) -> int:
    """Bands that a pair of this similarity needs to agree in one of them with this probability."""
    return math.ceil(math.log(1 - recall) / math.log1p(-(min(similarity, 0.999) ** ROWS)))


def signer(n: int, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives each text a digest of its words, the size of its set and a hash for each band, none without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, numbers = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1), np.arange(bands, dtype=np.uint64)
        for batch in batches:
            digests, sizes, hashes = [], [], []
            for text in batch["text"]:
                words = words_of(text.as_py())
                found = shingles(words, n)
                digests.append(xxhash.xxh3_128_digest(words))
                sizes.append(len(found))
                if len(found):
                    rows = sketch(found, bands * ROWS).reshape(bands, ROWS)
                    hashes.append(mix((mix(rows) * weights).sum(axis=1) + numbers).view(np.int64))
                else:
                    hashes.append([])
            columns = [pa.array(digests), pa.array(sizes, pa.int64()), pa.array(hashes, pa.list_(pa.int64()))]
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], *columns], ["doc_id", "text_hash", "digest", "size", "bands"])

    return sign


def together(linked: np.ndarray) -> np.ndarray:
    """The least number that links lead to from each row of a symmetric matrix."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label, len(linked)).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def comparer(n: int, similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the texts of one block, or of two with each other: every text with one that links lead to."""
    least = Fraction(str(similarity))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("digest")  # the same result whichever order a repeated task reads its rows in
        block = rows["block"].to_numpy()
        sets = [shingles(words_of(t.as_py()), n) for t in rows["text"]]
        left = np.flatnonzero(block == block[0])
        right = np.flatnonzero(block != block[0]) if rows["low"][0] != rows["high"][0] else left
        linked = np.zeros((len(sets), len(sets)), bool)
        if len(right):
            sizes = np.array([len(s) for s in sets])
            common = overlaps([sets[k] for k in left], [sets[k] for k in right]).astype(np.int64)
            union = sizes[left][:, None] + sizes[right] - common
            linked[np.ix_(left, right)] = least.denominator * common >= least.numerator * union
        label = together(linked | linked.T)
        return pa.table({"a": rows["digest"], "b": rows["digest"].take(pa.array(label))})

    return compare


def group_copies(
    docs: DataFrame, n: int = 3, similarity: float = 0.85, recall: float = 0.9999, block_chars: int = 2_000_000
) -> DataFrame:
    """Group documents that links connect; a link joins two whose shingle sets have this Jaccard similarity or more.

    docs: doc_id and text; other columns are ignored. A shingle is a run of n words, which white space parts,
    A to Z in lower case; a text of fewer words is one shingle, and one without words, or null, has none and
    no links. Returns one row per document: doc_id, n_shingles, component_id (the least doc_id of the group,
    null if none has one) and kept (whether that is the document's own; rows that repeat it are kept alike).
    A pair at the least similarity is compared with the given recall or more, closer ones almost surely;
    every comparison is exact. Texts are compared in blocks of about block_chars characters.
    """
    given = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    schema = "doc_id long, text_hash long, digest binary, size long, bands array<long>"
    signed = store.stored(given.mapInArrow(signer(n, bands_for(similarity, recall)), schema), "signed")
    texts = signed.filter("size > 0").groupBy("digest").agg(
        F.min(F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", "text_hash")).alias("place"),
        F.any_value("bands").alias("bands"),
    )
    texts = store.stored(texts, "texts")

    banded = texts.select("digest", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("digest").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    groups = components(banded.join(first, "band").select(F.col("digest").alias("a"), F.col("first").alias("b")))

    # One text of each digest, fetched by its place; every block meets every other of its group once.
    members = groups.join(texts, F.col("node") == F.col("digest")).select("root", "digest", "place")
    at_place = given["doc_id"].eqNullSafe(F.col("place.doc_id")) & (given["text_hash"] == F.col("place.text_hash"))
    fetched = given.join(members, at_place).dropDuplicates(["digest"]).select("root", "digest", "text")
    fetched = store.stored(fetched, "candidates")
    weight = F.length("text") + 5000  # a text's own cost, however short it is
    blocks = fetched.groupBy("root").agg(F.ceil(F.sum(weight) / block_chars).cast("int").alias("blocks"))
    dealt = (
        fetched.join(blocks, "root")
        .withColumn("block", F.pmod(F.hash("digest"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        # One key, so that a group's blocks don't stay in the task that the join above left them in.
        .select(F.struct("root", "low", "high").alias("pair"), "low", "high", "block", "digest", "text")
    )
    compared = dealt.groupBy("pair").applyInArrow(comparer(n, similarity), "a binary, b binary")
    linked = components(store.stored(compared.filter("a != b"), "links"))

    classed = texts.select("digest", F.col("place.doc_id").alias("least_id")).join(
        linked.withColumnRenamed("node", "digest"), "digest", "left"
    )
    classed = classed.select("digest", "least_id", F.coalesce("root", "digest").alias("root"))
    least = classed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    ids = store.stored(classed.join(least, "root").select("digest", "component_id"), "groups")
    alone = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    found = signed.drop("bands").join(ids, "digest", "left").withColumn("component_id", alone)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id", kept.alias("kept"))
