"""Documents whose word n-grams overlap: candidates from banded minimum hashes, checked on the full sets.

Equal word sequences count as one text throughout, so thousands of copies cost no more than one.
Candidates form loose groups; each group's texts are compared in blocks, which return sums and a
spanning forest instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import store
from pitwall.llm.components import components
from pitwall.llm.shingles import folded, minima, mix, shingles
from pitwall.llm.store import small


def banding(similarity: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Numbers of bands and of rows in each: the most selective ones that find this share of pairs."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1) if similarity < 1 else (1, 1)
    for rows in range(2, max_hashes):
        hit = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - hit)) if hit < 1 else 1
        if bands * rows > max_hashes:
            break
        best = bands, rows
    return best


def signer(n: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives each text a digest of its words and a hash for each band; a text without words has no bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        weights = factors[:rows]
        for batch in small(batches):
            digests, hashes = [], []
            for text in batch["text"].to_pylist():
                words = folded(text)
                digests.append(xxhash.xxh3_128_digest(words or b"\x00" + (text or "").encode()))
                found = shingles(words, n)
                if len(found):
                    least = minima(found, factors).reshape(bands, rows)
                    hashes.append(mix((least * weights).sum(axis=1) + np.arange(bands, dtype=np.uint64)).view(np.int64))
                else:
                    hashes.append([])
            columns = [batch["doc_id"], batch["text_hash"], pa.array(digests), pa.array(hashes, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc_id", "text_hash", "digest", "bands"])

    return sign


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right one."""
    sets = left + right
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column, minlength=len(values)) > 1
    row, column = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.where(shared, np.cumsum(shared) - 1, -1)[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        out += has[: len(left)] @ has[len(left) :].T
    return out


def comparer(n: int, similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compares one block of texts with another or itself: each text's links, and its root in their forest."""

    def compare(rows: pa.Table) -> pa.Table:
        digest, block = rows["digest"].to_pylist(), np.array(rows["block"].to_pylist())
        copies = np.array(rows["copies"].to_pylist(), np.int64)
        sets = [shingles(folded(t), n) for t in rows["text"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        own = rows["low"][0].as_py() == rows["high"][0].as_py()
        left = np.flatnonzero(block == block[0])
        right = left if own else np.flatnonzero(block != block[0])
        links, root = np.zeros(len(sets), np.int64), list(range(len(sets)))

        def top(k: int) -> int:
            while root[k] != k:
                root[k] = root[root[k]]
                k = root[k]
            return k

        if len(left) and len(right):
            common = overlaps([sets[k] for k in left], [sets[k] for k in right])
            union = sizes[left][:, None] + sizes[right] - common
            linked = (common >= similarity * union - 1e-6) & (left[:, None] != right)
            links[left] += linked @ copies[right]
            if not own:
                links[right] += linked.T @ copies[left]
            for a, others in zip(left.tolist(), linked, strict=True):
                for b in right[others].tolist():
                    x, y = top(a), top(b)
                    root[max(x, y)] = min(x, y)
        roots = [digest[top(k)] for k in range(len(sets))]
        return pa.table({"digest": pa.array(digest), "root": pa.array(roots), "links": pa.array(links)})

    return compare


def join_similar(
    docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9995, block_rows: int = 400
) -> DataFrame:
    """Link documents whose sets of word n-grams have at least this Jaccard similarity.

    docs: doc_id and text; other columns are ignored. Returns one row per document: doc_id, text_hash
    (xxhash64 of the text), class_id (the least doc_id of all documents that links connect with it),
    n_links (other documents linked to it, copies counted one by one) and is_first (true for the
    document with the class's least doc_id, and for rows that repeat it). Texts compare by their
    words in lower case; one of fewer than n words is a single n-gram. Texts without words, and null
    as the empty one, link to equal texts only. Each pair is found with the given recall or more.
    """
    bands, rows = banding(similarity, recall)
    given = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    signed = store.stored(
        given.mapInArrow(signer(n, bands, rows), "doc_id long, text_hash long, digest binary, bands array<long>"),
        "signed",
    )
    texts = store.stored(
        signed.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            F.min(F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", "text_hash")).alias("place"),
            F.count("*").alias("copies"),
            F.any_value("bands").alias("bands"),
        ),
        "texts",
    )
    banded = texts.select("digest", F.explode("bands").alias("band"))
    least = banded.groupBy("band").agg(F.min("digest").alias("least"), F.count("*").alias("n")).filter("n > 1")
    near = components(banded.join(least, "band").select(F.col("digest").alias("a"), F.col("least").alias("b")))

    blocks = near.groupBy("root").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    members = near.join(blocks, "root").join(texts.drop("bands"), F.col("node") == F.col("digest"))
    members = members.select("root", "blocks", "digest", "copies", "place")
    same = given["doc_id"].eqNullSafe(F.col("place.doc_id")) & (given["text_hash"] == F.col("place.text_hash"))
    compared = (
        given.join(members, same)
        .dropDuplicates(["digest"])
        .withColumn("block", F.pmod(F.hash("digest"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "digest", "copies", "text")
        .groupBy("root", "low", "high")
        .applyInArrow(comparer(n, similarity), "digest binary, root binary, links long")
    )
    compared = store.stored(compared, "compared")
    linked = components(compared.select(F.col("digest").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("digest").agg(F.sum("links").alias("links"))
    classed = (
        texts.select("digest", "first_id", "place", "copies")
        .join(linked.withColumnRenamed("node", "digest"), "digest", "left")
        .join(links, "digest", "left")
        .withColumn("root", F.coalesce("root", "digest"))
    )
    ids = classed.groupBy("root").agg(F.min("first_id").alias("class_id"), F.min("place").alias("first"))
    found = classed.join(ids, "root").select(
        "digest", "class_id", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    joined = signed.select("doc_id", "text_hash", "digest").join(found, "digest")
    return joined.select("doc_id", "text_hash", "class_id", "n_links", first.alias("is_first"))


def keep_first(docs: DataFrame, **options) -> DataFrame:
    """One document of each class that join_similar finds: that with the least doc_id, with all its columns.

    Rows equal in doc_id and text are one document, of which any one row stays.
    """
    first = join_similar(docs, **options).filter("is_first").select("doc_id", "text_hash").distinct()
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(first["doc_id"]) & (F.col("hash") == first["text_hash"])
    return row.join(first, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
