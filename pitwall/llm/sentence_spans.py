"""Removal of passages that documents share, by hashing every run of consecutive sentences.

A run is the fewest sentences, two or more, that hold a minimum number of words, counted both on from
each sentence and back from it, so a repeated passage is covered to its end. A sentence of twice that
many words is a run by itself, as a passage may be one long sentence. Runs are joined over all documents
by 128-bit hashes of their words; all but the first place of a repeated run are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import store
from pitwall.llm.decontaminate import FOLD, merged

FOLDED = np.frombuffer(FOLD, np.uint8)
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
STOP = np.isin(np.arange(256), list(b".!?"))


def sentences(data: np.ndarray) -> np.ndarray:
    """Where sentences begin in a text's bytes, and its length: after a line end, or after .!? and white space."""
    space = SPACE[data]
    ends = np.concatenate(([False], STOP[data[:-1]] & space[1:])) | (data == 10)
    after = np.flatnonzero(ends) + 1
    return np.unique(np.concatenate(([0], after, [len(data)])))


def runs(text: str | None, min_words: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Hash, first byte and end of every run of sentences of a text, in the order of their beginnings."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    empty = np.zeros(0, np.int64)
    if not len(data):
        return [], empty, empty
    begins = sentences(data)
    folded = FOLDED[data]
    in_word = folded != 32
    starts = in_word & ~np.concatenate(([False], in_word[:-1]))
    # Words are hashed with one space after each.
    kept = in_word | np.concatenate(([False], in_word[:-1]))
    words = np.concatenate(([0], np.cumsum(starts)))[begins]
    letters = np.concatenate(([0], np.cumsum(kept)))[begins]
    said = folded[kept].tobytes()
    spoken = np.flatnonzero(np.diff(words))  # sentences with words; others go with the one before
    edges = np.concatenate((words[spoken], [words[-1]]))
    n = len(spoken)
    k = np.arange(n)
    least = np.where(np.diff(edges) >= 2 * min_words, 1, 2)
    to = np.maximum(np.searchsorted(edges, edges[:-1] + min_words), k + least)
    back = np.minimum(np.searchsorted(edges, edges[1:] - min_words, side="right") - 1, k + 1 - least)
    pairs = np.concatenate((np.stack((k, to))[:, to <= n], np.stack((back, k + 1))[:, back >= 0]), axis=1)
    first, end = np.unique(pairs, axis=1)
    at = np.concatenate((spoken, [len(begins) - 1]))
    a, b = at[first], at[end]
    hashes = [xxhash.xxh3_128_digest(said[x:y].rstrip()) for x, y in zip(letters[a].tolist(), letters[b].tolist(), strict=True)]
    return hashes, begins[a], begins[b]


def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each document's overlapping spans."""
    kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [merged([(s["first"], s["end"]) for s in each]) for each in batch["spans"].to_pylist()]
        removed = pa.array([[{"first": a, "end": b} for a, b in each] for each in spans], kind)
        yield pa.record_batch([batch["_of"], batch["_hash"], removed], ["_of", "_hash", "removed"])


def without(text: str, spans: str) -> Column:
    """A text less spans of its bytes, which are in order and apart."""
    data = F.col(text).cast("binary")
    start = F.struct(F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("at"))

    def next_span(so_far: Column, span: Column) -> Column:
        piece = F.substring(data, (so_far["at"] + 1).cast("int"), (span["first"] - so_far["at"]).cast("int"))
        return F.struct(F.concat(so_far["kept"], piece).alias("kept"), span["end"].alias("at"))

    def rest(so_far: Column) -> Column:
        left = F.substring(data, (so_far["at"] + 1).cast("int"), F.length(data))
        return F.concat(so_far["kept"], left).cast("string")

    return F.aggregate(spans, start, next_span, rest)


def remove_repeats(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Cut every repeated run of sentences but its first from the texts; all columns stay.

    docs: doc_id, text and any others. Runs compare by their words in lower case. The first place is
    that with the least doc_id (missing ids last), then the least text hash and position; rows equal
    in doc_id and text are one document and are cut alike. Adds removed: the byte spans cut from the
    text, in order (null if none); beside a column of that name, the new one is removed_. A null text
    stays null, and a text may become empty.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in store.small(batches):
            found = [runs(t, min_words) for t in part["text"].to_pylist()]
            doc = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
            hashes = pa.array([h for x in found for h in x[0]], pa.binary())
            first, end = (pa.array(np.concatenate([x[k] for x in found])) for k in (1, 2))
            columns = [hashes, part["doc_id"].take(doc), part["text_hash"].take(doc), first, end]
            yield pa.record_batch(columns, ["run", "doc_id", "text_hash", "first", "end"])

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    all_runs = store.stored(texts.mapInArrow(spans, "run binary, doc_id long, text_hash long, first long, end long"), "runs")
    # Stored sides of a join let Spark split the partition of a passage that very many documents hold.
    repeated = all_runs.groupBy("run").agg(F.count("*").alias("n")).filter("n > 1").select("run")
    repeated = store.stored(repeated, "repeated")
    places = all_runs.join(repeated, "run").withColumn(
        "place", F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", "text_hash", "first")
    )
    places = store.stored(places, "repeated-runs")
    least = store.stored(places.groupBy("run").agg(F.min("place").alias("least")), "first-places")
    later = places.join(least, "run").filter(F.col("place") != F.col("least"))
    cuts = (
        later.groupBy(F.col("place.doc_id").alias("_of"), F.col("place.text_hash").alias("_hash"))
        .agg(F.collect_set(F.struct("place.first", "end")).alias("spans"))
        .mapInArrow(merge, "_of long, _hash long, removed array<struct<first: long, end: long>>")
    )

    row = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    marked = row.join(cuts, F.col("id").eqNullSafe(F.col("_of")) & (F.col("hash") == F.col("_hash")), "left")
    cut = F.when(F.isnull("removed"), F.col("row.text")).otherwise(without("row.text", "removed"))
    columns = [cut.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return marked.select(*columns, F.col("removed").alias(store.unused("removed", docs.columns)))
