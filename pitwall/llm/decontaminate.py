"""Removal of benchmark passages from training documents, found through an index of each shard.

A shard is a batch of documents in one task. Its words are indexed once; all test phrases are then
searched in that index. Words that no phrase holds only part the text, and stretches too short for
any phrase are left out, so the index stays small.
"""

from __future__ import annotations

import pickle
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pitwall.llm import store
from pitwall.llm.fm_index import FMIndex

#: Lower case for A to Z, and a space for every ASCII byte that is neither a letter nor a digit.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = "n_words long, hits array<struct<first: long, last: long>>, items array<string>, clean_text string"


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(FOLD).split() if text else []


class Phrases:
    """Windows of consecutive words over test items; an item with fewer words is one window."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for k in range(max(1, len(words) - window + 1) if words else 0):
                holders[tuple(words[k : k + window])] |= {item_id} - {None}
        by_length = defaultdict(list)
        for phrase in holders:
            by_length[len(phrase)].append(phrase)
        self.by_length = {n: np.array(p, np.int64) for n, p in by_length.items()}
        self.holders = {n: [sorted(holders[x]) for x in p] for n, p in by_length.items()}
        self.shortest = min(by_length, default=0)

    def search(self, texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """Each text's number of words, spans of words inside any occurrence, and items that occur."""
        counts, shard, places, size = [], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], 0
        number = self.numbers.get
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            known = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
            edges = np.flatnonzero(np.diff(np.concatenate(([0], known != 0, [0]))))
            for a, b in edges.reshape(-1, 2).tolist():
                if b - a >= self.shortest:
                    shard += [known[a:b], np.zeros(1, np.int64)]
                    places.append(np.arange(size + a, size + b + 1))
            size += len(words)
        begins = np.concatenate(([0], np.cumsum(counts)))
        spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
        items: dict[int, set[str]] = defaultdict(set)
        if self.by_length and len(shard) > 1:
            index, place = FMIndex(np.concatenate(shard), len(self.numbers)), np.concatenate(places)
            for length, phrases in self.by_length.items():
                which, at = index.find(phrases)
                first = place[at]
                doc = np.searchsorted(begins, first, side="right") - 1
                for k, phrase in np.unique(np.stack((doc, which)), axis=1).T.tolist():
                    items[k].update(self.holders[length][phrase])
                for k, a in zip(doc.tolist(), (first - begins[doc]).tolist(), strict=True):
                    spans[k].append((a, a + length))
        return [(n, merged(spans[k]), items[k]) if k in spans else (n, [], set()) for k, n in enumerate(counts)]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text less the stretches from each span's first word to its last."""
    data, at, kept = text.encode(), 0, []
    words = [m.span() for m in WORD.finditer(data)]
    for first, end in spans:
        kept.append(data[at : words[first][0]])
        at = words[end - 1][1]
    return b"".join((*kept, data[at:])).decode()


def write_phrases(items: DataFrame, window: int, block_chars: int) -> list[str]:
    """Prepare the windows of all items in files of about block_chars characters of items; returns their paths."""
    folder = store.new_folder(items.sparkSession, "phrases")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        if rows:
            fs, at = store.filesystem(path := f"{folder}/{uuid.uuid4().hex}")
            fs.create_dir(at.rpartition("/")[0], recursive=True)
            with fs.open_output_stream(at) as out:
                out.write(pickle.dumps(Phrases(rows, window)))
            yield pa.record_batch({"path": [path]})

    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    dealt = items.select(F.col("item_id").cast("string"), "text").repartition(-(-size // block_chars) or 1)
    return [row["path"] for row in dealt.mapInArrow(prepare, "path string").collect()]


def read_phrases(path: str) -> Phrases:
    fs, at = store.filesystem(path)
    with fs.open_input_stream(at) as source:
        return pickle.loads(source.read())


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, block_chars: int = 2_000_000) -> DataFrame:
    """Add n_words, hits, items and clean_text to every document, in a struct column named found.

    docs: text and any other columns, all kept; beside one named found, the new one is found_. items:
    item_id and text. Words are runs of letters, digits and non-ASCII characters, lower-cased from A to
    Z. hits: spans of words (first, and last exclusive) inside any occurrence of a window; items: ids of
    the items whose windows occur; clean_text: the text without those spans. A null text has no words
    and stays null; items without an id are searched but not listed. Tasks read the items from files of
    about block_chars characters and hold one at a time, so neither they nor the driver ever hold all.
    """
    paths = write_phrases(items, window, block_chars)
    column = store.unused("found", docs.columns)
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, phrases = None, Phrases([], window)
        for batch in store.small(batches, 2000):
            texts, found = batch["text"].to_pylist(), []
            # The file at hand goes first, so a single one is read once a task; without items there is none.
            for path in sorted(paths or [now], key=lambda p: p != now):
                if path != now:
                    phrases = None  # let go of one file before the next is read
                    now, phrases = path, read_phrases(path)
                found.append(phrases.search(texts))
            counts = [x[0] for x in found[0]]
            hits = [merged([s for x in each for s in x[1]]) for each in zip(*found, strict=True)]
            names = [sorted(set().union(*(x[2] for x in each))) for each in zip(*found, strict=True)]
            clean = [without(t, h) if h else t for t, h in zip(texts, hits, strict=True)]
            as_rows = [[{"first": a, "last": b} for a, b in h] for h in hits]
            columns = [
                pa.array(counts, pa.int64()),
                pa.array(as_rows, pa.list_(span)),
                pa.array(names, pa.list_(pa.string())),
                pa.array(clean, pa.string()),
            ]
            added = pa.StructArray.from_arrays(columns, ["n_words", "hits", "items", "clean_text"])
            yield pa.record_batch([*batch.columns, added], [*batch.schema.names, column])

    return docs.mapInArrow(search, StructType([*docs.schema, StructField(column, StructType.fromDDL(FOUND))]))
