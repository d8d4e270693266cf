"""How two tokenizers cut the same texts: aligned groups of tokens, and corpus-wide counts of linked ids.

Both encoders cut a text at its single spaces, so each distinct word is encoded and aligned once per task
and remembered; texts with other white space are aligned whole. Most links join a token to the one of the
same bytes. These need only the first vocabulary's ids and are counted in vectors of its length; the other
links are counted as pairs.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import store, tokens

#: Words that a Python worker remembers in each of two generations (about 500 bytes a word).
MAX_WORDS = 100_000

BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class Aligned(NamedTuple):
    """One word or text: number of first tokens, the groups as text, and the links' ids.

    same: first ids (as 32-bit integers) of the links between tokens of the same bytes; other: first id times
    2^32 plus second id (as 64-bit integers) of all other links.
    """

    n_a: int
    groups: str
    same: bytes
    other: bytes


def joined(parts: Iterable[Aligned]) -> Aligned:
    """What follows one another as one; None among the parts is a TypeError."""
    n_a, groups, same, other = zip(*parts, strict=True)
    return Aligned(sum(n_a), ";".join(groups), b"".join(same), b"".join(other))


class Aligner(dict):
    """Aligns a byte-level vocabulary (file of the tokenizers library) with a sentencepiece model.

    As a dict it holds what it found for each word, None where a word can't be aligned by itself; the words of
    the generation before are in older.
    """

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece

        self.a = tokens.Encoder(byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.older: dict[str, Aligned | None] = {}
        from_char = {c: b for b, c in ({b: chr(b) for b in range(256)} | tokens.byte_alphabet()).items()}
        vocabulary = self.a.tokenizer.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for entry, k in vocabulary.items():
            self.a_bytes[k] = bytes(from_char[c] for c in entry) if all(c in from_char for c in entry) else entry.encode()
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(m[1], 16)]) if self.b.is_byte(k) and (m := BYTE_PIECE.fullmatch(name)) else name.replace("▁", " ").encode()
            for k, name in enumerate(names)
        ]
        whole = {b: k for k, b in enumerate(self.b_bytes) if self.b.is_byte(k)}
        whole |= {b: k for k, b in enumerate(self.b_bytes) if not (self.b.is_byte(k) or self.b.is_control(k) or self.b.is_unknown(k))}
        self.same_bytes = [whole.get(b, -1) for b in self.a_bytes]
        # Words are independent if no piece goes on after a space or holds a line end, and so are a word's
        # letters and the comma or full stop after them if no piece holds both.
        stops = (a.isalpha() and b in ",." for name in names for a, b in pairwise(name))
        self.by_word = not any("▁" in name.lstrip("▁") or "\n" in name for name in names) and not any(stops)
        self.line_end = self.b.encode("\n")

    def align(self, a_ids: list[int], b_ids: list[int], data: bytes) -> Aligned | None:
        """Groups between the places where tokens of both end; None if either's tokens don't give these bytes."""
        a_parts, b_parts, same_bytes = [self.a_bytes[k] for k in a_ids], [self.b_bytes[k] for k in b_ids], self.same_bytes
        if b"".join(a_parts) != data or b"".join(b_parts) != data:
            return None
        if len(a_ids) == 1 == len(b_ids) and same_bytes[a_ids[0]] == b_ids[0]:
            return Aligned(1, f"{a_ids[0]}|{b_ids[0]}", array("i", a_ids).tobytes(), b"")
        groups, same, other = [], [], []
        i = j = 0
        a, b = a_ids[0], b_ids[0]
        first, second = str(a), str(b)
        ahead = len(a_parts[0]) - len(b_parts[0])  # bytes from the end of token j to that of token i
        while True:  # tokens i and j share bytes
            if same_bytes[a] == b:
                same.append(a)
            else:
                other.append(a << 32 | b)
            if ahead < 0:
                i += 1
                a = a_ids[i]
                first += f",{a}"
                ahead += len(a_parts[i])
            elif ahead > 0:
                j += 1
                b = b_ids[j]
                second += f",{b}"
                ahead -= len(b_parts[j])
            else:
                groups.append(f"{first}|{second}")
                i += 1
                j += 1
                if i == len(a_ids):
                    break
                a, b = a_ids[i], b_ids[j]
                first, second = str(a), str(b)
                ahead = len(a_parts[i]) - len(b_parts[j])
        return Aligned(len(a_ids), ";".join(groups), array("i", same).tobytes(), array("q", other).tobytes())

    def learn(self, words: set[str]) -> None:
        """Align new words of a text: after a space, or without one after a carriage return, or a line end."""
        if len(self) > MAX_WORDS:
            self.older = dict(self)
            self.clear()
            self.a.clear()
        words = words - self.keys()
        ending = {w for w in words if w[-1:] in (",", ".") and w[:-1].isalpha()}
        words = (words - ending | {w[:-1] for w in ending} | {"\r" + w[-1] for w in ending}) - self.keys()
        known = words & self.older.keys()
        self.update({w: self.older[w] for w in known})
        first = {w: self.a.word(w) for w in words - known}
        self.update(dict.fromkeys((w for w, ids in first.items() if ids is None)))
        alone = [(w, memoryview(ids).cast("H").tolist()) for w, ids in first.items() if ids is not None]
        second = self.b.encode(["\n" + w.lstrip("\r\n") if w[0] in "\r\n" else w for w, _ in alone], num_threads=1)
        for (word, a_ids), b_ids in zip(alone, second, strict=True):
            if word[0] not in "\r\n":
                self[word] = self.align(a_ids, b_ids, b" " + word.encode())
            else:  # behind the line end that the word was given, or that line end itself
                at = len(self.line_end) - (word == "\n")
                expected = b_ids[: len(self.line_end)] == self.line_end
                self[word] = self.align(a_ids, b_ids[at:], word.lstrip("\r").encode()) if expected else None
        for word in ending:
            x, y = self[word[:-1]], self["\r" + word[-1]]
            self[word] = Aligned(x.n_a + y.n_a, f"{x.groups};{y.groups}", x.same + y.same, x.other + y.other) if x and y else None

    def texts(self, texts: list[str | None]) -> Iterator[Aligned | None]:
        """Align whole texts after a space; None for a null or empty one, or if tokens don't give back its bytes."""
        split = [t.replace("\n", " \n \r").split(" ") if t and self.by_word and "\r" not in t else [] for t in texts]
        self.learn(set().union(*split))
        for text, words in zip(texts, split, strict=True):
            found = None
            if words:
                try:
                    found = joined(map(self.__getitem__, words))
                except TypeError:  # a word that can't be aligned by itself
                    pass
            if text and not found:
                a_ids = memoryview(self.a.library(" " + text)).cast("H").tolist()
                found = self.align(a_ids, self.b.encode(text), b" " + text.encode())
            yield found


@cache
def aligner(byte_level: str, pieces: str) -> Aligner:
    """This Python worker's aligner for two vocabulary files."""
    return Aligner(byte_level, pieces)


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align both tokenizers' cuts of every text and store the result, one row per document.

    docs: doc_id and text; other columns are ignored. Returns row (a number of its own), doc_id, n_a and n_b
    (tokens), n_groups, n_links (pairs of tokens that share bytes), groups_sha256 (of the groups written as
    a1,a2|b1;a3|b2,b3) and the distinct links with how often each occurs: same and same_times (by first id,
    where both tokens have the same bytes), other and other_times (first id times 2^32 plus second id). A
    text that is null or empty, or that either tokenizer doesn't give back byte by byte, has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(byte_level, pieces)
        nothing = Aligned(0, "", b"", b"")
        for batch in batches:
            for k in range(0, len(batch), 200):
                part = batch[k : k + 200]
                rows = []
                for found in known.texts(part["text"].to_pylist()):
                    x = found or nothing
                    n_groups = x.groups.count("|")
                    n_b = x.groups.count(",") + 2 * n_groups - x.n_a  # commas part the tokens within a group
                    same = np.unique(np.frombuffer(x.same, np.int32), return_counts=True)
                    other = np.unique(np.frombuffer(x.other, np.int64), return_counts=True)
                    digest = hashlib.sha256(x.groups.encode()).hexdigest() if x.groups else ""
                    rows.append((x.n_a, n_b, n_groups, len(x.same) // 4 + len(x.other) // 8, digest, *same, *other))
                kinds = [*[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int32())] * 2, pa.list_(pa.int64()), pa.list_(pa.int32())]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.record_batch([part["row"], part["doc_id"], *columns], names)

    schema = (
        "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "same array<int>, same_times array<int>, other array<long>, other_times array<int>"
    )
    names = [column.split()[0] for column in schema.split(", ")]
    given = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return store.stored(given.mapInArrow(run, schema), "aligned")


def same_counts(aligned: DataFrame) -> DataFrame:
    """Documents that link each first id to the token of the same bytes: a and n. One vector per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(batch["same"].flatten().to_numpy(), minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.record_batch([pa.array(ids), pa.array(total[ids])], ["a", "n"])

    return aligned.select("same").mapInArrow(count, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))


def other_counts(aligned: DataFrame) -> DataFrame:
    """Documents that hold each other link: link and n."""
    return aligned.select(F.explode("other").alias("link")).groupBy("link").agg(F.count("*").alias("n"))


def link_counts(aligned: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The map between both vocabularies: a, b and n, the number of documents that hold the two ids linked."""
    same_bytes = F.udf(lambda a: aligner(byte_level, pieces).same_bytes[a], "long")
    same = same_counts(aligned).select("a", same_bytes("a").alias("b"), "n")
    other = other_counts(aligned).select(F.shiftright("link", 32).alias("a"), F.expr("link & 4294967295").alias("b"), "n")
    return same.unionByName(other)


def score_links(aligned: DataFrame) -> DataFrame:
    """Add to each aligned document how usual its links are over all documents.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links that no other of the same first id exceeds in
    documents), count_sum (each link's number of documents, summed) and groups_sha256.
    """
    same = store.stored(same_counts(aligned), "same-counts")
    other = store.stored(other_counts(aligned), "other-counts")
    first_id = F.shiftright("link", 32).alias("a")
    most = same.unionByName(other.select(first_id, "n")).groupBy("a").agg(F.max("n").alias("most"))
    # One row for each id of the first vocabulary at most.
    rows = most.join(same, "a", "left").select("a", "most", F.coalesce("n", F.lit(0)).alias("n")).collect()
    table = np.zeros((2, max((r["a"] for r in rows), default=0) + 1), np.int64)
    for r in rows:
        table[:, r["a"]] = r["n"], r["most"]
    shared = aligned.sparkSession.sparkContext.broadcast(table)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, most = shared.value
        for batch in batches:
            ids, times = batch["same"].flatten().to_numpy(), batch["same_times"].flatten().to_numpy()
            ends = np.concatenate(([0], np.cumsum(batch["same"].value_lengths().to_numpy())))
            sums = []
            for each in (times * (counts[ids] == most[ids]), times * counts[ids]):
                total = np.concatenate(([0], np.cumsum(each, dtype=np.int64)))
                sums.append(pa.array(total[ends[1:]] - total[ends[:-1]]))
            yield pa.record_batch([*[batch[c] for c in kept], *sums], [*kept, "same_best", "same_sum"])

    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, same_best long, same_sum long"
    documents = aligned.select(*kept, "same", "same_times").mapInArrow(add, schema)

    best = other.join(most, first_id == most["a"]).select("link", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    best = store.stored(best, "best-links")
    each = aligned.select("row", F.explode(F.arrays_zip("other", "other_times")).alias("x")).select("row", "x.*")
    others = each.join(best, each["other"] == best["link"]).groupBy("row").agg(
        F.sum(F.col("other_times") * F.col("best")).alias("best"), F.sum(F.col("other_times") * F.col("n")).alias("sum")
    )
    return documents.join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("same_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("same_sum") + F.coalesce("sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
