"""Packing documents into fixed-length training sequences with a certificate of how good it is.

Best-fit decreasing packs each group of documents by itself. A lower bound from dual feasible
functions tells whether a group could do with fewer sequences; where it might, the documents of its
sequences with gaps go back, meet those of other groups and are packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import store
from pitwall.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"


def pieces_of(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut every document's ids into pieces of capacity ids; only the first may be shorter.

    docs: doc_id and text; a null text has the end id only. Repeated rows are separate documents.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            doc_ids, pieces, starts, lengths, sums = [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.append(np.frombuffer(encode(text), "<u2"), end_id).astype("<u4")
                begins = range(len(ids) % capacity or capacity, len(ids), capacity)
                for k, (a, b) in enumerate(zip([0, *begins], [*begins, len(ids)], strict=True)):
                    doc_ids.append(doc_id)
                    pieces.append(k)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(ids[a:b]))
            yield pa.record_batch({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "piece": pa.array(pieces, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest sequences that any packing of these lengths needs, by a family of dual feasible functions.

    For a threshold t up to half the capacity, lengths over capacity - t count as whole sequences,
    lengths under t as nothing, and those between by their share; the largest sum holds.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(0, capacity // 2 + 1)
    whole = number[-1] - number[capacity - t]
    between = total[capacity - t] - np.where(t > 0, total[np.maximum(t - 1, 0)], 0)
    return int((whole + -(-between // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and each sequence's free space."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    having: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by their free space
    spaces = 0  # bit k: some sequence has k free
    for k, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fits = spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            at = having[space].pop()
            if not having[space]:
                spaces ^= 1 << space
        else:
            at, space = len(free), capacity
            free.append(capacity)
        sequence[k], offset[k] = at, capacity - space
        free[at] = left = space - length
        if left:
            having[left].append(at)
            spaces |= 1 << left
    return sequence, offset, np.array(free, np.int64)


def packer(capacity: int, max_gap: float, turn: int, alone: bool) -> Callable[[pa.Table], pa.Table]:
    """The function that packs one group: adds sequence_id, offset and _back, true for what it gives back."""

    def one(rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy().astype(np.int64)
        sequence, offset, free = best_fit(lengths, capacity)
        back = free > max_gap * capacity
        if len(free) == lower_bound(lengths, capacity):
            back = np.arange(len(free)) == free.argmax()
        back &= not alone
        group = rows["_group"][0].as_py()
        rows = rows.drop_columns("_group")
        rows = rows.append_column("sequence_id", pa.array((turn << 56) + (group << 32) + sequence))
        return rows.append_column("offset", pa.array(offset)).append_column("_back", pa.array(back[sequence]))

    return one


def pack(pieces: DataFrame, capacity: int, group_rows: int = 100_000, max_gap: float = 0.005) -> DataFrame:
    """Give every piece a sequence_id and an offset in that sequence; lengths are 1 to capacity.

    Groups of about group_rows pieces are packed side by side. A group that meets its lower bound
    gives back its emptiest sequence only; any other gives back all with more than max_gap of the
    capacity free. Those documents form the next, smaller pool, until one group holds it or it no
    longer shrinks; the last packing then stands. Other columns of pieces are kept.
    """
    whole = F.col("length") == capacity
    placed = {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    kept = pieces.filter(whole).withColumns(placed)
    pool = pieces.filter(~whole)
    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    left, turn = pool.count(), 0
    while left:
        groups = -(-left // group_rows)

        deal = F.pmod(F.xxhash64("doc_id", "start", "length", F.lit(turn)), F.lit(groups))
        schema = f"{given}, sequence_id long, offset long, _back boolean"
        packed = pool.withColumn("_group", deal).groupBy("_group").applyInArrow(
            packer(capacity, max_gap, turn, alone=groups == 1), schema
        )
        done = store.stored(packed, "packed")
        now = done.filter("_back").count()
        if now > 0.9 * left:
            return kept.unionByName(done.drop("_back"))
        kept = kept.unionByName(done.filter("not _back").drop("_back"))
        pool, left, turn = done.filter("_back").select(*pieces.columns), now, turn + 1
    return kept


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Encode, cut and pack all documents: one row per piece, with its place. See pieces_of and pack."""
    return pack(store.stored(pieces_of(docs, vocabulary, capacity), "pieces"), capacity)


def sequences(packed: DataFrame, docs: DataFrame, vocabulary: str, end_id: int = 0) -> DataFrame:
    """The packed id arrays: sequence_id and ids. doc_id must be unique in docs.

    Each document is encoded once and its pieces are gathered by sequence, which capacity bounds.
    """

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            out = {"sequence_id": [], "offset": [], "ids": []}
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
                whole = np.append(np.frombuffer(encode(text), "<u2"), end_id).astype(np.int32)
                for place in places:
                    out["sequence_id"].append(place["sequence_id"])
                    out["offset"].append(place["offset"])
                    out["ids"].append(whole[place["start"] : place["start"] + place["length"]])
            yield pa.record_batch(out)

    place = F.struct("sequence_id", "offset", "start", "length")
    places = packed.groupBy("doc_id").agg(F.collect_list(place).alias("places"))
    pieces = docs.select("doc_id", "text").join(places, "doc_id").select("text", "places")
    by_place = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    cut = pieces.mapInArrow(slices, "sequence_id long, offset long, ids array<int>")
    return cut.groupBy("sequence_id").agg(F.flatten(by_place.getField("ids")).alias("ids"))
