"""Token-id files for training: documents as one long id array with Elias-Fano coded boundaries.

A file holds, in this order: the magic bytes, the number of leading documents without an id, the
coded document ids, the coded boundaries (the end of each document in the file's id array), and the
ids as little-endian unsigned 16-bit integers. Documents lie in ascending id order within a file and
over the files. A manifest table names the files of finished tasks only, so files that a lost or
repeated task left behind are never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm import elias_fano, store
from pitwall.llm.tokens import encoder

MAGIC = b"IDFILE01"
COUNTS = struct.Struct("<qqq")
MANIFEST = "partition int, part int, path string, n_docs long, n_ids long"


def pack_file(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """One file's bytes. doc_ids: ascending, missing ones first."""
    missing = sum(d is None for d in doc_ids)
    known = elias_fano.pack(np.array(doc_ids[missing:], np.int64))
    ends = elias_fano.pack(np.cumsum([len(x) // 2 for x in ids], dtype=np.int64))
    return b"".join((MAGIC, COUNTS.pack(missing, len(known), len(ends)), known, ends, *ids))


class TokenFile:
    """Reads one file; any document's ids are found from the boundaries alone."""

    def __init__(self, data: bytes):
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token-id file")
        self.missing, known, ends = COUNTS.unpack_from(data, len(MAGIC))
        at = len(MAGIC) + COUNTS.size
        self.known = elias_fano.EliasFano(data[at : at + known])
        self.ends = elias_fano.EliasFano(data[at + known : at + known + ends])
        self.ids = np.frombuffer(data, "<u2", offset=at + known + ends)

    def __len__(self) -> int:
        return len(self.ends)

    def doc_ids(self) -> list[int | None]:
        return [None] * self.missing + self.known.values().tolist()

    def __getitem__(self, k: int) -> np.ndarray:
        """The ids of the k-th document of the file."""
        return self.ids[self.ends[k - 1] if k else 0 : self.ends[k]]


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0, max_ids: int = 16_000_000
) -> DataFrame:
    """Encode every text and write it in ascending doc_id order; returns the manifest.

    docs: doc_id and text; other columns are ignored. A null text has no ids but the end id. Rows
    without a doc_id come first; rows that share one follow each other in the order of their texts.
    A file holds max_ids ids, or more by its last document. The folder must not be in use.
    """
    end = struct.pack("<H", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, partition, part = encoder(vocabulary).encode, TaskContext.get().partitionId(), 0
        fs, at = store.filesystem(folder)
        fs.create_dir(at, recursive=True)
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            name = f"ids-{partition:06d}-{part:04d}-{uuid.uuid4().hex}.bin"
            with fs.open_output_stream(f"{at}/{name}") as out:
                out.write(pack_file(doc_ids, ids))
            where = {"partition": pa.array([partition], pa.int32()), "part": pa.array([part], pa.int32())}
            return pa.record_batch({**where, "path": [f"{folder}/{name}"], "n_docs": [len(ids)], "n_ids": [held]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                doc_ids.append(doc_id)
                ids.append(encode(text) + end)
                held += len(ids[-1]) // 2
                if held >= max_ids:
                    yield close()
                    doc_ids, ids, held, part = [], [], 0, part + 1
        if ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    order = [F.col("doc_id").asc_nulls_first(), F.col("text").asc_nulls_first()]
    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(*order)
    manifest = ordered.mapInArrow(write, MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder with the number of ids before each; one row per file."""
    before = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and ids, 32 bits each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                fs, at = store.filesystem(path)
                with fs.open_input_file(at) as source:
                    file = TokenFile(source.read())
                doc_ids, ends = file.doc_ids(), file.ends.values()
                begins = np.concatenate(([0], ends[:-1])).astype(np.int64)
                for k in range(0, len(file), 1000):
                    spans = zip(begins[k : k + 1000], ends[k : k + 1000], strict=True)
                    yield pa.record_batch({
                        "doc_id": pa.array(doc_ids[k : k + 1000], pa.int64()),
                        "start": start + begins[k : k + 1000],
                        "ids": [file.ids[a:b].astype("<u4").tobytes() for a, b in spans],
                    })

    files = manifest.select("path", "start")
    return files.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, ids binary")
