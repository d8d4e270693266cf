"""Streaming sources and a resumable changelog sink.

Files of a folder are read as a stream; each row carries its arrival order
(file modification time, file name, row index) so that first-row-wins rules hold
across and within micro-batches. Stateful queries emit updated rows; the changelog
sink writes each micro-batch to its own partition, ``micro_batch=<id>``, as a new
attempt folder. A batch replayed after a failure is skipped when a completed attempt
exists, and readers take one attempt per batch, so nothing is ever overwritten or
deleted. The current state of every key is its row from the latest batch.

Every few batches that state is written as a snapshot beside the batches. Readers of the
state start from the newest snapshot and add the batches after it, so their work follows
the number of keys, not the age of the stream.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

ARRIVAL = "_arrival"
BATCH = "micro_batch"


def arrival_order() -> Column:
    return F.struct(
        F.col("_metadata.file_modification_time").alias("mtime"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, with ``_arrival``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select("*", arrival_order().alias(ARRIVAL))


ATTEMPT = "attempt"
#: Snapshots lie here within a store; the underscore hides them from readers of the whole folder.
SNAPSHOTS = "_snapshots"


def batch_path(store: str, batch_id: int | str) -> str:
    return f"{store.rstrip('/')}/{BATCH}={batch_id}"


def completed(spark: SparkSession, store: str, batch_id: int | None = None) -> list[str]:
    """Folders of completed attempts (their commit marker exists), one per micro-batch:
    that of ``batch_id``, or of all micro-batches."""
    jvm = spark.sparkContext._jvm
    batch = "*" if batch_id is None else batch_id
    pattern = jvm.org.apache.hadoop.fs.Path(f"{batch_path(store, batch)}/{ATTEMPT}=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    attempts = sorted(str(f.getPath().getParent()) for f in fs.globStatus(pattern) or ())
    return list({os.path.dirname(path): path for path in attempts}.values())


def write_batch(batch: DataFrame, store: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt, unless one already completed."""
    if completed(batch.sparkSession, store, batch_id):
        return
    path = f"{batch_path(store, batch_id)}/{ATTEMPT}={uuid.uuid4().hex}"
    batch.write.mode("errorifexists").parquet(path)


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """All rows of a store, one completed attempt per batch; None before the first one.

    An attempt that a crash cut short has no commit marker and is never read."""
    attempts = completed(spark, store)
    if not attempts:
        return None
    return spark.read.option("basePath", store).parquet(*attempts).drop(ATTEMPT)


def earlier_batches(spark: SparkSession, store: str, batch_id: int) -> DataFrame | None:
    """Rows the store holds from micro-batches before ``batch_id``."""
    stored = read_store(spark, store)
    return None if stored is None else stored.filter(F.col(BATCH) < batch_id)


def newest_snapshot(spark: SparkSession, store: str) -> int | None:
    """The micro-batch that the store's newest complete snapshot reaches; None without one."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_snapshots(store)}/{BATCH}=*")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    taken = sorted((int(f.getPath().getName().split("=")[1]) for f in fs.globStatus(folder) or ()), reverse=True)
    return next((batch for batch in taken if completed(spark, _snapshots(store), batch)), None)


def _snapshots(store: str) -> str:
    return f"{store.rstrip('/')}/{SNAPSHOTS}"


def _since_snapshot(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest snapshot's rows and those of all later batches.

    Batches have consecutive numbers, so later ones are looked up one by one and the
    folders of earlier ones are never listed."""
    newest = newest_snapshot(spark, store)
    if newest is None:
        return read_store(spark, store)
    state = spark.read.option("basePath", _snapshots(store)).parquet(
        *completed(spark, _snapshots(store), newest)).drop(ATTEMPT)
    later = takewhile(bool, (completed(spark, store, batch) for batch in count(newest + 1)))
    paths = [path for found in later for path in found]
    if not paths:
        return state
    return state.unionByName(spark.read.option("basePath", store).parquet(*paths).drop(ATTEMPT))


def write_changelog(updates: DataFrame, store: str, checkpoint: str, available_now: bool = True,
                    output_mode: str = "update", keys: Sequence[str] = (),
                    snapshot_every: int = 50) -> StreamingQuery:
    """Write each micro-batch of ``updates`` to ``<store>/micro_batch=<id>``.

    With ``keys``, the state per key is written as a snapshot after every
    ``snapshot_every`` batches. A replayed batch completes a snapshot that was cut short.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id)
        if keys and (batch_id + 1) % snapshot_every == 0:
            write_batch(latest_per_key(batch.sparkSession, store, keys), _snapshots(store), batch_id)

    writer = (updates.writeStream.outputMode(output_mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_per_key(spark: SparkSession, store: str, keys: Sequence[str]) -> DataFrame:
    """The current row per key of a changelog store: the one from its latest batch.

    An aggregation, combined map-side, so a key updated in every batch is reduced
    inside each task before the shuffle.
    """
    log = _since_snapshot(spark, store)
    if log is None:
        raise FileNotFoundError(f"{store} holds no completed micro-batch")
    cols = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
