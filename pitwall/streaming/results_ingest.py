"""Continuous, idempotent ingest of arriving result rows into the results store.

Each micro-batch keeps its first row per result id (in arrival order), drops ids the
store already holds from earlier batches, and writes the rest as that batch's
partition of the store. Only stored rows within the batch's range of keys are looked
at: ids mostly grow, so the files of older batches are passed over by their statistics.
A replayed batch is skipped once an attempt of it completed,
and readers take one attempt per batch; progress lives in the stream's checkpoint, so
stopping and restarting at any point neither duplicates nor loses rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.dedupe import first_per_key
from pitwall.operators.insert import not_stored
from pitwall.streaming.sources import ARRIVAL, BATCH, earlier_batches, read_store, write_batch


def ingest(stream: DataFrame, store: str, checkpoint: str, keys: Sequence[str] = ("result_id",),
           available_now: bool = True) -> StreamingQuery:
    """Start appending the new keys of ``stream`` (which carries ``_arrival``) to
    the store at ``store``; returns the running query."""
    keys = list(keys)
    columns = [c for c in stream.columns if c != ARRIVAL]

    def append_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = first_per_key(batch, keys, ARRIVAL)
        prior = earlier_batches(spark, store, batch_id)
        if prior is not None:
            low, high = batch.agg(F.min(keys[0]), F.max(keys[0])).first()
            near = prior.filter(F.col(keys[0]).between(F.lit(low), F.lit(high)))
            first = not_stored(first, batch, near, keys)
        write_batch(first.select(*columns), store, batch_id)

    writer = (stream.writeStream.foreachBatch(append_new)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored(spark: SparkSession, store: str) -> DataFrame:
    """The results store without its batch column."""
    return read_store(spark, store).drop(BATCH)


def run_to_end(spark: SparkSession, stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Process everything available now, then return the store."""
    ingest(stream, store, checkpoint).awaitTermination()
    return stored(spark, store).select(*[c for c in stream.columns if c != ARRIVAL])
