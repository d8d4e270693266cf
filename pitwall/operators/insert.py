"""Idempotent append: add rows whose key is not stored yet, never update stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.operators.dedupe import first_per_key
from pitwall.sources.csv import exists
from pitwall.sources.raw import FILE_ORDER


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table at ``path``; an empty table of ``schema`` if none is there."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def rows_to_insert(batch: DataFrame, stored: DataFrame, keys: Sequence[str],
                   order_col: str = FILE_ORDER) -> DataFrame:
    """The first batch row per key (by ``order_col``) for keys not already stored."""
    return not_stored(first_per_key(batch, keys, order_col), batch, stored, keys)


def not_stored(rows: DataFrame, batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Those of a batch's ``rows`` whose key is not stored.

    The batch's keys are looked up in the stored table, not the other way round: a batch that is
    small enough to broadcast costs one scan of the stored keys and no shuffle of them.
    """
    keys = list(keys)
    known = stored.select(*keys).join(batch.select(*keys), keys, "left_semi")
    return rows.join(known, keys, "left_anti")


def insert_if_absent(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                     schema: T.StructType, order_col: str = FILE_ORDER) -> DataFrame:
    """Append to the Parquet table at ``path`` the batch rows whose key is new.

    Stored rows win over the batch and the first batch row per key wins over later
    ones; nothing is updated or deleted, and an empty batch changes nothing. Running
    the same batch again adds nothing, and rerunning after a failed write completes
    it, because the anti-join only sees keys that are not stored yet. Returns the
    stored table read back.
    """
    stored = read_stored(spark, path, schema)
    new = rows_to_insert(batch, stored, keys, order_col)
    new.select(*schema.fieldNames()).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
