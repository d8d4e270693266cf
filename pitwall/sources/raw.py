"""Readers for the raw race tables delivered as Parquet.

Several jobs keep "the first row in file order" for a repeated key. Parquet exposes
each row's position in its file through the hidden ``_metadata`` column, so the order
is captured at the scan as ``_file_order`` (file name, then row index). It is a
property of the data, not of task scheduling, so a retried task sees the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_ORDER = "_file_order"

# Base tables read by the warehouse jobs; race_status is stored as the status table.
RACE_TABLES = (
    "seasons", "circuits", "drivers", "constructors", "race_status", "races", "results",
    "qualifying", "sprint_results", "lap_times", "pit_stops", "driver_standings",
    "constructor_standings", "constructor_results",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def parquet_file_order() -> Column:
    """Position of a row in its Parquet file, ordered across files by name."""
    return F.struct(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def read_table(spark: SparkSession, folder: str, name: str, with_order: bool = False) -> DataFrame:
    """One raw table as delivered; optionally with its file order as ``_file_order``."""
    df = spark.read.parquet(table_path(folder, name))
    if with_order:
        df = df.select("*", parquet_file_order().alias(FILE_ORDER))
    return df


class RaceTables:
    """Lazy access to the raw tables of one folder, as delivered."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str, with_order: bool = False) -> DataFrame:
        if name not in RACE_TABLES:
            raise KeyError(f"not a race table: {name}")
        return read_table(self.spark, self.folder, name, with_order)
