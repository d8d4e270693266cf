"""Pit-stop totals per car and race."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pit_totals(pit_stops: DataFrame) -> DataFrame:
    """Stops, mean and total stop time per (race_id, driver_id).

    ``pit_stops`` must hold one row per (race_id, driver_id, stop). The count covers
    every stop; mean and total skip stops without a time and are null when none has
    one. The aggregate runs before any join so that stops cannot multiply rows.
    """
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("pit_stop_count"),
        F.avg("milliseconds").alias("avg_pit_stop_ms"),
        F.sum("milliseconds").alias("total_pit_stop_ms"),
    )
