"""Running pit-stop totals per car and race from a stream of stop rows.

Each (race_id, driver_id, stop) counts once: the stream is deduplicated on that key in
the state store, then aggregated per car; both operators keep their state in the
checkpoint, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pit_totals(stops: DataFrame) -> DataFrame:
    """Updated per-car totals: stops, total and mean stop time, last stop lap."""
    return (
        stops.dropDuplicates(["race_id", "driver_id", "stop"])
        .groupBy("race_id", "driver_id")
        .agg(
            F.count(F.lit(1)).alias("pit_stop_count"),
            F.sum("milliseconds").alias("total_pit_stop_ms"),
            F.avg("milliseconds").alias("avg_pit_stop_ms"),
            F.max("lap").alias("last_stop_lap"),
        )
    )
