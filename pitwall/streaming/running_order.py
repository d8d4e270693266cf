"""Live running order from a stream of lap rows.

State per car and race is the set of distinct laps seen so far (one race's laps at
most), kept by a streaming aggregation in the checkpointed state store. Repeated laps
count once, with their smallest position and smallest non-null time, so the result does
not depend on arrival order, and late laps simply join the set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["race_id", "driver_id"]


def _totals(seen: Column) -> Column:
    """Number of distinct laps, their summed times, and whether a lap has no time."""
    # Sorted this way, the first entry of each lap holds its smallest time, if it has one.
    by_lap = F.array_sort(F.transform(seen, lambda s: F.struct(
        s["lap"].alias("lap"), s["milliseconds"].isNull().alias("untimed"), s["milliseconds"].alias("ms"))))

    def state(lap, laps, ms, untimed):
        return F.struct(lap.cast("int").alias("lap"), laps.cast("long").alias("laps"),
                        ms.cast("long").alias("ms"), untimed.alias("untimed"))

    return F.aggregate(
        by_lap, state(F.lit(None), F.lit(0), F.lit(0), F.lit(False)),
        lambda total, s: F.when(total["lap"] == s["lap"], total).otherwise(state(
            s["lap"], total["laps"] + 1, total["ms"] + F.coalesce(s["ms"], F.lit(0)),
            total["untimed"] | s["untimed"])))


def running_order(laps: DataFrame) -> DataFrame:
    """Updated (race_id, driver_id) rows: latest lap, position there, laps completed
    and elapsed time (null while any counted lap has no time). Rows with a null lap
    are ignored."""
    cars = laps.filter(F.col("lap").isNotNull()).groupBy(*KEYS).agg(
        F.collect_set(F.struct("lap", "position", "milliseconds")).alias("seen"))
    last = F.array_max("seen")["lap"]
    return cars.select(*KEYS, last.alias("last_lap"), "seen", _totals(F.col("seen")).alias("total")).select(
        *KEYS, "last_lap",
        F.array_min(F.transform(F.filter("seen", lambda s: s["lap"] == F.col("last_lap")),
                                lambda s: s["position"])).alias("position"),
        F.col("total.laps").alias("laps_completed"),
        F.when(~F.col("total.untimed"), F.col("total.ms")).alias("elapsed_ms"))
