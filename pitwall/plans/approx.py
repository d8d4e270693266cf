"""Approximate aggregates over the full lap, pit and result data.

Percentiles use Spark's streaming quantile sketch and distinct counts an HLL sketch
(Apache DataSketches), which keeps exact coupons while a group is small; both are
mergeable partial aggregates, so a hot season or circuit is summarised inside
every task before the shuffle and no group is ever held whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile sketch accuracy: rank error at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 10000

# log2 of the HLL sketch's register count: relative standard error about 0.4%.
HLL_LG_K = 16


def lap_time_quantiles(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Median and 90th percentile lap time per season and circuit, with exact counts."""
    rows = lap_times.filter(F.col("milliseconds").isNotNull()).join(
        races.select("race_id", F.col("year").alias("season_year"), "circuit_id"), "race_id")
    q = F.percentile_approx("milliseconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("season_year", "circuit_id").agg(
        F.count(F.lit(1)).alias("laps"), q.alias("q")
    ).select("season_year", "circuit_id", "laps",
             F.col("q")[0].cast("double").alias("p50_ms"),
             F.col("q")[1].cast("double").alias("p90_ms"))


def pit_duration_quantiles(pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Median and 95th percentile stop time per season, with exact stop counts.

    ``pit_stops`` must hold one row per (race_id, driver_id, stop).
    """
    rows = pit_stops.filter(F.col("milliseconds").isNotNull()).join(
        races.select("race_id", F.col("year").alias("season_year")), "race_id")
    q = F.percentile_approx("milliseconds", [0.5, 0.95], QUANTILE_ACCURACY)
    return rows.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("stops"), q.alias("q")
    ).select("season_year", "stops",
             F.col("q")[0].cast("double").alias("p50_ms"),
             F.col("q")[1].cast("double").alias("p95_ms"))


def _distinct_estimate(column: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("double")


def distinct_entrants_per_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Estimated distinct drivers and teams per season, with exact entry counts."""
    rows = results.join(races.select("race_id", F.col("year").alias("season_year")), "race_id")
    return rows.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("entries"),
        _distinct_estimate("driver_id").alias("distinct_drivers"),
        _distinct_estimate("constructor_id").alias("distinct_constructors"),
    )
