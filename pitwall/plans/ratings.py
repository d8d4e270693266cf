"""Pairwise (Elo) driver ratings updated race by race from the finishing order.

The update of a race needs every participant's rating just before it, and a long
career links each race to the one before, so races are processed in date order. The
work is cut into chunks of consecutive races holding about ``chunk_rows`` fact rows;
each chunk runs in one task (numpy over the chunk's races), starting from the ratings
its drivers had after the previous chunk. Ratings travel between chunks as a small
DataFrame, one row per driver seen so far, written with ``checkpoint`` after each chunk.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.warehouse import work_dir

# Rating every driver starts from, the update factor, and the logistic scale.
START = 1500.0
K_FACTOR = 32.0
SCALE = 400.0

STATE_SCHEMA = "driver_id long, rating double, races_rated long, peak_rating double"


def _chunk_runner():
    """The per-chunk function, built here so that it ships to Python workers by value."""

    def _race_update(ratings: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Ratings after one race of n >= 2 cars (all updated at once)."""
        n = len(ratings)
        diff = ratings[None, :] - ratings[:, None]          # R_b - R_a
        expected = 1.0 / (1.0 + np.power(10.0, diff / SCALE))
        score = (order[:, None] < order[None, :]).astype(float)
        score += 0.5 * (order[:, None] == order[None, :])
        np.fill_diagonal(score, 0.0)
        np.fill_diagonal(expected, 0.0)
        return ratings + K_FACTOR / (n - 1) * (score - expected).sum(axis=1)

    def _run_chunk(rows: pd.DataFrame) -> pd.DataFrame:
        """Apply a chunk's races in order to the ratings its drivers start with."""
        prior, entries = rows[rows["day"].isna()], rows[rows["day"].notna()]
        entries = entries.iloc[np.lexsort([entries[c].to_numpy() for c in ("driver_id", "race_id", "day")])]
        drivers, who = np.unique(entries["driver_id"].astype("int64").to_numpy(), return_inverse=True)
        rating, rated, peak = np.full(len(drivers), START), np.zeros(len(drivers), "int64"), np.full(len(drivers), np.nan)
        known = np.searchsorted(drivers, prior["driver_id"].to_numpy(dtype="int64"))
        rating[known], rated[known] = prior["rating"], prior["races_rated"]
        peak[known] = prior["peak_rating"].where(prior["races_rated"] > 0)
        place = entries["position_order"].to_numpy(dtype=float)
        race = entries[["day", "race_id"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (race[1:] != race[:-1]).any(axis=1), True])
        for start, end in zip(starts[:-1], starts[1:]):
            if end - start > 1:
                cars = who[start:end]
                rating[cars] = updated = _race_update(rating[cars], place[start:end])
                rated[cars] += 1
                peak[cars] = np.fmax(peak[cars], updated)
        return pd.DataFrame({"driver_id": drivers, "rating": rating, "races_rated": rated,
                             "peak_rating": np.where(rated > 0, peak, START)})

    return _run_chunk


def elo_ratings(fact: DataFrame, races: DataFrame, chunk_rows: int = 250_000) -> DataFrame:
    """Rating, rated races and peak rating per driver of the fact.

    Races are ordered by date, then race id. In a race of n >= 2 cars each pair is
    scored 1 for the lower finish order (0.5 for equal ones) against the expected
    score from the ratings before the race; each rating moves by 32 / (n - 1) times
    the summed difference. A race with one car changes nothing. The peak is the
    highest rating after a rated race, 1500 without one.
    """
    spark = fact.sparkSession
    entries = fact.select("race_id", "driver_id", "position_order").join(
        races.select("race_id", F.unix_date("date").alias("day")).dropna(subset=["day"]), "race_id")
    # Range-partitioning the entries on (day, race_id) cuts the history into slices
    # of consecutive races of about chunk_rows rows each, a race never split. Each is
    # written to a folder of its own, so that a chunk reads its rows only.
    chunks = max(1, math.ceil(entries.count() / chunk_rows))
    path = work_dir(spark, "ratings")
    (entries.repartitionByRange(chunks, "day", "race_id").withColumn("chunk", F.spark_partition_id())
     .write.partitionBy("chunk").parquet(path))
    rows = spark.read.schema("race_id long, driver_id long, position_order int, day int, chunk int").parquet(path)
    run_chunk = _chunk_runner()
    state = spark.createDataFrame([], STATE_SCHEMA)
    for g in range(chunks):
        chunk = rows.filter(F.col("chunk") == g)
        drivers = chunk.select("driver_id").distinct()
        prior = state.join(drivers, "driver_id", "left_semi").withColumn("chunk", F.lit(g))
        updated = (chunk.unionByName(prior, allowMissingColumns=True).groupBy("chunk")
                   .applyInPandas(run_chunk, STATE_SCHEMA))
        # Written after every chunk, or each later chunk would compute all earlier ones again.
        state = state.join(drivers, "driver_id", "left_anti").unionByName(updated).checkpoint()
    return state
