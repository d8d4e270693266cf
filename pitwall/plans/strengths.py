"""How much of a result is due to the driver and how much to the car.

Every entry's score is the share of the other cars that it beat. One number per driver and one per team
and season explain the scores by penalised least squares. Their equations are solved by preconditioned
conjugate gradients over Spark tables: each step is one join and one aggregation over the pairs of driver
and car, and only two sums per step reach the Spark driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.warehouse import work_dir

#: Weight of the penalty on all squared numbers; it also bounds the error that a residual stands for.
PENALTY = 10.0

#: Largest error of any number, as a share of a race's field.
TOLERANCE = 1e-4

CAR = ("season_year", "constructor_id")


def scores(fact: DataFrame) -> DataFrame:
    """Each entry's share of the race's other cars that finished behind it; races of one car drop out."""
    race = Window.partitionBy("race_id")
    cars = F.count(F.lit(1)).over(race)
    behind = F.rank().over(race.orderBy(F.col("position_order").desc_nulls_first())) - 1
    return (fact.select(*CAR, "driver_id", "race_id", "position_order")
            .withColumns({"_cars": cars, "_behind": behind}).filter("_cars > 1")
            .select(*CAR, "driver_id", (F.col("_behind") / (F.col("_cars") - 1)).alias("score")))


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def solve(links: DataFrame, nodes: DataFrame, folder: str, tolerance: float = TOLERANCE) -> DataFrame:
    """The numbers x with ``diagonal * x + sum of weight * x over linked nodes = target`` for every node.

    ``links`` has each pair of nodes in both directions (node, other, weight); ``nodes`` has node, diagonal
    and target. The equations must be symmetric with eigenvalues of at least ``PENALTY``: then no x is off by
    more than the length of the residual over ``PENALTY``, and the steps end when that is below ``tolerance``.
    Each step's table is written to ``folder``, so a lost executor costs only its own tasks.
    """
    zero = F.lit(0.0)
    state = nodes.select("node", "diagonal", zero.alias("x"), F.col("target").alias("r"), zero.alias("p"), zero.alias("s"))
    before, step = None, 0
    while True:
        # z is the preconditioned residual and w the equations applied to it.
        z = state.withColumn("z", F.col("r") / F.col("diagonal"))
        z = _stored(z, folder, f"z{step}")
        pulled = links.join(z.select(F.col("node").alias("other"), "z"), "other").groupBy("node").agg(
            F.sum(F.col("weight") * F.col("z")).alias("pulled"))
        now = _stored(z.join(pulled, "node", "left").withColumn(
            "w", F.col("diagonal") * F.col("z") + F.coalesce("pulled", zero)).drop("pulled"), folder, f"w{step}")
        sums = now.agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * F.col("z")), F.sum(F.col("w") * F.col("z"))).first()
        if not sums[0] or math.sqrt(sums[0]) / PENALTY < tolerance:
            return now.select("node", "x")
        fit, bend = sums[1], sums[2]
        beta = fit / before[0] if before else 0.0
        alpha = fit / (bend - beta * fit / before[1]) if before else fit / bend
        p, s = F.col("z") + beta * F.col("p"), F.col("w") + beta * F.col("s")
        state = now.select("node", "diagonal", (F.col("x") + alpha * p).alias("x"), (F.col("r") - alpha * s).alias("r"),
                           p.alias("p"), s.alias("s"))
        before, step = (fit, alpha), step + 1


def driver_car_strengths(fact: DataFrame) -> DataFrame:
    """Strength of every driver and of every team's car in a season, 0.5 being average.

    The strengths, less 0.5, add up to the expected score (less 0.5) of an entry: the share of other cars it
    beats. They minimise the squared errors over all entries of races with two or more cars, plus ``PENALTY``
    times their own squares, which draws drivers and cars with few entries towards the average. A driver has
    one strength for the whole history. One row per season, team and driver.
    """
    folder = work_dir(fact.sparkSession, "strengths")
    pairs = _stored(scores(fact).groupBy(*CAR, "driver_id").agg(
        F.count(F.lit(1)).alias("races"), F.sum(F.col("score") - 0.5).alias("above")), folder, "pairs")
    driver = F.struct(F.lit(None).cast("int").alias("season_year"), F.col("driver_id").alias("id"))
    car = F.struct("season_year", F.col("constructor_id").alias("id"))
    # A text key, as joins ignore nulls.
    ends = [F.to_json(driver), F.to_json(car)]
    sides = [pairs.select(a.alias("node"), b.alias("other"), F.col("races").cast("double").alias("weight"), "above")
             for a, b in (ends, ends[::-1])]
    both = _stored(reduce(DataFrame.unionByName, sides), folder, "links")
    nodes = both.groupBy("node").agg((F.sum("weight") + PENALTY).alias("diagonal"), F.sum("above").alias("target"))
    solved = solve(both, nodes, folder)
    named = pairs.withColumns({"_driver": ends[0], "_car": ends[1]})
    for end in ("_driver", "_car"):
        named = named.join(solved.select(F.col("node").alias(end), (0.5 + F.col("x")).alias(f"{end}_strength")), end)
    return named.select(*CAR, "driver_id", "races", F.col("_driver_strength").alias("driver_strength"),
                        F.col("_car_strength").alias("car_strength"))
