"""Predict a car's finishing order from what is known before the race.

Features: grid slot (a pit-lane start counts as the back of the field), qualifying
place, field size, the circuit, the season, and the driver's and team's mean finish
in an earlier season. Earlier-season form only ever reads seasons up to the last
training season, so the label of a predicted row never reaches any feature. The
model is a gradient-boosted tree regressor trained by Spark MLlib.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAST_TRAINING_SEASON = 2019
FEATURES = ("grid_slot", "qualifying_slot", "field_size", "circuit_id", "season_year",
            "driver_form", "team_form")


def _form(fact: DataFrame, key: str, name: str) -> DataFrame:
    return (fact.filter(F.col("season_year") <= LAST_TRAINING_SEASON)
            .groupBy(key, "season_year").agg(F.avg("position_order").alias(name))
            .withColumnRenamed("season_year", "form_season"))


def feature_rows(fact: DataFrame, qualifying_staged: DataFrame, races: DataFrame) -> DataFrame:
    """One row per fact entry with its label and pre-race features."""
    field = fact.groupBy("race_id").agg(F.count(F.lit(1)).alias("field_size"))
    rows = (
        fact.select("race_id", "driver_id", "constructor_id", "season_year", "grid",
                    "position_order")
        .join(qualifying_staged.select("race_id", "driver_id", "qualifying_position"),
              ["race_id", "driver_id"], "left")
        .join(field, "race_id")
        .join(races.select("race_id", "circuit_id"), "race_id")
        .withColumn("form_season", F.least(F.col("season_year") - 1, F.lit(LAST_TRAINING_SEASON)))
        .join(_form(fact, "driver_id", "driver_form"), ["driver_id", "form_season"], "left")
        .join(_form(fact, "constructor_id", "team_form"), ["constructor_id", "form_season"], "left")
    )
    back = F.col("field_size").cast("double")
    grid = F.when(F.col("grid") > 0, F.col("grid")).otherwise(back)
    return rows.select(
        "race_id", "driver_id", "season_year",
        F.col("position_order").cast("double").alias("label"),
        grid.cast("double").alias("grid_slot"),
        F.coalesce(F.when(F.col("qualifying_position") > 0, F.col("qualifying_position")), grid)
        .cast("double").alias("qualifying_slot"),
        back.alias("field_size"),
        F.coalesce(F.col("circuit_id"), F.lit(0)).cast("double").alias("circuit_id"),
        F.col("season_year").cast("double").alias("season_feature"),
        F.coalesce(F.col("driver_form"), back / 2).alias("driver_form"),
        F.coalesce(F.col("team_form"), back / 2).alias("team_form"),
    ).withColumnRenamed("season_feature", "season_year_f")


def predict_finish(fact: DataFrame, qualifying_staged: DataFrame, races: DataFrame,
                   max_iter: int = 30, max_depth: int = 5, seed: int = 7) -> DataFrame:
    """``predicted_position`` for every entry of seasons after the training seasons."""
    rows = feature_rows(fact, qualifying_staged, races)
    features = ["grid_slot", "qualifying_slot", "field_size", "circuit_id", "season_year_f",
                "driver_form", "team_form"]
    train = rows.filter(F.col("season_year") <= LAST_TRAINING_SEASON)
    test = rows.filter(F.col("season_year") > LAST_TRAINING_SEASON)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        GBTRegressor(labelCol="label", featuresCol="features", maxIter=max_iter,
                     maxDepth=max_depth, seed=seed),
    ]).fit(train)
    return model.transform(test).select("race_id", "driver_id",
                                        F.col("prediction").alias("predicted_position"))


def prediction_errors(predictions: DataFrame, fact: DataFrame) -> DataFrame:
    """Mean absolute error of the predictions and of the training-mean baseline."""
    baseline = fact.filter(F.col("season_year") <= LAST_TRAINING_SEASON).agg(
        F.avg("position_order").alias("baseline"))
    scored = predictions.join(fact.select("race_id", "driver_id", "position_order"),
                              ["race_id", "driver_id"])
    return scored.join(F.broadcast(baseline)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("predicted_position") - F.col("position_order"))).alias("model_mae"),
        F.avg(F.abs(F.col("baseline") - F.col("position_order"))).alias("baseline_mae"),
    )
