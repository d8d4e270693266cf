"""Driver ratings against a plain sequential computation, and the finish model."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from race_data import data_dir
from pitwall import jobs
from pitwall.plans import prediction, ratings


def brute_force(entries, races):
    """Sequential Elo over made-up races: the definition, one race at a time."""
    order = sorted(races, key=lambda r: (races[r], r))
    rating, rated, peak = {}, {}, {}
    for race in order:
        cars = [(d, p) for (r, d, p) in entries if r == race]
        for d, _ in cars:
            rating.setdefault(d, 1500.0)
            rated.setdefault(d, 0)
        n = len(cars)
        if n < 2:
            continue
        before = dict(rating)
        for a, pa in cars:
            total = 0.0
            for b, pb in cars:
                if a == b:
                    continue
                s = 1.0 if pa < pb else (0.0 if pa > pb else 0.5)
                total += s - 1.0 / (1.0 + 10 ** ((before[b] - before[a]) / 400.0))
            rating[a] = before[a] + 32.0 / (n - 1) * total
            rated[a] += 1
            peak[a] = max(peak.get(a, rating[a]), rating[a])
    return {d: (rating[d], rated[d], peak.get(d, 1500.0)) for d in rating}


@pytest.mark.parametrize("chunk_rows", [3, 1000])
def test_elo_matches_sequential_definition(spark, chunk_rows):
    rnd = random.Random(5)
    races = {r: dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randrange(0, 50)) for r in range(1, 16)}
    entries = []
    for r in races:
        cars = rnd.sample(range(1, 9), rnd.choice([1, 2, 3, 5]))
        entries += [(r, d, i + 1) for i, d in enumerate(cars)]
    fact = spark.createDataFrame(entries, "race_id long, driver_id long, position_order int")
    race_df = spark.createDataFrame(list(races.items()), "race_id long, date date")
    got = {r.driver_id: (r.rating, r.races_rated, r.peak_rating)
           for r in ratings.elo_ratings(fact, race_df, chunk_rows=chunk_rows).collect()}
    want = brute_force(entries, races)
    assert set(got) == set(want)
    for d, (rating, rated, peak) in want.items():
        assert got[d][0] == pytest.approx(rating, abs=1e-9)
        assert got[d][1] == rated
        assert got[d][2] == pytest.approx(peak, abs=1e-9)


def test_finish_model_beats_baseline_without_seeing_test_labels(spark):
    folder = data_dir("sf0.01")
    b = jobs.Base(spark, folder)
    fact, quali, races = b.fact, b.stg_qualifying, b.races
    preds = prediction.predict_finish(fact, quali, races, max_iter=10).cache()
    errors = prediction.prediction_errors(preds, fact).first()
    assert errors.rows == fact.filter(F.col("season_year") > 2019).count()
    assert errors.model_mae < errors.baseline_mae
    # Scrambling the labels of predicted seasons must not move any prediction.
    scrambled = fact.withColumn(
        "position_order",
        F.when(F.col("season_year") > 2019, F.lit(1)).otherwise(F.col("position_order")))
    again = prediction.predict_finish(scrambled, quali, races, max_iter=10)
    diff = preds.join(again.withColumnRenamed("predicted_position", "p2"), ["race_id", "driver_id"])
    assert diff.filter(F.abs(F.col("predicted_position") - F.col("p2")) > 1e-9).count() == 0


def test_later_chunks_and_readers_do_not_rate_earlier_races_again(spark, capsys):
    fact = spark.createDataFrame([(r, d, d) for r in range(1, 5) for d in (1, 2)],
                                 "race_id long, driver_id long, position_order int")
    races = fact.select("race_id").distinct().selectExpr("race_id", "date_add(DATE'2020-01-01', CAST(race_id AS int)) AS date")
    ratings.elo_ratings(fact, races, chunk_rows=2).explain()
    assert "InPandas" not in capsys.readouterr().out
