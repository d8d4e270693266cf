"""Driver and car strengths against a dense solver, over invented races."""

import random

import numpy as np

from pitwall.plans import strengths


def test_strengths_equal_a_dense_solution(spark):
    rng = random.Random(2)
    rows = [(900, 1999, 1, 1, 1)]  # a race of one car says nothing
    for race in range(300):
        season = 2000 + race // 50
        drivers = [1, *rng.sample(range(2, 30), rng.randint(1, 9))]
        order = sorted(drivers, key=lambda d: d + rng.gauss(0, 8))
        rows += [(race, season, (d + season) % 6, d, min(k + 1, 8)) for k, d in enumerate(order)]  # ties at the end
    fact = spark.createDataFrame(rows, "race_id long, season_year int, constructor_id long, driver_id long, position_order int")

    entries = []
    for race in range(300):
        field = [r for r in rows if r[0] == race]
        entries += [(r[3], r[1:3], sum(o[4] > r[4] for o in field) / (len(field) - 1) - 0.5) for r in field]
    names = sorted({e[0] for e in entries}) + sorted({e[1] for e in entries})
    at = {name: k for k, name in enumerate(names)}
    a = np.zeros((len(entries), len(names)))
    for k, (driver, car, _) in enumerate(entries):
        a[k, at[driver]] = a[k, at[car]] = 1
    x = np.linalg.solve(a.T @ a + 10 * np.eye(len(names)), a.T @ np.array([e[2] for e in entries]))

    found = strengths.driver_car_strengths(fact).collect()
    assert {(r["driver_id"], (r["season_year"], r["constructor_id"])) for r in found} == {e[:2] for e in entries}
    assert len(found) == len({e[:2] for e in entries}) and sum(r["races"] for r in found) == len(entries)
    for r in found:
        assert abs(r["driver_strength"] - 0.5 - x[at[r["driver_id"]]]) < 1e-4
        assert abs(r["car_strength"] - 0.5 - x[at[r["season_year"], r["constructor_id"]]]) < 1e-4


def test_no_races(spark):
    schema = "race_id long, season_year int, constructor_id long, driver_id long, position_order int"
    assert strengths.driver_car_strengths(spark.createDataFrame([], schema)).count() == 0
