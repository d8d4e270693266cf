"""Exact values and row order on the hand-made fixture."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture import golden
from pitwall.plans import analyses, models, reports


@pytest.fixture(scope="module")
def t(spark):
    return golden(spark)


@pytest.fixture(scope="module")
def fact(t):
    return models.fact_race_results(t["results"], t["races"])


@pytest.fixture(scope="module")
def quali(t):
    return models.stg_qualifying(t["qualifying"])


@pytest.fixture(scope="module")
def season_mart(t, fact):
    return models.mart_driver_constructor_performance(fact, t["drivers"], t["constructors"])


def test_stg_qualifying_keeps_best_place(quali):
    assert sorted(r.qualify_id for r in quali.collect()) == [1, 2, 3, 4, 5]


def test_fact_keeps_best_row_and_grid_gain(fact):
    rows = {r.result_id: r.finish_position_delta for r in fact.collect()}
    assert rows == {1: 2, 2: -1, 3: -3, 4: 1, 5: -1, 6: 1}


def test_quali_mart_ranks(fact, quali):
    rows = models.mart_quali_vs_finish(fact, quali).orderBy("season_overperformance_rank").collect()
    assert [(r.race_id, r.driver_id) for r in rows] == [(10, 1), (11, 2), (11, 4), (10, 2), (11, 1)]
    assert [r.qualify_to_finish_delta for r in rows] == [2, 1, 1, -1, -1]


def test_pit_mart_ranks_and_totals(t, fact, quali):
    rows = (models.mart_pitstop_impact(fact, quali, t["pit_stops"])
            .orderBy("pit_efficiency_rank_in_season", F.col("points").desc()).collect())
    assert [(r.race_id, r.driver_id) for r in rows] == [(11, 2), (11, 4), (10, 3), (10, 2), (11, 1), (10, 1)]
    assert [r.pit_stop_count for r in rows] == [1, 0, 0, 2, 1, 2]
    assert [r.total_pit_stop_ms for r in rows] == [None, None, None, 25000, 25000, 42000]


def test_season_mart_points_and_team_ranks(season_mart):
    rows = season_mart.orderBy("driver_rank_in_season").collect()
    assert [(r.driver_id, r.constructor_id) for r in rows] == [(1, 1), (2, 1), (2, 2), (4, 1), (3, 2)]
    assert [float(r.total_points) for r in rows] == [34, 18, 12.5, 7, 0]
    assert [r.constructor_internal_driver_rank for r in rows] == [1, 2, 1, 3, 2]


def test_season_overperformers(t):
    rows = analyses.season_overperformers(t["results"], t["races"], t["drivers"],
                                          t["qualifying"]).collect()
    assert [r.season_rank for r in rows] == [1, 2, 3, 4, 5, 6, 7]
    assert [r.overperformance_delta for r in rows] == [3, 2, 1, 1, -1, -1, -2]


def test_pit_strategy_quartiles(t):
    rows = analyses.pit_strategy_impact(t["results"], t["races"], t["drivers"], t["constructors"],
                                        t["qualifying"], t["pit_stops"]).collect()
    assert len(rows) == 7
    buckets = {}
    for r in rows:
        buckets.setdefault(r.pit_time_quartile, []).append((r.race_id, r.driver_id))
    assert sorted(len(v) for v in buckets.values()) == [1, 2, 2, 2]
    assert buckets[4] == [(11, 4)]


def test_constructor_consistency(t):
    rows = analyses.constructor_circuit_consistency(t["results"], t["races"], t["circuits"],
                                                    t["constructors"]).collect()
    ranked = sorted(rows, key=lambda r: (r.avg_finish_position, -r.total_points))
    assert [r.constructor_name for r in ranked] == ["Red", "Blue", "Red", "Blue"]
    assert [r.avg_finish_position for r in ranked] == [1.5, 2.5, 2.5, 3.0]
    assert [float(r.total_points) for r in ranked] == [43, 18.5, 16, 0]
    spreads = [None if r.finish_position_stddev is None else round(r.finish_position_stddev, 6)
               for r in ranked]
    assert spreads == [0.707107, 2.12132, 0.707107, None]


def test_year_bounds(season_mart):
    assert tuple(reports.year_bounds(season_mart, dt.date(2022, 1, 1)).first()) == (2020, 2020)
    with pytest.raises(Exception):
        reports.year_bounds(season_mart, dt.date(2020, 12, 31)).collect()


def test_circuit_options(t, fact, quali):
    pit_mart = models.mart_pitstop_impact(fact, quali, t["pit_stops"])
    race_dim = models.dim_race(t["races"], t["circuits"])
    assert [r[0] for r in reports.circuit_options(race_dim, pit_mart, 2020, 2021).collect()] == ["North Loop"]


def test_points_trend_merges_namesakes(season_mart):
    rows = reports.driver_points_trend(season_mart, None, None, []).collect()
    assert [(r.driver_full_name, float(r.total_points)) for r in rows] == [
        ("Ada Stone", 41), ("Ben Vale", 30.5), ("Éli Roy", 0)]


def test_kpis_and_tiles(season_mart):
    kpis = reports.summary_kpis(season_mart, 2020, 2021)
    assert tuple(kpis.first()) == (Decimal("71.50"), 2, 6, 4, 2)
    assert tuple(reports.kpi_tiles(kpis).first()) == (71, 2, 6, 4, 2)
    empty = reports.summary_kpis(season_mart, 1990, 1991)
    assert tuple(empty.first()) == (None, None, None, 0, 0)
    assert tuple(reports.kpi_tiles(empty).first()) == (0, 0, 0, 0, 0)


def test_overperformer_leaderboard(t, fact, quali):
    mart = models.mart_quali_vs_finish(fact, quali)
    rows = reports.overperformer_leaderboard(
        mart, models.dim_driver(t["drivers"]), models.dim_race(t["races"], t["circuits"]),
        t["constructors"], None, None, min_races=3).collect()
    assert [(r.driver_full_name, r.races_with_quali_data, round(r.avg_finish_gain, 6), r.gain_races)
            for r in rows] == [("Ada Stone", 3, 0.666667, 2)]


def test_race_options_label(t):
    rows = reports.race_options(models.dim_race(t["races"], t["circuits"]), 2021).collect()
    assert [tuple(r) for r in rows] == [(12, "Gamma GP - Harbour")]


def test_championships(season_mart):
    drivers = reports.driver_championship(season_mart, 2020).collect()
    assert [(r.driver_full_name, float(r.total_points)) for r in drivers] == [
        ("Ada Stone", 34), ("Ben Vale", 30.5), ("Ada Stone", 7), ("Éli Roy", 0)]
    teams = reports.constructor_championship(season_mart, 2020).collect()
    assert [(r.constructor_name, float(r.total_points), r.wins, r.podiums) for r in teams] == [
        ("Red", 59, 1, 4), ("Blue", 12.5, 1, 2)]


def test_dominance_and_slope(t, fact, quali):
    dims = (models.dim_race(t["races"], t["circuits"]), models.dim_driver(t["drivers"]))
    winners = reports.circuit_winners(fact, dims[0], dims[1], t["constructors"], 2020, 2021,
                                      "North Loop")
    assert sorted(tuple(r) for r in reports.circuit_dominance(winners).collect()) == [
        ("Blue", 1), ("Red", 1)]
    pit_mart = models.mart_pitstop_impact(fact, quali, t["pit_stops"])
    detail = reports.race_detail(fact, dims[1], t["constructors"], t["status"], pit_mart, 10)
    slope = reports.grid_finish_slope(detail).collect()
    assert len(slope) == 6
    assert [r.stage for r in slope[:2]] == ["Grid", "Finish"]


def test_empty_list_means_no_filter(season_mart):
    everyone = reports.team_points_trend(season_mart, None, None, []).count()
    assert everyone == 2
    assert reports.team_points_trend(season_mart, None, None, ["Red"]).count() == 1
