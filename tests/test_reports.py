import pytest

from race_data import data_dir
from compare import assert_same, duck
from pitwall import jobs
from pitwall.plans import reports

CASES = {
    "year_bounds": (jobs.year_bounds, reports.YEAR_BOUNDS_SQL, None),
    "driver_options": (jobs.driver_options, reports.DRIVER_OPTIONS_SQL, "all"),
    "constructor_options": (jobs.constructor_options, reports.CONSTRUCTOR_OPTIONS_SQL, "all"),
    "circuit_options": (jobs.circuit_options, reports.CIRCUIT_OPTIONS_SQL, "all"),
    "driver_points_trend": (jobs.driver_points_trend, reports.DRIVER_POINTS_TREND_SQL, "all"),
    "constructor_comparison": (jobs.constructor_comparison, reports.CONSTRUCTOR_COMPARISON_SQL, "all"),
    "pitstop_scatter": (jobs.pitstop_scatter, reports.PITSTOP_SCATTER_SQL, "all"),
    "summary_kpis": (jobs.summary_kpis, reports.SUMMARY_KPIS_SQL, None),
    "overperformer_leaderboard": (
        jobs.overperformer_leaderboard, reports.OVERPERFORMER_LEADERBOARD_SQL, "all"),
    "race_options": (jobs.race_options, reports.RACE_OPTIONS_SQL, "all"),
    "race_detail": (jobs.race_detail, reports.RACE_DETAIL_SQL, "all"),
    "driver_championship": (jobs.driver_championship, reports.DRIVER_CHAMPIONSHIP_SQL, "all"),
    "constructor_championship": (
        jobs.constructor_championship, reports.CONSTRUCTOR_CHAMPIONSHIP_SQL, "all"),
    "team_points_trend": (jobs.team_points_trend, reports.TEAM_POINTS_TREND_SQL, "all"),
    "circuit_winners": (jobs.circuit_winners, reports.CIRCUIT_WINNERS_SQL, "all"),
    "circuit_dominance": (jobs.circuit_dominance, reports.CIRCUIT_DOMINANCE_SQL, "all"),
    "grid_finish_slope": (jobs.grid_finish_slope, reports.GRID_FINISH_SLOPE_SQL, None),
    "kpi_tiles": (jobs.kpi_tiles, reports.KPI_TILES_SQL, None),
    "sql_query": (jobs.sql_query, reports.SEASON_WINS_SQL, None),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_independent_sql(spark, name, scale):
    folder = data_dir(scale)
    job, sql, order = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql, ordered=order == "all")
