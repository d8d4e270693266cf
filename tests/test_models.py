import pytest

from race_data import data_dir
from compare import assert_same, duck
from pitwall import jobs
from pitwall.plans import analyses, models

CASES = {
    "stg_seasons": (jobs.stg_seasons, models.STG_SEASONS_SQL),
    "stg_circuits": (jobs.stg_circuits, models.STG_CIRCUITS_SQL),
    "stg_drivers": (jobs.stg_drivers, models.STG_DRIVERS_SQL),
    "stg_constructors": (jobs.stg_constructors, models.STG_CONSTRUCTORS_SQL),
    "stg_status": (jobs.stg_status, models.STG_STATUS_SQL),
    "stg_races": (jobs.stg_races, models.STG_RACES_SQL),
    "stg_results": (jobs.stg_results, models.STG_RESULTS_SQL),
    "stg_pit_stops": (jobs.stg_pit_stops, models.STG_PIT_STOPS_SQL),
    "dim_circuit": (jobs.dim_circuit, models.DIM_CIRCUIT_SQL),
    "dim_constructor": (jobs.dim_constructor, models.DIM_CONSTRUCTOR_SQL),
    "dim_status": (jobs.dim_status, models.DIM_STATUS_SQL),
    "stg_qualifying": (jobs.stg_qualifying, models.STG_QUALIFYING_SQL),
    "dim_driver": (jobs.dim_driver, models.DIM_DRIVER_SQL),
    "dim_race": (jobs.dim_race, models.DIM_RACE_SQL),
    "fact_race_results": (jobs.fact_race_results, models.FACT_RACE_RESULTS_SQL),
    "mart_quali_vs_finish": (jobs.mart_quali_vs_finish, models.MART_QUALI_VS_FINISH_SQL),
    "mart_pitstop_impact": (jobs.mart_pitstop_impact, models.MART_PITSTOP_IMPACT_SQL),
    "mart_driver_constructor_performance": (
        jobs.mart_driver_constructor_performance, models.MART_DRIVER_CONSTRUCTOR_PERFORMANCE_SQL),
    "season_overperformers": (jobs.season_overperformers, analyses.SEASON_OVERPERFORMERS_SQL),
    "pit_strategy_join": (jobs.pit_strategy_join, analyses.PIT_STRATEGY_JOIN_SQL),
    "pit_strategy_impact": (jobs.pit_strategy_impact, analyses.PIT_STRATEGY_IMPACT_SQL),
    "constructor_circuit_consistency": (
        jobs.constructor_circuit_consistency, analyses.CONSTRUCTOR_CIRCUIT_CONSISTENCY_SQL),
}

ORDER = {
    "season_overperformers": ["season_year", "season_rank", "overperformance_delta"],
    "pit_strategy_impact": ["season_year", "finish_gain_rank", "adjusted_finish_gain"],
    "constructor_circuit_consistency": ["season_year", "circuit_name", "constructor_rank_at_circuit"],
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_independent_sql(spark, name, scale):
    folder = data_dir(scale)
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql, order_columns=ORDER.get(name))
