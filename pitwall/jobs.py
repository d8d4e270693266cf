"""Runnable jobs: each takes a SparkSession and a folder of raw race tables.

A job reads the raw tables it needs (``<folder>/<table>.parquet``), reduces them to
one row per primary key where the question asks for it, and returns the result as a
lazy DataFrame; the caller decides when to collect or write it. Report parameters
default to what the dashboard shows first: the last eleven seasons before today, the
last of those seasons, and the first names of each selection list.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.dedupe import first_per_key, one_per_key
from pitwall.plans import (analyses, approx, laps, models, prediction, ratings, reports,
                           standings, strengths, warehouse)
from pitwall.sources.raw import FILE_ORDER, RaceTables
from pitwall.sources.tables import SPECS

# Base tables whose raw file has another name.
GIVEN_NAMES = {"status": "race_status"}

# The season whose first race picks the race and circuit of single-race reports.
FEATURED_SEASON = 2023


class Base:
    """Base tables of one folder, each reduced to one row per primary key.

    Results are reduced to the first row per id in file order, since a later copy
    may carry a corrected status. Qualifying, sprint results, pit stops and standings
    are delivered with exact copies only, so any copy serves.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = RaceTables(spark, folder)

    def raw(self, name: str) -> DataFrame:
        return self.tables.raw(name)

    @property
    def seasons(self) -> DataFrame:
        return self.raw("seasons")

    @property
    def circuits(self) -> DataFrame:
        return self.raw("circuits")

    @property
    def drivers(self) -> DataFrame:
        return self.raw("drivers")

    @property
    def constructors(self) -> DataFrame:
        return self.raw("constructors")

    @property
    def status(self) -> DataFrame:
        return self.raw("race_status")

    @property
    def races(self) -> DataFrame:
        return self.raw("races")

    @property
    def results(self) -> DataFrame:
        return self.results_with()

    def results_with(self, *columns: str) -> DataFrame:
        """Results reduced to the first row per id, keeping only ``columns`` (all by
        default). Naming the columns matters: the reduction packs the kept columns into
        one value per row, which the optimizer cannot prune afterwards."""
        raw = self.tables.raw("results", with_order=True)
        if columns:
            keep = ["result_id"] + [c for c in columns if c != "result_id"]
            raw = raw.select(*keep, FILE_ORDER)
        return first_per_key(raw, ["result_id"])

    @property
    def qualifying(self) -> DataFrame:
        # Copies agree in every column, so (race, driver, qualify_id) is the same key
        # as qualify_id; clustering on (race, driver) serves the joins that follow.
        return one_per_key(self.raw("qualifying"), ["race_id", "driver_id", "qualify_id"],
                           cluster_by=["race_id", "driver_id"])

    @property
    def pit_stops(self) -> DataFrame:
        return one_per_key(self.raw("pit_stops"), ["race_id", "driver_id", "stop"],
                           cluster_by=["race_id", "driver_id"])

    @property
    def driver_standings(self) -> DataFrame:
        return one_per_key(self.raw("driver_standings"), ["driver_standing_id"])

    @property
    def lap_times(self) -> DataFrame:
        return self.raw("lap_times")

    # Models
    @property
    def stg_qualifying(self) -> DataFrame:
        return models.stg_qualifying(self.qualifying)

    @property
    def fact(self) -> DataFrame:
        return self.fact_with(*models.FACT_COLUMNS)

    def fact_with(self, *columns: str) -> DataFrame:
        """The results fact with these columns only; no others are read."""
        return models.fact_race_results(self.results, self.races, columns)

    @property
    def entries(self) -> DataFrame:
        """The fact's columns that marts and standings are made from."""
        return self.fact_with("race_id", "driver_id", "constructor_id", "season_year", "grid",
                              "position", "position_order", "points", "finish_position_delta")

    @property
    def dim_driver(self) -> DataFrame:
        return models.dim_driver(self.drivers)

    @property
    def dim_race(self) -> DataFrame:
        return models.dim_race(self.races, self.circuits)

    @property
    def quali_mart(self) -> DataFrame:
        return models.mart_quali_vs_finish(self.entries, self.stg_qualifying)

    @property
    def pit_mart(self) -> DataFrame:
        return models.mart_pitstop_impact(self.entries, self.stg_qualifying, self.pit_stops)

    @property
    def season_mart(self) -> DataFrame:
        return models.mart_driver_constructor_performance(self.entries, self.drivers, self.constructors)


class Dashboard(Base):
    """Base tables plus the dashboard's default parameters, looked up once.

    No report shows a mart's ranks, so the marts come without them here, and a report's
    season, race or circuit filter reaches the scans.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.date | None = None):
        super().__init__(spark, folder)
        self.as_of = as_of

    @property
    def quali_mart(self) -> DataFrame:
        return models.qualifying_gains(self.entries, self.stg_qualifying)

    @property
    def pit_mart(self) -> DataFrame:
        return models.pitstop_entries(self.entries, self.stg_qualifying, self.pit_stops)

    @property
    def season_mart(self) -> DataFrame:
        return models.season_performance(self.entries, self.drivers, self.constructors)

    @cached_property
    def bounds(self) -> tuple[int, int]:
        row = reports.year_bounds(self.season_mart, self.as_of).first()
        return reports.default_range(row["min_year"], row["max_year"])

    @property
    def start(self) -> int:
        return self.bounds[0]

    @property
    def end(self) -> int:
        return self.bounds[1]

    @cached_property
    def featured_race_id(self) -> int | None:
        row = (self.races.filter(F.col("year") == FEATURED_SEASON)
               .agg(F.min("race_id").alias("race_id")).first())
        return row["race_id"]

    @cached_property
    def featured_circuit(self) -> str | None:
        row = (self.dim_race.filter(F.col("race_id") == self.featured_race_id)
               .select("circuit_name").first())
        return row["circuit_name"] if row else None

    def first_names(self, options: DataFrame, column: str, n: int = 5) -> list[str]:
        return [r[column] for r in options.limit(n).collect()]


# Warehouse models ---------------------------------------------------------------

def stg_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_seasons(Base(spark, folder).seasons)


def stg_circuits(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_circuits(Base(spark, folder).circuits)


def stg_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_drivers(Base(spark, folder).drivers)


def stg_constructors(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_constructors(Base(spark, folder).constructors)


def stg_status(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_status(Base(spark, folder).status)


def stg_races(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_races(Base(spark, folder).races)


def stg_results(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_results(Base(spark, folder).results)


def stg_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_pit_stops(Base(spark, folder).pit_stops)


def dim_circuit(spark: SparkSession, folder: str) -> DataFrame:
    return models.dim_circuit(Base(spark, folder).circuits)


def dim_constructor(spark: SparkSession, folder: str) -> DataFrame:
    return models.dim_constructor(Base(spark, folder).constructors)


def dim_status(spark: SparkSession, folder: str) -> DataFrame:
    return models.dim_status(Base(spark, folder).status)


def stg_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    return Base(spark, folder).stg_qualifying


def dim_driver(spark: SparkSession, folder: str) -> DataFrame:
    return Base(spark, folder).dim_driver


def dim_race(spark: SparkSession, folder: str) -> DataFrame:
    return Base(spark, folder).dim_race


def _stored(spark: SparkSession, df: DataFrame, name: str, location: str | None) -> DataFrame:
    """Write a model as a season-partitioned table and return it as stored."""
    location = location or warehouse.work_dir(spark, name)
    return warehouse.materialize(spark, df, name, "table", location).select(*df.columns)


def fact_race_results(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The results fact, written partitioned by season under ``location``."""
    return _stored(spark, Base(spark, folder).fact, "fact_race_results", location)


def mart_quali_vs_finish(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The qualifying-gain mart, written partitioned by season under ``location``."""
    return _stored(spark, Base(spark, folder).quali_mart, "mart_quali_vs_finish", location)


def mart_pitstop_impact(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The pit-stop mart, written partitioned by season under ``location``."""
    return _stored(spark, Base(spark, folder).pit_mart, "mart_pitstop_impact", location)


def mart_driver_constructor_performance(spark: SparkSession, folder: str,
                                        location: str | None = None) -> DataFrame:
    """The season mart per driver and team, written partitioned by season."""
    return _stored(spark, Base(spark, folder).season_mart, "mart_driver_constructor_performance",
                   location)


# Analyses -----------------------------------------------------------------------

_ENTRY = ("race_id", "driver_id", "constructor_id", "grid", "position_order", "points")


def season_overperformers(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return analyses.season_overperformers(b.results_with(*_ENTRY), b.races, b.drivers,
                                          b.qualifying)


def pit_strategy_join(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return analyses.pit_strategy_join(b.results_with(*_ENTRY), b.races, b.qualifying,
                                      b.pit_stops)


def pit_strategy_impact(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return analyses.pit_strategy_impact(b.results_with(*_ENTRY), b.races, b.drivers,
                                        b.constructors, b.qualifying, b.pit_stops)


def constructor_circuit_consistency(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return analyses.constructor_circuit_consistency(b.results_with(*_ENTRY), b.races,
                                                    b.circuits, b.constructors)


# Reports ------------------------------------------------------------------------

def year_bounds(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return reports.year_bounds(Dashboard(spark, folder).season_mart, as_of)


def driver_options(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    return reports.driver_options(d.season_mart, d.start, d.end)


def constructor_options(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    return reports.constructor_options(d.season_mart, d.start, d.end)


def circuit_options(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    return reports.circuit_options(d.dim_race, d.pit_mart, d.start, d.end)


def driver_points_trend(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    names = d.first_names(reports.driver_options(d.season_mart, d.start, d.end), "driver_full_name")
    return reports.driver_points_trend(d.season_mart, d.start, d.end, names)


def constructor_comparison(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    return reports.constructor_comparison(d.season_mart, d.end)


def pitstop_scatter(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    return reports.pitstop_scatter(d.pit_mart, d.dim_race, d.dim_driver, d.constructors,
                                   d.start, d.end)


def summary_kpis(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    return reports.summary_kpis(d.season_mart, d.start, d.end)


def overperformer_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    return reports.overperformer_leaderboard(d.quali_mart, d.dim_driver, d.dim_race,
                                             d.constructors, d.start, d.end)


def race_options(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    return reports.race_options(d.dim_race, d.end)


def race_detail(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    return reports.race_detail(d.fact, d.dim_driver, d.constructors, d.status, d.pit_mart,
                               d.featured_race_id)


def driver_championship(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    return reports.driver_championship(d.season_mart, d.end)


def constructor_championship(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    return reports.constructor_championship(d.season_mart, d.end)


def team_points_trend(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    names = d.first_names(reports.constructor_options(d.season_mart, d.start, d.end),
                          "constructor_name")
    return reports.team_points_trend(d.season_mart, d.start, d.end, names)


def circuit_winners(spark: SparkSession, folder: str) -> DataFrame:
    d = Dashboard(spark, folder)
    return reports.circuit_winners(d.fact, d.dim_race, d.dim_driver, d.constructors,
                                   d.start, d.end, d.featured_circuit)


def circuit_dominance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.circuit_dominance(circuit_winners(spark, folder))


def grid_finish_slope(spark: SparkSession, folder: str) -> DataFrame:
    return reports.grid_finish_slope(race_detail(spark, folder))


def kpi_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_tiles(summary_kpis(spark, folder))


def season_review(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Each season's champions, margin, winners, pit stops and best climb, read from the
    warehouse stored at ``location``; without one, it is built first."""
    if location is None:
        location = warehouse.work_dir(spark, "warehouse")
        build_warehouse(spark, folder, location)
    b = BuiltWarehouse(spark, location)
    return reports.season_review(b.season_mart, b.quali_mart, b.pit_mart)


# Lap timing ----------------------------------------------------------------------

def stint_summary(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return laps.stint_summary(b.lap_times, b.raw("pit_stops"))


def stint_pace_trend(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return laps.stint_pace_trend(b.lap_times, b.raw("pit_stops"))


def fastest_lap_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return laps.fastest_lap_reconciliation(
        b.results_with("race_id", "driver_id", "fastest_lap", "fastest_lap_time"), b.lap_times)


def position_changes(spark: SparkSession, folder: str) -> DataFrame:
    return laps.position_changes(Base(spark, folder).lap_times)


def gap_to_leader(spark: SparkSession, folder: str) -> DataFrame:
    return laps.gap_to_leader(Base(spark, folder).lap_times)


def race_pace(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return laps.race_pace(b.lap_times, b.raw("pit_stops"))


def qualifying_gap_to_pole(spark: SparkSession, folder: str) -> DataFrame:
    return laps.qualifying_gap_to_pole(Base(spark, folder).qualifying)


def pit_stop_loss_by_circuit(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return laps.pit_stop_loss(b.lap_times, b.pit_stops, b.races)


def circuit_lap_records(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return laps.circuit_lap_records(b.lap_times, b.races)


# Championships and careers -------------------------------------------------------

def standings_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return standings.standings_reconciliation(b.driver_standings, b.entries, b.raw("sprint_results"),
                                              b.races)


def constructor_standings_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    published = one_per_key(b.raw("constructor_standings"), ["constructor_standing_id"])
    return standings.constructor_standings_reconciliation(published, b.entries, b.raw("sprint_results"),
                                                          b.races)


def retirement_causes(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    fact = b.fact_with("season_year", "constructor_id", "status_id")
    return standings.retirement_causes(fact, b.status)


def season_points_with_sprints(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return standings.season_points_with_sprints(b.entries, b.raw("sprint_results"), b.races)


def rescored_championships(spark: SparkSession, folder: str) -> DataFrame:
    fact = Base(spark, folder).fact_with("season_year", "driver_id", "position", "position_order", "points")
    return standings.rescored_championships(fact)


def sprint_vs_race_form(spark: SparkSession, folder: str) -> DataFrame:
    return standings.sprint_vs_race_form(season_points_with_sprints(spark, folder))


def driver_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return standings.driver_career_summary(b.entries, b.stg_qualifying, b.drivers)


def teammate_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return standings.teammate_head_to_head(Base(spark, folder).entries)


# Approximate aggregates -----------------------------------------------------------

def approx_lap_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return approx.lap_time_quantiles(b.lap_times, b.races)


def approx_pit_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return approx.pit_duration_quantiles(b.pit_stops, b.races)


def approx_distinct_drivers_per_season(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return approx.distinct_entrants_per_season(b.raw("results"), b.races)


# Warehouse ------------------------------------------------------------------------

def _reduced_base(b: Base) -> dict[str, DataFrame]:
    return {
        "seasons": b.seasons, "circuits": b.circuits, "drivers": b.drivers,
        "constructors": b.constructors, "status": b.status, "races": b.races,
        "results": b.results, "qualifying": b.qualifying, "pit_stops": b.pit_stops,
    }


def _delivered(b: Base) -> dict[str, DataFrame]:
    """The base tables whose keys are tested, as delivered."""
    return {"seasons": b.seasons, "circuits": b.circuits, "drivers": b.drivers,
            "constructors": b.constructors, "status": b.status, "races": b.races,
            "results": b.raw("results")}


def build_warehouse(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Build and test every model from the raw tables of ``folder``; the warehouse is
    written to ``location`` (a new folder under the checkpoint directory by default)."""
    location = location or warehouse.work_dir(spark, "warehouse")
    b = Base(spark, folder)
    return warehouse.build_warehouse(spark, _reduced_base(b), location, _delivered(b))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 41 data tests: base-table keys as delivered, models from reduced tables."""
    b = Base(spark, folder)
    return warehouse.quality_report(_delivered(b), warehouse.built_models(_reduced_base(b), ranked=False))


def cluster_tables(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Lay out results, qualifying and pit stops bucketed on (race_id, driver_id) and
    return the pit-strategy join computed over those copies."""
    b = Base(spark, folder)
    location = location or warehouse.work_dir(spark, "clustered")
    return warehouse.cluster_tables(spark, b.results, b.qualifying, b.pit_stops, b.races, location)


# Wins per driver in one season, with the season bound as a named parameter.
SEASON_WINS_SQL = """
SELECT f.season_year, d.driver_full_name, count(*) AS wins
FROM fact_race_results f JOIN dim_driver d ON d.driver_id = f.driver_id
WHERE f.season_year = :season AND f.position_order = 1
GROUP BY f.season_year, d.driver_full_name
"""


def sql_query(spark: SparkSession, folder: str, sql: str = SEASON_WINS_SQL,
              params: dict | None = None, schema: str = "marts") -> DataFrame:
    """Run parameterised SQL over the raw tables (schema ``public``) and the models
    (schema ``marts``), names resolving in ``schema`` first. The default query counts
    wins per driver in the last season before today."""
    # Ranks take a sort of every season, so only SQL that names a mart gets them.
    schemas = _schemas(Base(spark, folder), ranked="mart_" in sql.lower())
    if params is None:
        params = {"season": Dashboard(spark, folder).end}
    return warehouse.sql_query(spark, sql, params, schemas, schema)


def _schemas(b: Base, ranked: bool) -> dict[str, dict[str, DataFrame]]:
    """What SQL can name: the base tables as delivered, and the models."""
    models_ = warehouse.built_models(_reduced_base(b), ranked)
    return {
        "public": {name: b.raw(GIVEN_NAMES.get(name, name)) for name in SPECS},
        "marts": {n: df for n, df in models_.items() if not n.startswith("stg_")},
    }


def driver_season_profile(spark: SparkSession, folder: str, schema: str = "marts") -> DataFrame:
    """Each driver's season: race and sprint points, wins, laps led, unfinished races and
    last published place, by SQL over the models of ``schema`` and the base tables."""
    schemas = _schemas(Base(spark, folder), ranked=False)
    return warehouse.sql_query(spark, standings.DRIVER_SEASON_PROFILE, {}, schemas, schema)


# Ratings and prediction -------------------------------------------------------------

def driver_car_strengths(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each result is due to the driver and how much to the car, over the whole history."""
    return strengths.driver_car_strengths(Base(spark, folder).fact_with(
        "race_id", "season_year", "constructor_id", "driver_id", "position_order"))


def driver_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return ratings.elo_ratings(b.entries, b.races)


def finish_position_model(spark: SparkSession, folder: str) -> DataFrame:
    b = Base(spark, folder)
    return prediction.predict_finish(b.entries, b.stg_qualifying, b.races)


def finish_position_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error of the finish model and of the baseline on later seasons."""
    b = Base(spark, folder)
    fact = b.entries
    return prediction.prediction_errors(
        prediction.predict_finish(fact, b.stg_qualifying, b.races), fact)


class BuiltWarehouse:
    """Reports over a warehouse written by ``build_warehouse``.

    The fact and marts are read as stored, partitioned by season, so a report's season
    range prunes whole partitions at the scan instead of recomputing the models from
    the raw tables. Dimensions and lookups come from the same warehouse, and the
    season-mart columns are the same as those computed from raw tables, so every
    function of :mod:`pitwall.plans.reports` applies unchanged.
    """

    def __init__(self, spark: SparkSession, location: str, base: Base | None = None):
        self.spark = spark
        self.location = location
        self.base = base

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(warehouse.table_path(self.location, name))

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_race_results")

    @property
    def season_mart(self) -> DataFrame:
        return self.table("mart_driver_constructor_performance")

    @property
    def quali_mart(self) -> DataFrame:
        return self.table("mart_quali_vs_finish")

    @property
    def pit_mart(self) -> DataFrame:
        return self.table("mart_pitstop_impact")

    @property
    def dim_race(self) -> DataFrame:
        return self.table("dim_race")

    @property
    def dim_driver(self) -> DataFrame:
        return self.table("dim_driver")

    @property
    def constructors(self) -> DataFrame:
        return self.table("dim_constructor").withColumnRenamed("constructor_name", "name")

    @property
    def status(self) -> DataFrame:
        return self.table("dim_status").withColumnRenamed("status_description", "status")
