"""Warehouse models: staging views, dimensions, the results fact and three marts.

Staging models rename base-table columns. Dimensions add display columns. The fact
keeps the best result per race and driver. The marts derive per-entry and per-season
metrics from the fact. Every function takes and returns DataFrames; those that rank
whole seasons write a checkpoint. The rows of each mart are also there without their
ranks, for readers that filter them. Base tables are expected reduced to one row per
primary key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name
from pitwall.operators.dedupe import asc, best_per_key, desc, drop_beaten
from pitwall.operators.pits import pit_totals
from pitwall.operators.ranking import rank_within, window_rank

SESSION_COLUMNS = (
    "fp1_date", "fp1_time", "fp2_date", "fp2_time", "fp3_date", "fp3_time",
    "quali_date", "quali_time", "sprint_date", "sprint_time",
)


def stg_seasons(seasons: DataFrame) -> DataFrame:
    return seasons.select(F.col("year").alias("season_year"), F.col("url").alias("season_url"))


def stg_circuits(circuits: DataFrame) -> DataFrame:
    return circuits.select(
        "circuit_id", "circuit_ref",
        F.col("name").alias("circuit_name"),
        F.col("location").alias("circuit_location"),
        F.col("country").alias("circuit_country"),
        F.col("lat").alias("circuit_latitude"),
        F.col("lng").alias("circuit_longitude"),
        F.col("alt").alias("circuit_altitude"),
        F.col("url").alias("circuit_url"),
    )


def stg_drivers(drivers: DataFrame) -> DataFrame:
    return drivers.select(
        "driver_id", "driver_ref",
        F.col("number").alias("driver_number"),
        F.col("code").alias("driver_code"),
        F.col("forename").alias("driver_forename"),
        F.col("surname").alias("driver_surname"),
        F.col("dob").alias("driver_date_of_birth"),
        F.col("nationality").alias("driver_nationality"),
        F.col("url").alias("driver_url"),
    )


def stg_constructors(constructors: DataFrame) -> DataFrame:
    return constructors.select(
        "constructor_id", "constructor_ref",
        F.col("name").alias("constructor_name"),
        F.col("nationality").alias("constructor_nationality"),
        F.col("url").alias("constructor_url"),
    )


def stg_status(status: DataFrame) -> DataFrame:
    return status.select("status_id", F.col("status").alias("status_description"))


def stg_races(races: DataFrame) -> DataFrame:
    return races.select(
        "race_id",
        F.col("year").alias("season_year"),
        F.col("round").alias("race_round"),
        "circuit_id",
        F.col("name").alias("race_name"),
        F.col("date").alias("race_date"),
        F.col("time").alias("race_time"),
        F.col("url").alias("race_url"),
        *SESSION_COLUMNS,
    )


def stg_results(results: DataFrame) -> DataFrame:
    """Results with renamed columns and points widened to decimal(8,2)."""
    return results.select(
        "result_id", "race_id", "driver_id", "constructor_id",
        F.col("number").alias("driver_number"),
        "grid", "position", "position_text", "position_order",
        F.col("points").cast("decimal(8,2)").alias("points"),
        "laps",
        F.col("time").alias("result_time"),
        "milliseconds", "fastest_lap",
        F.col("rank").alias("fastest_lap_rank"),
        "fastest_lap_time", "fastest_lap_speed", "status_id",
    )


def stg_qualifying(qualifying: DataFrame) -> DataFrame:
    """One qualifying row per race and driver: the best place, nulls last, then the
    lowest qualify_id. A place of 0 is kept as delivered."""
    best = best_per_key(
        qualifying, ["race_id", "driver_id"],
        [asc("position", nulls_last=True), asc("qualify_id")],
    )
    return best.select(
        "qualify_id", "race_id", "driver_id", "constructor_id",
        F.col("number").alias("driver_number"),
        F.col("position").alias("qualifying_position"),
        "q1", "q2", "q3",
    )


def stg_pit_stops(pit_stops: DataFrame) -> DataFrame:
    return pit_stops.select(
        "race_id", "driver_id",
        F.col("stop").alias("stop_number"),
        "lap",
        F.col("time").alias("stop_time"),
        F.col("duration").alias("stop_duration"),
        F.col("milliseconds").alias("stop_milliseconds"),
    )


def dim_circuit(circuits: DataFrame) -> DataFrame:
    return stg_circuits(circuits)


def dim_constructor(constructors: DataFrame) -> DataFrame:
    return stg_constructors(constructors)


def dim_status(status: DataFrame) -> DataFrame:
    return stg_status(status)


def dim_driver(drivers: DataFrame) -> DataFrame:
    """Staged drivers plus ``driver_full_name``: forename, a space, surname, verbatim."""
    return stg_drivers(drivers).withColumn(
        "driver_full_name", full_name(F.col("driver_forename"), F.col("driver_surname"))
    )


def dim_race(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Staged races with the circuit's name and country; races whose circuit is
    unknown are kept with null names."""
    staged = stg_races(races)
    names = circuits.select(
        "circuit_id", F.col("name").alias("circuit_name"), F.col("country").alias("circuit_country")
    )
    joined = staged.join(names, "circuit_id", "left")
    return joined.select(
        "race_id", "season_year", "race_round", "circuit_id", "circuit_name",
        "circuit_country", "race_name", "race_date", "race_time", "race_url",
        *SESSION_COLUMNS,
    )


FACT_COLUMNS = (
    "race_id", "driver_id", "constructor_id", "status_id", "season_year", "result_id",
    "driver_number", "grid", "position", "position_text", "position_order", "points",
    "laps", "result_time", "milliseconds", "fastest_lap", "fastest_lap_rank",
    "fastest_lap_time", "fastest_lap_speed", "finish_position_delta",
)


def fact_race_results(results: DataFrame, races: DataFrame,
                      columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """The best result per race and driver, with its season and places gained.

    Best means the lowest finish order (nulls last), then the most points, then the
    lowest result id; the points of other rows for that pair are dropped, not added.
    Results of unknown races are dropped. ``finish_position_delta`` is grid minus
    finish order, so a pit-lane start (grid 0) counts as slot 0. Naming the columns keeps
    all others out of the scan.
    """
    needed = {"race_id", "driver_id", "position_order", "points", "result_id", *columns}
    if "finish_position_delta" in columns:
        needed.add("grid")
    staged = stg_results(results)
    best = drop_beaten(
        staged.select(*[c for c in staged.columns if c in needed]), ["race_id", "driver_id"],
        [asc("position_order", nulls_last=True), desc("points"), asc("result_id")],
    )
    seasons = races.select("race_id", F.col("year").alias("season_year"))
    fact = best.join(seasons, "race_id", "inner")
    if "finish_position_delta" in columns:
        fact = fact.withColumn("finish_position_delta", F.col("grid") - F.col("position_order"))
    return fact.select(*columns)


def qualifying_gains(fact: DataFrame, qualifying_staged: DataFrame) -> DataFrame:
    """Places gained from qualifying to finish per fact entry that qualified."""
    quali = qualifying_staged.filter(F.col("qualifying_position").isNotNull()).select(
        "race_id", "driver_id", "qualifying_position"
    )
    return fact.join(quali, ["race_id", "driver_id"], "inner").select(
        "season_year", "race_id", "driver_id", "constructor_id", "qualifying_position",
        F.col("position_order").alias("finish_position"),
        "points",
        (F.col("qualifying_position") - F.col("position_order")).alias("qualify_to_finish_delta"),
    )


def mart_quali_vs_finish(fact: DataFrame, qualifying_staged: DataFrame) -> DataFrame:
    """Qualifying gains, numbered 1 to n within the season by gain, then points (ties
    broken by race and driver)."""
    return rank_within(
        qualifying_gains(fact, qualifying_staged), ["season_year"],
        [F.col("qualify_to_finish_delta").desc_nulls_first(), F.col("points").desc_nulls_first(),
         F.col("race_id").asc(), F.col("driver_id").asc()],
        "season_overperformance_rank", "row_number",
    )


def pitstop_entries(fact: DataFrame, qualifying_staged: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Every fact entry with its pit totals and gain from qualifying.

    ``pit_stops`` must hold one row per (race_id, driver_id, stop). An entry without
    stops has count 0 and null mean and total.
    """
    totals = pit_totals(pit_stops)
    quali = qualifying_staged.select("race_id", "driver_id", "qualifying_position")
    return (
        fact.join(quali, ["race_id", "driver_id"], "left")
        .join(totals, ["race_id", "driver_id"], "left")
        .select(
            "season_year", "race_id", "driver_id", "constructor_id", "qualifying_position",
            "grid",
            F.col("position_order").alias("finish_position"),
            "finish_position_delta", "avg_pit_stop_ms", "total_pit_stop_ms", "points",
            F.coalesce(F.col("pit_stop_count"), F.lit(0)).alias("pit_stop_count"),
            (F.col("qualifying_position") - F.col("position_order")).alias("adjusted_finish_gain"),
        )
    )


def mart_pitstop_impact(fact: DataFrame, qualifying_staged: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Pit-stop entries with their pit-time rank in the season; an entry without stops
    ranks as if its total were 0."""
    rows = pitstop_entries(fact, qualifying_staged, pit_stops).withColumn(
        "_total_ms", F.coalesce(F.col("total_pit_stop_ms"), F.lit(0)))
    return rank_within(
        rows, ["season_year"], [F.col("_total_ms").asc(), F.col("points").desc_nulls_first()],
        "pit_efficiency_rank_in_season", "rank",
        ties=["_total_ms", "points"], spread=["race_id", "driver_id"],
    ).drop("_total_ms")


def season_driver_totals(fact: DataFrame) -> DataFrame:
    """Per season, driver and constructor: entries, points, mean finish, wins, podiums."""
    return fact.groupBy("season_year", "driver_id", "constructor_id").agg(
        F.count(F.lit(1)).alias("races_participated"),
        F.sum("points").alias("total_points"),
        F.avg("position_order").alias("avg_finish_position"),
        F.count_if(F.col("position_order") == 1).alias("wins"),
        F.count_if(F.col("position_order") <= 3).alias("podiums"),
    )


def mart_driver_constructor_performance(fact: DataFrame, drivers: DataFrame,
                                        constructors: DataFrame) -> DataFrame:
    """Season totals per driver and team, ranked in the season and within the team.

    Both ranks order by points, then wins, and are computed before names are
    attached, so groups of an unknown driver or team drop out afterwards and ranks may
    skip. A driver who changed team has one row per team.
    """
    order = [F.col("total_points").desc_nulls_first(), F.col("wins").desc_nulls_first()]
    ranked = rank_within(season_driver_totals(fact), ["season_year"], order, "driver_rank_in_season",
                         ties=["total_points", "wins"], spread=["driver_id", "constructor_id"])
    # A team has few drivers in a season, so a plain window serves.
    ranked = window_rank(ranked, ["season_year", "constructor_id"], order,
                         "constructor_internal_driver_rank")
    return _named_totals(ranked, drivers, constructors).select(
        *SEASON_COLUMNS, "driver_rank_in_season", "constructor_internal_driver_rank")


def season_performance(fact: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Season totals per driver and team with names, without ranks."""
    return _named_totals(season_driver_totals(fact), drivers, constructors).select(*SEASON_COLUMNS)


SEASON_COLUMNS = (
    "season_year", "driver_id", "driver_full_name", "constructor_id", "constructor_name",
    "races_participated", "total_points", "avg_finish_position", "wins", "podiums",
)


def _named_totals(totals: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    names = dim_driver(drivers).select("driver_id", "driver_full_name")
    teams = constructors.select("constructor_id", F.col("name").alias("constructor_name"))
    return totals.join(names, "driver_id", "inner").join(teams, "constructor_id", "inner")


# Independent SQL (DuckDB) over the raw tables registered as views under their names,
# used by the tests to check the models. A raw table's scan order stands for its file
# order.
BASE_TABLES_SQL = """
results_first AS (
    SELECT * EXCLUDE (file_row, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY file_row) AS rn
        FROM (SELECT *, row_number() OVER () AS file_row FROM results))
    WHERE rn = 1
),
qualifying_one AS (SELECT DISTINCT * FROM qualifying),
pit_one AS (SELECT DISTINCT * FROM pit_stops),
stg_qualifying AS (
    SELECT qualify_id, race_id, driver_id, constructor_id, number AS driver_number,
           position AS qualifying_position, q1, q2, q3
    FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id
                                       ORDER BY position ASC NULLS LAST, qualify_id) AS rk
          FROM qualifying_one)
    WHERE rk = 1
),
fact AS (
    SELECT r.race_id, r.driver_id, r.constructor_id, r.status_id, ra.year AS season_year,
           r.result_id, r.number AS driver_number, r.grid, r.position, r.position_text,
           r.position_order, CAST(r.points AS DECIMAL(8,2)) AS points, r.laps,
           r.time AS result_time, r.milliseconds, r.fastest_lap, r.rank AS fastest_lap_rank,
           r.fastest_lap_time, r.fastest_lap_speed, r.grid - r.position_order AS finish_position_delta
    FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id
                                       ORDER BY position_order ASC NULLS LAST, points DESC, result_id) AS rk
          FROM results_first) r
    JOIN races ra ON ra.race_id = r.race_id
    WHERE r.rk = 1
),
dim_driver AS (
    SELECT driver_id, driver_ref, number AS driver_number, code AS driver_code,
           forename AS driver_forename, surname AS driver_surname, dob AS driver_date_of_birth,
           nationality AS driver_nationality, url AS driver_url,
           coalesce(forename, '') || ' ' || coalesce(surname, '') AS driver_full_name
    FROM drivers
),
dim_race AS (
    SELECT r.race_id, r.year AS season_year, r.round AS race_round, r.circuit_id,
           c.name AS circuit_name, c.country AS circuit_country, r.name AS race_name,
           r.date AS race_date, r.time AS race_time, r.url AS race_url,
           r.fp1_date, r.fp1_time, r.fp2_date, r.fp2_time, r.fp3_date, r.fp3_time,
           r.quali_date, r.quali_time, r.sprint_date, r.sprint_time
    FROM races r LEFT JOIN circuits c ON c.circuit_id = r.circuit_id
),
pit_agg AS (
    SELECT race_id, driver_id, count(*) AS pit_stop_count, avg(milliseconds) AS avg_pit_stop_ms,
           CAST(sum(milliseconds) AS BIGINT) AS total_pit_stop_ms
    FROM pit_one GROUP BY race_id, driver_id
),
mart_quali_vs_finish AS (
    SELECT f.season_year, f.race_id, f.driver_id, f.constructor_id, q.qualifying_position,
           f.position_order AS finish_position, f.points,
           q.qualifying_position - f.position_order AS qualify_to_finish_delta,
           CAST(row_number() OVER (PARTITION BY f.season_year
               ORDER BY q.qualifying_position - f.position_order DESC, f.points DESC,
                        f.race_id, f.driver_id) AS INTEGER) AS season_overperformance_rank
    FROM fact f JOIN stg_qualifying q USING (race_id, driver_id)
    WHERE q.qualifying_position IS NOT NULL
),
mart_pitstop_impact AS (
    SELECT f.season_year, f.race_id, f.driver_id, f.constructor_id, q.qualifying_position,
           f.grid, f.position_order AS finish_position, f.finish_position_delta,
           p.avg_pit_stop_ms, p.total_pit_stop_ms, f.points,
           coalesce(p.pit_stop_count, 0) AS pit_stop_count,
           q.qualifying_position - f.position_order AS adjusted_finish_gain,
           CAST(rank() OVER (PARTITION BY f.season_year
               ORDER BY coalesce(p.total_pit_stop_ms, 0), f.points DESC) AS INTEGER)
               AS pit_efficiency_rank_in_season
    FROM fact f
    LEFT JOIN stg_qualifying q USING (race_id, driver_id)
    LEFT JOIN pit_agg p USING (race_id, driver_id)
),
season_totals AS (
    SELECT season_year, driver_id, constructor_id, count(*) AS races_participated,
           sum(points) AS total_points, avg(position_order) AS avg_finish_position,
           count(*) FILTER (WHERE position_order = 1) AS wins,
           count(*) FILTER (WHERE position_order <= 3) AS podiums
    FROM fact GROUP BY season_year, driver_id, constructor_id
),
mart_driver_constructor_performance AS (
    SELECT t.season_year, t.driver_id, d.driver_full_name, t.constructor_id,
           c.name AS constructor_name, t.races_participated,
           CAST(t.total_points AS DECIMAL(18,2)) AS total_points, t.avg_finish_position,
           t.wins, t.podiums, t.driver_rank_in_season, t.constructor_internal_driver_rank
    FROM (SELECT *,
                 CAST(rank() OVER (PARTITION BY season_year ORDER BY total_points DESC, wins DESC) AS INTEGER)
                     AS driver_rank_in_season,
                 CAST(rank() OVER (PARTITION BY season_year, constructor_id
                                   ORDER BY total_points DESC, wins DESC) AS INTEGER)
                     AS constructor_internal_driver_rank
          FROM season_totals) t
    JOIN dim_driver d ON d.driver_id = t.driver_id
    JOIN constructors c ON c.constructor_id = t.constructor_id
)
"""

STG_QUALIFYING_SQL = f"WITH {BASE_TABLES_SQL} SELECT * FROM stg_qualifying"
DIM_DRIVER_SQL = f"WITH {BASE_TABLES_SQL} SELECT * FROM dim_driver"
DIM_RACE_SQL = f"WITH {BASE_TABLES_SQL} SELECT * FROM dim_race"
FACT_RACE_RESULTS_SQL = f"WITH {BASE_TABLES_SQL} SELECT * FROM fact"
MART_QUALI_VS_FINISH_SQL = f"WITH {BASE_TABLES_SQL} SELECT * FROM mart_quali_vs_finish"
MART_PITSTOP_IMPACT_SQL = f"WITH {BASE_TABLES_SQL} SELECT * FROM mart_pitstop_impact"
MART_DRIVER_CONSTRUCTOR_PERFORMANCE_SQL = (
    f"WITH {BASE_TABLES_SQL} SELECT * FROM mart_driver_constructor_performance"
)

STG_SEASONS_SQL = "SELECT year AS season_year, url AS season_url FROM seasons"
STG_CIRCUITS_SQL = """
SELECT circuit_id, circuit_ref, name AS circuit_name, location AS circuit_location,
       country AS circuit_country, lat AS circuit_latitude, lng AS circuit_longitude,
       alt AS circuit_altitude, url AS circuit_url
FROM circuits"""
STG_DRIVERS_SQL = f"WITH {BASE_TABLES_SQL} SELECT * EXCLUDE (driver_full_name) FROM dim_driver"
STG_CONSTRUCTORS_SQL = """
SELECT constructor_id, constructor_ref, name AS constructor_name,
       nationality AS constructor_nationality, url AS constructor_url
FROM constructors"""
STG_STATUS_SQL = "SELECT status_id, status AS status_description FROM race_status"
STG_RACES_SQL = """
SELECT race_id, year AS season_year, round AS race_round, circuit_id, name AS race_name,
       date AS race_date, time AS race_time, url AS race_url, fp1_date, fp1_time, fp2_date,
       fp2_time, fp3_date, fp3_time, quali_date, quali_time, sprint_date, sprint_time
FROM races"""
STG_RESULTS_SQL = f"""WITH {BASE_TABLES_SQL}
SELECT result_id, race_id, driver_id, constructor_id, number AS driver_number, grid, position,
       position_text, position_order, CAST(points AS DECIMAL(8,2)) AS points, laps,
       time AS result_time, milliseconds, fastest_lap, rank AS fastest_lap_rank,
       fastest_lap_time, fastest_lap_speed, status_id
FROM results_first"""
STG_PIT_STOPS_SQL = f"""WITH {BASE_TABLES_SQL}
SELECT race_id, driver_id, stop AS stop_number, lap, time AS stop_time,
       duration AS stop_duration, milliseconds AS stop_milliseconds
FROM pit_one"""
DIM_CIRCUIT_SQL = STG_CIRCUITS_SQL
DIM_CONSTRUCTOR_SQL = STG_CONSTRUCTORS_SQL
DIM_STATUS_SQL = STG_STATUS_SQL
