"""Parameterised reports over the marts, as a dashboard asks for them.

Season bounds are inclusive and an empty list of names means no filter. Reports
that group by a display name merge namesakes on purpose; championship tables group by
id. Championship points are race points only: sprints and published standings are not
counted here (see ``season_points_with_sprints`` for the other view).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import in_list_or_all, season_between
from pitwall.operators.ranking import top_ranks

# How many seasons back the default season range reaches from the last season.
DEFAULT_RANGE_SEASONS = 10


def year_bounds(mart: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """First and last season of the driver-team mart before the year of ``as_of``.

    One row ``(min_year, max_year)``; when no season qualifies, evaluating the result
    fails with an error instead of returning a row.
    """
    as_of = as_of or dt.date.today()
    bounds = mart.filter(F.col("season_year") < F.lit(as_of.year)).agg(
        F.min("season_year").alias("min_year"), F.max("season_year").alias("max_year")
    )
    missing = F.col("max_year").isNull()
    message = F.lit(f"no season before {as_of.year} in the season mart")
    return bounds.select(
        F.when(missing, F.raise_error(message)).otherwise(F.col("min_year")).cast("int").alias("min_year"),
        F.col("max_year").cast("int").alias("max_year"),
    )


def default_range(min_year: int, max_year: int) -> tuple[int, int]:
    """The default season range: up to eleven seasons ending with the last one."""
    return max(min_year, max_year - DEFAULT_RANGE_SEASONS), max_year


def driver_options(mart: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """Distinct driver display names in the season range, in binary order."""
    return (mart.filter(season_between(F.col("season_year"), start, end))
            .select("driver_full_name").distinct().orderBy("driver_full_name"))


def constructor_options(mart: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """Distinct team names in the season range, in binary order."""
    return (mart.filter(season_between(F.col("season_year"), start, end))
            .select("constructor_name").distinct().orderBy("constructor_name"))


def circuit_options(races: DataFrame, pit_mart: DataFrame, start: int | None,
                    end: int | None) -> DataFrame:
    """Distinct circuit names of races with entries in the pit-stop mart in range.

    ``races`` is the race dimension. A race with an unknown circuit gives a null name,
    sorted last.
    """
    entered = pit_mart.filter(season_between(F.col("season_year"), start, end)).select("race_id")
    return (races.join(entered, "race_id", "left_semi").select("circuit_name").distinct()
            .orderBy(F.col("circuit_name").asc_nulls_last()))


def driver_points_trend(mart: DataFrame, start: int | None, end: int | None,
                        drivers: Sequence[str] = ()) -> DataFrame:
    """Points per season and driver display name for the listed names."""
    return (
        mart.filter(season_between(F.col("season_year"), start, end)
                    & in_list_or_all(F.col("driver_full_name"), drivers))
        .groupBy("season_year", "driver_full_name")
        .agg(F.sum("total_points").alias("total_points"))
        .orderBy(F.col("season_year").asc(), F.col("total_points").desc(),
                 F.col("driver_full_name").asc())
    )


def constructor_comparison(mart: DataFrame, season: int, top_n: int = 50) -> DataFrame:
    """The season's top ``top_n`` teams by points, then wins."""
    return (
        mart.filter(F.col("season_year") == season)
        .groupBy("constructor_name")
        .agg(F.sum("total_points").alias("total_points"), F.sum("wins").alias("wins"))
        .orderBy(F.col("total_points").desc(), F.col("wins").desc(), F.col("constructor_name").asc())
        .limit(top_n)
    )


def pitstop_scatter(pit_mart: DataFrame, races: DataFrame, drivers: DataFrame,
                    constructors: DataFrame, start: int | None, end: int | None,
                    constructor_names: Sequence[str] = (), circuit_names: Sequence[str] = (),
                    limit: int = 5000) -> DataFrame:
    """Entries with both a pit-time total and a qualifying gain, with names.

    ``races`` and ``drivers`` are the race and driver dimensions. Keeps the first
    ``limit`` rows by season, then gain, both descending.
    """
    rows = (
        pit_mart.filter(season_between(F.col("season_year"), start, end)
                        & F.col("adjusted_finish_gain").isNotNull()
                        & F.col("total_pit_stop_ms").isNotNull())
        .join(races.select("race_id", "race_name", "circuit_name"), "race_id")
        .join(drivers.select("driver_id", "driver_full_name"), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("constructor_name")),
              "constructor_id")
        .filter(in_list_or_all(F.col("constructor_name"), constructor_names)
                & in_list_or_all(F.col("circuit_name"), circuit_names))
    )
    return rows.orderBy(
        F.col("season_year").desc(), F.col("adjusted_finish_gain").desc(),
        F.col("race_id").asc(), F.col("driver_id").asc(),
    ).limit(limit).select(
        "season_year", "race_name", "circuit_name", "driver_full_name", "constructor_name",
        "pit_stop_count", "total_pit_stop_ms", "adjusted_finish_gain", "points",
    )


def summary_kpis(mart: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """One row of totals over the range; an empty range gives null sums, zero counts."""
    return mart.filter(season_between(F.col("season_year"), start, end)).agg(
        F.sum("total_points").alias("total_points"),
        F.sum("wins").alias("total_wins"),
        F.sum("podiums").alias("total_podiums"),
        F.count_distinct("driver_id").alias("distinct_drivers"),
        F.count_distinct("constructor_id").alias("distinct_constructors"),
    )


def overperformer_leaderboard(quali_mart: DataFrame, drivers: DataFrame, races: DataFrame,
                              constructors: DataFrame, start: int | None, end: int | None,
                              constructor_names: Sequence[str] = (),
                              circuit_names: Sequence[str] = (), min_races: int = 8,
                              top_n: int = 12) -> DataFrame:
    """Drivers with the highest mean places gained from qualifying to finish.

    Groups by display name (namesakes merge), needs ``min_races`` entries after
    filtering, and keeps the first ``top_n`` by mean gain, then races with a gain.
    """
    rows = (
        quali_mart.filter(season_between(F.col("season_year"), start, end))
        .join(drivers.select("driver_id", "driver_full_name"), "driver_id")
        .join(races.select("race_id", "circuit_name"), "race_id")
        .join(constructors.select("constructor_id", F.col("name").alias("constructor_name")),
              "constructor_id")
        .filter(in_list_or_all(F.col("constructor_name"), constructor_names)
                & in_list_or_all(F.col("circuit_name"), circuit_names))
    )
    return (
        rows.groupBy("driver_full_name").agg(
            F.count(F.lit(1)).alias("races_with_quali_data"),
            F.avg("qualify_to_finish_delta").alias("avg_finish_gain"),
            F.count_if(F.col("qualify_to_finish_delta") > 0).alias("gain_races"),
        )
        .filter(F.col("races_with_quali_data") >= min_races)
        .orderBy(F.col("avg_finish_gain").desc(), F.col("gain_races").desc(),
                 F.col("driver_full_name").asc())
        .limit(top_n)
    )


def race_options(races: DataFrame, season: int) -> DataFrame:
    """The season's races in round order, labelled ``<race> - <circuit>``.

    ``races`` is the race dimension; the label is null when either name is.
    """
    return (
        races.filter(F.col("season_year") == season)
        .orderBy("race_round", "race_id")
        .select("race_id", F.concat(F.col("race_name"), F.lit(" - "), F.col("circuit_name"))
                .alias("race_label"))
    )


def race_detail(fact: DataFrame, drivers: DataFrame, constructors: DataFrame,
                status: DataFrame, pit_mart: DataFrame, race_id: int) -> DataFrame:
    """Classification of one race with names, places gained, pit stops and status."""
    pits = pit_mart.filter(F.col("race_id") == race_id).select(
        "race_id", "driver_id", "pit_stop_count", "total_pit_stop_ms"
    )
    return (
        fact.filter(F.col("race_id") == race_id)
        .join(drivers.select("driver_id", "driver_full_name"), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("constructor_name")),
              "constructor_id")
        .join(status.select("status_id", F.col("status").alias("status_description")), "status_id")
        .join(pits, ["race_id", "driver_id"], "left")
        .orderBy(F.col("position_order").asc_nulls_last(), F.col("points").desc(),
                 F.col("driver_id").asc())
        .select(
            "driver_full_name", "constructor_name", "grid",
            F.col("position_order").alias("finish_position"),
            "points", "finish_position_delta", "pit_stop_count", "total_pit_stop_ms",
            "status_description",
        )
    )


def _championship(totals: DataFrame, name: str, top_n: int) -> DataFrame:
    # The first rows in order of standing have the standings of the whole table.
    order = [F.col("total_points").desc(), F.col("wins").desc()]
    return (
        totals.orderBy(*order, name, "_id").limit(top_n)
        .withColumn("standing_position", F.dense_rank().over(Window.orderBy(*order)))
        .orderBy("standing_position", name, "_id")
        .select("standing_position", name, "total_points", "wins", "podiums")
    )


def driver_championship(mart: DataFrame, season: int, top_n: int = 50) -> DataFrame:
    """Drivers' table of a season from race points, per driver id (teams added up)."""
    totals = (
        mart.filter(F.col("season_year") == season)
        .groupBy(F.col("driver_id").alias("_id"))
        .agg(F.first("driver_full_name").alias("driver_full_name"),
             F.sum("total_points").alias("total_points"),
             F.sum("wins").alias("wins"), F.sum("podiums").alias("podiums"))
    )
    return _championship(totals, "driver_full_name", top_n)


def constructor_championship(mart: DataFrame, season: int, top_n: int = 50) -> DataFrame:
    """Constructors' table of a season from race points; podiums count cars."""
    totals = (
        mart.filter(F.col("season_year") == season)
        .groupBy(F.col("constructor_id").alias("_id"))
        .agg(F.first("constructor_name").alias("constructor_name"),
             F.sum("total_points").alias("total_points"),
             F.sum("wins").alias("wins"), F.sum("podiums").alias("podiums"))
    )
    return _championship(totals, "constructor_name", top_n)


def team_points_trend(mart: DataFrame, start: int | None, end: int | None,
                      constructors: Sequence[str] = ()) -> DataFrame:
    """Points and wins per season and team name for the listed teams."""
    return (
        mart.filter(season_between(F.col("season_year"), start, end)
                    & in_list_or_all(F.col("constructor_name"), constructors))
        .groupBy("season_year", "constructor_name")
        .agg(F.sum("total_points").alias("total_points"), F.sum("wins").alias("wins"))
        .orderBy(F.col("season_year").asc(), F.col("total_points").desc(),
                 F.col("constructor_name").asc())
    )


def circuit_winners(fact: DataFrame, races: DataFrame, drivers: DataFrame,
                    constructors: DataFrame, start: int | None, end: int | None,
                    circuit_name: str) -> DataFrame:
    """Winners of every race at one circuit in the range, newest season first."""
    return (
        fact.filter((F.col("position_order") == 1)
                    & season_between(F.col("season_year"), start, end))
        .join(races.filter(F.col("circuit_name") == circuit_name)
              .select("race_id", "race_name", "circuit_name", "race_round"), "race_id")
        .join(drivers.select("driver_id", F.col("driver_full_name").alias("winner_driver")),
              "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("winner_constructor")),
              "constructor_id")
        .orderBy(F.col("season_year").desc(), F.col("race_round").asc(), F.col("race_id").asc())
        .select("season_year", "race_name", "circuit_name", "winner_driver",
                "winner_constructor", F.col("points").alias("winner_points"))
    )


def circuit_dominance(winners: DataFrame) -> DataFrame:
    """Wins per team among the rows of ``circuit_winners``, most first."""
    return (winners.groupBy("winner_constructor").agg(F.count(F.lit(1)).alias("wins"))
            .orderBy(F.col("wins").desc(), F.col("winner_constructor").asc()))


def grid_finish_slope(detail: DataFrame, max_finish: int = 20) -> DataFrame:
    """Two rows per driver of ``race_detail`` (stage Grid, then Finish) for finishers up
    to ``max_finish`` with a known grid slot; a pit-lane start (grid 0) stays."""
    kept = detail.filter(F.col("grid").isNotNull() & F.col("finish_position").isNotNull()
                         & (F.col("finish_position") <= max_finish))
    return kept.select(
        "driver_full_name",
        F.explode(F.array(
            F.struct(F.lit("Grid").alias("stage"), F.col("grid").alias("position")),
            F.struct(F.lit("Finish").alias("stage"), F.col("finish_position").alias("position")),
        )).alias("_s"),
    ).select("driver_full_name", "_s.stage", "_s.position")


def kpi_tiles(kpis: DataFrame) -> DataFrame:
    """``summary_kpis`` made display-ready: null becomes 0, values cut to whole numbers."""
    return kpis.select(*[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in kpis.columns
    ])


# Independent SQL (DuckDB) over the raw tables registered as views under their names,
# used by the tests to check the reports with their default parameters.
def _with_models() -> str:
    from pitwall.plans.models import BASE_TABLES_SQL

    return BASE_TABLES_SQL


_REPORT_BASE_SQL = _with_models() + """,
bounds AS (
    SELECT min(season_year) AS min_year, max(season_year) AS max_year
    FROM mart_driver_constructor_performance WHERE season_year < year(current_date)
),
rng AS (SELECT greatest(min_year, max_year - 10) AS start_year, max_year AS end_year FROM bounds),
in_range AS (
    SELECT m.* FROM mart_driver_constructor_performance m, rng
    WHERE m.season_year BETWEEN rng.start_year AND rng.end_year
),
featured_race AS (SELECT min(race_id) AS race_id FROM races WHERE year = 2023),
featured_circuit AS (
    SELECT circuit_name FROM dim_race WHERE race_id = (SELECT race_id FROM featured_race)
),
detail AS (
    SELECT d.driver_full_name, c.name AS constructor_name, f.grid,
           f.position_order AS finish_position, f.points, f.finish_position_delta,
           p.pit_stop_count, p.total_pit_stop_ms, s.status AS status_description,
           f.driver_id
    FROM fact f
    JOIN dim_driver d ON d.driver_id = f.driver_id
    JOIN constructors c ON c.constructor_id = f.constructor_id
    JOIN race_status s ON s.status_id = f.status_id
    LEFT JOIN mart_pitstop_impact p ON p.race_id = f.race_id AND p.driver_id = f.driver_id
    WHERE f.race_id = (SELECT race_id FROM featured_race)
),
winners AS (
    SELECT f.season_year, r.race_name, r.circuit_name, d.driver_full_name AS winner_driver,
           c.name AS winner_constructor, f.points AS winner_points, r.race_round, r.race_id
    FROM fact f
    JOIN dim_race r ON r.race_id = f.race_id
    JOIN dim_driver d ON d.driver_id = f.driver_id
    JOIN constructors c ON c.constructor_id = f.constructor_id, rng
    WHERE f.position_order = 1 AND f.season_year BETWEEN rng.start_year AND rng.end_year
      AND r.circuit_name = (SELECT circuit_name FROM featured_circuit)
),
kpis AS (
    SELECT CAST(sum(total_points) AS DECIMAL(28,2)) AS total_points,
           CAST(sum(wins) AS BIGINT) AS total_wins, CAST(sum(podiums) AS BIGINT) AS total_podiums,
           count(DISTINCT driver_id) AS distinct_drivers,
           count(DISTINCT constructor_id) AS distinct_constructors
    FROM in_range
)
"""

YEAR_BOUNDS_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT CAST(min_year AS INTEGER) AS min_year, CAST(max_year AS INTEGER) AS max_year FROM bounds"""

DRIVER_OPTIONS_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT DISTINCT driver_full_name FROM in_range ORDER BY driver_full_name"""

CONSTRUCTOR_OPTIONS_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT DISTINCT constructor_name FROM in_range ORDER BY constructor_name"""

CIRCUIT_OPTIONS_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT DISTINCT circuit_name FROM dim_race
WHERE race_id IN (SELECT p.race_id FROM mart_pitstop_impact p, rng
                  WHERE p.season_year BETWEEN rng.start_year AND rng.end_year)
ORDER BY circuit_name NULLS LAST"""

DRIVER_POINTS_TREND_SQL = f"""WITH {_REPORT_BASE_SQL},
names AS (SELECT DISTINCT driver_full_name FROM in_range ORDER BY driver_full_name LIMIT 5)
SELECT season_year, driver_full_name, CAST(sum(total_points) AS DECIMAL(28,2)) AS total_points
FROM in_range WHERE driver_full_name IN (SELECT driver_full_name FROM names)
GROUP BY season_year, driver_full_name
ORDER BY season_year, total_points DESC, driver_full_name"""

CONSTRUCTOR_COMPARISON_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT constructor_name, CAST(sum(total_points) AS DECIMAL(28,2)) AS total_points,
       CAST(sum(wins) AS BIGINT) AS wins
FROM mart_driver_constructor_performance
WHERE season_year = (SELECT end_year FROM rng)
GROUP BY constructor_name
ORDER BY total_points DESC, wins DESC, constructor_name LIMIT 50"""

PITSTOP_SCATTER_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT p.season_year, r.race_name, r.circuit_name, d.driver_full_name,
       c.name AS constructor_name, p.pit_stop_count, p.total_pit_stop_ms,
       p.adjusted_finish_gain, p.points
FROM mart_pitstop_impact p
JOIN dim_race r ON r.race_id = p.race_id
JOIN dim_driver d ON d.driver_id = p.driver_id
JOIN constructors c ON c.constructor_id = p.constructor_id, rng
WHERE p.season_year BETWEEN rng.start_year AND rng.end_year
  AND p.adjusted_finish_gain IS NOT NULL AND p.total_pit_stop_ms IS NOT NULL
ORDER BY p.season_year DESC, p.adjusted_finish_gain DESC, p.race_id, p.driver_id
LIMIT 5000"""

SUMMARY_KPIS_SQL = f"""WITH {_REPORT_BASE_SQL} SELECT * FROM kpis"""

OVERPERFORMER_LEADERBOARD_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT d.driver_full_name, count(*) AS races_with_quali_data,
       avg(q.qualify_to_finish_delta) AS avg_finish_gain,
       count(*) FILTER (WHERE q.qualify_to_finish_delta > 0) AS gain_races
FROM mart_quali_vs_finish q
JOIN dim_driver d ON d.driver_id = q.driver_id
JOIN dim_race r ON r.race_id = q.race_id
JOIN constructors c ON c.constructor_id = q.constructor_id, rng
WHERE q.season_year BETWEEN rng.start_year AND rng.end_year
GROUP BY d.driver_full_name
HAVING count(*) >= 8
ORDER BY avg_finish_gain DESC, gain_races DESC, d.driver_full_name
LIMIT 12"""

RACE_OPTIONS_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT race_id, race_name || ' - ' || circuit_name AS race_label
FROM dim_race WHERE season_year = (SELECT end_year FROM rng)
ORDER BY race_round, race_id"""

RACE_DETAIL_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT * EXCLUDE (driver_id) FROM detail
ORDER BY finish_position ASC NULLS LAST, points DESC, driver_id"""

_CHAMPIONSHIP_SQL = """
SELECT CAST(dense_rank() OVER (ORDER BY total_points DESC, wins DESC) AS INTEGER) AS standing_position,
       {name}, total_points, wins, podiums
FROM (SELECT {key}, any_value({name}) AS {name},
             CAST(sum(total_points) AS DECIMAL(28,2)) AS total_points,
             CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(podiums) AS BIGINT) AS podiums
      FROM mart_driver_constructor_performance
      WHERE season_year = (SELECT end_year FROM rng)
      GROUP BY {key})
ORDER BY standing_position, {name}, {key}
LIMIT 50"""

DRIVER_CHAMPIONSHIP_SQL = f"WITH {_REPORT_BASE_SQL}" + _CHAMPIONSHIP_SQL.format(
    name="driver_full_name", key="driver_id")

CONSTRUCTOR_CHAMPIONSHIP_SQL = f"WITH {_REPORT_BASE_SQL}" + _CHAMPIONSHIP_SQL.format(
    name="constructor_name", key="constructor_id")

TEAM_POINTS_TREND_SQL = f"""WITH {_REPORT_BASE_SQL},
names AS (SELECT DISTINCT constructor_name FROM in_range ORDER BY constructor_name LIMIT 5)
SELECT season_year, constructor_name, CAST(sum(total_points) AS DECIMAL(28,2)) AS total_points,
       CAST(sum(wins) AS BIGINT) AS wins
FROM in_range WHERE constructor_name IN (SELECT constructor_name FROM names)
GROUP BY season_year, constructor_name
ORDER BY season_year, total_points DESC, constructor_name"""

CIRCUIT_WINNERS_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT season_year, race_name, circuit_name, winner_driver, winner_constructor, winner_points
FROM winners ORDER BY season_year DESC, race_round, race_id"""

CIRCUIT_DOMINANCE_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT winner_constructor, count(*) AS wins FROM winners
GROUP BY winner_constructor ORDER BY wins DESC, winner_constructor"""

GRID_FINISH_SLOPE_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT driver_full_name, 'Grid' AS stage, grid AS position FROM detail
WHERE grid IS NOT NULL AND finish_position IS NOT NULL AND finish_position <= 20
UNION ALL
SELECT driver_full_name, 'Finish' AS stage, finish_position AS position FROM detail
WHERE grid IS NOT NULL AND finish_position IS NOT NULL AND finish_position <= 20"""

KPI_TILES_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT CAST(trunc(coalesce(total_points, 0)) AS BIGINT) AS total_points,
       coalesce(total_wins, 0) AS total_wins, coalesce(total_podiums, 0) AS total_podiums,
       distinct_drivers, distinct_constructors
FROM kpis"""

SEASON_WINS_SQL = f"""WITH {_REPORT_BASE_SQL}
SELECT f.season_year, d.driver_full_name, count(*) AS wins
FROM fact f JOIN dim_driver d ON d.driver_id = f.driver_id
WHERE f.season_year = (SELECT end_year FROM rng) AND f.position_order = 1
GROUP BY f.season_year, d.driver_full_name"""


def _leaders(mart: DataFrame, key: str) -> DataFrame:
    """Each season's first by points, then wins, then lowest id: leader_id, leader_points
    and the points of the next (null without one)."""
    totals = mart.groupBy("season_year", key).agg(F.sum("total_points").alias("points"),
                                                  F.sum("wins").alias("wins"))
    order = [F.col("points").desc(), F.col("wins").desc(), F.col(key)]
    first_two = top_ranks(totals, ["season_year"], order, "place", 2, "row_number")
    return first_two.groupBy("season_year").agg(
        F.min_by(key, "place").alias("leader_id"), F.min_by("points", "place").alias("leader_points"),
        F.max(F.when(F.col("place") == 2, F.col("points"))).alias("next_points"))


def season_review(mart: DataFrame, quali_mart: DataFrame, pit_mart: DataFrame) -> DataFrame:
    """One row per season: champions, winning margin, winners, pit stops and best climb.

    Points and wins add up over a driver's teams and a team's drivers. Seasons without
    pit or qualifying entries have no stops, mean pit time or climb.
    """
    drivers = _leaders(mart, "driver_id").select(
        "season_year", F.col("leader_id").alias("champion_id"), F.col("leader_points").alias("champion_points"),
        (F.col("leader_points") - F.col("next_points")).alias("points_margin"))
    teams = _leaders(mart, "constructor_id").select(
        "season_year", F.col("leader_id").alias("team_champion_id"), F.col("leader_points").alias("team_points"))
    winners = mart.groupBy("season_year").agg(
        F.count_distinct(F.when(F.col("wins") > 0, F.col("driver_id"))).alias("winners"))
    pits = pit_mart.groupBy("season_year").agg(F.sum("pit_stop_count").alias("pit_stops"),
                                               F.avg("total_pit_stop_ms").alias("avg_pit_time_ms"))
    climbs = quali_mart.groupBy("season_year").agg(F.max("qualify_to_finish_delta").alias("best_gain"))
    review = drivers.join(teams, "season_year").join(winners, "season_year")
    return review.join(pits, "season_year", "left").join(climbs, "season_year", "left").withColumn(
        "pit_stops", F.coalesce("pit_stops", F.lit(0))).select(
        *review.columns, "pit_stops", "avg_pit_time_ms", "best_gain")


SEASON_REVIEW_SQL = f"""WITH {_with_models()},
driver AS (
    SELECT season_year, driver_id AS id, sum(total_points) AS points, sum(wins) AS wins,
           row_number() OVER (PARTITION BY season_year
                              ORDER BY sum(total_points) DESC, sum(wins) DESC, driver_id) AS n
    FROM mart_driver_constructor_performance GROUP BY season_year, driver_id
), team AS (
    SELECT season_year, constructor_id AS id, sum(total_points) AS points,
           row_number() OVER (PARTITION BY season_year
                              ORDER BY sum(total_points) DESC, sum(wins) DESC, constructor_id) AS n
    FROM mart_driver_constructor_performance GROUP BY season_year, constructor_id
)
SELECT d.season_year, d.id AS champion_id, d.points AS champion_points,
       d.points - (SELECT e.points FROM driver e WHERE e.season_year = d.season_year AND e.n = 2) AS points_margin,
       t.id AS team_champion_id, t.points AS team_points,
       (SELECT count(*) FROM driver e WHERE e.season_year = d.season_year AND e.wins > 0) AS winners,
       coalesce((SELECT sum(p.pit_stop_count) FROM mart_pitstop_impact p
                 WHERE p.season_year = d.season_year), 0)::BIGINT AS pit_stops,
       (SELECT avg(p.total_pit_stop_ms) FROM mart_pitstop_impact p
        WHERE p.season_year = d.season_year) AS avg_pit_time_ms,
       (SELECT max(q.qualify_to_finish_delta) FROM mart_quali_vs_finish q
        WHERE q.season_year = d.season_year) AS best_gain
FROM driver d JOIN team t ON t.season_year = d.season_year AND t.n = 1
WHERE d.n = 1
"""
