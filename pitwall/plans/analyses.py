"""Standalone analyses over the base tables.

Unlike the marts these read the base tables reduced only by primary key, so a race and
driver entered twice multiplies rows, as the questions are posed over raw entries.

- ``season_overperformers``: each season's top ten ranks of places gained from
  qualifying to finish.
- ``pit_strategy_join``: each qualified result with its pit-stop totals and gain from
  qualifying; the benchmark query of the project.
- ``pit_strategy_impact``: the same rows with names, a pit-time quartile and a gain
  rank within the season.
- ``constructor_circuit_consistency``: the five best team performances per season and
  circuit by mean finish, with the spread between the team's cars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.pits import pit_totals
from pitwall.operators.ranking import ntile_within, rank_by_keys, top_ranks

# Stand-in total for an entry without pit time: it sorts after every real total.
NO_PIT_TIME_MS = 999999999


def season_overperformers(results: DataFrame, races: DataFrame, drivers: DataFrame,
                          qualifying: DataFrame, top: int = 10) -> DataFrame:
    """Each season's ``top`` dense ranks of places gained from qualifying to finish.

    Ranked by gain, then points, both descending; ties share a rank, so a season can
    return more than ``top`` rows.
    """
    rows = (
        results.filter(F.col("position_order").isNotNull())
        .join(races.select("race_id", F.col("year").alias("season_year"),
                           F.col("name").alias("race_name")), "race_id")
        .join(drivers.select("driver_id", "forename", "surname"), "driver_id")
        .join(qualifying.filter(F.col("position").isNotNull())
              .select("race_id", "driver_id", F.col("position").alias("qualifying_position")),
              ["race_id", "driver_id"])
        .select(
            "season_year", "race_id", "race_name", "driver_id", "forename", "surname",
            "qualifying_position",
            F.col("position_order").alias("finish_position"),
            (F.col("qualifying_position") - F.col("position_order")).alias("overperformance_delta"),
            "points",
        )
    )
    ranked = top_ranks(
        rows, ["season_year"],
        [F.col("overperformance_delta").desc_nulls_first(), F.col("points").desc_nulls_first()],
        "season_rank", top, "dense_rank",
    )
    return ranked.orderBy(
        F.col("season_year").desc(), F.col("season_rank").asc(),
        F.col("overperformance_delta").desc(),
    )


def _pit_strategy_rows(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                       pit_stops: DataFrame) -> DataFrame:
    """Qualified results with pit totals, keeping the ids and grid for later use.

    The pit aggregate runs before the join; results, qualifying and the aggregate all
    meet on (race_id, driver_id), so they share one partitioning.
    """
    totals = pit_totals(pit_stops)
    quali = qualifying.filter(F.col("position").isNotNull()).select(
        "race_id", "driver_id", "qualify_id", F.col("position").alias("qualifying_position")
    )
    return (
        results.select("result_id", "race_id", "driver_id", "constructor_id", "grid",
                       "position_order", "points")
        .join(quali, ["race_id", "driver_id"], "inner")
        .join(totals, ["race_id", "driver_id"], "left")
        .join(races.select("race_id", F.col("year").alias("season_year")), "race_id", "inner")
        .select(
            "season_year", "race_id", "driver_id", "constructor_id", "qualifying_position",
            F.col("position_order").alias("finish_position"),
            (F.col("qualifying_position") - F.col("position_order")).alias("adjusted_finish_gain"),
            "points",
            F.coalesce(F.col("pit_stop_count"), F.lit(0)).alias("pit_stop_count"),
            "avg_pit_stop_ms", "total_pit_stop_ms", "grid", "result_id", "qualify_id",
        )
    )


PIT_STRATEGY_COLUMNS = (
    "season_year", "race_id", "driver_id", "constructor_id", "qualifying_position",
    "finish_position", "adjusted_finish_gain", "points", "pit_stop_count",
    "avg_pit_stop_ms", "total_pit_stop_ms",
)


def pit_strategy_join(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                      pit_stops: DataFrame) -> DataFrame:
    """Each qualified result with its pit-stop count, mean and total stop time and its
    places gained from qualifying to finish.

    Results of unknown races and results without a qualifying place drop out; an
    entry without stops has count 0 and null mean and total. ``pit_stops`` must hold
    one row per (race_id, driver_id, stop).
    """
    return _pit_strategy_rows(results, races, qualifying, pit_stops).select(*PIT_STRATEGY_COLUMNS)


def pit_strategy_impact(results: DataFrame, races: DataFrame, drivers: DataFrame,
                        constructors: DataFrame, qualifying: DataFrame,
                        pit_stops: DataFrame) -> DataFrame:
    """Qualified results with names, pit totals, pit-time quartile and gain rank.

    The quartile cuts each season's rows, ordered by total pit time with no time
    sorting last, into four buckets of sizes differing by at most one. The gain rank
    orders by places gained, then points, both descending.
    """
    # Rows without a known driver or team drop out before they could take a place. Names are
    # attached after ranking, so what is ranked and stored holds numbers only.
    drivers = drivers.select("driver_id", "forename", "surname")
    teams = constructors.select("constructor_id", F.col("name").alias("constructor_name"))
    rows = (_pit_strategy_rows(results, races, qualifying, pit_stops)
            .join(drivers.select("driver_id"), "driver_id", "left_semi")
            .join(teams.select("constructor_id"), "constructor_id", "left_semi"))
    rows = ntile_within(
        rows, ["season_year"],
        [F.coalesce(F.col("total_pit_stop_ms"), F.lit(NO_PIT_TIME_MS)).asc(),
         F.col("race_id").asc(), F.col("driver_id").asc(), F.col("result_id").asc(),
         F.col("qualify_id").asc()],
        4, "pit_time_quartile",
    )
    rows = rank_by_keys(
        rows, ["season_year"],
        [F.col("adjusted_finish_gain").desc_nulls_first(), F.col("points").desc_nulls_first()],
        "finish_gain_rank", keys=["adjusted_finish_gain", "points"],
    )
    rows = (rows.join(races.select("race_id", F.col("name").alias("race_name")), "race_id")
            .join(drivers, "driver_id").join(teams, "constructor_id"))
    return rows.select(
        "season_year", "race_id", "race_name", "driver_id", "forename", "surname",
        "constructor_id", "constructor_name", "qualifying_position", "grid",
        "finish_position", "adjusted_finish_gain", "points", "pit_stop_count",
        "avg_pit_stop_ms", "total_pit_stop_ms", "pit_time_quartile", "finish_gain_rank",
    ).orderBy(F.col("season_year").desc(), F.col("finish_gain_rank").asc(),
              F.col("adjusted_finish_gain").desc())


def constructor_circuit_consistency(results: DataFrame, races: DataFrame, circuits: DataFrame,
                                    constructors: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` ranks of team performances per season and circuit.

    Finishes are grouped per race and team, so the spread is between one team's cars
    in one race, and a team can appear twice for a season and circuit that hosted two
    races. Ranked by mean finish ascending, then points descending, ties kept.
    """
    grouped = (
        results.filter(F.col("position_order").isNotNull())
        .join(races.select("race_id", F.col("year").alias("season_year"), "circuit_id"), "race_id")
        .join(circuits.select("circuit_id", F.col("name").alias("circuit_name")), "circuit_id")
        .join(constructors.select("constructor_id", F.col("name").alias("constructor_name")),
              "constructor_id")
        .groupBy("season_year", "race_id", "circuit_id", "circuit_name", "constructor_id",
                 "constructor_name")
        .agg(
            F.avg("position_order").alias("avg_finish_position"),
            F.sum("points").alias("total_points"),
            F.count_if(F.col("position_order") == 1).alias("wins"),
            F.stddev_samp("position_order").alias("finish_position_stddev"),
        )
    )
    ranked = top_ranks(
        grouped, ["season_year", "circuit_id"],
        [F.col("avg_finish_position").asc_nulls_last(), F.col("total_points").desc_nulls_first()],
        "constructor_rank_at_circuit", top,
    )
    return ranked.select(
        "season_year", "circuit_id", "circuit_name", "constructor_id", "constructor_name",
        "avg_finish_position", "total_points", "wins", "finish_position_stddev",
        "constructor_rank_at_circuit",
    ).orderBy(F.col("season_year").desc(), F.col("circuit_name").asc(),
              F.col("constructor_rank_at_circuit").asc())


# Independent SQL (DuckDB) over the raw tables registered as views under their names,
# used by the tests to check the analyses.
_ANALYSIS_BASE_SQL = """
results_first AS (
    SELECT * EXCLUDE (file_row, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY file_row) AS rn
        FROM (SELECT *, row_number() OVER () AS file_row FROM results))
    WHERE rn = 1
),
qualifying_one AS (SELECT DISTINCT * FROM qualifying),
pit_agg AS (
    SELECT race_id, driver_id, count(*) AS pit_stop_count, avg(milliseconds) AS avg_pit_stop_ms,
           CAST(sum(milliseconds) AS BIGINT) AS total_pit_stop_ms
    FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY race_id, driver_id
),
pit_rows AS (
    SELECT ra.year AS season_year, r.race_id, r.driver_id, r.constructor_id,
           q.position AS qualifying_position, r.position_order AS finish_position,
           q.position - r.position_order AS adjusted_finish_gain, r.points,
           coalesce(p.pit_stop_count, 0) AS pit_stop_count, p.avg_pit_stop_ms,
           p.total_pit_stop_ms, r.grid, r.result_id, q.qualify_id
    FROM results_first r
    JOIN races ra ON ra.race_id = r.race_id
    JOIN qualifying_one q ON q.race_id = r.race_id AND q.driver_id = r.driver_id
    LEFT JOIN pit_agg p ON p.race_id = r.race_id AND p.driver_id = r.driver_id
    WHERE q.position IS NOT NULL
)
"""

SEASON_OVERPERFORMERS_SQL = f"""
WITH {_ANALYSIS_BASE_SQL},
ranked AS (
    SELECT ra.year AS season_year, r.race_id, ra.name AS race_name, r.driver_id, d.forename,
           d.surname, q.position AS qualifying_position, r.position_order AS finish_position,
           q.position - r.position_order AS overperformance_delta, r.points,
           CAST(dense_rank() OVER (PARTITION BY ra.year
               ORDER BY q.position - r.position_order DESC, r.points DESC) AS INTEGER) AS season_rank
    FROM results_first r
    JOIN races ra ON ra.race_id = r.race_id
    JOIN drivers d ON d.driver_id = r.driver_id
    JOIN qualifying_one q ON q.race_id = r.race_id AND q.driver_id = r.driver_id
    WHERE q.position IS NOT NULL AND r.position_order IS NOT NULL
)
SELECT * FROM ranked WHERE season_rank <= 10
ORDER BY season_year DESC, season_rank, overperformance_delta DESC
"""

PIT_STRATEGY_JOIN_SQL = f"""
WITH {_ANALYSIS_BASE_SQL}
SELECT season_year, race_id, driver_id, constructor_id, qualifying_position, finish_position,
       adjusted_finish_gain, points, pit_stop_count, avg_pit_stop_ms, total_pit_stop_ms
FROM pit_rows
"""

PIT_STRATEGY_IMPACT_SQL = f"""
WITH {_ANALYSIS_BASE_SQL}
SELECT p.season_year, p.race_id, ra.name AS race_name, p.driver_id, d.forename, d.surname,
       p.constructor_id, c.name AS constructor_name, p.qualifying_position, p.grid,
       p.finish_position, p.adjusted_finish_gain, p.points, p.pit_stop_count,
       p.avg_pit_stop_ms, p.total_pit_stop_ms,
       CAST(ntile(4) OVER (PARTITION BY p.season_year
           ORDER BY coalesce(p.total_pit_stop_ms, 999999999), p.race_id, p.driver_id,
                    p.result_id, p.qualify_id) AS INTEGER) AS pit_time_quartile,
       CAST(rank() OVER (PARTITION BY p.season_year
           ORDER BY p.adjusted_finish_gain DESC, p.points DESC) AS INTEGER) AS finish_gain_rank
FROM pit_rows p
JOIN races ra ON ra.race_id = p.race_id
JOIN drivers d ON d.driver_id = p.driver_id
JOIN constructors c ON c.constructor_id = p.constructor_id
ORDER BY p.season_year DESC, finish_gain_rank, p.adjusted_finish_gain DESC
"""

CONSTRUCTOR_CIRCUIT_CONSISTENCY_SQL = f"""
WITH {_ANALYSIS_BASE_SQL},
grouped AS (
    SELECT ra.year AS season_year, r.race_id, ra.circuit_id, ci.name AS circuit_name,
           r.constructor_id, c.name AS constructor_name,
           avg(r.position_order) AS avg_finish_position,
           CAST(sum(r.points) AS DECIMAL(15,2)) AS total_points,
           count(*) FILTER (WHERE r.position_order = 1) AS wins,
           stddev_samp(r.position_order) AS finish_position_stddev
    FROM results_first r
    JOIN races ra ON ra.race_id = r.race_id
    JOIN circuits ci ON ci.circuit_id = ra.circuit_id
    JOIN constructors c ON c.constructor_id = r.constructor_id
    WHERE r.position_order IS NOT NULL
    GROUP BY ra.year, r.race_id, ra.circuit_id, ci.name, r.constructor_id, c.name
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY season_year, circuit_id
                   ORDER BY avg_finish_position, total_points DESC) AS INTEGER)
                   AS constructor_rank_at_circuit
    FROM grouped
)
SELECT season_year, circuit_id, circuit_name, constructor_id, constructor_name,
       avg_finish_position, total_points, wins, finish_position_stddev,
       constructor_rank_at_circuit
FROM ranked WHERE constructor_rank_at_circuit <= 5
ORDER BY season_year DESC, circuit_name, constructor_rank_at_circuit
"""
