"""Championship, career and teammate analytics over the results fact.

Running totals use windows per (season, driver), which hold at most one season's races
of one driver; totals per driver or team are grouped aggregates, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name
from pitwall.operators.dedupe import asc, best_per_key
from pitwall.operators.ranking import rank_within

POINTS = "decimal(8,2)"


def sprint_entries(sprint_results: DataFrame) -> DataFrame:
    """One sprint row per race and driver: the lowest sprint_result_id."""
    return best_per_key(sprint_results, ["race_id", "driver_id"], [asc("sprint_result_id")])


def season_points_with_sprints(fact: DataFrame, sprint_results: DataFrame,
                               races: DataFrame) -> DataFrame:
    """Season points per driver from races and sprints, with both counts.

    Race and sprint rows are stacked and summed in one aggregation, so a driver
    present in only one of them still gets a row, with zeros for the other.
    """
    sprints = sprint_entries(sprint_results).join(
        races.select("race_id", F.col("year").alias("season_year")), "race_id")
    zero = F.lit(0).cast(POINTS)
    stacked = fact.select(
        "season_year", "driver_id", F.lit(1).alias("is_race"), F.lit(0).alias("is_sprint"),
        F.col("points").cast(POINTS).alias("race_points"), zero.alias("sprint_points"),
    ).unionByName(sprints.select(
        "season_year", "driver_id", F.lit(0).alias("is_race"), F.lit(1).alias("is_sprint"),
        zero.alias("race_points"), F.col("points").cast(POINTS).alias("sprint_points"),
    ))
    totals = stacked.groupBy("season_year", "driver_id").agg(
        F.sum("is_race").alias("races"),
        F.sum("is_sprint").alias("sprints"),
        F.sum("race_points").alias("race_points"),
        F.sum("sprint_points").alias("sprint_points"),
    )
    return totals.withColumn("total_points", F.col("race_points") + F.col("sprint_points"))


def standings_reconciliation(standings: DataFrame, fact: DataFrame, sprint_results: DataFrame,
                             races: DataFrame) -> DataFrame:
    """Published standings rows that disagree with points and wins recomputed from
    race and sprint results up to and including that race's round.

    Results and standings are stacked per (season, driver) and ordered by round, with
    results before standings at the same round, so one running sum gives every
    standings row its recomputed totals (an as-of join without a range condition).
    """
    rounds = races.select("race_id", F.col("year").alias("season_year"), "round")
    race_rows = fact.join(rounds.drop("season_year"), "race_id").select(
        "season_year", "driver_id", "round", F.lit(0).alias("kind"),
        F.col("points").cast(POINTS).alias("points"),
        ((F.col("position_order") == 1) & F.col("position").isNotNull()).cast("int").alias("win"),
        F.lit(None).cast("bigint").alias("driver_standing_id"),
        F.lit(None).cast("bigint").alias("race_id"),
        F.lit(None).cast("decimal(6,2)").alias("published_points"),
        F.lit(None).cast("int").alias("published_wins"),
    )
    sprint_rows = sprint_entries(sprint_results).join(rounds, "race_id").select(
        "season_year", "driver_id", "round", F.lit(0).alias("kind"),
        F.col("points").cast(POINTS).alias("points"), F.lit(0).alias("win"),
        F.lit(None).cast("bigint").alias("driver_standing_id"),
        F.lit(None).cast("bigint").alias("race_id"),
        F.lit(None).cast("decimal(6,2)").alias("published_points"),
        F.lit(None).cast("int").alias("published_wins"),
    )
    probe_rows = standings.join(rounds, "race_id").select(
        "season_year", "driver_id", "round", F.lit(1).alias("kind"),
        F.lit(None).cast(POINTS).alias("points"), F.lit(0).alias("win"),
        "driver_standing_id", "race_id",
        F.col("points").alias("published_points"), F.col("wins").alias("published_wins"),
    )
    upto = (Window.partitionBy("season_year", "driver_id").orderBy("round", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = race_rows.unionByName(sprint_rows).unionByName(probe_rows).select(
        "*",
        F.coalesce(F.sum("points").over(upto), F.lit(0).cast("decimal(18,2)")).alias("computed_points"),
        F.coalesce(F.sum("win").over(upto), F.lit(0)).cast("bigint").alias("computed_wins"),
    )
    return running.filter(
        (F.col("kind") == 1)
        & ((F.col("published_points") != F.col("computed_points"))
           | (F.col("published_wins") != F.col("computed_wins")))
    ).select(
        "driver_standing_id", "race_id", "driver_id", "published_points", "computed_points",
        "published_wins", "computed_wins",
    )


def driver_career_summary(fact: DataFrame, qualifying_staged: DataFrame,
                          drivers: DataFrame) -> DataFrame:
    """Career totals per driver of the fact: seasons, starts, wins, podiums, points,
    pole positions. Totals are aggregated first and names attached after."""
    poles = qualifying_staged.select("race_id", "driver_id", "qualifying_position")
    totals = fact.join(poles, ["race_id", "driver_id"], "left").groupBy("driver_id").agg(
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position_order") == 1).alias("wins"),
        F.count_if(F.col("position_order") <= 3).alias("podiums"),
        F.sum("points").alias("total_points"),
        F.count_if(F.col("qualifying_position") == 1).alias("poles"),
    )
    names = drivers.select("driver_id", full_name(F.col("forename"), F.col("surname"))
                           .alias("driver_full_name"))
    return totals.join(names, "driver_id", "left").select(
        "driver_id", "driver_full_name", "first_season", "last_season", "starts", "wins",
        "podiums", "total_points", "poles",
    )


def teammate_head_to_head(fact: DataFrame) -> DataFrame:
    """For each pair of teammates in a season: races both were classified for the team
    and how often each finished ahead.

    Pairs come from an equi-join of the fact with itself on (race_id, constructor_id);
    one team fields a handful of cars in a race, so each race-team gives few pairs.
    """
    cars = fact.select("season_year", "race_id", "constructor_id", "driver_id", "position_order")
    a = cars.alias("a")
    b = cars.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"),
                    F.col("position_order").alias("order_b")).alias("b")
    pairs = a.join(b, ["race_id", "constructor_id"]).filter(F.col("driver_id") < F.col("driver_b"))
    return pairs.groupBy("season_year", "constructor_id", F.col("driver_id").alias("driver_a"),
                         "driver_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("position_order") < F.col("order_b")).alias("a_ahead"),
    ).withColumn("b_ahead", F.col("meetings") - F.col("a_ahead")).select(
        "season_year", "constructor_id", "driver_a", "driver_b", "meetings", "a_ahead", "b_ahead",
    )


# Independent SQL (DuckDB) over the raw tables registered as views under their names.
def _fact_sql() -> str:
    from pitwall.plans.models import BASE_TABLES_SQL

    return BASE_TABLES_SQL


_SPRINTS_SQL = """,
sprints AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id
                                                ORDER BY sprint_result_id) AS rk
                   FROM sprint_results) WHERE rk = 1
)"""

SEASON_POINTS_WITH_SPRINTS_SQL = f"""WITH {_fact_sql()}{_SPRINTS_SQL},
rows AS (
    SELECT season_year, driver_id, 1 AS is_race, 0 AS is_sprint, points AS rp,
           CAST(0 AS DECIMAL(8,2)) AS sp FROM fact
    UNION ALL
    SELECT r.year, s.driver_id, 0, 1, CAST(0 AS DECIMAL(8,2)), CAST(s.points AS DECIMAL(8,2))
    FROM sprints s JOIN races r ON r.race_id = s.race_id
)
SELECT season_year, driver_id, CAST(sum(is_race) AS BIGINT) AS races,
       CAST(sum(is_sprint) AS BIGINT) AS sprints,
       CAST(sum(rp) AS DECIMAL(18,2)) AS race_points, CAST(sum(sp) AS DECIMAL(18,2)) AS sprint_points,
       CAST(sum(rp) + sum(sp) AS DECIMAL(19,2)) AS total_points
FROM rows GROUP BY season_year, driver_id
"""

STANDINGS_RECONCILIATION_SQL = f"""WITH {_fact_sql()}{_SPRINTS_SQL},
standings AS (SELECT DISTINCT * FROM driver_standings),
entries AS (
    SELECT ra.year AS season_year, f.driver_id, ra.round, f.points,
           CASE WHEN f.position_order = 1 AND f.position IS NOT NULL THEN 1 ELSE 0 END AS win
    FROM fact f JOIN races ra ON ra.race_id = f.race_id
    UNION ALL
    SELECT ra.year, s.driver_id, ra.round, CAST(s.points AS DECIMAL(8,2)), 0
    FROM sprints s JOIN races ra ON ra.race_id = s.race_id
),
computed AS (
    SELECT s.driver_standing_id, s.race_id, s.driver_id, s.points AS published_points,
           CAST(coalesce((SELECT sum(e.points) FROM entries e
                          WHERE e.season_year = ra.year AND e.driver_id = s.driver_id
                            AND e.round <= ra.round), 0) AS DECIMAL(18,2)) AS computed_points,
           s.wins AS published_wins,
           CAST(coalesce((SELECT sum(e.win) FROM entries e
                          WHERE e.season_year = ra.year AND e.driver_id = s.driver_id
                            AND e.round <= ra.round), 0) AS BIGINT) AS computed_wins
    FROM standings s JOIN races ra ON ra.race_id = s.race_id
)
SELECT * FROM computed
WHERE published_points <> computed_points OR published_wins <> computed_wins
"""

DRIVER_CAREER_SUMMARY_SQL = f"""WITH {_fact_sql()}
SELECT f.driver_id, any_value(d.driver_full_name) AS driver_full_name,
       min(f.season_year) AS first_season, max(f.season_year) AS last_season,
       count(*) AS starts, count(*) FILTER (WHERE f.position_order = 1) AS wins,
       count(*) FILTER (WHERE f.position_order <= 3) AS podiums,
       CAST(sum(f.points) AS DECIMAL(18,2)) AS total_points,
       count(*) FILTER (WHERE q.qualifying_position = 1) AS poles
FROM fact f
LEFT JOIN stg_qualifying q ON q.race_id = f.race_id AND q.driver_id = f.driver_id
LEFT JOIN dim_driver d ON d.driver_id = f.driver_id
GROUP BY f.driver_id
"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""WITH {_fact_sql()}
SELECT a.season_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS meetings,
       count(*) FILTER (WHERE a.position_order < b.position_order) AS a_ahead,
       count(*) - count(*) FILTER (WHERE a.position_order < b.position_order) AS b_ahead
FROM fact a JOIN fact b
  ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY a.season_year, a.constructor_id, a.driver_id, b.driver_id
"""


def sprint_vs_race_form(season_points: DataFrame) -> DataFrame:
    """Points per race against points per sprint for each driver and season, from
    ``season_points_with_sprints``; a rate is null without entries of its kind."""
    return season_points.select(
        "season_year", "driver_id", "races", "sprints",
        F.when(F.col("races") > 0, F.col("race_points") / F.col("races")).cast("double")
        .alias("points_per_race"),
        F.when(F.col("sprints") > 0, F.col("sprint_points") / F.col("sprints")).cast("double")
        .alias("points_per_sprint"),
    )


SPRINT_VS_RACE_FORM_SQL = f"""
WITH season AS ({SEASON_POINTS_WITH_SPRINTS_SQL})
SELECT season_year, driver_id, races, sprints,
       CASE WHEN races > 0 THEN CAST(race_points AS DOUBLE) / races END AS points_per_race,
       CASE WHEN sprints > 0 THEN CAST(sprint_points AS DOUBLE) / sprints END AS points_per_sprint
FROM season
"""


def constructor_standings_reconciliation(published: DataFrame, fact: DataFrame, sprints: DataFrame,
                                         races: DataFrame) -> DataFrame:
    """Published team standings whose points or wins differ from race and sprint results.

    ``published`` has one row per standings id. Points count for the team named in
    the result row; a sprint win is no win.
    """
    won = (F.col("position_order") == 1) & F.col("position").isNotNull()
    scored = fact.select("race_id", "constructor_id", "points", F.when(won, 1).otherwise(0).alias("wins"))
    scored = scored.unionByName(sprint_entries(sprints).select("race_id", "constructor_id", "points", F.lit(0).alias("wins")))
    rounds = races.select("race_id", F.col("year").alias("season"), "round")
    per_round = scored.join(rounds, "race_id").groupBy("season", "constructor_id", "round").agg(
        F.sum("points").alias("points"), F.sum("wins").alias("wins"))
    shown = published.join(rounds, "race_id").select(
        "season", "constructor_id", "round", "constructor_standing_id", "race_id",
        F.col("points").alias("published_points"), F.col("wins").alias("published_wins"))
    # A team has one row per round of a season on either side: a short running total.
    upto = Window.partitionBy("season", "constructor_id").orderBy("round")
    totals = shown.unionByName(per_round, allowMissingColumns=True).withColumns({
        "computed_points": F.coalesce(F.sum("points").over(upto), F.lit(0)).cast("decimal(18,2)"),
        "computed_wins": F.coalesce(F.sum("wins").over(upto), F.lit(0)).cast("bigint")})
    return totals.filter(
        F.col("constructor_standing_id").isNotNull()
        & ((F.col("published_points") != F.col("computed_points"))
           | (F.col("published_wins") != F.col("computed_wins")))
    ).select("constructor_standing_id", "race_id", "constructor_id", "published_points",
             "computed_points", "published_wins", "computed_wins")


CONSTRUCTOR_STANDINGS_RECONCILIATION_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM results),
entry AS (
    SELECT * FROM (SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY n) = 1)
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id
                               ORDER BY position_order NULLS LAST, points DESC, result_id) = 1
), sprint AS (
    SELECT * FROM sprint_results
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY sprint_result_id) = 1
), scored AS (
    SELECT race_id, constructor_id, points, position_order = 1 AND position IS NOT NULL AS won FROM entry
    UNION ALL SELECT race_id, constructor_id, points, false FROM sprint
), counted AS (
    SELECT s.constructor_standing_id, s.race_id, s.constructor_id, s.points AS published_points,
           coalesce(sum(p.points), 0)::DECIMAL(18,2) AS computed_points, s.wins AS published_wins,
           count(*) FILTER (WHERE p.won) AS computed_wins
    FROM (SELECT DISTINCT * FROM constructor_standings) s JOIN races r ON r.race_id = s.race_id
    LEFT JOIN (SELECT q.year, q.round, c.* FROM scored c JOIN races q ON q.race_id = c.race_id) p
      ON p.year = r.year AND p.round <= r.round AND p.constructor_id = s.constructor_id
    GROUP BY ALL
)
SELECT * FROM counted WHERE published_points <> computed_points OR published_wins <> computed_wins
"""


def retirement_causes(fact: DataFrame, status: DataFrame) -> DataFrame:
    """What stopped each team's cars per season, with the share of the team's entries.

    A car finished if its status is "Finished" or starts with "+" (laps behind)."""
    texts = status.select("status_id", F.col("status").alias("cause"))
    entries = fact.join(texts, "status_id", "left").groupBy("season_year", "constructor_id", "cause").agg(
        F.count(F.lit(1)).alias("cars"))
    team = Window.partitionBy("season_year", "constructor_id")
    shares = entries.withColumn("entry_share", F.col("cars") / F.sum("cars").over(team))
    return shares.filter((F.col("cause") != "Finished") & ~F.col("cause").startswith("+"))


RETIREMENT_CAUSES_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM results),
entry AS (
    SELECT * FROM (SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY n) = 1)
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id
                               ORDER BY position_order NULLS LAST, points DESC, result_id) = 1
), teams AS (
    SELECT r.year AS season_year, e.constructor_id, s.status AS cause
    FROM entry e JOIN races r USING (race_id) LEFT JOIN race_status s USING (status_id)
)
SELECT t.season_year, t.constructor_id, t.cause, count(*) AS cars, count(*) / any_value(a.n)::DOUBLE AS entry_share
FROM teams t JOIN (SELECT season_year, constructor_id, count(*) AS n FROM teams GROUP BY ALL) a
  ON a.season_year = t.season_year AND a.constructor_id = t.constructor_id
WHERE t.cause <> 'Finished' AND t.cause NOT LIKE '+%'
GROUP BY t.season_year, t.constructor_id, t.cause
"""


#: Points for places 1 to 10 since 2010.
POINTS_SCALE = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def rescored_championships(fact: DataFrame, scale: tuple[int, ...] = POINTS_SCALE) -> DataFrame:
    """Every season's drivers by actual points and by one points scale, to compare
    champions across eras.

    Places beyond the scale and unclassified cars score nothing; no results are dropped,
    and sprints and fastest laps do not count. Drivers equal in points and wins share a
    rank.
    """
    by_place = F.array(*[F.lit(p).cast("bigint") for p in scale])
    scored = F.coalesce(F.get(by_place, (F.col("position") - 1).cast("int")), F.lit(0))
    totals = fact.groupBy("season_year", "driver_id").agg(
        F.sum("points").cast("decimal(18,2)").alias("actual_points"),
        F.sum(scored).alias("rescored_points"),
        F.count_if(F.col("position_order") == 1).alias("wins"),
    )
    for kind in ("actual", "rescored"):
        keys = [f"{kind}_points", "wins"]
        totals = rank_within(totals, ["season_year"], [F.col(k).desc() for k in keys], f"{kind}_rank",
                             ties=keys, spread=["driver_id"])
    return totals


RESCORED_CHAMPIONSHIPS_SQL = f"""WITH {_fact_sql()},
totals AS (
    SELECT season_year, driver_id, CAST(sum(points) AS DECIMAL(18,2)) AS actual_points,
           CAST(sum(CASE position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12
                    WHEN 5 THEN 10 WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2
                    WHEN 10 THEN 1 ELSE 0 END) AS BIGINT) AS rescored_points,
           count(*) FILTER (WHERE position_order = 1) AS wins
    FROM fact GROUP BY season_year, driver_id
)
SELECT *, rank() OVER (PARTITION BY season_year ORDER BY actual_points DESC, wins DESC) AS actual_rank,
       rank() OVER (PARTITION BY season_year ORDER BY rescored_points DESC, wins DESC) AS rescored_rank
FROM totals
"""

# Spark SQL over the models and the base tables as delivered.
DRIVER_SEASON_PROFILE = """
WITH season AS (
    SELECT season_year, driver_id, sum(total_points) AS race_points, sum(wins) AS wins
    FROM mart_driver_constructor_performance GROUP BY season_year, driver_id
), sprint AS (
    SELECT year AS season_year, driver_id, sum(points) AS sprint_points
    FROM (SELECT race_id, driver_id, min_by(points, sprint_result_id) AS points
          FROM sprint_results GROUP BY race_id, driver_id) JOIN races USING (race_id)
    GROUP BY year, driver_id
), led AS (
    SELECT year AS season_year, driver_id, count(*) AS laps_led
    FROM (SELECT DISTINCT race_id, driver_id, lap FROM lap_times WHERE position = 1 AND lap IS NOT NULL)
    JOIN races USING (race_id)
    GROUP BY year, driver_id
), stopped AS (
    SELECT season_year, driver_id, count(*) AS unfinished
    FROM fact_race_results JOIN status USING (status_id)
    WHERE status.status <> 'Finished' AND status.status NOT LIKE '+%'
    GROUP BY season_year, driver_id
), published AS (
    SELECT year AS season_year, driver_id,
           max_by(position, struct(round, race_id, driver_standing_id)) AS last_position
    FROM driver_standings JOIN races USING (race_id)
    GROUP BY year, driver_id
)
SELECT season_year, driver_id, race_points, wins,
       CAST(coalesce(sprint_points, 0) AS DECIMAL(18,2)) AS sprint_points,
       coalesce(laps_led, 0) AS laps_led, coalesce(unfinished, 0) AS unfinished, last_position
FROM season
LEFT JOIN sprint USING (season_year, driver_id)
LEFT JOIN led USING (season_year, driver_id)
LEFT JOIN stopped USING (season_year, driver_id)
LEFT JOIN published USING (season_year, driver_id)
"""

DRIVER_SEASON_PROFILE_SQL = f"""WITH {_fact_sql()}
SELECT m.season_year, m.driver_id, sum(m.total_points) AS race_points, sum(m.wins)::BIGINT AS wins,
       coalesce((SELECT sum(s.points) FROM (SELECT * FROM sprint_results QUALIFY row_number() OVER
                   (PARTITION BY race_id, driver_id ORDER BY sprint_result_id) = 1) s JOIN races r USING (race_id)
                 WHERE r.year = m.season_year AND s.driver_id = m.driver_id), 0) AS sprint_points,
       (SELECT count(DISTINCT (l.race_id, l.lap)) FROM lap_times l JOIN races r USING (race_id)
        WHERE l.position = 1 AND l.lap IS NOT NULL AND r.year = m.season_year AND l.driver_id = m.driver_id) AS laps_led,
       (SELECT count(*) FROM fact f JOIN race_status s USING (status_id)
        WHERE NOT (s.status = 'Finished' OR s.status LIKE '+%')
          AND f.season_year = m.season_year AND f.driver_id = m.driver_id) AS unfinished,
       any_value(p.position) AS last_position
FROM mart_driver_constructor_performance m
LEFT JOIN (SELECT r.year, d.driver_id, d.position FROM driver_standings d JOIN races r USING (race_id)
           QUALIFY row_number() OVER (PARTITION BY r.year, d.driver_id
               ORDER BY r.round DESC, r.race_id DESC, d.driver_standing_id DESC) = 1) p
  ON p.year = m.season_year AND p.driver_id = m.driver_id
GROUP BY m.season_year, m.driver_id
"""
