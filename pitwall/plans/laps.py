"""Analytics over lap timing: stints, running order, gaps and lap records.

Per-car windows are partitioned by (race_id, driver_id) and per-lap windows by
(race_id, lap); such a partition holds at most one race's laps, however large the
table grows. Lap rows are hash-partitioned once on race_id, which satisfies the lap
dedupe, the per-car windows and the per-lap windows alike, so each job shuffles the
lap data once. Aggregations that can meet a hot key (a circuit, a long-career
driver) are plain grouped aggregates, which Spark combines map-side before the
shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_time_ms
from pitwall.operators.ranking import window_rank

_CAR = ["race_id", "driver_id"]

#: About so many laps go to one task, which sorts and aggregates them in memory.
TASK_LAPS = 500_000


def lap_tasks(lap_times: DataFrame) -> int:
    """Number of tasks for lap rows: it grows with them, so that the memory of one task does not.

    Tables joined to the laps are partitioned by race into as many parts; with the session's
    own number the laps would be shuffled again into fewer and larger ones.
    """
    return max(1, math.ceil(lap_times.count() / TASK_LAPS))


def timed_laps(lap_times: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (race_id, driver_id, lap) for laps with a number, partitioned by
    race into ``tasks`` parts (:func:`lap_tasks` if not given).

    Repeated laps keep the smallest non-null milliseconds and the smallest position.
    """
    return (
        lap_times.filter(F.col("lap").isNotNull())
        .repartition(tasks or lap_tasks(lap_times), "race_id")
        .groupBy("race_id", "driver_id", "lap")
        .agg(F.min("milliseconds").alias("milliseconds"), F.min("position").alias("position"))
    )


def laps_with_stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Timed laps with their stint: 1 + the number of distinct stop laps before them."""
    tasks = lap_tasks(lap_times)
    laps = timed_laps(lap_times, tasks)
    # The stop laps of one car in one race: a handful of values per car.
    stops = (pit_stops.repartition(tasks, "race_id").groupBy(*_CAR)
             .agg(F.array_sort(F.collect_set("lap")).alias("stop_laps")))
    return laps.join(stops, _CAR, "left").withColumn(
        "stint",
        (F.lit(1) + F.coalesce(F.size(F.filter("stop_laps", lambda s: s < F.col("lap"))), F.lit(0)))
        .cast("int"),
    ).drop("stop_laps")


def stint_pace_trend(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Least-squares slope of lap time against lap number for every stint, in
    milliseconds per lap, as a measure of how pace fades over a stint.

    The slope follows from plain sums (laps, sum of laps, of times, of their products
    and of squared laps), so it is one grouped aggregate, combined map-side. Stints
    with fewer than two timed laps have a null slope.
    """
    timed = laps_with_stints(lap_times, pit_stops).filter(F.col("milliseconds").isNotNull())
    x, y = F.col("lap").cast("double"), F.col("milliseconds").cast("double")
    sums = timed.groupBy("race_id", "driver_id", "stint").agg(
        F.count(F.lit(1)).alias("laps"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
    )
    denominator = F.col("laps") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (F.col("laps") * F.col("sxy") - F.col("sx") * F.col("sy")) / denominator
    return sums.select(
        "race_id", "driver_id", "stint", "first_lap", "last_lap", "laps",
        F.when(denominator != 0, slope).alias("ms_per_lap"),
    )


def stint_summary(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Each car's race split into stints between pit stops, with lap count and pace.

    A lap belongs to stint 1 + the number of distinct stop laps before it, so the lap
    of a stop ends its stint. Stints without timed laps are absent.
    """
    with_stint = laps_with_stints(lap_times, pit_stops)
    return with_stint.groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("avg_lap_ms"),
        F.min("milliseconds").alias("best_lap_ms"),
    )


def position_changes(lap_times: DataFrame) -> DataFrame:
    """Places won and lost lap by lap per car, from the running order.

    A change counts only between consecutive lap numbers; a gap breaks the chain.
    """
    laps = timed_laps(lap_times)
    w = Window.partitionBy(*_CAR).orderBy("lap")
    step = laps.withColumn(
        "change",
        F.when(F.lag("lap").over(w) == F.col("lap") - 1,
               F.lag("position").over(w) - F.col("position")),
    )
    return step.groupBy(*_CAR).agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.min_by("position", "lap").alias("start_position"),
        F.max_by("position", "lap").alias("end_position"),
        F.coalesce(F.sum(F.when(F.col("change") > 0, F.col("change"))), F.lit(0)).cast("bigint")
        .alias("places_won"),
        F.coalesce(F.sum(F.when(F.col("change") < 0, -F.col("change"))), F.lit(0)).cast("bigint")
        .alias("places_lost"),
    ).select(
        "race_id", "driver_id", "first_lap", "last_lap", "start_position", "end_position",
        (F.col("start_position") - F.col("end_position")).alias("net_gain"),
        "places_won", "places_lost",
    )


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Elapsed race time and gap to the leader for every car at the end of every lap.

    Elapsed time is null from the first lap without a time onwards; the leader is the
    car with the least elapsed time at that lap number.
    """
    laps = timed_laps(lap_times)
    upto = Window.partitionBy(*_CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    elapsed = laps.withColumn(
        "elapsed_ms",
        F.when(F.sum(F.col("milliseconds").isNull().cast("int")).over(upto) == 0,
               F.sum("milliseconds").over(upto)),
    )
    same_lap = Window.partitionBy("race_id", "lap")
    return elapsed.withColumn("leader_elapsed_ms", F.min("elapsed_ms").over(same_lap)).select(
        "race_id", "driver_id", "lap", "elapsed_ms", "leader_elapsed_ms",
        (F.col("elapsed_ms") - F.col("leader_elapsed_ms")).alias("gap_ms"),
    )


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest timed race lap per circuit, with the holder and how many laps were timed.

    Among equal times the earliest race (date, then id) holds the record, then the
    lowest lap, then the lowest driver id. Repeated rows count in ``laps_timed``.
    """
    rows = lap_times.filter(F.col("lap").isNotNull() & F.col("milliseconds").isNotNull()).join(
        races.select("race_id", "circuit_id", F.col("year").alias("season_year"), "date"), "race_id"
    )
    best = rows.groupBy("circuit_id").agg(
        F.min(F.struct("milliseconds", "date", "race_id", "lap", "driver_id", "season_year"))
        .alias("rec"),
        F.count(F.lit(1)).alias("laps_timed"),
    )
    return best.select(
        "circuit_id",
        F.col("rec.milliseconds").alias("record_ms"),
        F.col("rec.race_id").alias("race_id"),
        F.col("rec.season_year").alias("season_year"),
        F.col("rec.driver_id").alias("driver_id"),
        F.col("rec.lap").alias("lap"),
        "laps_timed",
    )


def fastest_lap_reconciliation(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Each result's reported fastest lap against lap timing, flagging disagreements.

    ``agrees`` is true only when both the time (``M:SS.mmm`` read as milliseconds) and
    the lap number match the fastest timed lap of that race and driver (its lowest lap
    number among equal times); a missing side never agrees.
    """
    timing = (
        lap_times.filter(F.col("lap").isNotNull() & F.col("milliseconds").isNotNull())
        .groupBy(*_CAR)
        .agg(F.min(F.struct("milliseconds", "lap")).alias("best"))
        .select(*_CAR, F.col("best.lap").alias("timing_lap"),
                F.col("best.milliseconds").alias("timing_ms"))
    )
    reported = results.filter(F.col("fastest_lap_time").isNotNull()).select(
        "result_id", "race_id", "driver_id",
        F.col("fastest_lap").alias("reported_lap"),
        lap_time_ms(F.col("fastest_lap_time")).alias("reported_ms"),
    )
    joined = reported.join(timing, _CAR, "left")
    agrees = F.coalesce(
        (F.col("reported_ms") == F.col("timing_ms")) & (F.col("reported_lap") == F.col("timing_lap")),
        F.lit(False),
    )
    return joined.select(
        "result_id", "race_id", "driver_id", "reported_lap", "reported_ms", "timing_lap",
        "timing_ms", agrees.alias("agrees"),
    )


# Independent SQL (DuckDB) over the raw tables registered as views under their names.
_TIMED_LAPS_SQL = """
timed AS (
    SELECT race_id, driver_id, lap, min(milliseconds) AS ms, min(position) AS pos
    FROM lap_times WHERE lap IS NOT NULL GROUP BY race_id, driver_id, lap
)"""

STINT_SUMMARY_SQL = f"""
WITH {_TIMED_LAPS_SQL},
stop_laps AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops),
staged AS (
    SELECT t.*, 1 + (SELECT count(*) FROM stop_laps s
                     WHERE s.race_id = t.race_id AND s.driver_id = t.driver_id
                       AND s.lap < t.lap) AS stint
    FROM timed t
)
SELECT race_id, driver_id, CAST(stint AS INTEGER) AS stint, min(lap) AS first_lap,
       max(lap) AS last_lap, count(*) AS laps, avg(ms) AS avg_lap_ms, min(ms) AS best_lap_ms
FROM staged GROUP BY race_id, driver_id, stint
"""

POSITION_CHANGES_SQL = f"""
WITH {_TIMED_LAPS_SQL},
steps AS (
    SELECT t.race_id, t.driver_id, t.lap, t.pos, p.pos - t.pos AS change
    FROM timed t LEFT JOIN timed p
      ON p.race_id = t.race_id AND p.driver_id = t.driver_id AND p.lap = t.lap - 1
)
SELECT race_id, driver_id, min(lap) AS first_lap, max(lap) AS last_lap,
       arg_min(pos, lap) AS start_position, arg_max(pos, lap) AS end_position,
       arg_min(pos, lap) - arg_max(pos, lap) AS net_gain,
       CAST(coalesce(sum(change) FILTER (WHERE change > 0), 0) AS BIGINT) AS places_won,
       CAST(coalesce(-sum(change) FILTER (WHERE change < 0), 0) AS BIGINT) AS places_lost
FROM steps GROUP BY race_id, driver_id
"""

GAP_TO_LEADER_SQL = f"""
WITH {_TIMED_LAPS_SQL},
el AS (
    SELECT race_id, driver_id, lap,
           CASE WHEN count(*) FILTER (WHERE ms IS NULL) OVER w = 0
                THEN CAST(sum(ms) OVER w AS BIGINT) END AS elapsed_ms
    FROM timed
    WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT race_id, driver_id, lap, elapsed_ms,
       min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS leader_elapsed_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms
FROM el
"""

CIRCUIT_LAP_RECORDS_SQL = """
WITH rows AS (
    SELECT l.*, r.circuit_id, r.year AS season_year, r.date
    FROM lap_times l JOIN races r ON r.race_id = l.race_id
    WHERE l.lap IS NOT NULL AND l.milliseconds IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY circuit_id
              ORDER BY milliseconds, date, race_id, lap, driver_id) AS rk,
           count(*) OVER (PARTITION BY circuit_id) AS laps_timed
    FROM rows
)
SELECT circuit_id, milliseconds AS record_ms, race_id, season_year, driver_id, lap, laps_timed
FROM ranked WHERE rk = 1
"""

FASTEST_LAP_RECONCILIATION_SQL = """
WITH results_first AS (
    SELECT * EXCLUDE (file_row, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY file_row) AS rn
        FROM (SELECT *, row_number() OVER () AS file_row FROM results))
    WHERE rn = 1
),
timing AS (
    SELECT race_id, driver_id, min(milliseconds) AS timing_ms,
           arg_min(lap, (milliseconds, lap)) AS timing_lap
    FROM lap_times WHERE lap IS NOT NULL AND milliseconds IS NOT NULL
    GROUP BY race_id, driver_id
),
rep AS (
    SELECT result_id, race_id, driver_id, fastest_lap AS reported_lap,
           CASE WHEN regexp_matches(fastest_lap_time, '^([0-9]+):([0-5][0-9])\\.([0-9]{3})$')
                THEN CAST(regexp_extract(fastest_lap_time, '^([0-9]+):', 1) AS BIGINT) * 60000
                   + CAST(regexp_extract(fastest_lap_time, ':([0-9]{2})\\.', 1) AS BIGINT) * 1000
                   + CAST(regexp_extract(fastest_lap_time, '\\.([0-9]{3})$', 1) AS BIGINT)
           END AS reported_ms
    FROM results_first WHERE fastest_lap_time IS NOT NULL
)
SELECT r.result_id, r.race_id, r.driver_id, r.reported_lap, r.reported_ms, t.timing_lap,
       t.timing_ms,
       coalesce(r.reported_ms = t.timing_ms AND r.reported_lap = t.timing_lap, false) AS agrees
FROM rep r LEFT JOIN timing t ON t.race_id = r.race_id AND t.driver_id = r.driver_id
"""


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each qualifying entry's best session time against the race's pole time.

    The best time is the fastest of q1, q2 and q3 read as ``M:SS.mmm`` (texts of
    another form are ignored); the pole time is the race's fastest best time. Gaps
    are in milliseconds and in percent of the pole time; entries without a time keep
    null gaps. ``qualifying`` must hold one row per qualify_id.
    """
    best = qualifying.select(
        "qualify_id", "race_id", "driver_id", "constructor_id", "position",
        F.least(lap_time_ms(F.col("q1")), lap_time_ms(F.col("q2")), lap_time_ms(F.col("q3")))
        .alias("best_ms"),
    )
    pole = best.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    return best.join(pole, "race_id").select(
        "qualify_id", "race_id", "driver_id", "constructor_id", "position", "best_ms",
        "pole_ms", (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms"),
        F.round((F.col("best_ms") - F.col("pole_ms")) * 100.0 / F.col("pole_ms"), 3).alias("gap_pct"),
    )


QUALIFYING_GAP_TO_POLE_SQL = """
WITH q AS (SELECT DISTINCT * FROM qualifying),
ms AS (
    SELECT qualify_id, race_id, driver_id, constructor_id, position,
           least(
             CASE WHEN regexp_matches(q1, '^([0-9]+):([0-5][0-9])\\.([0-9]{3})$') THEN
               CAST(split_part(q1, ':', 1) AS BIGINT) * 60000
               + CAST(replace(split_part(q1, ':', 2), '.', '') AS BIGINT) END,
             CASE WHEN regexp_matches(q2, '^([0-9]+):([0-5][0-9])\\.([0-9]{3})$') THEN
               CAST(split_part(q2, ':', 1) AS BIGINT) * 60000
               + CAST(replace(split_part(q2, ':', 2), '.', '') AS BIGINT) END,
             CASE WHEN regexp_matches(q3, '^([0-9]+):([0-5][0-9])\\.([0-9]{3})$') THEN
               CAST(split_part(q3, ':', 1) AS BIGINT) * 60000
               + CAST(replace(split_part(q3, ':', 2), '.', '') AS BIGINT) END) AS best_ms
    FROM q
),
pole AS (SELECT race_id, min(best_ms) AS pole_ms FROM ms GROUP BY race_id)
SELECT m.qualify_id, m.race_id, m.driver_id, m.constructor_id, m.position, m.best_ms,
       p.pole_ms, m.best_ms - p.pole_ms AS gap_ms,
       round((m.best_ms - p.pole_ms) * 100.0 / p.pole_ms, 3) AS gap_pct
FROM ms m JOIN pole p USING (race_id)
"""


def pit_stop_loss(lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame,
                  accuracy: int = 10000) -> DataFrame:
    """Time lost to pit stops per season and circuit.

    A stop on lap L loses (time of lap L + time of lap L + 1) - 2 x the car's median
    lap time in that race; stops without both laps timed are left out. The car's
    median is exact (one race's laps); the season-and-circuit median and 90th
    percentile of the losses use the mergeable quantile sketch, so a busy circuit is
    never held whole. ``pit_stops`` must hold one row per (race_id, driver_id, stop).
    """
    tasks = lap_tasks(lap_times)
    laps = timed_laps(lap_times, tasks).filter(F.col("milliseconds").isNotNull())
    typical = laps.groupBy(*_CAR).agg(F.median("milliseconds").alias("typical_ms"))
    stops = pit_stops.select(*_CAR, "lap").repartition(tasks, "race_id").distinct()
    in_lap = laps.select(*_CAR, "lap", F.col("milliseconds").alias("in_ms"))
    out_lap = laps.select(*_CAR, (F.col("lap") - 1).alias("lap"), F.col("milliseconds").alias("out_ms"))
    losses = (
        stops.join(in_lap, [*_CAR, "lap"]).join(out_lap, [*_CAR, "lap"]).join(typical, _CAR)
        .join(races.select("race_id", F.col("year").alias("season_year"), "circuit_id"), "race_id")
        .select("season_year", "circuit_id",
                (F.col("in_ms") + F.col("out_ms") - 2 * F.col("typical_ms")).alias("loss_ms"))
    )
    q = F.percentile_approx("loss_ms", [0.5, 0.9], accuracy)
    return losses.groupBy("season_year", "circuit_id").agg(
        F.count(F.lit(1)).alias("stops"), F.avg("loss_ms").alias("mean_loss_ms"), q.alias("q"),
    ).select("season_year", "circuit_id", "stops", "mean_loss_ms",
             F.col("q")[0].alias("median_loss_ms"), F.col("q")[1].alias("p90_loss_ms"))


def race_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Cars of each race ranked by their median undisturbed lap, to tell speed from
    track position and strategy.

    The first lap, laps with a pit stop and the lap after each stop do not count; a car
    without any other timed lap is absent. The gap is in percent of the race's best
    median. Medians are exact, as a car has one race's laps.
    """
    tasks = lap_tasks(lap_times)
    in_and_out = pit_stops.repartition(tasks, "race_id").select(
        *_CAR, F.explode(F.array("lap", F.col("lap") + 1)).alias("lap"))
    clean = (timed_laps(lap_times, tasks).filter(F.col("milliseconds").isNotNull() & (F.col("lap") != 1))
             .join(in_and_out, [*_CAR, "lap"], "left_anti"))
    pace = clean.groupBy(*_CAR).agg(F.count(F.lit(1)).alias("clean_laps"),
                                    F.median("milliseconds").alias("median_ms"))
    best = F.min("median_ms").over(Window.partitionBy("race_id"))
    gap = pace.withColumn("best", best).withColumn(
        "gap_pct", F.when(F.col("best") != 0, 100 * (F.col("median_ms") / F.col("best") - 1)))
    return window_rank(gap.drop("best"), ["race_id"], [F.col("median_ms")], "pace_rank")


RACE_PACE_SQL = """
WITH lap AS (
    SELECT race_id, driver_id, lap, min(milliseconds) AS ms FROM lap_times l
    WHERE lap IS NOT NULL AND lap <> 1 AND milliseconds IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM pit_stops p WHERE p.race_id = l.race_id
                      AND p.driver_id = l.driver_id AND (l.lap = p.lap OR l.lap = p.lap + 1))
    GROUP BY ALL
), pace AS (
    SELECT race_id, driver_id, count(*) AS clean_laps, median(ms)::DOUBLE AS median_ms FROM lap GROUP BY ALL
)
SELECT *, 100 * (median_ms / nullif(min(median_ms) OVER (PARTITION BY race_id), 0) - 1) AS gap_pct,
       rank() OVER (PARTITION BY race_id ORDER BY median_ms)::INTEGER AS pace_rank
FROM pace
"""
