import math
import re

import pytest

from compare import assert_same, duck
from pitwall import jobs
from pitwall.plans import laps, reports, standings
from race_data import data_dir

CASES = {
    "stint_summary": (jobs.stint_summary, laps.STINT_SUMMARY_SQL),
    "position_changes": (jobs.position_changes, laps.POSITION_CHANGES_SQL),
    "race_pace": (jobs.race_pace, laps.RACE_PACE_SQL),
    "gap_to_leader": (jobs.gap_to_leader, laps.GAP_TO_LEADER_SQL),
    "circuit_lap_records": (jobs.circuit_lap_records, laps.CIRCUIT_LAP_RECORDS_SQL),
    "qualifying_gap_to_pole": (jobs.qualifying_gap_to_pole, laps.QUALIFYING_GAP_TO_POLE_SQL),
    "fastest_lap_reconciliation": (jobs.fastest_lap_reconciliation,
                                   laps.FASTEST_LAP_RECONCILIATION_SQL),
    "season_points_with_sprints": (jobs.season_points_with_sprints,
                                   standings.SEASON_POINTS_WITH_SPRINTS_SQL),
    "standings_reconciliation": (jobs.standings_reconciliation,
                                 standings.STANDINGS_RECONCILIATION_SQL),
    "constructor_standings_reconciliation": (jobs.constructor_standings_reconciliation,
                                             standings.CONSTRUCTOR_STANDINGS_RECONCILIATION_SQL),
    "retirement_causes": (jobs.retirement_causes, standings.RETIREMENT_CAUSES_SQL),
    "rescored_championships": (jobs.rescored_championships, standings.RESCORED_CHAMPIONSHIPS_SQL),
    "driver_season_profile": (jobs.driver_season_profile, standings.DRIVER_SEASON_PROFILE_SQL),
    "season_review": (jobs.season_review, reports.SEASON_REVIEW_SQL),
    "driver_career_summary": (jobs.driver_career_summary, standings.DRIVER_CAREER_SUMMARY_SQL),
    "sprint_vs_race_form": (jobs.sprint_vs_race_form, standings.SPRINT_VS_RACE_FORM_SQL),
    "teammate_head_to_head": (jobs.teammate_head_to_head, standings.TEAMMATE_HEAD_TO_HEAD_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_independent_sql(spark, name, scale):
    folder = data_dir(scale)
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql)


def _nearest_rank(values, q):
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


def _within_rank(values, got, q, slack):
    """``got`` is a value of the group whose rank is within ``slack`` of the exact rank."""
    values = sorted(values)
    exact = max(0, math.ceil(q * len(values)) - 1)
    lo, hi = max(0, exact - slack), min(len(values) - 1, exact + slack)
    return values[lo] <= got <= values[hi] and got in set(values)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lap_time_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    groups = {}
    for season, circuit, ms in con.execute(
        "SELECT r.year, r.circuit_id, l.milliseconds FROM lap_times l "
        "JOIN races r USING (race_id) WHERE l.milliseconds IS NOT NULL"
    ).fetchall():
        groups.setdefault((season, circuit), []).append(ms)
    got = {(r.season_year, r.circuit_id): r for r in jobs.approx_lap_time_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        row = got[key]
        slack = max(1, len(values) // 100)
        assert row.laps == len(values)
        assert _within_rank(values, row.p50_ms, 0.5, slack)
        assert _within_rank(values, row.p90_ms, 0.9, slack)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pit_duration_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    groups = {}
    for season, ms in con.execute(
        "SELECT r.year, p.milliseconds FROM (SELECT DISTINCT * FROM pit_stops) p "
        "JOIN races r USING (race_id) WHERE p.milliseconds IS NOT NULL"
    ).fetchall():
        groups.setdefault(season, []).append(ms)
    got = {r.season_year: r for r in jobs.approx_pit_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        slack = max(1, len(values) // 100)
        assert got[key].stops == len(values)
        assert _within_rank(values, got[key].p50_ms, 0.5, slack)
        assert _within_rank(values, got[key].p95_ms, 0.95, slack)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_entrants_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = {
        season: (entries, drivers, teams)
        for season, entries, drivers, teams in duck(folder).execute(
            "SELECT r.year, count(*), count(DISTINCT x.driver_id), count(DISTINCT x.constructor_id) "
            "FROM results x JOIN races r USING (race_id) GROUP BY r.year"
        ).fetchall()
    }
    got = {r.season_year: r for r in jobs.approx_distinct_drivers_per_season(spark, folder).collect()}
    assert set(got) == set(exact)
    for season, (entries, drivers, teams) in exact.items():
        row = got[season]
        assert row.entries == entries
        assert abs(row.distinct_drivers - drivers) <= 0.05 * drivers
        assert abs(row.distinct_constructors - teams) <= 0.05 * teams


def test_pit_stop_loss_against_brute_force(spark):
    from statistics import median

    from pitwall.plans import laps as L

    # Made-up laps of two cars in one race, with a repeated lap and a stop whose
    # out-lap is missing.
    lap_rows = [(1, 7, lap, 1, "x", ms) for lap, ms in
                [(1, 90000), (2, 91000), (3, 110000), (4, 108000), (5, 90500), (5, 99000)]]
    lap_rows += [(1, 8, lap, 2, "x", ms) for lap, ms in [(1, 92000), (2, 93000), (3, 120000)]]
    stops = [(1, 7, 1, 3, "12:00:00", "20.0", 20000), (1, 8, 1, 3, "12:01:00", "21.0", 21000)]
    lt = spark.createDataFrame(lap_rows, "race_id long, driver_id long, lap int, position int, "
                                         "time string, milliseconds long")
    ps = spark.createDataFrame(stops, "race_id long, driver_id long, stop int, lap int, time string, "
                                      "duration string, milliseconds long")
    races = spark.createDataFrame([(1, 2020, 5)], "race_id long, year int, circuit_id long")
    got = L.pit_stop_loss(lt, ps, races).collect()
    car7 = [90000, 91000, 110000, 108000, 90500]
    want = 110000 + 108000 - 2 * median(car7)
    assert len(got) == 1 and got[0].stops == 1
    assert got[0].median_loss_ms == pytest.approx(want)
    assert got[0].mean_loss_ms == pytest.approx(want)


def test_stint_pace_trend_against_polyfit(spark):
    import numpy as np

    folder = data_dir("sf0.01")
    con = duck(folder)
    laps_ = con.execute(
        "SELECT race_id, driver_id, lap, min(milliseconds) FROM lap_times WHERE lap IS NOT NULL "
        "GROUP BY ALL").fetchall()
    stops = {}
    for race, driver, lap in con.execute("SELECT DISTINCT race_id, driver_id, lap FROM pit_stops").fetchall():
        stops.setdefault((race, driver), []).append(lap)
    groups = {}
    for race, driver, lap, ms in laps_:
        if ms is None:
            continue
        stint = 1 + sum(1 for s in stops.get((race, driver), []) if s < lap)
        groups.setdefault((race, driver, stint), []).append((lap, ms))
    got = {(r.race_id, r.driver_id, r.stint): r for r in jobs.stint_pace_trend(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, points in groups.items():
        row = got[key]
        assert row.laps == len(points)
        if len(points) < 2:
            assert row.ms_per_lap is None
        else:
            xs, ys = zip(*points)
            assert row.ms_per_lap == pytest.approx(np.polyfit(xs, ys, 1)[0], rel=1e-6, abs=1e-6)


LAP_JOBS = ("gap_to_leader", "position_changes", "race_pace", "pit_stop_loss", "stint_pace_trend", "stint_summary")


@pytest.mark.parametrize("job", LAP_JOBS)
def test_more_laps_go_to_more_tasks(spark, monkeypatch, capsys, job):
    monkeypatch.setattr(laps, "TASK_LAPS", 10)
    lap_rows = spark.range(395).selectExpr("id % 5 AS race_id", "1L AS driver_id", "CAST(id AS int) AS lap",
                                           "1 AS position", "90000L AS milliseconds")
    stops = spark.range(5).selectExpr("id AS race_id", "1L AS driver_id", "1 AS stop", "9 AS lap")
    races = spark.range(5).selectExpr("id AS race_id", "2020 AS year", "1L AS circuit_id")
    more = {"gap_to_leader": (), "position_changes": (), "pit_stop_loss": (stops, races)}.get(job, (stops,))
    getattr(laps, job)(lap_rows, *more).explain()
    assert set(re.findall(r"hashpartitioning\(race_id[^)]*, (\d+)\)", capsys.readouterr().out)) == {"40"}
