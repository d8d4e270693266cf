"""Physical plans: no Cartesian products, no nested-loop joins, no per-row Python."""

import re

import pytest

from pitwall import jobs
from race_data import data_dir

QUERIES = [
    "stg_qualifying", "dim_driver", "dim_race", "fact_race_results", "mart_quali_vs_finish",
    "mart_pitstop_impact", "mart_driver_constructor_performance", "season_overperformers",
    "pit_strategy_join", "pit_strategy_impact", "constructor_circuit_consistency",
    "driver_options", "circuit_options", "pitstop_scatter", "summary_kpis",
    "overperformer_leaderboard", "race_detail", "driver_championship", "circuit_winners",
    "stint_summary", "fastest_lap_reconciliation", "position_changes", "gap_to_leader",
    "circuit_lap_records", "standings_reconciliation", "season_points_with_sprints",
    "driver_career_summary", "teammate_head_to_head", "approx_lap_time_quantiles",
    "approx_pit_duration_quantiles", "approx_distinct_drivers_per_season", "quality_report",
    "qualifying_gap_to_pole", "pit_stop_loss_by_circuit", "stint_pace_trend",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cartesian_product_or_python(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [word for word in FORBIDDEN if word in plan]


def scans(df, table):
    """The filters and columns of every scan of a table in a plan."""
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    blocks = re.findall(rf"Scan parquet.*?Location: [^\n]*/{table}\.parquet\]\n(.*?)\n\n", text, re.S)
    return text, blocks


def test_race_filter_reaches_the_scan_without_a_checkpoint(spark):
    text, found = scans(jobs.race_detail(spark, data_dir("sf0.001")), "results")
    assert "ExistingRDD" not in text
    assert any("EqualTo(race_id" in block for block in found)


def test_year_bounds_reads_few_result_columns(spark):
    _, found = scans(jobs.year_bounds(spark, data_dir("sf0.001")), "results")
    assert found
    for block in found:
        assert not re.search("fastest_lap|time|milliseconds|laps", re.search("ReadSchema.*", block)[0])


def test_fact_sorts_no_whole_rows(spark):
    """Only keys and order columns are sorted; whole rows meet a hash table."""
    jobs_fact = jobs.Base(spark, data_dir("sf0.01")).fact
    text, _ = scans(jobs_fact, "results")
    sorts = re.findall(r"\(\d+\) Sort(?: \[codegen id : \d+\])?\nInput \[\d+\]: ([^\n]*)", text)
    assert sorts
    assert not [columns for columns in sorts if "fastest_lap" in columns]
