"""Warehouse build, data tests on clean and broken tables, and bucketed layout."""

import pytest
from pyspark.sql import functions as F

from fixture import golden
from race_data import data_dir
from compare import assert_same, duck
from pitwall import jobs
from pitwall.plans import analyses, warehouse as W


def failures(report):
    return {(r.table_name, r.test_name, r.column_name): r.failures for r in report.collect()}


def test_data_tests_pass_on_clean_tables(spark):
    base = golden(spark)
    report = W.quality_report(base, W.built_models(base))
    got = failures(report)
    assert len(got) == 41
    assert all(v == 0 for v in got.values()), {k: v for k, v in got.items() if v}


def test_each_kind_of_test_fails_on_broken_tables(spark):
    base = golden(spark)
    models = W.built_models(base)
    fact = models["fact_race_results"]
    broken = fact.unionByName(fact.filter(F.col("result_id") == 1)).unionByName(
        fact.filter(F.col("result_id") == 2).withColumn("points", F.lit(-1).cast("decimal(8,2)"))
        .withColumn("driver_id", F.lit(99).cast("long")).withColumn("race_id", F.lit(None).cast("long")))
    models["fact_race_results"] = broken
    results = base["results"]
    base = dict(base, results=results.unionByName(results.filter(F.col("result_id") == 1)))
    got = failures(W.quality_report(base, models))
    assert got[("results", "unique", "result_id")] == 1
    assert got[("fact_race_results", "unique_combination", "race_id,driver_id")] == 1
    assert got[("fact_race_results", "expression", "points")] == 1
    assert got[("fact_race_results", "not_null", "race_id")] == 1
    assert got[("fact_race_results", "relationships", "driver_id")] == 1
    assert got[("fact_race_results", "relationships", "race_id")] == 0


def test_build_writes_every_model_and_partitions_by_season(spark, tmp_path):
    base = golden(spark)
    report = {r.model_name: (r.materialized, r.row_count)
              for r in W.build_warehouse(spark, base, str(tmp_path)).collect()}
    assert len(report) == 18
    assert report["stg_qualifying"] == ("view", 5)
    assert report["fact_race_results"] == ("table", 6)
    assert report["mart_pitstop_impact"] == ("table", 6)
    assert (tmp_path / "fact_race_results" / "season_year=2020").is_dir()
    assert spark.read.parquet(str(tmp_path / "quality_report")).count() == 41


def test_clustered_join_needs_no_exchange_on_its_keys(spark, tmp_path):
    folder = data_dir("sf0.01")
    b = jobs.Base(spark, folder)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        joined = W.cluster_tables(spark, b.results, b.qualifying, b.pit_stops, b.races,
                                  str(tmp_path), buckets=8)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert_same(joined, duck(folder), analyses.PIT_STRATEGY_JOIN_SQL)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert all("driver_id" not in line for line in exchanges), exchanges


def test_reports_over_a_built_warehouse_prune_seasons(spark, tmp_path):
    from pitwall.plans import models, reports

    base = golden(spark)
    W.build_warehouse(spark, base, str(tmp_path))
    built = jobs.BuiltWarehouse(spark, str(tmp_path))
    trend = reports.team_points_trend(built.season_mart, 2020, 2020, [])
    plan = trend._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season_year" in plan
    fact = models.fact_race_results(base["results"], base["races"])
    fresh = models.mart_driver_constructor_performance(fact, base["drivers"], base["constructors"])
    assert sorted(map(tuple, trend.collect())) == sorted(
        map(tuple, reports.team_points_trend(fresh, 2020, 2020, []).collect()))
    detail = reports.race_detail(built.fact, built.dim_driver, built.constructors, built.status,
                                 built.pit_mart, 10)
    assert [r.driver_full_name for r in detail.collect()] == ["Ada Stone", "Ben Vale", "Éli Roy"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_report_matches_independent_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(jobs.quality_report(spark, folder), duck(folder), W.QUALITY_REPORT_SQL)


def test_build_counts_match_independent_sql(spark):
    folder = data_dir("sf0.01")
    assert_same(jobs.build_warehouse(spark, folder), duck(folder), W.BUILD_WAREHOUSE_SQL)
