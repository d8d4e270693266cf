"""Properties that hold whatever the data: partitioning, grain and totals."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators.dedupe import asc, best_per_key, desc, drop_beaten
from pitwall.operators.ranking import rank_by_keys, rank_within
from pitwall.plans import analyses, models
from race_data import data_dir


@pytest.fixture(scope="module")
def base(spark):
    return jobs.Base(spark, data_dir("odd"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_repartitioned_input_changes_nothing(spark, base):
    results, races = base.results, base.races
    shuffled = results.repartition(7, "points").sortWithinPartitions(F.rand(3))
    assert rows(models.fact_race_results(results, races)) == rows(models.fact_race_results(shuffled, races))
    q = base.qualifying
    assert rows(analyses.pit_strategy_join(results, races, q, base.pit_stops)) == rows(
        analyses.pit_strategy_join(shuffled, races, q.repartition(5), base.pit_stops.repartition(3)))


def test_pit_mart_keeps_every_fact_row(base):
    fact = base.fact
    mart = models.mart_pitstop_impact(fact, base.stg_qualifying, base.pit_stops)
    assert mart.count() == fact.count()
    assert mart.select("race_id", "driver_id").distinct().count() == fact.count()


def test_season_mart_points_add_up_to_fact_points(base):
    fact = base.fact
    mart = models.mart_driver_constructor_performance(fact, base.drivers, base.constructors)
    known = fact.join(base.drivers.select("driver_id"), "driver_id", "left_semi").join(
        base.constructors.select("constructor_id"), "constructor_id", "left_semi")
    assert mart.agg(F.sum("total_points")).first()[0] == known.agg(F.sum("points")).first()[0]
    assert mart.agg(F.sum("races_participated")).first()[0] == known.count()


def test_ranks_are_dense_where_they_must_be(base):
    mart = models.mart_quali_vs_finish(base.fact, base.stg_qualifying)
    per_season = mart.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("n"), F.max("season_overperformance_rank").alias("top"),
        F.count_distinct("season_overperformance_rank").alias("d"))
    assert per_season.filter((F.col("n") != F.col("top")) | (F.col("n") != F.col("d"))).count() == 0


def test_quartiles_have_balanced_sizes(base):
    impact = analyses.pit_strategy_impact(base.results, base.races, base.drivers, base.constructors,
                                          base.qualifying, base.pit_stops)
    sizes = impact.groupBy("season_year", "pit_time_quartile").count().groupBy("season_year").agg(
        (F.max("count") - F.min("count")).alias("spread"))
    assert sizes.filter(F.col("spread") > 1).count() == 0


def test_ranks_of_mostly_tied_rows_spread_over_slices(spark):
    made = [(g, 0 if k % 4 else k, k) for g in (1, 2) for k in range(400)]
    df = spark.createDataFrame(made, "season int, points int, id int")
    ranked = rank_within(df, ["season"], [F.col("points").asc()], "place", slices=7, ties=["points"], spread=["id"])
    got = {(r.season, r.id): r.place for r in ranked.collect()}
    expected = {(g, k): 1 + sum(q < p for h, q, _ in made if h == g) for g, p, k in made}
    assert got == expected


def test_sql_sees_every_table_and_leaves_no_names(spark):
    folder = data_dir("sf0.001")
    for table in ("lap_times", "status", "constructor_standings", "dim_driver"):
        assert jobs.sql_query(spark, folder, f"SELECT count(*) AS n FROM {table}", {}).first()["n"] > 0
        assert not spark.catalog.tableExists(table)
    with pytest.raises(ValueError, match="unknown schema"):
        jobs.sql_query(spark, folder, "SELECT 1", {}, schema="nowhere")
    for name in ("", "2marts", "marts; x"):
        with pytest.raises(ValueError, match="invalid schema"):
            jobs.sql_query(spark, folder, "SELECT 1", {}, schema=name)


def test_stored_test_report_covers_delivered_tables(spark, tmp_path):
    folder = data_dir("odd")
    jobs.build_warehouse(spark, folder, str(tmp_path / "wh"))
    stored = spark.read.parquet(str(tmp_path / "wh" / "quality_report*"))
    assert rows(stored) == rows(jobs.quality_report(spark, folder))


def test_ranks_of_shared_keys_match_a_window(spark):
    """Rows that share few keys, nulls among them, in one large and one small group."""
    rows = [(k % 40 and 1, (k * 7) % 11 or None, k % 3, k) for k in range(500)]
    df = spark.createDataFrame(rows, "season int, gain int, points int, id int")
    order, keys = [F.col("gain").desc_nulls_first(), F.col("points").asc()], ["gain", "points"]
    window = Window.partitionBy("season").orderBy(*order)
    for ranked, expected in (
        (rank_within(df, ["season"], order, "place", "dense_rank", slices=5, ties=keys), F.dense_rank()),
        (rank_by_keys(df, ["season"], order, "place", keys), F.rank()),
    ):
        assert ranked.columns == [*df.columns, "place"]
        want = df.withColumn("place", expected.over(window)).collect()
        assert sorted(ranked.collect(), key=lambda r: r["id"]) == sorted(want, key=lambda r: r["id"])


def test_both_ways_of_keeping_the_best_row_agree(spark):
    made = spark.createDataFrame(
        [(i, i % 40, None if i % 7 == 0 else i % 5, None if i % 11 == 0 else i % 3, str(i)) for i in range(300)],
        "id long, key long, place int, points int, text string")
    order = [asc("place", nulls_last=True), desc("points"), asc("id")]
    assert rows(drop_beaten(made, ["key"], order)) == rows(best_per_key(made, ["key"], order))
    assert drop_beaten(made.limit(0), ["key"], order).count() == 0
