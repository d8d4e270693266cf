"""Adding a race weekend to a stored warehouse, refreshing only the seasons it touches.

The fact and the marts are stored once for all seasons; a refreshed season gets a new version beside
them, and the ``season_versions`` log says which version counts. A version counts once all of its tables are
written, so readers see a season either before or after a refresh, and nothing stored is overwritten.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.insert import read_stored, rows_to_insert
from pitwall.plans import models
from pitwall.plans.warehouse import SEASON_PARTITIONED, materialize, stored, table_path
from pitwall.sources.csv import exists
from pitwall.sources.tables import SPECS

#: Base tables that a weekend adds rows to, parents first.
WEEKEND_TABLES = ("races", "results", "qualifying", "pit_stops")

VERSIONS = "season_versions"
VERSIONS_SCHEMA = "season_year int, version bigint, complete boolean"
REFRESHED = "refreshed"


def _log(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_stored(spark, table_path(warehouse, VERSIONS), spark.createDataFrame([], VERSIONS_SCHEMA).schema)


def _seasons(spark: SparkSession, warehouse: str) -> dict[int, tuple[int, int]]:
    """The last version begun and the last complete one (0 if none) of each refreshed season."""
    rows = _log(spark, warehouse).groupBy("season_year").agg(
        F.max("version"), F.coalesce(F.max(F.when(F.col("complete"), F.col("version"))), F.lit(0))).collect()
    return {r[0]: (r[1], r[2]) for r in rows}


def _note(spark: SparkSession, warehouse: str, seasons: list[int], version: int, complete: bool) -> None:
    rows = spark.createDataFrame([(s, version, complete) for s in seasons], VERSIONS_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(table_path(warehouse, VERSIONS))


def season_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The fact or a mart as it stands: each season in its last complete version."""
    built = spark.read.parquet(table_path(warehouse, name))
    current = {season: last for season, (_, last) in _seasons(spark, warehouse).items() if last}
    if not current:
        return built
    season = F.col("season_year")
    chosen = reduce(or_, ((F.col("version") == v) & season.isin([s for s in current if current[s] == v])
                          for v in sorted(set(current.values()))))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in built.schema)
    refreshed = spark.read.schema(f"{fields}, version bigint").parquet(f"{table_path(warehouse, REFRESHED)}/{name}")
    return built.filter(~season.isin(list(current))).unionByName(refreshed.filter(chosen).drop("version"))


def _marts(fact: DataFrame, base: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    staged = models.stg_qualifying(base["qualifying"])
    return {
        "mart_quali_vs_finish": models.mart_quali_vs_finish(fact, staged),
        "mart_pitstop_impact": models.mart_pitstop_impact(fact, staged, base["pit_stops"]),
        "mart_driver_constructor_performance": models.mart_driver_constructor_performance(
            fact, base["drivers"], base["constructors"]),
    }


def _base(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    return {name: stored(spark, warehouse, SPECS[name]) for name in (*WEEKEND_TABLES, "drivers", "constructors")}


def build_season_tables(spark: SparkSession, warehouse: str) -> None:
    """Build the fact and the three marts from the stored base tables, for all seasons."""
    base = _base(spark, warehouse)
    fact = materialize(spark, models.fact_race_results(base["results"], base["races"]),
                       SEASON_PARTITIONED[0], "table", warehouse)
    for name, mart in _marts(fact, base).items():
        materialize(spark, mart, name, "table", warehouse)


def _refresh(spark: SparkSession, warehouse: str, seasons: list[int], version: int) -> None:
    """Write a new version of these seasons' rows, from base rows of their races only."""
    base = _base(spark, warehouse)
    base["races"] = base["races"].filter(F.col("year").isin(seasons))
    for name in WEEKEND_TABLES[1:]:
        base[name] = base[name].join(base["races"].select("race_id"), "race_id", "left_semi")

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{table_path(warehouse, REFRESHED)}/{name}/version={version}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    fact = write(SEASON_PARTITIONED[0], models.fact_race_results(base["results"], base["races"]))
    for name, mart in _marts(fact, base).items():
        write(name, mart)


def add_weekend(spark: SparkSession, warehouse: str, arrived: Mapping[str, DataFrame]) -> list[int]:
    """Append a weekend's new rows to the base tables and refresh the seasons they touch.

    ``arrived`` maps races, results, qualifying and pit_stops to rows with their file order; a row whose key
    is stored is skipped, as are later copies of a key. Returns the refreshed seasons. Without new rows
    nothing is written, unless an earlier call stopped half-way: its seasons are then refreshed. One call at
    a time may run on a warehouse.
    """
    new = {name: rows_to_insert(arrived[name], stored(spark, warehouse, SPECS[name]), SPECS[name].key)
           .select(*SPECS[name].names) for name in WEEKEND_TABLES}
    races = stored(spark, warehouse, SPECS["races"]).unionByName(new["races"]).select("race_id", "year")
    ids = reduce(DataFrame.unionByName, (df.select("race_id") for df in new.values())).distinct()
    touched = {r["year"] for r in races.join(ids, "race_id", "left_semi").select("year").distinct().collect()}
    known = _seasons(spark, warehouse)
    seasons = sorted(touched | {s for s, (begun, complete) in known.items() if begun > complete})
    version = max((begun for begun, _ in known.values()), default=0) + 1
    if seasons:
        _note(spark, warehouse, seasons, version, complete=False)
    for name, df in new.items():
        if not df.isEmpty():
            df.write.mode("append").parquet(table_path(warehouse, name))
    if exists(spark, table_path(warehouse, "dim_race")):
        dim = models.dim_race(stored(spark, warehouse, SPECS["races"]), stored(spark, warehouse, SPECS["circuits"]))
        there = spark.read.parquet(table_path(warehouse, "dim_race")).select("race_id")
        added = dim.join(there, "race_id", "left_anti")
        if not added.isEmpty():
            added.write.mode("append").parquet(table_path(warehouse, "dim_race"))
    if seasons:
        _refresh(spark, warehouse, seasons, version)
        _note(spark, warehouse, seasons, version, complete=True)
    return seasons


def season_summary(spark: SparkSession, warehouse: str, rewritten: list[int]) -> DataFrame:
    """Rows and points of each season in the stored fact and marts, and whether it was ``rewritten``."""
    fact, *marts = (season_table(spark, warehouse, name) for name in SEASON_PARTITIONED)
    found = fact.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("points").cast("decimal(18,2)").alias("total_points"))
    names = ("quali_rows", "pit_rows", "performance_rows")
    for name, mart in zip(names, marts, strict=True):
        found = found.join(mart.groupBy("season_year").agg(F.count(F.lit(1)).alias(name)), "season_year", "left")
    return found.select("season_year", F.col("season_year").isin(rewritten).alias("rewritten"), "fact_rows",
                        "total_points", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])
