"""The warehouse: load raw CSV files, build the models, test them, lay tables out.

Tables are Parquet folders under one warehouse root, ``<warehouse>/<table>``. Loading
checks a whole batch before writing and appends only new keys, so a load can be rerun
at any time: after a failure, after a stop during a write, or as a no-op.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import NULL_MARKERS, normalize_nulls
from pitwall.operators import constraints as K
from pitwall.operators import quality as Q
from pitwall.operators.insert import read_stored, rows_to_insert
from pitwall.plans import analyses, models
from pitwall.sources import csv as raw_csv
from pitwall.sources.raw import FILE_ORDER
from pitwall.sources.tables import LOAD_ORDER, SPECS, TableSpec


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared checkpoint directory.

    Reads ``spark.checkpoint.dir`` from the session; jobs that write intermediate or
    output tables without an explicit location put them here, never in a folder local
    to one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{root.rstrip('/')}/pitwall-{name}-{uuid.uuid4().hex[:12]}"


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def stored(spark: SparkSession, warehouse: str, spec: TableSpec) -> DataFrame:
    return read_stored(spark, table_path(warehouse, spec.name), spec.schema)


def create_tables(spark: SparkSession, warehouse: str, specs=LOAD_ORDER) -> None:
    """Create the typed tables empty where they do not exist yet; stored tables are
    never replaced."""
    for spec in specs:
        path = table_path(warehouse, spec.name)
        if not raw_csv.exists(spark, path):
            spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(path)


@dataclass
class LoadResult:
    table: str
    rows_read: int
    rows_inserted: int
    outcome: str


_KEEP = "_keep"


@dataclass(frozen=True)
class CsvFormat:
    """How raw files mark missing values, and whether quoted values span lines.

    Multi-line parsing is off by default because it stops a file being split across
    tasks.
    """

    null_markers: tuple[str, ...] = NULL_MARKERS
    multiline: bool = False


def _batch(spark: SparkSession, spec: TableSpec, csv_dir: str,
           fmt: CsvFormat = CsvFormat()) -> DataFrame | None:
    raw = raw_csv.read_raw(spark, f"{csv_dir.rstrip('/')}/{spec.csv_file}", spec, fmt.multiline)
    if raw is None:
        return None
    # Rows with a missing key field are dropped before anything else, judged on
    # the raw text: a junk key survives this and fails coercion checks later.
    keep = F.lit(True)
    if spec.drop_null_keys_first:
        for k in spec.key:
            keep = keep & normalize_nulls(F.col(k), fmt.null_markers).isNotNull()
    return raw_csv.coerce(raw.withColumn(_KEEP, keep), spec, carry=(_KEEP,),
                          null_markers=fmt.null_markers)


def validate(spark: SparkSession, spec: TableSpec, batch: DataFrame, warehouse: str) -> dict[str, int]:
    """Violation counts of a coerced batch against the table's rules and stored rows."""
    kept = batch.filter(F.col(_KEEP))
    counts = K.count_row_rules(kept)
    target = stored(spark, warehouse, spec)
    new = rows_to_insert(kept.select(*spec.names, FILE_ORDER), target, spec.key)
    counts.update(K.check_unique_over(new, target, spec.unique))
    parents = [(col, stored(spark, warehouse, SPECS[p]), pcol) for col, p, pcol in spec.parents]
    counts.update(K.check_references(kept, parents))
    return counts


def load_table(spark: SparkSession, spec: TableSpec | str, csv_dir: str, warehouse: str,
               fmt: CsvFormat = CsvFormat()) -> LoadResult:
    """Load one raw file into its warehouse table.

    The file is read as text, bound by position, cleaned and coerced; the whole batch
    is checked (required columns, positivity, text length, numeric range, time of day,
    secondary keys over stored and new rows, parent references) and any violation
    raises :class:`~pitwall.operators.constraints.ConstraintViolation` before anything
    is written. Otherwise the first row per key in file order is appended for keys not
    stored yet. A missing file gives outcome ``skipped``.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    batch = _batch(spark, spec, csv_dir, fmt)
    if batch is None:
        return LoadResult(spec.name, 0, 0, "skipped")
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows_read = batch.count()
        K.raise_on(spec.name, validate(spark, spec, batch, warehouse))
        path = table_path(warehouse, spec.name)
        target = stored(spark, warehouse, spec)
        before = target.count()
        new = rows_to_insert(batch.filter(F.col(_KEEP)).select(*spec.names, FILE_ORDER), target, spec.key)
        new.select(*spec.names).write.mode("append").parquet(path)
        inserted = stored(spark, warehouse, spec).count() - before
        return LoadResult(spec.name, rows_read, inserted, "loaded")
    finally:
        batch.unpersist()


def load_and_read(spark: SparkSession, spec: TableSpec | str, csv_dir: str, warehouse: str) -> DataFrame:
    """Load one file (creating its table if needed) and return the stored table."""
    spec = SPECS[spec] if isinstance(spec, str) else spec
    create_tables(spark, warehouse, [spec])
    load_table(spark, spec, csv_dir, warehouse)
    return stored(spark, warehouse, spec)


def load_deliveries(spark: SparkSession, spec: TableSpec | str, csv_dirs: Sequence[str], warehouse: str,
                    fmt: CsvFormat = CsvFormat()) -> list[LoadResult]:
    """Load successive deliveries of one table's file, such as a corrected file after the first.

    A delivery that breaks a rule is refused whole (outcome ``failed``) and stores nothing; the
    next one is still loaded. Returns one result per delivery.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    create_tables(spark, warehouse, [spec])
    results = []
    for csv_dir in csv_dirs:
        try:
            results.append(load_table(spark, spec, csv_dir, warehouse, fmt))
        except (K.ConstraintViolation, raw_csv.RaggedFileError):
            results.append(LoadResult(spec.name, _lines(spark, spec, csv_dir, fmt), 0, "failed"))
    return results


REPORT_SCHEMA = "table_name string, rows_read bigint, rows_inserted bigint, outcome string"


def load_warehouse(spark: SparkSession, csv_dir: str, warehouse: str,
                   fmt: CsvFormat = CsvFormat()) -> DataFrame:
    """Load every raw file in dependency order and report each table.

    Outcomes: ``loaded``, ``skipped`` (file absent), ``failed`` (the batch broke a
    rule; nothing of it was written) and ``not_run`` for the tables after a failure.
    Tables are created empty first if absent, so a second run inserts nothing.
    """
    create_tables(spark, warehouse)
    rows, failed = [], False
    for spec in LOAD_ORDER:
        if failed:
            rows.append((spec.name, _lines(spark, spec, csv_dir, fmt), 0, "not_run"))
            continue
        try:
            r = load_table(spark, spec, csv_dir, warehouse, fmt)
            rows.append((r.table, r.rows_read, r.rows_inserted, r.outcome))
        except (K.ConstraintViolation, raw_csv.RaggedFileError):
            rows.append((spec.name, _lines(spark, spec, csv_dir, fmt), 0, "failed"))
            failed = True
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _lines(spark: SparkSession, spec: TableSpec, csv_dir: str, fmt: CsvFormat) -> int:
    """Data records of a table's raw file; 0 when the file is absent."""
    path = f"{csv_dir.rstrip('/')}/{spec.csv_file}"
    if not raw_csv.exists(spark, path):
        return 0
    return (spark.read.options(**raw_csv.CSV_OPTIONS)
            .option("multiLine", str(fmt.multiline).lower()).csv(path).count())


# Build ------------------------------------------------------------------------------

MODEL_ORDER = (
    "stg_seasons", "stg_circuits", "stg_drivers", "stg_constructors", "stg_status",
    "stg_races", "stg_results", "stg_qualifying", "stg_pit_stops", "dim_circuit",
    "dim_constructor", "dim_driver", "dim_race", "dim_status", "fact_race_results",
    "mart_quali_vs_finish", "mart_pitstop_impact", "mart_driver_constructor_performance",
)
SEASON_PARTITIONED = ("fact_race_results", "mart_quali_vs_finish", "mart_pitstop_impact",
                      "mart_driver_constructor_performance")


def model_frames(base: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every model as a lazy DataFrame over base tables reduced to one row per key.

    ``base`` maps seasons, circuits, drivers, constructors, status, races, results,
    qualifying and pit_stops to DataFrames.
    """
    m = {
        "stg_seasons": models.stg_seasons(base["seasons"]),
        "stg_circuits": models.stg_circuits(base["circuits"]),
        "stg_drivers": models.stg_drivers(base["drivers"]),
        "stg_constructors": models.stg_constructors(base["constructors"]),
        "stg_status": models.stg_status(base["status"]),
        "stg_races": models.stg_races(base["races"]),
        "stg_results": models.stg_results(base["results"]),
        "stg_qualifying": models.stg_qualifying(base["qualifying"]),
        "stg_pit_stops": models.stg_pit_stops(base["pit_stops"]),
        "dim_circuit": models.dim_circuit(base["circuits"]),
        "dim_constructor": models.dim_constructor(base["constructors"]),
        "dim_driver": models.dim_driver(base["drivers"]),
        "dim_race": models.dim_race(base["races"], base["circuits"]),
        "dim_status": models.dim_status(base["status"]),
    }
    m["fact_race_results"] = models.fact_race_results(base["results"], base["races"])
    return m


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str, warehouse: str) -> DataFrame:
    """Store a model as a temporary view or as a table built in full.

    Fact and mart tables are partitioned by season, so a season filter reads only
    that season's files. A table is written only where none exists: a rebuild goes to
    a new warehouse location, and nothing stored is ever deleted. Returns the stored
    model.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if name in SEASON_PARTITIONED:
        # Rebalance on the season so each season is written by few tasks (few files),
        # while adaptive execution still splits a season that is large.
        writer = df.hint("rebalance", "season_year").write.mode("errorifexists")
        writer = writer.partitionBy("season_year")
    else:
        writer = df.write.mode("errorifexists")
    path = table_path(warehouse, name)
    writer.parquet(path)
    return spark.read.parquet(path)


def build_warehouse(spark: SparkSession, base: Mapping[str, DataFrame], warehouse: str,
                    delivered: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Build the 18 models in dependency order, write them, then run the data tests.

    ``warehouse`` must not hold the model tables yet (each build goes to a new
    location). Staging models become views; dimensions, the fact and the marts are written as
    tables, each read back before its dependants are built so the fact is computed
    once. The data-test report is written as the ``quality_report`` table; it tests the
    base tables as ``delivered`` (``base`` where that is not given). Returns one
    row per model: ``(model_name, materialized, row_count)``.
    """
    frames = model_frames(base)
    built: dict[str, DataFrame] = {}
    for name in MODEL_ORDER[:15]:
        kind = "view" if name.startswith("stg_") else "table"
        built[name] = materialize(spark, frames[name], name, kind, warehouse)
    fact = built["fact_race_results"]
    marts = {
        "mart_quali_vs_finish": models.mart_quali_vs_finish(fact, built["stg_qualifying"]),
        "mart_pitstop_impact": models.mart_pitstop_impact(fact, built["stg_qualifying"],
                                                          base["pit_stops"]),
        "mart_driver_constructor_performance": models.mart_driver_constructor_performance(
            fact, base["drivers"], base["constructors"]),
    }
    for name, df in marts.items():
        built[name] = materialize(spark, df, name, "table", warehouse)
    report = quality_report(delivered or base, built)
    report.write.mode("errorifexists").parquet(table_path(warehouse, "quality_report"))
    rows = [(n, "view" if n.startswith("stg_") else "table", built[n].count()) for n in MODEL_ORDER]
    return spark.createDataFrame(rows, "model_name string, materialized string, row_count bigint")


# Data tests -------------------------------------------------------------------------

BASE_KEYS = (("seasons", "year"), ("circuits", "circuit_id"), ("drivers", "driver_id"),
             ("constructors", "constructor_id"), ("status", "status_id"),
             ("races", "race_id"), ("results", "result_id"))
DIMENSION_KEYS = (("dim_circuit", "circuit_id"), ("dim_constructor", "constructor_id"),
                  ("dim_driver", "driver_id"), ("dim_race", "race_id"), ("dim_status", "status_id"))
FACT = "fact_race_results"


def data_tests() -> list[Q.Test]:
    """The 41 data tests of the warehouse."""
    tests: list[Q.Test] = []
    for table, key in BASE_KEYS + DIMENSION_KEYS:
        tests += [Q.not_null(table, key), Q.unique(table, key)]
    tests += [
        Q.unique_combination(FACT, "race_id", "driver_id"),
        Q.expression(FACT, "position_order",
                     F.col("position_order").isNull() | (F.col("position_order") > 0)),
        Q.expression(FACT, "grid", F.col("grid").isNull() | (F.col("grid") >= 0)),
        Q.expression(FACT, "points", F.col("points") >= 0),
    ]
    for col in ("race_id", "driver_id", "constructor_id", "status_id", "points", "position_order"):
        tests.append(Q.not_null(FACT, col))
    tests += [
        Q.relationships(FACT, "race_id", "dim_race", "race_id"),
        Q.relationships(FACT, "driver_id", "dim_driver", "driver_id"),
        Q.relationships(FACT, "constructor_id", "dim_constructor", "constructor_id"),
        Q.relationships(FACT, "status_id", "dim_status", "status_id"),
        Q.unique_combination("mart_quali_vs_finish", "race_id", "driver_id"),
        Q.unique_combination("mart_pitstop_impact", "race_id", "driver_id"),
        Q.unique_combination("mart_driver_constructor_performance",
                             "season_year", "driver_id", "constructor_id"),
    ]
    return tests


def quality_report(base: Mapping[str, DataFrame], built: Mapping[str, DataFrame]) -> DataFrame:
    """Run the 41 data tests: base-table keys over ``base``, the rest over ``built``."""
    tables = {name: base[name] for name, _ in BASE_KEYS}
    tables.update({k: v for k, v in built.items() if not k.startswith("stg_")})
    return Q.run_tests(tables, data_tests())


def built_models(base: Mapping[str, DataFrame], ranked: bool = True) -> dict[str, DataFrame]:
    """Dimensions, fact and marts as DataFrames, without writing them; the marts come
    without their ranks unless ``ranked``."""
    frames = model_frames(base)
    fact = frames["fact_race_results"]
    if not ranked:
        frames["mart_quali_vs_finish"] = models.qualifying_gains(fact, frames["stg_qualifying"])
        frames["mart_pitstop_impact"] = models.pitstop_entries(fact, frames["stg_qualifying"],
                                                               base["pit_stops"])
        frames["mart_driver_constructor_performance"] = models.season_performance(
            fact, base["drivers"], base["constructors"])
        return frames
    frames["mart_quali_vs_finish"] = models.mart_quali_vs_finish(fact, frames["stg_qualifying"])
    frames["mart_pitstop_impact"] = models.mart_pitstop_impact(fact, frames["stg_qualifying"],
                                                               base["pit_stops"])
    frames["mart_driver_constructor_performance"] = models.mart_driver_constructor_performance(
        fact, base["drivers"], base["constructors"])
    return frames


# Layout -----------------------------------------------------------------------------

CLUSTER_KEYS = ("race_id", "driver_id")
CLUSTER_SORT = {"results": "position_order", "qualifying": "position", "pit_stops": "milliseconds"}


def cluster_tables(spark: SparkSession, results: DataFrame, qualifying: DataFrame,
                   pit_stops: DataFrame, races: DataFrame, location: str,
                   buckets: int | None = None) -> DataFrame:
    """Write results, qualifying and pit stops bucketed on (race_id, driver_id) and
    sorted within buckets, then run the pit-strategy join over the copies.

    All three tables share the bucket count and key, so the pit aggregate and both
    joins on (race_id, driver_id) read co-located buckets and plan without an
    exchange on that key. The copies are catalog tables stored under ``location``;
    ``buckets`` defaults to the session's shuffle partition count.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prefix = f"pitwall_{uuid.uuid4().hex[:8]}"
    names = {}
    for name, df in (("results", results), ("qualifying", qualifying), ("pit_stops", pit_stops)):
        table = f"{prefix}_{name}"
        (df.write.mode("errorifexists").bucketBy(buckets, *CLUSTER_KEYS)
         .sortBy(*CLUSTER_KEYS, CLUSTER_SORT[name])
         .option("path", table_path(location, name)).saveAsTable(table))
        names[name] = table
    return analyses.pit_strategy_join(spark.table(names["results"]), races,
                                      spark.table(names["qualifying"]), spark.table(names["pit_stops"]))


# Ad-hoc SQL -------------------------------------------------------------------------

def register_tables(spark: SparkSession, schemas: Mapping[str, Mapping[str, DataFrame]],
                    search_path: tuple[str, ...]) -> list[str]:
    """Register tables as temporary views, resolving each name in ``search_path``
    order: a name found in an earlier schema hides the same name in later ones."""
    registered: dict[str, DataFrame] = {}
    for schema in search_path:
        for name, df in schemas.get(schema, {}).items():
            registered.setdefault(name, df)
    for name, df in registered.items():
        df.createOrReplaceTempView(name)
    return sorted(registered)


def sql_query(spark: SparkSession, sql: str, params: Mapping[str, object] | None = None,
              schemas: Mapping[str, Mapping[str, DataFrame]] | None = None,
              schema: str | None = None, default_schema: str = "public") -> DataFrame:
    """Run a caller's SQL with named parameters (``:name``) bound by Spark.

    Table names resolve in ``schema`` first, then in ``default_schema``. Parameters
    are bound as literals by the SQL parser, never pasted into the text. A schema name
    that is unknown, begins with a digit or holds anything but letters, digits and
    underscores is refused. The names are gone after the call; the result keeps working.
    """
    schemas = schemas or {}
    if schema is not None and not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", schema):
        raise ValueError(f"invalid schema name {schema!r}")
    if schema is not None and schema not in schemas:
        raise ValueError(f"unknown schema {schema!r}; there are {', '.join(sorted(schemas))}")
    names = register_tables(spark, schemas, (schema, default_schema) if schema else (default_schema,))
    try:
        return spark.sql(sql, args=dict(params or {}))
    finally:
        for name in names:
            spark.catalog.dropTempView(name)


# Independent SQL (DuckDB) over the raw tables registered as views under their names.
def _models_sql() -> str:
    return models.BASE_TABLES_SQL


def _null(table: str, source: str, col: str) -> str:
    return (f"SELECT '{table}', 'not_null', '{col}', count(*) FILTER (WHERE {col} IS NULL) "
            f"FROM {source}")


def _unique(table: str, source: str, col: str) -> str:
    return (f"SELECT '{table}', 'unique', '{col}', (SELECT count(*) FROM (SELECT {col} FROM "
            f"{source} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))")


def _combination(table: str, source: str, cols: str) -> str:
    label = cols.replace(" ", "")
    return (f"SELECT '{table}', 'unique_combination', '{label}', (SELECT count(*) FROM "
            f"(SELECT {cols} FROM {source} GROUP BY {cols} HAVING count(*) > 1))")


def _related(col: str, parent: str) -> str:
    return (f"SELECT 'fact_race_results', 'relationships', '{col}', count(*) FROM fact "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {col} FROM {parent})")


_KEYS_SQL = [("seasons", "seasons", "year"), ("circuits", "circuits", "circuit_id"),
             ("drivers", "drivers", "driver_id"), ("constructors", "constructors", "constructor_id"),
             ("status", "race_status", "status_id"), ("races", "races", "race_id"),
             ("results", "results", "result_id"), ("dim_circuit", "circuits", "circuit_id"),
             ("dim_constructor", "constructors", "constructor_id"),
             ("dim_driver", "dim_driver", "driver_id"), ("dim_race", "dim_race", "race_id"),
             ("dim_status", "race_status", "status_id")]

_FACT_SQL = [
    _combination("fact_race_results", "fact", "race_id, driver_id"),
    "SELECT 'fact_race_results', 'expression', 'position_order', count(*) FILTER "
    "(WHERE NOT (position_order IS NULL OR position_order > 0)) FROM fact",
    "SELECT 'fact_race_results', 'expression', 'grid', count(*) FILTER "
    "(WHERE NOT (grid IS NULL OR grid >= 0)) FROM fact",
    "SELECT 'fact_race_results', 'expression', 'points', count(*) FILTER "
    "(WHERE NOT (points >= 0)) FROM fact",
] + [_null("fact_race_results", "fact", c) for c in
     ("race_id", "driver_id", "constructor_id", "status_id", "points", "position_order")] + [
    _related("race_id", "dim_race"), _related("driver_id", "dim_driver"),
    _related("constructor_id", "constructors"), _related("status_id", "race_status"),
    _combination("mart_quali_vs_finish", "mart_quali_vs_finish", "race_id, driver_id"),
    _combination("mart_pitstop_impact", "mart_pitstop_impact", "race_id, driver_id"),
    _combination("mart_driver_constructor_performance", "mart_driver_constructor_performance",
                 "season_year, driver_id, constructor_id"),
]

QUALITY_REPORT_SQL = (
    f"WITH {_models_sql()},\ntests (table_name, test_name, column_name, failures) AS (\n"
    + "\nUNION ALL ".join([q for t, src, c in _KEYS_SQL for q in (_null(t, src, c), _unique(t, src, c))]
                          + _FACT_SQL)
    + "\n)\nSELECT table_name, test_name, column_name, CAST(failures AS BIGINT) AS failures,"
    " failures = 0 AS passed\nFROM tests"
)

BUILD_WAREHOUSE_SQL = f"""WITH {_models_sql()}
SELECT * FROM (VALUES
    ('stg_seasons', 'view', (SELECT count(*) FROM seasons)),
    ('stg_circuits', 'view', (SELECT count(*) FROM circuits)),
    ('stg_drivers', 'view', (SELECT count(*) FROM drivers)),
    ('stg_constructors', 'view', (SELECT count(*) FROM constructors)),
    ('stg_status', 'view', (SELECT count(*) FROM race_status)),
    ('stg_races', 'view', (SELECT count(*) FROM races)),
    ('stg_results', 'view', (SELECT count(*) FROM results_first)),
    ('stg_qualifying', 'view', (SELECT count(*) FROM stg_qualifying)),
    ('stg_pit_stops', 'view', (SELECT count(*) FROM pit_one)),
    ('dim_circuit', 'table', (SELECT count(*) FROM circuits)),
    ('dim_constructor', 'table', (SELECT count(*) FROM constructors)),
    ('dim_driver', 'table', (SELECT count(*) FROM dim_driver)),
    ('dim_race', 'table', (SELECT count(*) FROM dim_race)),
    ('dim_status', 'table', (SELECT count(*) FROM race_status)),
    ('fact_race_results', 'table', (SELECT count(*) FROM fact)),
    ('mart_quali_vs_finish', 'table', (SELECT count(*) FROM mart_quali_vs_finish)),
    ('mart_pitstop_impact', 'table', (SELECT count(*) FROM mart_pitstop_impact)),
    ('mart_driver_constructor_performance', 'table',
     (SELECT count(*) FROM mart_driver_constructor_performance))
) AS t(model_name, materialized, row_count)"""
