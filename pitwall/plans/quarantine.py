"""Loading despite bad rows: what keeps the schema rules is stored, the rest is set aside with its reasons.

The whole-batch loader in :mod:`pitwall.plans.warehouse` refuses a file with a single bad row. This
one judges rows one by one, in dependency order, so a row whose parent was rejected is rejected too. The
``quarantine`` table of the warehouse holds each rejected row as delivered, for the source to correct.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import normalize_nulls
from pitwall.operators.insert import read_stored
from pitwall.plans.warehouse import CsvFormat, create_tables, stored, table_path, work_dir
from pitwall.sources import csv as raw_csv
from pitwall.sources.raw import FILE_ORDER
from pitwall.sources.tables import LOAD_ORDER, SPECS, TableSpec

MISSING, PARENT, RULE, DUPLICATE = "missing", "parent", "rule", "duplicate"
QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = "table_name string, row_key string, reasons array<string>, delivered string, copies bigint"
_KEY, _REASONS, _DELIVERED = "_row_key", "_reasons", "_delivered"


def _row_key(columns: list[Column]) -> Column:
    return F.concat_ws("/", *[F.coalesce(c.cast("string"), F.lit("")) for c in columns])


def judged(spark: SparkSession, spec: TableSpec, csv_dir: str, warehouse: str, fmt: CsvFormat) -> DataFrame | None:
    """Typed rows of a raw file with their key as text, reasons to reject them and, where there
    are any, the row as delivered; None when the file is absent."""
    raw = raw_csv.read_raw(spark, f"{csv_dir.rstrip('/')}/{spec.csv_file}", spec, fmt.multiline)
    if raw is None:
        return None
    given = F.struct(*[F.col(c) for c in spec.file_columns])
    rows = raw_csv.coerce(raw.withColumn(_DELIVERED, given), spec, carry=(_DELIVERED,), null_markers=fmt.null_markers)
    flags = [c for c in rows.columns if c.startswith("_v:")]
    missing = [F.col(f"`{c}`") for c in flags if c.startswith("_v:not_null:")]
    broken = [F.col(f"`{c}`") for c in flags if not c.startswith("_v:not_null:")]
    rows = rows.select(*spec.names, FILE_ORDER, _DELIVERED, *[
        reduce(or_, rules, F.lit(False)).alias(f"_{reason}") for reason, rules in ((MISSING, missing), (RULE, broken))])
    orphaned = []
    for i, (column, parent, parent_key) in enumerate(spec.parents):
        known = stored(spark, warehouse, SPECS[parent]).select(F.col(parent_key).alias(f"_parent{i}"))
        rows = rows.join(known, F.col(column) == F.col(f"_parent{i}"), "left")
        orphaned.append(F.col(column).isNotNull() & F.col(f"_parent{i}").isNull())
    reasons = {MISSING: F.col(f"_{MISSING}"), PARENT: reduce(or_, orphaned, F.lit(False)), RULE: F.col(f"_{RULE}")}
    bad = reduce(or_, reasons.values())
    found = F.array_compact(F.array(*[F.when(hit, F.lit(reason)) for reason, hit in reasons.items()]))
    keys = _row_key([normalize_nulls(F.col(f"{_DELIVERED}.{k}"), fmt.null_markers) for k in spec.key])
    return rows.select(*spec.names, FILE_ORDER, F.when(bad | F.lit(bool(spec.unique)), keys).alias(_KEY),
                       F.when(bad, found).alias(_REASONS), F.when(bad, F.to_json(_DELIVERED)).alias(_DELIVERED))


def _kept(df: DataFrame, path: str) -> DataFrame:
    """The rows written to ``path`` and read back: Spark then knows their size and sends few rows to
    the many they are joined with, instead of moving both."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def first_rows(rows: DataFrame, keys: list[str], work: str) -> DataFrame:
    """The first row per key in file order; only rows whose key repeats are compared."""
    repeated = _kept(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*keys), f"{work}/repeated")
    if repeated.isEmpty():
        return rows
    first = rows.join(repeated, keys, "left_semi").groupBy(*keys).agg(F.min(FILE_ORDER).alias("_first"))
    return (rows.join(_kept(first, f"{work}/first"), keys, "left")
            .filter(F.isnull("_first") | (F.col(FILE_ORDER) == F.col("_first"))).drop("_first"))


def duplicates(counting: DataFrame, target: DataFrame, spec: TableSpec, work: str) -> DataFrame:
    """Keys of counting rows that hold a secondary unique value after another row: a stored one or,
    in file order, an earlier counting one. Values with a null part are never equal."""
    found = counting.select(*spec.key).limit(0)
    for i, columns in enumerate(spec.unique):
        key = F.struct(*spec.key)
        rows = counting.select(*spec.key, *columns, F.struct(F.lit(1).alias("new"), F.col(FILE_ORDER).alias("at")).alias("_at"))
        stored_rows = target.select(*spec.key, *columns, F.struct(
            F.lit(0).alias("new"), F.lit(None).cast(counting.schema[FILE_ORDER].dataType).alias("at")).alias("_at"))
        holders = rows.unionByName(stored_rows).dropna(subset=list(columns))
        several = reduce(or_, (F.min(k) < F.max(k) for k in spec.key))
        contested = _kept(holders.groupBy(*columns).agg(several.alias("_several")).filter("_several").select(*columns),
                          f"{work}/contested-{i}")
        if contested.isEmpty():
            continue
        holders = holders.join(contested, list(columns), "left_semi")
        first = holders.groupBy(*columns).agg(F.min_by(key, "_at").alias("_first"))
        later = holders.filter("_at.new = 1").join(first, list(columns)).filter(key != F.col("_first"))
        found = found.unionByName(later.select(*spec.key))
    return _kept(found.distinct(), f"{work}/duplicates")


def load_table(spark: SparkSession, spec: TableSpec, csv_dir: str, warehouse: str,
               fmt: CsvFormat = CsvFormat()) -> None:
    """Store the rows of one raw file that keep the rules and quarantine the others.

    A row can be rejected as ``missing`` (key or required value), ``parent`` (no stored
    parent row) or ``rule`` (range, length, time of day, number format), or for several of
    these. Of the rest, the first row per key counts and later ones are skipped; a counting
    row is rejected as ``duplicate`` if another holds its value in a secondary unique key
    before it. Only keys not stored yet are added, and only rejected rows not quarantined
    yet, so a second run changes nothing. Rejected rows are written before accepted ones:
    a load that stops in between is completed by running it again.
    """
    rows = judged(spark, spec, csv_dir, warehouse, fmt)
    if rows is None:
        return
    work = table_path(work_dir(spark, "judged"), spec.name)
    rows = _kept(rows, f"{work}/rows")
    key, target = list(spec.key), stored(spark, warehouse, spec)
    counting = first_rows(rows.filter(F.isnull(_REASONS)), key, work)
    taken = duplicates(counting, target, spec, work)
    late = counting.join(taken, key, "left_semi").withColumns(
        {_REASONS: F.array(F.lit(DUPLICATE)), _DELIVERED: F.to_json(F.struct(*spec.names))})
    columns = [F.lit(spec.name).alias("table_name"), F.col(_KEY).alias("row_key"),
               F.col(_REASONS).alias("reasons"), F.col(_DELIVERED).alias("delivered")]
    rejected = rows.filter(F.isnotnull(_REASONS)).select(*columns).unionByName(late.select(*columns))
    rejected = rejected.groupBy("table_name", "row_key", "reasons", "delivered").agg(F.count(F.lit(1)).alias("copies"))
    known = quarantined(spark, warehouse).filter(F.col("table_name") == spec.name)
    (rejected.join(known, ["table_name", "row_key", "reasons", "delivered"], "left_anti")
     .write.mode("append").parquet(table_path(warehouse, QUARANTINE)))
    accepted = counting.join(taken, key, "left_anti")
    if not target.isEmpty():
        new = accepted.select(*key).join(target.select(*key), key, "left_anti")
        accepted = accepted.join(_kept(new, f"{work}/new"), key, "left_semi")
    accepted.select(*spec.names).write.mode("append").parquet(table_path(warehouse, spec.name))


def quarantined(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every rejected row as delivered (JSON), with its reasons and how often it came."""
    schema = spark.createDataFrame([], QUARANTINE_SCHEMA).schema
    return read_stored(spark, table_path(warehouse, QUARANTINE), schema)


def load_with_quarantine(spark: SparkSession, csv_dir: str, warehouse: str,
                         fmt: CsvFormat = CsvFormat()) -> DataFrame:
    """Load every raw file in dependency order, setting bad rows aside.

    Returns what the quarantine holds afterwards: one row per table, row key and reason,
    with the number of rejected rows. A row key joins the key's values with ``/``.
    """
    create_tables(spark, warehouse)
    for spec in LOAD_ORDER:
        load_table(spark, spec, csv_dir, warehouse, fmt)
    return (quarantined(spark, warehouse)
            .select("table_name", "row_key", F.explode("reasons").alias("reason"), "copies")
            .groupBy("table_name", "row_key", "reason").agg(F.sum("copies").alias("copies")))
