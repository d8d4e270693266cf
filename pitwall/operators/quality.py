"""Declarative data tests over finished tables, reported as one DataFrame.

Each test counts failing rows or values:

- ``not_null``: rows where the column is null;
- ``unique``: values held by more than one row (nulls ignored);
- ``unique_combination``: combinations held by more than one row (nulls group
  together);
- ``expression``: rows where a rule is false (a null result passes);
- ``relationships``: non-null child values without a parent row.

Row-level tests of one table are folded into one aggregate; the report is the union
of all test aggregates and stays lazy until collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("table_name", "test_name", "column_name", "failures", "passed")


@dataclass(frozen=True, eq=False)
class Test:
    table: str
    kind: str
    columns: tuple[str, ...]
    rule: Column | None = None
    parent: tuple[str, str] | None = None

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def not_null(table: str, column: str) -> Test:
    return Test(table, "not_null", (column,))


def unique(table: str, column: str) -> Test:
    return Test(table, "unique", (column,))


def unique_combination(table: str, *columns: str) -> Test:
    return Test(table, "unique_combination", tuple(columns))


def expression(table: str, column: str, rule: Column) -> Test:
    return Test(table, "expression", (column,), rule=rule)


def relationships(table: str, column: str, parent_table: str, parent_column: str) -> Test:
    return Test(table, "relationships", (column,), parent=(parent_table, parent_column))


def _row(test: Test, failures: Column) -> list[Column]:
    return [F.lit(test.table).alias("table_name"), F.lit(test.kind).alias("test_name"),
            F.lit(test.column_name).alias("column_name"),
            failures.cast("bigint").alias("failures")]


def _row_tests(df: DataFrame, tests: Sequence[Test]) -> DataFrame:
    """All row-level tests of one table in a single aggregate, one output row each."""
    aggs = []
    for i, t in enumerate(tests):
        if t.kind == "not_null":
            aggs.append(F.count_if(F.col(t.columns[0]).isNull()).alias(f"t{i}"))
        else:
            aggs.append(F.count_if(~F.coalesce(t.rule, F.lit(True))).alias(f"t{i}"))
    wide = df.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(*_row(t, F.col(f"t{i}"))) for i, t in enumerate(tests)
    ])).alias("r"))
    return stacked.select("r.*")


def _set_test(df: DataFrame, test: Test, tables: dict[str, DataFrame]) -> DataFrame:
    cols = list(test.columns)
    if test.kind == "unique":
        failing = df.filter(F.col(cols[0]).isNotNull()).groupBy(*cols).count().filter("count > 1")
    elif test.kind == "unique_combination":
        failing = df.groupBy(*cols).count().filter("count > 1")
    else:
        parent_table, parent_col = test.parent
        keys = tables[parent_table].select(F.col(parent_col).alias(cols[0]))
        failing = df.filter(F.col(cols[0]).isNotNull()).join(keys, cols[0], "left_anti")
    return failing.agg(F.count(F.lit(1)).alias("n")).select(*_row(test, F.col("n")))


_WIDTH = 3


def _integral(df: DataFrame, cols) -> bool:
    types = dict(df.dtypes)
    return all(types[c] in ("int", "bigint", "smallint", "tinyint") for c in cols)


def _stacked_duplicates(tables: dict[str, DataFrame], tests: list[tuple[int, Test]]) -> DataFrame:
    """Unique and combination tests on integer keys, all in one aggregation: each
    table's keys are stacked as (test, key) and duplicated keys counted per test."""
    parts = []
    for i, t in tests:
        df = tables[t.table]
        if t.kind == "unique":
            df = df.filter(F.col(t.columns[0]).isNotNull())
        keys = [F.col(c).cast("bigint") for c in t.columns]
        keys += [F.lit(None).cast("bigint")] * (_WIDTH - len(keys))
        parts.append(df.select(F.lit(i).alias("_t"),
                               F.struct(*[k.alias(f"k{j}") for j, k in enumerate(keys)]).alias("_k")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.groupBy("_t", "_k").count().filter("count > 1")
            .groupBy("_t").agg(F.count(F.lit(1)).alias("_f")))


def _stacked_orphans(tables: dict[str, DataFrame], tests: list[tuple[int, Test]]) -> DataFrame:
    """Relationship tests on integer keys in one aggregation: child and parent values
    are stacked per test, and child rows whose value no parent holds are counted."""
    parts = []
    for i, t in tests:
        col = t.columns[0]
        parent_table, parent_col = t.parent
        parts.append(tables[t.table].filter(F.col(col).isNotNull()).select(
            F.lit(i).alias("_t"), F.col(col).cast("bigint").alias("_v"),
            F.lit(1).alias("_child"), F.lit(0).alias("_parent")))
        parts.append(tables[parent_table].select(
            F.lit(i).alias("_t"), F.col(parent_col).cast("bigint").alias("_v"),
            F.lit(0).alias("_child"), F.lit(1).alias("_parent")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    per_value = stacked.groupBy("_t", "_v").agg(F.sum("_child").alias("_c"),
                                                F.max("_parent").alias("_p"))
    return per_value.filter(F.col("_p") == 0).groupBy("_t").agg(F.sum("_c").alias("_f"))


def run_tests(tables: dict[str, DataFrame], tests: Sequence[Test]) -> DataFrame:
    """The report ``(table_name, test_name, column_name, failures, passed)``, in test
    order.

    Row-level tests are folded into one aggregate per table; set-level tests on
    integer keys are stacked into one aggregation per kind, so the whole report needs
    a handful of shuffles however many tests it runs.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    duplicates, orphans = [], []
    by_table: dict[str, list[tuple[int, Test]]] = {}
    for i, t in enumerate(tests):
        if t.kind in ("not_null", "expression"):
            by_table.setdefault(t.table, []).append((i, t))
        elif t.kind in ("unique", "unique_combination") and len(t.columns) <= _WIDTH \
                and _integral(tables[t.table], t.columns):
            duplicates.append((i, t))
        elif t.kind == "relationships" and _integral(tables[t.table], t.columns) \
                and _integral(tables[t.parent[0]], [t.parent[1]]):
            orphans.append((i, t))
        else:
            parts.append(_set_test(tables[t.table], t, tables).withColumn("_order", F.lit(i)))
    for table, group in by_table.items():
        rows = _row_tests(tables[table], [t for _, t in group])
        index = F.create_map(*[x for i, t in group for x in (F.lit(f"{t.kind}|{t.column_name}"),
                                                              F.lit(i))])
        parts.append(rows.withColumn(
            "_order", index[F.concat_ws("|", F.col("test_name"), F.col("column_name"))]))
    for group, count in ((duplicates, _stacked_duplicates), (orphans, _stacked_orphans)):
        if not group:
            continue
        meta = spark.createDataFrame(
            [(i, t.table, t.kind, t.column_name) for i, t in group],
            "_t int, table_name string, test_name string, column_name string")
        found = count(tables, group)
        parts.append(meta.join(found, "_t", "left").select(
            "table_name", "test_name", "column_name",
            F.coalesce(F.col("_f"), F.lit(0)).cast("bigint").alias("failures"),
            F.col("_t").alias("_order")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return (report.withColumn("passed", F.col("failures") == 0)
            .orderBy("_order").select(*REPORT_COLUMNS))
