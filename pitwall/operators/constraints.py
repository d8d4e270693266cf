"""Constraint checks that guard a write: keys, uniqueness, references and row rules.

Parquet tables enforce no constraints, so a batch is checked as a whole before any
row is written. Row rules are folded into one aggregate over the batch; each unique
key and each reference is one aggregate or anti-join. Only violation counts reach
the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A batch breaks table rules; ``violations`` maps each rule to its count."""

    def __init__(self, table: str, violations: Mapping[str, int]):
        self.table = table
        self.violations = dict(violations)
        detail = ", ".join(f"{k}={v}" for k, v in sorted(self.violations.items()))
        super().__init__(f"{table}: batch rejected ({detail})")


def count_row_rules(batch: DataFrame) -> dict[str, int]:
    """Counts of the ``_v:<rule>`` flag columns, in one pass over the batch."""
    flags = [c for c in batch.columns if c.startswith("_v:")]
    if not flags:
        return {}
    row = batch.agg(*[F.count_if(F.col(f"`{c}`")).alias(c[3:]) for c in flags]).first()
    return {k: int(v) for k, v in row.asDict().items()}


def duplicate_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values of ``cols`` held by more than one row; rows with a null part are ignored,
    as a SQL unique constraint ignores them."""
    cols = list(cols)
    present = df.dropna(subset=cols)
    return present.groupBy(*cols).count().filter(F.col("count") > 1)


def orphans(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null ``col`` matches no parent row."""
    keys = parent.select(F.col(parent_col).alias(col))
    return child.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_unique_over(batch: DataFrame, stored: DataFrame, unique: Sequence[Sequence[str]]) -> dict[str, int]:
    """Secondary unique keys over stored rows and the rows about to be added."""
    out = {}
    for cols in unique:
        both = batch.select(*cols).unionByName(stored.select(*cols))
        out[f"unique:{','.join(cols)}"] = duplicate_keys(both, cols).count()
    return out


def check_references(batch: DataFrame, parents: Sequence[tuple[str, DataFrame, str]]) -> dict[str, int]:
    """Counts of batch rows that reference a missing parent row."""
    return {f"references:{col}": orphans(batch, col, parent, pcol).count()
            for col, parent, pcol in parents}


def raise_on(table: str, counts: Mapping[str, int]) -> None:
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        raise ConstraintViolation(table, bad)
