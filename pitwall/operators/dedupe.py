"""Keep one row per key.

Keys that rarely repeat are found from the key and the order alone, and only later
copies are removed; other picks are aggregations rather than ``row_number`` windows. An aggregation is
combined map-side before the shuffle, so a key that holds a large share of the rows is
reduced in every task first instead of landing whole in one task; a window would send
every row of the key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.sources.raw import FILE_ORDER

_ROW = "_row"


def _pick(df: DataFrame, keys: Sequence[str], order: Column, drop: Sequence[str] = ()) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in drop]
    cols = [c for c in df.columns if c not in drop]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias(_ROW))
    return picked.select(*[F.col(c) if c in keys else F.col(f"{_ROW}.{c}") for c in cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str = FILE_ORDER,
                  keep_order: bool = False) -> DataFrame:
    """The first row per key by ``order_col`` (the file order by default).

    Later rows with the same key are skipped, never merged; the order must differ
    between them. The order column is dropped unless ``keep_order`` is set. Filters and
    column choices on the result reach the scan of ``df``.
    """
    renamed = {k: f"_of_{k}" for k in keys}
    repeats = (df.groupBy(*[F.col(k).alias(n) for k, n in renamed.items()])
               .agg(F.min(order_col).alias("_first"), F.count(F.lit(1)).alias("_copies"))
               .filter("_copies > 1"))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(n)) for k, n in renamed.items()))
    joined = df.join(repeats, same, "left").filter(
        F.isnull("_copies") | (F.col(order_col) == F.col("_first")))
    return joined.select(*[c for c in df.columns if keep_order or c != order_col])


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row that sorts first per key under ``order``.

    ``order`` is a list of ``asc(...)`` and ``desc(...)`` terms, turned into one
    comparable struct; the ordering must be total within a key (end it with a unique
    column) for the pick to be deterministic.
    """
    return _pick(df, keys, sort_key(order))


def drop_beaten(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """All rows but those that another row of their key sorts before under ``order``.

    Gives what :func:`best_per_key` gives, for wide tables whose keys rarely repeat: only
    keys and order are aggregated, and whole rows are moved once and never sorted, as they
    meet a hash table of the keys that repeat. ``order`` must be total within a key: rows
    that tie are all kept, and so are rows with a null in a key.
    """
    best = (df.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys])
            .agg(F.min(sort_key(order)).alias("_best"), F.count(F.lit(1)).alias("_copies"))
            .filter("_copies > 1").hint("shuffle_hash"))
    # Plain equality, unlike a null-safe one, lets a filter on a key reach both scans.
    same = reduce(and_, (F.col(k) == F.col(f"_of_{k}") for k in keys))
    joined = df.join(best, same, "left").filter(F.isnull("_copies") | (sort_key(order) == F.col("_best")))
    return joined.select(*df.columns)


def sort_key(order: Sequence[Column]) -> Column:
    """One struct that compares like the sort expressions ``order``.

    Each entry is ``(expression, ascending, nulls_last)``; see :func:`asc` and
    :func:`desc`.
    """
    fields = []
    for i, (expr, ascending, nulls_last) in enumerate(order):
        null_flag = expr.isNull() if nulls_last else expr.isNotNull()
        value = expr if ascending else -expr
        fields.append(null_flag.alias(f"n{i}"))
        fields.append(value.alias(f"v{i}"))
    return F.struct(*fields)


def asc(c: str | Column, nulls_last: bool = False) -> tuple[Column, bool, bool]:
    return (F.col(c) if isinstance(c, str) else c, True, nulls_last)


def desc(c: str | Column, nulls_last: bool = True) -> tuple[Column, bool, bool]:
    return (F.col(c) if isinstance(c, str) else c, False, nulls_last)


def one_per_key(df: DataFrame, keys: Sequence[str], cluster_by: Sequence[str] = ()) -> DataFrame:
    """One row per key for tables whose rows with equal keys are copies.

    With ``cluster_by`` (a subset of the key) the rows are first hash-partitioned on
    those columns, so the dedupe and any later aggregate or join on them share one
    shuffle.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    return df.dropDuplicates(list(keys))
