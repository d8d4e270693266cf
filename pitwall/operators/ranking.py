"""Ranks within groups: rank, dense rank, row number and n-tiles.

A plain window sends each group to one task. That is fine for small groups (one
season's team totals) and for top-k filters, where Spark cuts every group to its top
rows inside each task before the shuffle. A rank over every row of a large group (all
entries of a season) would put the whole group in one task, so :func:`rank_within`
and :func:`ntile_within` use ordered ranges instead:

1. range-partition the rows on (group, sort keys, tie breakers), so each partition
   holds a contiguous slice of the sort order and many equal keys spread over slices;
2. rank each row within its slice and group (a window over one slice), and write
   the result once, since slice numbers come from sampled bounds;
3. count rows per (slice, group) - a table of at most partitions + groups rows - and
   turn the counts into each slice's offset within its group;
4. add the offset to the local rank; a slice that begins amid equal keys takes their
   rank from the slice where they begin.

Ranks with gaps, row numbers and n-tiles follow exactly; a dense rank is the row number
of a row's key among the distinct keys. Where many rows share few keys, :func:`rank_by_keys`
ranks the keys by their counts and needs no slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_METHODS = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}
_SLICE, _LOCAL, _N, _BEFORE, _TOTAL, _TIED = "_slice", "_local", "_n", "_before", "_total", "_tied"


def window_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str,
                method: str = "rank") -> DataFrame:
    """Add ``out`` with a plain window; for small groups."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, _METHODS[method]().over(w))


def _sliced(df: DataFrame, group: Sequence[str], order: Sequence[Column], method: str,
            slices: int | None, ties: Sequence[str] = (), spread: Sequence[str] = ()) -> DataFrame:
    """Rows with their slice, local rank, and the slice's offset and group size."""
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(slices, *[F.col(g).asc_nulls_first() for g in group], *order, *spread)
    ranged = ranged.withColumn(_SLICE, F.spark_partition_id())
    # The slice of a row depends on sampled range bounds, so the locally ranked rows
    # are written once (a reliable checkpoint in the session's checkpoint directory)
    # and both the counts and the final join read that one copy.
    local = ranged.withColumn(
        _LOCAL, _METHODS[method]().over(Window.partitionBy(_SLICE, *group).orderBy(*order))
    ).checkpoint()
    key = F.struct(*ties) if ties else F.col(_LOCAL)
    counts = local.groupBy(_SLICE, *group).agg(
        F.count(F.lit(1)).alias(_N), F.min_by(key, _LOCAL).alias("_first"),
        F.max_by(key, _LOCAL).alias("_last"), F.max(_LOCAL).alias("_last_rank"))
    earlier = Window.partitionBy(*group).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    if ties:
        in_turn = Window.partitionBy(*group).orderBy(_SLICE)
        counts = counts.withColumn("_amid", F.coalesce(
            F.col("_first") == F.lag("_last").over(in_turn), F.lit(False)))
        begins = F.when(~F.col("_amid") | (F.col("_last_rank") > 1),
                        F.coalesce(F.sum(_N).over(earlier), F.lit(0)) + F.col("_last_rank"))
        counts = counts.withColumn("_begins", begins).withColumn(_TIED, F.when(
            F.col("_amid"), F.last("_begins", ignorenulls=True).over(earlier)))
    else:
        counts = counts.withColumn(_TIED, F.lit(None).cast("long"))
    offsets = counts.select(
        _SLICE, *group, _TIED,
        F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_BEFORE),
        F.sum(_N).over(Window.partitionBy(*group)).alias(_TOTAL),
    )
    return local.join(offsets, [_SLICE, *group])


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str,
                method: str = "rank", slices: int | None = None, ties: Sequence[str] = (),
                spread: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: ``method`` (``rank`` or ``row_number``) over ``order`` within each
    ``group``, computed over ordered slices so no group is held by one task.

    ``row_number`` needs a total order (end ``order`` with unique columns) for a
    deterministic result. With ``rank``, many rows with equal keys spread over slices if
    ``ties`` names the columns that ``order`` sorts by and ``spread`` columns that tell
    tied rows apart. ``dense_rank`` needs ``ties`` for this; without them it is a plain window.
    """
    if method == "dense_rank":
        if not ties:
            return window_rank(df, group, order, out, method)
        keys = rank_within(df.select(*group, *ties).distinct(), group, order, out, "row_number", slices)
        return _with_keys(df, keys, [*group, *ties], out)
    sliced = _sliced(df, group, order, method, slices, ties, spread)
    place = F.when((F.col(_LOCAL) == 1) & F.col(_TIED).isNotNull(), F.col(_TIED)).otherwise(
        F.col(_LOCAL) + F.col(_BEFORE))
    return sliced.withColumn(out, place.cast("int")).drop(_SLICE, _LOCAL, _BEFORE, _TOTAL, _TIED)


def rank_by_keys(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str,
                 keys: Sequence[str]) -> DataFrame:
    """Add ``out``, the rank within each ``group``, from the numbers of rows per distinct key.

    ``keys`` names the columns that ``order`` sorts by. Rows are counted by key inside every task first,
    so a group of any size is fine as long as its distinct keys fit in one task.
    """
    counts = df.groupBy(*group, *keys).agg(F.count(F.lit(1)).alias(_N))
    before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn(out, (F.coalesce(F.sum(_N).over(before), F.lit(0)) + 1).cast("int"))
    return _with_keys(df, ranked, [*group, *keys], out)


def _with_keys(df: DataFrame, keys: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    """Each row with its key's value of ``out``; a null in a key equals a null."""
    named = keys.select(*[F.col(c).alias(f"_of_{c}") for c in columns], out)
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in columns))
    return df.join(named, same).drop(*[f"_of_{c}" for c in columns])


def top_ranks(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str,
              limit: int, method: str = "rank") -> DataFrame:
    """Rows whose rank within the group is at most ``limit``, ties kept.

    Filtering on the rank right after a plain window lets Spark cut each group to its
    top rows inside every task before the shuffle, so a large group is never held
    whole.
    """
    return window_rank(df, group, order, out, method).filter(F.col(out) <= limit)


def ntile_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                 out: str, slices: int | None = None) -> DataFrame:
    """Cut each group, in ``order``, into ``n`` consecutive buckets.

    Bucket sizes differ by at most one and the earlier buckets are the larger, as SQL
    ``ntile`` does; the bucket follows from a row's number and its group's size.
    """
    sliced = _sliced(df, group, order, "row_number", slices)
    i = F.col(_LOCAL) + F.col(_BEFORE) - 1          # 0-based row number
    size, rem = F.floor(F.col(_TOTAL) / n), F.col(_TOTAL) % n
    big = rem * (size + 1)                           # rows in the larger buckets
    bucket = F.when(i < big, F.floor(i / (size + 1))).otherwise(
        rem + F.floor((i - big) / F.greatest(size, F.lit(1))))
    return sliced.withColumn(out, (bucket + 1).cast("int")).drop(
        _SLICE, _LOCAL, _BEFORE, _TOTAL, _TIED)
