"""Column expressions shared by loaders, models and reports.

Everything here builds a ``Column`` and stays inside Spark's code generation: no
Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that a raw file uses for a missing value.
NULL_MARKERS = ("\\N", "")

# A time of day HH:mm:ss from 00:00:00 to 23:59:59.
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# A lap time M:SS.mmm.
LAP_TIME = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"

# Numbers pass through this wide decimal before they are narrowed, so that 1.0 and
# 1e3 read as integers and overflow can be told from junk.
WIDE = T.DecimalType(38, 10)


def normalize_nulls(c: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Null for a missing-value marker; any other text is kept verbatim."""
    return F.when(~c.isin(*markers), c)


def parse_wide(c: Column) -> Column:
    """Text as decimal(38,10), or null when it is not a number."""
    return c.try_cast(WIDE)


def plain_int(c: Column, target: T.DataType) -> Column:
    """Text of digits alone as a whole number, at a fraction of the cost of a decimal; null for other text."""
    return F.when(~c.contains("."), c.try_cast(target))


def coerce_int(c: Column, target: T.DataType = T.IntegerType()) -> Column:
    """Whole number of the target type; junk, fractions and overflow become null.

    Use :func:`int_violation` to tell a fraction or an overflow from a null.
    """
    wide = parse_wide(c)
    return F.coalesce(plain_int(c, target), F.when(wide == F.floor(wide), wide.try_cast(target)))


def int_violation(c: Column, target: T.DataType = T.IntegerType()) -> Column:
    """True when the text is a number that is not a whole value of the target type."""
    wide = parse_wide(c)
    broken = wide.isNotNull() & ((wide != F.floor(wide)) | wide.try_cast(target).isNull())
    return F.when(plain_int(c, target).isNull(), broken).otherwise(F.lit(False))


def coerce_decimal(c: Column, precision: int, scale: int) -> Column:
    """Decimal rounded to the column's scale; junk and overflow become null."""
    return F.round(parse_wide(c), scale).try_cast(T.DecimalType(precision, scale))


def decimal_violation(c: Column, precision: int, scale: int) -> Column:
    """True when a number does not fit decimal(precision, scale) after rounding."""
    wide = parse_wide(c)
    return wide.isNotNull() & coerce_decimal(c, precision, scale).isNull()


def coerce_date(c: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date in the given format; an impossible date becomes null."""
    return F.try_to_date(c, fmt)


def valid_time_of_day(c: Column) -> Column:
    """True for a valid HH:mm:ss time of day, null for a null input."""
    return c.rlike(TIME_OF_DAY)


def full_name(forename: Column, surname: Column) -> Column:
    """Forename, one space, surname, verbatim; a null part counts as empty text."""
    return F.concat(F.coalesce(forename, F.lit("")), F.lit(" "), F.coalesce(surname, F.lit("")))


def lap_time_ms(c: Column) -> Column:
    """Milliseconds of an ``M:SS.mmm`` lap time; null when the text has another form."""
    minutes = F.regexp_extract(c, LAP_TIME, 1)
    ok = c.rlike(LAP_TIME)
    ms = (
        minutes.cast("bigint") * 60000
        + F.regexp_extract(c, LAP_TIME, 2).cast("bigint") * 1000
        + F.regexp_extract(c, LAP_TIME, 3).cast("bigint")
    )
    return F.when(ok, ms)


def in_list_or_all(c: Column, values: Iterable | None) -> Column:
    """Membership filter where an empty or missing list means no filter."""
    values = list(values or [])
    return c.isin(values) if values else F.lit(True)


def season_between(c: Column, start: int | None, end: int | None) -> Column:
    """Inclusive season range; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond
