"""Raw CSV files: scan, bind columns by position, clean and coerce to table types.

Every field is read as text (never with schema inference), a header is required but
its names are discarded, and each row carries its file order in ``_file_order``
(file name, block offset, then position within the block) for first-row-wins rules.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import columns as C
from pitwall.sources.raw import FILE_ORDER
from pitwall.sources.tables import TableSpec

# Options shared by the reader and by anyone writing files for it: RFC 4180 quoting
# (a quote inside a value is doubled) and the null marker \N.
CSV_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\\N", "encoding": "UTF-8"}

_CORRUPT = "_corrupt_record"


class RaggedFileError(ValueError):
    """A header or a row does not have the table's number of columns."""


def _header_width(spark: SparkSession, path: str) -> int | None:
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return None
    return len(next(csv.reader(io.StringIO(first[0][0]))))


def csv_file_order() -> Column:
    return F.struct(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_raw(spark: SparkSession, path: str, spec: TableSpec, multiline: bool = False) -> DataFrame | None:
    """The file as text columns named by position, with ``_file_order``.

    Returns None when the file is missing or empty. Raises :class:`RaggedFileError`
    when the header width differs from the table's; a ragged data row surfaces as a
    non-null ``_corrupt_record`` (see :func:`ragged_rows`).
    """
    if not exists(spark, path):
        return None
    names = list(spec.file_columns)
    width = _header_width(spark, path)
    if width is None:
        return None
    if width != len(names):
        raise RaggedFileError(f"{spec.name}: header has {width} columns, expected {len(names)}")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names]
                          + [T.StructField(_CORRUPT, T.StringType())])
    df = (spark.read.options(**CSV_OPTIONS)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _CORRUPT)
          .option("multiLine", str(multiline).lower())
          .schema(schema).csv(path))
    return df.select(*names, _CORRUPT, csv_file_order().alias(FILE_ORDER))


def ragged_rows() -> Column:
    return F.col(_CORRUPT).isNotNull()


def typed_value(spec: TableSpec, name: str, text: Column) -> Column:
    """The text of one field coerced to the column's stored type."""
    t = spec.type_of(name)
    if isinstance(t, (T.IntegerType, T.LongType)):
        return C.coerce_int(text, t)
    if isinstance(t, T.DecimalType):
        return C.coerce_decimal(text, t.precision, t.scale)
    if isinstance(t, T.DateType):
        return C.coerce_date(text)
    return text


def row_violations(spec: TableSpec, text: dict[str, Column], value: dict[str, Column]) -> dict[str, Column]:
    """Per-row rule checks, each a boolean column that is true on a violation."""
    rules: dict[str, Column] = {}
    for name in spec.required:
        rules[f"not_null:{name}"] = value[name].isNull()
    for name in spec.positive:
        rules[f"positive:{name}"] = value[name] <= 0
    for name, limit in spec.max_length:
        if name in text:
            rules[f"max_length:{name}"] = F.length(text[name]) > limit
    for name in spec.time_columns:
        rules[f"time_of_day:{name}"] = text[name].isNotNull() & ~C.valid_time_of_day(text[name])
    for name, t in spec.columns:
        if name not in text:
            continue
        if isinstance(t, (T.IntegerType, T.LongType)):
            rules[f"whole_number:{name}"] = C.int_violation(text[name], t)
        elif isinstance(t, T.DecimalType):
            rules[f"decimal_range:{name}"] = C.decimal_violation(text[name], t.precision, t.scale)
    return {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}


def coerce(raw: DataFrame, spec: TableSpec, carry: tuple[str, ...] = (),
           null_markers=C.NULL_MARKERS) -> DataFrame:
    """Typed table columns in table order, plus ``_file_order``, the ``carry``
    columns and one boolean ``_v:<rule>`` column per row rule. Columns the file
    lacks are added as null; text equal to one of ``null_markers`` is null."""
    text = {n: C.normalize_nulls(F.col(n), null_markers) for n in spec.file_columns}
    value = {}
    for name, t in spec.columns:
        value[name] = typed_value(spec, name, text[name]) if name in text else F.lit(None).cast(t)
    rules = row_violations(spec, text, value)
    rules["ragged_row"] = ragged_rows()
    return raw.select(
        *[value[n].cast(spec.type_of(n)).alias(n) for n in spec.names],
        F.col(FILE_ORDER), *carry,
        *[rule.alias(f"_v:{name}") for name, rule in rules.items()],
    )
