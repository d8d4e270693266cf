"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def assert_same(spark_df, con, sql: str, ordered: bool = False, digits: int = 6,
                order_columns: list[str] | None = None):
    """Rows of ``spark_df`` equal the rows of ``sql``, as a multiset or in order.

    With ``order_columns`` only those columns must follow the same order, which
    checks a sort whose ties may come in any order.
    """
    got = normalize([tuple(r) for r in spark_df.collect()], digits)
    cur = con.execute(sql)
    want = normalize(cur.fetchall(), digits)
    names = [d[0] for d in cur.description]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    if order_columns:
        idx = [names.index(c) for c in order_columns]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in want]
    if ordered and not order_columns:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)
