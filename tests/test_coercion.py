"""Text-to-value coercion against plain Python, over generated inputs."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import columns as C

texts = st.one_of(
    st.integers(-10**12, 10**12).map(str),
    st.integers(-10**6, 10**6).map(lambda i: f"{i}.0"),
    st.integers(1, 99).map(lambda i: f"{i}e3"),
    st.decimals(-10**5, 10**5, places=3, allow_nan=False, allow_infinity=False).map(str),
    st.sampled_from(["", "\\N", "x", "1.5", " 7", "NA", "1e400"]),
)


def python_int(text: str):
    if text in ("", "\\N"):
        return None
    try:
        value = Decimal(text.strip())
    except Exception:
        return None
    if not value.is_finite() or value != value.to_integral_value():
        return None
    value = int(value)
    return value if -2**31 <= value < 2**31 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_coerce_int_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(C.coerce_int(C.normalize_nulls(F.col("t")))).collect()]
    assert got == [python_int(v) for v in values]


def test_lap_time_and_time_of_day(spark):
    df = spark.createDataFrame([("1:23.456",), ("0:59.999",), ("83.456",), ("1:60.000",), (None,)], "t string")
    got = [r[0] for r in df.select(C.lap_time_ms(F.col("t"))).collect()]
    assert got == [83456, 59999, None, None, None]
    times = spark.createDataFrame([("13:10:00",), ("25:61:00",), ("99:99:99",), ("00:00:00",)], "t string")
    assert [r[0] for r in times.select(C.valid_time_of_day(F.col("t"))).collect()] == [True, False, False, True]


def test_digits_need_no_decimal(spark):
    texts = ["7", " -3 ", "7.0", "7e0", "7.5", "x", "", None, "3000000000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    t = F.col("t")
    rows = df.select(C.plain_int(t, T.IntegerType()), C.coerce_int(t), C.int_violation(t)).collect()
    assert [tuple(r) for r in rows] == [
        (7, 7, False), (-3, -3, False), (None, 7, False), (None, 7, False), (None, None, True), (None, None, False),
        (None, None, False), (None, None, False), (None, None, True)]
