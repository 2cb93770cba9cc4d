"""Property checks of the Column-level rules against plain Python statements of them."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roomreel.functions.dates import age_years, elapsed_hours
from roomreel.functions.values import python_float_text

stamps = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 12, 31))
days = st.dates(min_value=dt.date(1950, 1, 1), max_value=dt.date(2060, 12, 31))


def python_age(birthday: dt.datetime, as_of: dt.date) -> int:
    ref = dt.datetime(as_of.year, as_of.month, as_of.day)
    key = lambda t: (t.month, t.day, t.hour, t.minute, t.second, t.microsecond)
    if birthday <= ref:
        return ref.year - birthday.year - (1 if key(birthday) > key(ref) else 0)
    return ref.year - birthday.year + (1 if key(ref) > key(birthday) else 0)


@settings(max_examples=20, deadline=None)
@given(st.lists(stamps, min_size=1, max_size=40), days)
def test_age_years(spark, births, as_of):
    df = spark.createDataFrame([(b,) for b in births], "b timestamp_ntz")
    got = [r[0] for r in df.select(age_years("b", as_of)).collect()]
    assert got == [python_age(b, as_of) for b in births]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(stamps, stamps), min_size=1, max_size=40))
def test_elapsed_hours(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(elapsed_hours("a", "b")).collect()]
    want = [((b - a) // dt.timedelta(microseconds=1)) / 3.6e9 for a, b in pairs]
    assert all(math.isclose(g, w, rel_tol=1e-15, abs_tol=1e-12) for g, w in zip(got, want))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40))
def test_python_float_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(python_float_text(F.col("d"))).collect()]
    assert got == [repr(v) for v in values]
