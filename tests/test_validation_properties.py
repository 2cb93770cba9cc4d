"""Generated intake payloads: the Spark type checks agree with the plain-Python statement of the rules."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from roomreel.operators.validate import parse_payloads, typed_intake
from tests import intake_rules as ref

MISSING = object()
numbers = st.one_of(
    st.integers(-10**12, 10**12), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False),
    st.booleans(), st.integers(0, 10**6).map(str), st.integers(0, 9999).map(lambda i: f"{i}.0"),
    st.sampled_from(["x1", "", " 7 ", "7.5", "+3", "-0", "1e3"]),
)
birthdays = st.one_of(
    st.sampled_from(["2011-08-22", "2011-02-30", "2011-8-2", "2011-08-22T01:00:00+03:00", "2011-08-22T10:11:12Z",
                     "2011-08-22 10:11", "2011-08-22T10:11:12.123", "2011-08-22T25:00:00", "31.12.2004",
                     "unknown", "2000-02-29T23:59:59-0130"]),
    st.integers(-10**9, 3 * 10**12), st.floats(-1e9, 1e9, allow_nan=False), st.booleans(),
)
texts = st.one_of(st.text(max_size=8), st.integers(0, 9))
sexes = st.sampled_from(["M", "F", "m", " F", "X", 1])


def field(strategy):
    return st.one_of(st.just(MISSING), st.none(), strategy)


records = st.fixed_dictionaries({"id": field(numbers), "name": field(texts), "birthday": field(birthdays),
                                 "sex": field(sexes), "room": field(numbers)})


@settings(max_examples=15, deadline=None)
@given(st.lists(records, min_size=1, max_size=60), st.sampled_from(["room", "student"]))
def test_typed_intake_matches_rules(spark, docs, kind):
    rows = []
    for i, doc in enumerate(docs):
        payload = json.dumps({k: v for k, v in doc.items() if v is not MISSING})
        rows.append(("f.json", i, kind, payload))
    df = spark.createDataFrame(rows, "source_file string, entry_no long, kind string, payload string")
    got = {r.entry_no: r for r in typed_intake(parse_payloads(df)).collect()}
    for _, entry, _, payload in rows:
        typed, failing = ref.validate(kind, ref.as_object(payload))
        row = got[entry]
        if typed is None:
            assert row.reason is not None and row.reason.startswith(failing + ":"), (payload, row.reason)
        else:
            assert row.reason is None, (payload, row.reason)
            assert (row.id, row.name) == (typed["id"], typed["name"]), payload
            if kind == "student":
                assert (row.birthday, row.sex, row.room) == (typed["birthday"], typed["sex"], typed["room"]), payload
