"""Exports round-trip: every written document parses and holds exactly the result's rows."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import xml.etree.ElementTree as ET
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roomreel.functions.values import python_float_text
from roomreel.sinks import export

SCHEMA = "id bigint, name string, paid decimal(5,2), at timestamp_ntz, day date, score double, ok boolean"
# Made-up rows covering NULLs, non-ASCII text, XML special characters and microseconds.
ROWS = [
    (1, "Ann <&> \"q\"", Decimal("0.10"), dt.datetime(2024, 2, 29, 10, 0, 0), dt.date(2024, 2, 29), 22.5, True),
    (2, "Zoë  ", None, dt.datetime(2024, 3, 1, 0, 0, 0, 1), None, 1e7, False),
    (3, None, Decimal("0.00"), None, dt.date(2023, 1, 1), None, None),
]


def _parts(path):
    return sorted(p for p in glob.glob(os.path.join(path, "part-*")))


def test_json_documents_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    path = os.path.join(scratch, "out.json")
    assert export.export(df, "JSON", path) == 3
    rows = []
    for part in _parts(path):
        text = open(part, encoding="utf-8").read()
        doc = json.loads(text)
        assert isinstance(doc, list)
        if doc:
            assert text.startswith("[\n  {\n    \"id\": ")
        rows.extend(doc)
    assert "Zoë" in "".join(open(p, encoding="utf-8").read() for p in _parts(path))
    assert sorted(r["id"] for r in rows) == [1, 2, 3]
    first = next(r for r in rows if r["id"] == 1)
    assert list(first) == ["id", "name", "paid", "at", "day", "score", "ok"]
    assert first == {"id": 1, "name": "Ann <&> \"q\"", "paid": 0.1, "at": "2024-02-29T10:00:00", "day": "2024-02-29",
                     "score": 22.5, "ok": True}
    second = next(r for r in rows if r["id"] == 2)
    assert second["paid"] is None and second["at"] == "2024-03-01T00:00:00.000001" and second["score"] == 1e7


def test_xml_documents_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(2)
    path = os.path.join(scratch, "out.xml")
    assert export.export(df, "xml", path) == 3
    items = []
    for part in _parts(path):
        text = open(part, encoding="utf-8").read()
        assert text.startswith("<?xml version='1.0' encoding='utf-8'?>\n<results")
        items.extend(ET.fromstring(text.split("\n", 1)[1]).findall("item"))
    assert len(items) == 3
    by_id = {i.find("id").text: {c.tag: (c.text or "") for c in i} for i in items}
    assert by_id["1"] == {"id": "1", "name": "Ann <&> \"q\"", "paid": "0.10", "at": "2024-02-29 10:00:00",
                          "day": "2024-02-29", "score": "22.5", "ok": "True"}
    assert by_id["2"]["score"] == "10000000.0" and by_id["2"]["paid"] == "" and by_id["2"]["name"] == "Zoë  "
    assert by_id["2"]["at"] == "2024-03-01 00:00:00.000001"
    assert by_id["3"]["name"] == "" and by_id["3"]["ok"] == ""


def test_empty_results_write_empty_documents(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).where("id > 10")
    jpath, xpath = os.path.join(scratch, "e.json"), os.path.join(scratch, "e.xml")
    assert export.export(df, "json", jpath) == 0
    assert export.export(df, "xml", xpath) == 0
    assert all(json.loads(open(p).read()) == [] for p in _parts(jpath)) and _parts(jpath)
    for p in _parts(xpath):
        assert ET.fromstring(open(p).read().split("\n", 1)[1]).tag == "results"


@pytest.mark.parametrize("fmt", ["csv", "", " json"])
def test_unsupported_format_writes_nothing(spark, scratch, fmt):
    df = spark.createDataFrame(ROWS, SCHEMA)
    target = os.path.join(scratch, "deep", "folder", "x.out")
    with pytest.raises(ValueError):
        export.export(df, fmt, target)
    assert not os.path.exists(target)
    assert os.path.isdir(os.path.dirname(target))


def test_python_float_text(spark):
    values = [0.0, -0.0, 1.0, 0.1, 22.5, 1e-4, 1.5e-4, 1e-5, 1.2345e-5, 1e7, 12345678.9, 1e15, 123456789012345.6,
              1e16, 1.5e16, 1e22, -2.5e-7, 3.141592653589793, 2.0 ** 60, float("inf"), float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(python_float_text(F.col("d"))).collect()]
    assert got == [repr(v) for v in values]


def test_json_round_trip_of_generated_text(spark, scratch):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    counter = iter(range(10**6))

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.text(max_size=20), min_size=0, max_size=30))
    def check(names):
        rows = [(i, n) for i, n in enumerate(names)]
        df = spark.createDataFrame(rows, "id long, name string")
        path = os.path.join(scratch, f"gen{next(counter)}.json")
        export.export_json(df, path)
        got = [o for p in _parts(path) for o in json.loads(open(p, encoding="utf-8").read())]
        assert sorted((o["id"], o["name"]) for o in got) == rows

    check()


def test_unsupported_batch_format_fails_every_report(spark, scratch):
    from roomreel import jobs

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = jobs.housing_report_batch(spark, d, fmt="csv", output=os.path.join(scratch, "out")).collect()
    assert [r.status for r in rows] == ["failed"] * 4 and all(r.row_count is None for r in rows)
    ok = jobs.housing_report_batch(spark, d, fmt="XML", output=os.path.join(scratch, "out")).collect()
    assert [r.status for r in ok] == ["ok"] * 4
    assert all(r.path.endswith(".XML") and os.path.isdir(r.path) for r in ok)
