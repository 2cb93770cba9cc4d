"""Hand-written intake payloads (made up for the test) at the edges of the typing rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from roomreel.plans.intake import (
    housing_load, intake_constraint_violations, validate_room_records, validate_student_records)
from roomreel.sinks.housing_store import HousingStore
from tests.conftest import assert_same_rows


def _records(spark, kind, payloads):
    return spark.createDataFrame([("f", i, kind, p) for i, p in enumerate(payloads)],
                                 "source_file string, entry_no long, kind string, payload string")


def test_whole_numbers_are_not_rounded(spark):
    rows = _records(spark, "room", ['{"id": 7.00000000001, "name": "a"}', '{"id": 7.0, "name": "b"}', '{"id": 1, "id": 8, "name": "c"}'])
    assert [(r.entry_no, r.id) for r in validate_room_records(rows).orderBy("entry_no").collect()] == [(1, 7), (2, 8)]


def test_birthdays_at_the_edges(spark):
    births = ["2001-02-03T04:05:06.1234567", "2001-02-03T04:05:06+99:99", 1e15, "2001-02-03T04:05:06+02:00"]
    rows = _records(spark, "student", [json.dumps({"id": i, "name": "x", "birthday": b, "sex": "M", "room": 1})
                                       for i, b in enumerate(births)])
    assert {r.id: r.birthday for r in validate_student_records(rows).collect()} == {
        0: dt.datetime(2001, 2, 3, 4, 5, 6, 123456), 3: dt.datetime(2001, 2, 3, 2, 5, 6)}


def test_whole_numbers_of_any_length_break_the_limits(spark):
    ids = ["123456789012345678901", "-" + "9" * 45, '"99999999999999999999999"', "1e40", '"9223372036854775808.0"']
    rows = _records(spark, "room", ['{"id": %s, "name": "a"}' % i for i in ids] + ['{"id": 123456789012345678901.5, "name": "a"}'])
    assert validate_room_records(rows).count() == 5
    assert [(r.entry_no, r.rule) for r in intake_constraint_violations(rows).orderBy("entry_no").collect()] == [
        (i, "id_range") for i in range(5)]


def test_a_stopped_load_repeats_one_group_of_files(spark, scratch, monkeypatch):
    """Made-up files; the third commit fails as if the job were stopped."""
    rows = [(f"{kind}s/{n}.json", i, kind, json.dumps({"id": 10 * n + i, "name": "x", "birthday": "2001-02-03", "sex": "F", "room": 10 * n}))
            for kind in ("room", "student") for n in range(4) for i in range(5)]
    records = spark.createDataFrame(rows, "source_file string, entry_no long, kind string, payload string")
    whole, parts = HousingStore(spark, f"{scratch}/whole"), HousingStore(spark, f"{scratch}/parts")
    whole.create()
    parts.create()
    expected = housing_load(whole, records).collect()
    write, commits = HousingStore.write_run, []

    def stops(self, **frames):
        if len(commits) == 2:
            raise KeyboardInterrupt
        commits.append(frames["outcomes"].count())
        return write(self, **frames)

    monkeypatch.setattr(HousingStore, "write_run", stops)
    with pytest.raises(KeyboardInterrupt):
        housing_load(parts, records, records_per_commit=10)
    assert commits == [2, 2] and parts.load_log().count() == 4 and parts.rooms().count() == 20
    monkeypatch.setattr(HousingStore, "write_run", write)
    assert_same_rows(housing_load(parts, records, records_per_commit=10).collect(), expected)
    assert_same_rows(parts.students().collect(), whole.students().collect())
    assert parts.committed_runs().count() == 5  # the base and four groups
