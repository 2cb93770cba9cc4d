"""The intake validation and load against a file-by-file Python statement of the same rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from roomreel import jobs
from roomreel.plans import intake
from roomreel.sinks.housing_store import HousingStore
from tests import intake_rules as ref
from tests.conftest import assert_same_rows, dataset_dirs


def _records(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "intake_records.parquet")).to_pylist()
    return [(r["source_file"], r["entry_no"], r["kind"], r["payload"]) for r in t]


def _ids(tables_dir, name):
    return {r["id"] for r in pq.read_table(os.path.join(tables_dir, f"{name}.parquet"), columns=["id"]).to_pylist()}


@pytest.fixture(scope="module", params=dataset_dirs())
def case(request):
    d = request.param
    return d, ref.run_load(_records(d), _ids(d, "rooms"), _ids(d, "students"))


def test_validated_records(spark, case):
    d, (_, _, accepted, _, _, _) = case
    rooms = [(f, e, r["id"], r["name"]) for f, e, k, r in accepted if k == "room"]
    students = [(f, e, r["id"], r["name"], r["birthday"], r["sex"], r["room"]) for f, e, k, r in accepted
                if k == "student"]
    assert_same_rows(jobs.validate_room_records(spark, d).collect(), rooms)
    assert_same_rows(jobs.validate_student_records(spark, d).collect(), students)


def test_rejects_name_their_field(spark, case, scratch):
    d, (_, _, _, rejected, _, _) = case
    got = jobs.intake_rejects(spark, d, path=scratch + "/quarantine").collect()
    assert sorted((r.source_file, r.entry_no) for r in got) == sorted((f, e) for f, e, _, _ in rejected)
    fields = {(f, e): field for f, e, _, field in rejected}
    assert all(r.reason.startswith(fields[(r.source_file, r.entry_no)] + ":") for r in got)


def test_unreadable_files(spark, case):
    d, (_, _, _, _, unreadable, _) = case
    expected = [(f, k, e) for f, (k, e) in unreadable.items()]
    assert_same_rows(jobs.intake_unreadable_files(spark, d).collect(), expected)


def test_inserts_and_unknown_rooms(spark, case):
    d, (_, inserts, _, _, _, unknown) = case
    assert_same_rows(jobs.intake_inserts(spark, d).collect(), [(f, e, k, i) for f, e, k, i, _ in inserts])
    assert_same_rows(jobs.intake_unknown_rooms(spark, d).collect(), unknown)


def test_housing_load_outcomes_and_tables(spark, case, scratch):
    d, (outcomes, inserts, _, _, _, _) = case
    got = jobs.housing_load(spark, d, store_root=scratch).collect()
    assert_same_rows(got, [(f,) + o for f, o in outcomes.items()])
    store = HousingStore(spark, scratch)
    base_rooms = spark.read.parquet(os.path.join(d, "rooms.parquet")).collect()
    added = [(i, r["name"]) for f, e, k, i, r in inserts if k == "room"]
    assert_same_rows(store.rooms().collect(), [tuple(r) for r in base_rooms] + added)
    base_students = spark.read.parquet(os.path.join(d, "students.parquet")).collect()
    added = [(i, r["name"], r["birthday"], r["sex"], r["room"]) for f, e, k, i, r in inserts if k == "student"]
    assert_same_rows(store.students().collect(), [tuple(r) for r in base_students] + added)
    # A second load over the same input plans nothing and changes nothing.
    again = jobs.housing_load(spark, d, store_root=scratch).collect()
    assert_same_rows(again, got)
    assert store.rooms().count() == len(base_rooms) + len([1 for x in inserts if x[2] == "room"])


def test_restart_after_partial_runs(spark, case, scratch):
    d, (outcomes, _, _, _, _, _) = case
    records = spark.read.parquet(os.path.join(d, "intake_records.parquet"))
    store = jobs.seeded_store(spark, d, scratch)
    intake.load_into(store, records, files_limit=3)
    intake.load_into(store, records, files_limit=5)
    done = intake.housing_load(store, records).collect()
    assert_same_rows([(r.source_file, r.status) for r in done], [(f, o[1]) for f, o in outcomes.items()])


def test_constraints_and_duplicates(spark, case):
    d, (_, _, accepted, _, _, _) = case
    expected = []
    for f, e, k, r in accepted:
        if len(r["name"]) > 255:
            expected.append((f, e, k, r["id"], "name_length"))
        if not -2**31 <= r["id"] < 2**31:
            expected.append((f, e, k, r["id"], "id_range"))
        if k == "student" and not -2**31 <= r["room"] < 2**31:
            expected.append((f, e, k, r["id"], "room_range"))
    assert_same_rows(jobs.intake_constraint_violations(spark, d).collect(), expected)
    groups = {}
    for f, e, k, r in accepted:
        groups.setdefault((f, k, r["id"]), []).append(e)
    dups = [(f, k, i, len(es), min(es)) for (f, k, i), es in groups.items() if len(es) >= 2]
    assert_same_rows(jobs.intake_duplicate_ids(spark, d).collect(), dups)
