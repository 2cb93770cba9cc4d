"""A small load into a large store reads little of it and decides the same."""

from __future__ import annotations

import json

from roomreel.operators import load_plan
from roomreel.plans.intake import housing_load
from roomreel.sinks.housing_store import OUTCOME_SCHEMA, QUARANTINE_SCHEMA, HousingStore
from tests.conftest import assert_same_rows

STORED = 200_000


def _store(spark, root):
    """Rooms and students with even ids, dealt over four runs."""
    store = HousingStore(spark, root)
    store.create()
    for run in range(4):
        ids = spark.range(2 * run, 2 * STORED, 8, 2)
        store.write_run(ids.selectExpr("id", "'r' AS name"),
                        ids.selectExpr("id", "'s' AS name", "timestamp_ntz '2001-02-03' AS birthday", "'F' AS sex", "id AS room"),
                        spark.createDataFrame([], QUARANTINE_SCHEMA), spark.createDataFrame([], OUTCOME_SCHEMA))
    return store


def _rows_scanned(stored):
    stored.collect()
    leaves = stored._jdf.queryExecution().executedPlan()
    leaves = (leaves.executedPlan() if leaves.nodeName() == "AdaptiveSparkPlan" else leaves).collectLeaves()
    plans, scanned = [leaves.apply(i) for i in range(leaves.size())], {}
    while plans:
        plan = plans.pop()
        if plan.nodeName().endswith("QueryStage"):
            inner = plan.plan().collectLeaves()
            plans += [inner.apply(i) for i in range(inner.size())]
        elif "id#" in plan.output().mkString(","):
            scanned[plan.toString()] = plan.metrics().apply("numOutputRows").value()
    return sum(scanned.values())


def test_new_ids_skip_the_stored_files(spark, scratch):
    store = _store(spark, f"{scratch}/store")
    accepted = spark.createDataFrame([("student", 2_000 * i + 1, 2_000 * i + 3) for i in range(50)], "kind string, id long, room long")
    rooms, students = load_plan.stored_matches(accepted, store.rooms(), store.students())
    assert _rows_scanned(store.students().select("id")) == STORED
    assert _rows_scanned(students.select("id")) < STORED / 4 and students.isEmpty()
    assert _rows_scanned(rooms.select("id")) < STORED / 4 and rooms.isEmpty()


def test_small_loads_decide_as_large_ones(spark, scratch, monkeypatch):
    """Made-up files with stored, new and repeated ids, and rooms that are stored, new, missing or unknown."""
    rows = [("rooms/0", i, "room", json.dumps({"id": i, "name": "x"})) for i in range(9)]
    rows += [(f"students/{n}", i, "student", json.dumps({"id": 7 * n + i, "name": "x", "birthday": "2001-02-03", "sex": "F", "room": room}))
             for n in range(4) for i, room in enumerate([1, 10, 2 * STORED - 2, 8, 11 if n == 1 else 4])]
    records = spark.createDataFrame(rows, "source_file string, entry_no long, kind string, payload string")
    results = []
    for limit in (load_plan.NAMED_RECORDS, 0):
        monkeypatch.setattr(load_plan, "NAMED_RECORDS", limit)
        store = _store(spark, f"{scratch}/{limit}")
        outcomes = housing_load(store, records).collect()
        results.append((outcomes, store.rooms().where("id % 2 = 1").collect(), store.students().where("name = 'x'").collect()))
    for small, large in zip(*results):
        assert small
        assert_same_rows(small, large)
    assert {r.source_file: r.status for r in results[0][0]}["students/1"] == "failed"
