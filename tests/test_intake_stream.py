"""Intake files that arrive as a stream load in few runs, with the outcomes of the batch load."""

from __future__ import annotations

import json

import pytest

from roomreel.plans.intake import housing_load
from roomreel.sinks.housing_store import HousingStore
from roomreel.sources.tables import INTAKE_SCHEMA
from roomreel.streaming.common import drain
from roomreel.streaming.intake_stream import start_intake_load

STUDENT = {"birthday": "2001-02-03T00:00:00.000000", "sex": "F"}


def _files() -> list[list[tuple]]:
    """Made-up intake files: a room file, then student files that share ids, one naming an unknown room."""
    rooms = [("rooms/0.json", i, "room", json.dumps({"id": i, "name": f"Room {i}"})) for i in range(3)]
    students = [[(f"students/{n:02d}.json", i, "student",
                  json.dumps({"id": 2 * n + i, "name": f"S{n}", "room": 9 if n == 2 else i, **STUDENT})) for i in range(3)]
                for n in range(4)]
    return [rooms, *students]


@pytest.mark.parametrize("bytes_per_batch, runs", [(None, 1), (1, 5)])
def test_waiting_files_load_together_up_to_a_size(spark, scratch, bytes_per_batch, runs):
    files = _files()
    for rows in files:
        spark.createDataFrame(rows, INTAKE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    store = HousingStore(spark, f"{scratch}/streamed")
    store.create()
    limit = {} if bytes_per_batch is None else {"bytes_per_batch": bytes_per_batch}
    drain(start_intake_load(spark, f"{scratch}/feed", store, f"{scratch}/checkpoint", **limit))
    assert store.committed_runs().count() == 1 + runs

    whole = HousingStore(spark, f"{scratch}/whole")
    whole.create()
    records = spark.createDataFrame([row for rows in files for row in rows], INTAKE_SCHEMA)
    want = sorted(housing_load(whole, records).collect())
    assert sorted(store.load_log().collect()) == want
    assert {r["source_file"] for r in want if r["status"] == "failed"} == {"students/02.json"}
    assert sorted(store.students().collect()) == sorted(whole.students().collect())
