"""The housing job from JSON files to reports. All rooms, students and files here are made up for the test."""

from __future__ import annotations

import json
import os
import random

from roomreel import jobs
from roomreel.sinks.housing_store import HousingStore
from roomreel.sources.intake_files import read_arrays


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_json_files_to_caller_sql(spark, scratch):
    rejected = '{"sex": "F",  "id": "x", "name": "Eve", "birthday": "2001-02-03", "room": 1}'
    rooms = _write(scratch, "rooms.json", '[{"id": 1, "name": "Room #1"}, {"id": 2, "name": "Room #2"}]')
    students = _write(scratch, "students.json", '[{"id": 5, "name": "Ann", "birthday": "2001-02-03", "sex": "F", "room": 1},\n'
                      + rejected + "]")
    store, output = os.path.join(scratch, "store"), os.path.join(scratch, "reports")
    queries = [("students_of_room", "SELECT s.name FROM students s JOIN rooms r ON r.id = s.room WHERE r.id = :room")]
    empty = os.path.join(scratch, "no_tables_yet")
    status = jobs.housing_run(spark, empty, output=output, store_root=store, room_files=rooms, student_files=students,
                              named_sql=queries, params={"room": 1}).collect()
    assert [(r.report, r.status, r.row_count) for r in status] == [("students_of_room", "ok", 1)]
    written = [os.path.join(output, "students_of_room.json", name) for name in
               os.listdir(os.path.join(output, "students_of_room.json")) if name.startswith("part-")]
    assert [row for path in written for row in json.load(open(path, encoding="utf-8"))] == [{"name": "Ann"}]
    loaded = HousingStore(spark, store)
    assert [r.payload for r in loaded.quarantine().collect()] == [rejected]
    # The same files again change nothing, and the four reports run over the same store.
    status = jobs.housing_run(spark, empty, store_root=store, room_files=rooms, student_files=students).collect()
    assert [r.status for r in status] == ["ok"] * 4
    assert loaded.rooms().count() == 2 and loaded.students().count() == 1


def _elements(spark, folder: str) -> dict:
    found: dict = {}
    for row in sorted(read_arrays(spark, folder).collect(), key=lambda row: row.entry_no):
        found.setdefault(os.path.basename(row.source_file), []).append((row.entry_no, row.payload))
    return found


def test_elements_of_arrays(spark, scratch):
    good = {"mixed.json": (' [ {"a": [1, "]"]} ,2, "x,y" ]\n', ['{"a": [1, "]"]}', "2", '"x,y"']), "none.json": ("[]", []),
            "nested.json": ('[{"a": {"b": [{}, {"}": "\\"}"}]}}, {}]', ['{"a": {"b": [{}, {"}": "\\"}"}]}}', "{}"])}
    folder = os.path.join(scratch, "good")
    os.makedirs(folder)
    for name, (text, _) in good.items():
        _write(folder, name, text)
    assert _elements(spark, folder) == {name: list(enumerate(parts)) for name, (_, parts) in good.items() if parts}
    folder = os.path.join(scratch, "broken")
    os.makedirs(folder)
    for i, text in enumerate(("", "{}", "[", "[1", "[1,]", "[1 2]", "[1] 2", "[,]", "[{}]}", "[{}", '["a]', "{} []", "1, []")):
        _write(folder, f"{i}.json", text)
    found = _elements(spark, folder)
    assert len(found) == 13
    for parts in found.values():  # each holds something that no load accepts
        assert any(text is None or not text or text == "1 2" for _, text in parts)


def test_one_file_is_read_by_many_tasks(spark, scratch):
    draw = random.Random(11)
    texts = ['"', "\\", "}", "{", "[", "]", ",", "é", "\n", "x" * 40]
    rows = [{"id": i, "name": "".join(draw.choices(texts, k=draw.randint(0, 12))), "more": [{"n": i}] * draw.randint(0, 2)}
            for i in range(4_000)]
    parts = [json.dumps(row, ensure_ascii=i % 2 == 0, indent=draw.choice([None, 1])) for i, row in enumerate(rows)]
    _write(scratch, "rooms.json", "[" + " ,\n".join(parts) + "]")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9973")
    try:
        assert _elements(spark, os.path.join(scratch, "rooms.json"))["rooms.json"] == list(enumerate(parts))
        assert spark.read.option("lineSep", "}").text(os.path.join(scratch, "rooms.json")).rdd.getNumPartitions() > 20
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
