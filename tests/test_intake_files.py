"""Raw JSON intake files read back element by element, broken files kept as one unreadable row."""

from __future__ import annotations

import json
import os

from roomreel.plans import intake
from roomreel.sources.intake_files import read_intake_files


def test_json_arrays_round_trip(spark, scratch):
    # Made-up intake files: one valid array, one array holding a non-object, one cut-off file.
    folder = os.path.join(scratch, "students")
    os.makedirs(folder)
    good = [{"id": 1, "name": "Zoë", "birthday": "2001-02-03", "sex": "F", "room": 7},
            {"id": "2", "name": "B", "birthday": 1313971200, "sex": "M", "room": 7.0, "extra": [1, 2]}]
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as f:
        json.dump(good, f, ensure_ascii=False, indent=2)
    with open(os.path.join(folder, "b.json"), "w", encoding="utf-8") as f:
        f.write('[{"id": 3, "name": "C", "birthday": "2001-02-03", "sex": "F", "room": 7}, 5]')
    with open(os.path.join(folder, "c.json"), "w", encoding="utf-8") as f:
        f.write('[{"id": 4, "name": "D"')
    records = read_intake_files(spark, folder, "student", relative_to=scratch)
    rows = sorted((r.source_file, r.entry_no, r.kind, r.payload) for r in records.collect())
    assert [(r[0], r[1]) for r in rows] == [("students/a.json", 0), ("students/a.json", 1), ("students/b.json", 0),
                                           ("students/b.json", 1), ("students/c.json", 0)]
    assert [json.loads(r[3]) for r in rows[:2]] == good
    unreadable = {(r.source_file, r.first_bad_entry) for r in intake.intake_unreadable_files(records).collect()}
    assert unreadable == {("students/b.json", 1), ("students/c.json", 0)}
    accepted = sorted(r.id for r in intake.validate_student_records(records).collect())
    assert accepted == [1, 2, 3]
