"""The housing intake: validate raw JSON records and load new rooms and students.

``housing_load`` is the job: it plans the load of every intake file not yet loaded
(``roomreel.operators.load_plan``), writes the added rows, the quarantined rejects and the
per-file outcomes as committed runs of a ``HousingStore``, and returns the outcome of every
file loaded so far. Files are committed in order, in groups of a bounded number of records, so
a stopped load repeats its last group at most. Running it again over the same input plans no
file and changes nothing; running it after a stop finishes the remaining files.

The other functions expose single steps of the same rules for inspection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from roomreel.operators import load_plan as lp
from roomreel.operators import validate as v
from roomreel.sinks.housing_store import HousingStore

#: Records after which a load commits the files so far.
RECORDS_PER_COMMIT = 20_000_000


def typed_intake_records(records: DataFrame) -> DataFrame:
    """Every intake row parsed and typed once, also for the filters that follow.

    Filters on the typed columns (accepted, rejected) would otherwise be pushed below the
    projection and parse every payload again for each rule they test. Exploding an array of
    the one typed row stops that.
    """
    typed = lp.typed_records(records)
    return typed.select(F.explode(F.array(F.struct(*typed.columns))).alias("typed")).select("typed.*")


def validate_room_records(records: DataFrame) -> DataFrame:
    """Accepted room records: ``source_file, entry_no, id, name``."""
    typed = typed_intake_records(records.where(F.col("kind") == "room"))
    return typed.where(F.col("is_object") & F.col("reason").isNull()).select("source_file", "entry_no", "id", "name")


def validate_student_records(records: DataFrame) -> DataFrame:
    """Accepted student records: ``source_file, entry_no, id, name, birthday, sex, room``."""
    typed = typed_intake_records(records.where(F.col("kind") == "student"))
    return typed.where(F.col("is_object") & F.col("reason").isNull()).select(
        "source_file", "entry_no", "id", "name", "birthday", "sex", "room")


def intake_rejects(records: DataFrame) -> DataFrame:
    """Object records failing type validation: ``source_file, entry_no, kind, payload, reason``."""
    typed = typed_intake_records(records)
    return typed.where(F.col("is_object") & F.col("reason").isNotNull()).select(
        "source_file", "entry_no", "kind", "payload", "reason")


def intake_unreadable_files(records: DataFrame) -> DataFrame:
    """Files holding a payload that is not a JSON object: ``source_file, kind, first_bad_entry``."""
    return v.unreadable_files(v.parse_payloads(records))


def _accepted(records: DataFrame) -> DataFrame:
    return typed_intake_records(records).where(F.col("is_object") & F.col("reason").isNull())


def intake_constraint_violations(records: DataFrame) -> DataFrame:
    """Accepted records breaking a column limit: ``source_file, entry_no, kind, id, rule``."""
    return lp.constraint_violations(_accepted(records))


def intake_duplicate_ids(records: DataFrame) -> DataFrame:
    """Ids repeated among accepted records of one file: ``source_file, kind, id, copies, winning_entry``."""
    return lp.duplicate_ids(_accepted(records))


def intake_inserts(records: DataFrame, rooms: DataFrame, students: DataFrame) -> DataFrame:
    """The records a load would insert: ``source_file, entry_no, kind, id``."""
    plan = lp.plan_load(records, rooms, students)
    return plan.room_inserts.select("source_file", "entry_no", F.lit("room").alias("kind"), "id").unionByName(
        plan.student_inserts.select("source_file", "entry_no", F.lit("student").alias("kind"), "id"))


def intake_unknown_rooms(records: DataFrame, rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Student records a load would insert whose room is known nowhere: ``source_file, entry_no, id, room``."""
    return lp.plan_load(records, rooms, students).unknown_rooms


def _file_order() -> list:
    """Room files first, then student files, each in ``source_file`` order."""
    return [F.when(F.col("kind") == "room", F.lit(0)).otherwise(F.lit(1)), F.col("source_file")]


def pending_records(records: DataFrame, store: HousingStore, files_limit: int | None = None) -> DataFrame:
    """Intake rows of files no committed run has loaded, optionally only the first ``files_limit`` files."""
    pending = records.join(store.load_log().select("source_file"), "source_file", "left_anti")
    if files_limit is not None:
        files = pending.select("source_file", "kind").distinct()
        first = files.orderBy(*_file_order()).limit(files_limit).select("source_file")
        pending = pending.join(first, "source_file", "left_semi")
    return pending


def _position() -> Column:
    """Where a file stands in the loading order."""
    return F.struct(_file_order()[0].alias("turn"), F.col("source_file").alias("source_file"))


def file_groups(pending: DataFrame, records_per_commit: int) -> list[tuple]:
    """First and last position of every group of files that is committed at once, in loading order.

    A group ends with the file that brings it to ``records_per_commit``. What reaches the driver is
    one row for each group.
    """
    files = pending.groupBy("source_file", "kind").agg(F.count(F.lit(1)).alias("n")).select(_position().alias("at"), "n")
    before = F.coalesce(F.sum("n").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    grouped = files.select("at", F.floor(before / records_per_commit).alias("group"))
    rows = grouped.groupBy("group").agg(F.min("at").alias("first"), F.max("at").alias("last")).orderBy("group").collect()
    return [(row["first"], row["last"]) for row in rows]


def _within(first: Row, last: Row) -> Column:
    low, high = (F.struct(F.lit(x["turn"]).alias("turn"), F.lit(x["source_file"]).alias("source_file")) for x in (first, last))
    # The plain range of names lets the scan skip what can't belong to the group.
    names = F.col("source_file").between(first["source_file"], last["source_file"]) if first["turn"] == last["turn"] else F.lit(True)
    return names & (_position() >= low) & (_position() <= high)


def load_into(store: HousingStore, records: DataFrame, files_limit: int | None = None,
              run: str | None = None, records_per_commit: int = RECORDS_PER_COMMIT) -> None:
    """Plan and commit the load of the pending files of ``records`` into ``store``.

    With ``run`` all of them are committed as that run.
    """
    pending = pending_records(records, store, files_limit)
    groups = [None] if run is not None else [_within(*group) for group in file_groups(pending, records_per_commit)]
    for group in groups:
        plan = lp.plan_load(pending if group is None else pending.where(group), store.rooms(), store.students())
        store.write_run(
            rooms=plan.room_inserts.select("id", "name"),
            students=plan.student_inserts.select(*lp.STUDENT_FIELDS),
            quarantine=plan.rejects,
            outcomes=plan.outcomes,
            run=run,
        )


def housing_load(store: HousingStore, records: DataFrame, files_limit: int | None = None,
                 records_per_commit: int = RECORDS_PER_COMMIT) -> DataFrame:
    """Load pending intake files into ``store``; return the outcome of every file loaded so far."""
    load_into(store, records, files_limit, records_per_commit=records_per_commit)
    return store.load_log()


# Expected-result SQL (DuckDB dialect) for the checks that plain SQL can state.
INTAKE_UNREADABLE_FILES_SQL = """
SELECT source_file, MIN(kind) AS kind, MIN(entry_no) AS first_bad_entry
FROM intake_records
WHERE NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
GROUP BY source_file
"""
