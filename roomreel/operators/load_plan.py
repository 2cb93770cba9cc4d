"""The housing load as set operations: which intake files load and which records they insert.

The load's rules are sequential -- room files in ``source_file`` order, then student
files in ``source_file`` order, each all-or-nothing and each seeing what earlier files
stored -- but their outcome can be computed without visiting files one by one:

* A room file fails only for its own content (a payload that is not a JSON object, or an
  accepted record breaking a column limit), so room outcomes are independent. An id is
  inserted by the earliest loading file that holds it, with that file's lowest accepted
  ``entry_no``, unless the id is already stored.
* A student file can also fail because a record it *would insert* names a room that is
  neither stored nor inserted by a room file. Which records a file would insert depends
  on which earlier files loaded (an id inserted earlier is skipped later). Failures only
  ever cause more failures, so the failed set is the least fixed point of
  ``failed = intrinsic | {files with a live record naming an unknown room}``, reached by
  iterating from the intrinsic failures. Each round is one distributed job; the number of
  rounds is the length of the longest chain of failures, not the number of files.

A load of few records names its ids to the scans of the stored tables, which then skip what can't
hold them; a larger one would find some of its ids in every file and reads all stored ids.

All heavy steps are aggregations keyed by ``(file, id)`` or ``id``, so no file, id or
kind is ever funnelled through a single task, and payloads are parsed exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.operators.validate import parse_payloads, typed_intake
from roomreel.session import materialize, spread

INT_MIN, INT_MAX = -2_147_483_648, 2_147_483_647
NAME_LIMIT = 255
#: Accepted records up to which a load names its ids to the scans of the stored tables.
NAMED_RECORDS = 10_000
STUDENT_FIELDS = ["id", "name", "birthday", "sex", "room"]


@dataclass
class LoadPlan:
    """Everything one load run decides, as lazy DataFrames over a materialised record set."""

    typed: DataFrame
    outcomes: DataFrame
    room_inserts: DataFrame
    student_inserts: DataFrame
    unknown_rooms: DataFrame
    rounds: int

    @property
    def rejects(self) -> DataFrame:
        return self.typed.where(F.col("is_object") & F.col("reason").isNotNull()).select(
            "source_file", "entry_no", "kind", "payload", "reason")

    @property
    def accepted(self) -> DataFrame:
        return self.typed.where(F.col("is_object") & F.col("reason").isNull())


def typed_records(records: DataFrame) -> DataFrame:
    """Every intake row with ``is_object``, the typed fields and a rejection ``reason``.

    Payloads are parsed once; both record kinds are typed in the same projection.
    """
    return typed_intake(parse_payloads(spread(records)))


def constraint_violations(accepted: DataFrame) -> DataFrame:
    """One row per accepted record and broken column limit: ``name_length``, ``id_range``, ``room_range``."""
    rules = F.array_compact(F.array(
        F.when(F.char_length("name") > NAME_LIMIT, F.lit("name_length")),
        F.when(~F.col("id").between(INT_MIN, INT_MAX), F.lit("id_range")),
        F.when((F.col("kind") == "student") & ~F.col("room").between(INT_MIN, INT_MAX), F.lit("room_range")),
    ))
    return accepted.select("source_file", "entry_no", "kind", "id", F.explode(rules).alias("rule"))


def duplicate_ids(accepted: DataFrame) -> DataFrame:
    """Ids held by two or more accepted records of one file, with the winning (lowest) entry."""
    return (
        accepted.groupBy("source_file", "kind", "id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("entry_no").alias("winning_entry"))
        .where(F.col("copies") >= 2)
        .select("source_file", "kind", "id", F.col("copies").cast("long"), "winning_entry")
    )


def _first_per_file(accepted: DataFrame) -> DataFrame:
    """The accepted record with the lowest ``entry_no`` for every ``(file, id)``."""
    best = F.min(F.struct("entry_no", *STUDENT_FIELDS[1:])).alias("best")
    return accepted.groupBy("kind", "source_file", "id").agg(best).select(
        "kind", "source_file", "id", "best.entry_no", *[f"best.{c}" for c in STUDENT_FIELDS[1:]])


def _earliest_loading(candidates: DataFrame, failed: DataFrame) -> DataFrame:
    ok = candidates.join(failed, "source_file", "left_anti")
    return ok.groupBy("id").agg(F.min("source_file").alias("first_ok"))


def _with_ids(stored: DataFrame, ids: set[int | None]) -> DataFrame:
    """The stored rows with one of these ids, as a filter that the Parquet scan can use."""
    named = sorted(i for i in ids if i is not None and INT_MIN <= i <= INT_MAX)
    return stored.where(f"id IN ({', '.join(map(str, named))})" if named else "false")


def stored_matches(accepted: DataFrame, stored_rooms: DataFrame, stored_students: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored rooms and students that a load of ``accepted`` has to know: all, unless it is small."""
    few = accepted.select("kind", "id", "room").limit(NAMED_RECORDS + 1).collect()
    if len(few) > NAMED_RECORDS:
        return stored_rooms, stored_students
    rooms = {row["id"] if row["kind"] == "room" else row["room"] for row in few}
    return _with_ids(stored_rooms, rooms), _with_ids(stored_students, {row["id"] for row in few if row["kind"] == "student"})


def plan_load(records: DataFrame, stored_rooms: DataFrame, stored_students: DataFrame) -> LoadPlan:
    """Decide the outcome of loading ``records`` into tables currently holding the stored rows."""
    typed = materialize(typed_records(records), "typed_intake")
    accepted = typed.where(F.col("is_object") & F.col("reason").isNull())
    stored_rooms, stored_students = stored_matches(accepted, stored_rooms, stored_students)

    files = typed.groupBy("source_file").agg(
        F.min("kind").alias("kind"),
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(~F.col("is_object")).alias("not_objects"),
        F.count_if(F.col("is_object") & F.col("reason").isNotNull()).alias("records_rejected"),
        F.count_if(F.col("is_object") & F.col("reason").isNull()).alias("records_valid"),
    )
    broken = constraint_violations(accepted).select("source_file").distinct()
    intrinsic = files.where(F.col("not_objects") > 0).select("source_file").unionByName(broken).distinct()

    candidates = _first_per_file(accepted)
    room_cands = candidates.where(F.col("kind") == "room").join(
        stored_rooms.select("id"), "id", "left_anti")
    student_cands = candidates.where(F.col("kind") == "student").join(
        stored_students.select("id"), "id", "left_anti")

    first_room = _earliest_loading(room_cands, intrinsic)
    room_inserts = materialize(
        room_cands.join(first_room, "id")
        .where(F.col("source_file") == F.col("first_ok"))
        .select("source_file", "entry_no", "id", "name"), "room_inserts")

    known_rooms = stored_rooms.select("id").unionByName(room_inserts.select("id")).distinct()
    bad = student_cands.where(F.col("room").isNotNull()).join(
        known_rooms.withColumnRenamed("id", "room"), "room", "left_anti")

    # Only records that share an id with one naming an unknown room can decide more failures.
    bad = materialize(bad.select("id", "source_file", "entry_no", "room"), "unknown_rooms")
    unsettled = not bad.isEmpty()
    disputed = student_cands.select("id", "source_file").join(bad.select("id").distinct(), "id", "left_semi")
    disputed = materialize(disputed, "disputed_students") if unsettled else disputed

    failed, size, rounds = intrinsic, intrinsic.count(), 0
    while unsettled:
        rounds += 1
        first = _earliest_loading(disputed, failed)
        live_bad = bad.join(first, "id", "left").where(
            F.col("first_ok").isNull() | (F.col("first_ok") >= F.col("source_file")))
        grown = materialize(intrinsic.unionByName(live_bad.select("source_file")).distinct(), "failed_files")
        grown_size = grown.count()
        if grown_size == size:
            failed = grown
            break
        failed, size = grown, grown_size

    first_student = _earliest_loading(student_cands, failed)
    student_inserts = materialize(
        student_cands.join(first_student, "id")
        .where(F.col("source_file") == F.col("first_ok"))
        .select("source_file", "entry_no", *STUDENT_FIELDS), "student_inserts")
    unknown_rooms = (
        bad.join(first_student, "id", "left")
        .where(F.col("first_ok").isNull() | (F.col("first_ok") >= F.col("source_file")))
        .select("source_file", "entry_no", "id", "room")
    )

    inserted = (
        room_inserts.select("source_file").unionAll(student_inserts.select("source_file"))
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("records_inserted"))
    )
    is_failed = failed.withColumn("_failed", F.lit(True))
    unreadable = F.col("not_objects") > 0
    outcomes = (
        files.join(is_failed, "source_file", "left").join(inserted, "source_file", "left")
        .select(
            "source_file", "kind",
            F.when(F.col("_failed"), F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
            F.col("records_read").cast("long"),
            F.when(unreadable, F.lit(None)).otherwise(F.col("records_rejected")).cast("long").alias("records_rejected"),
            F.when(unreadable, F.lit(None)).otherwise(F.col("records_valid")).cast("long").alias("records_valid"),
            F.when(F.col("_failed"), F.lit(0)).otherwise(F.coalesce("records_inserted", F.lit(0)))
            .cast("long").alias("records_inserted"),
        )
    )
    return LoadPlan(typed, outcomes, room_inserts, student_inserts, unknown_rooms, rounds)
