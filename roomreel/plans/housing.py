"""Housing reports over the stored ``rooms`` and ``students`` tables.

Students are aggregated per room *before* the join to ``rooms``: a hot room (one room
holds a noticeable share of all students) then collapses map-side into one partial row per
task, and the join sees one row per room on each side. Ages are completed calendar years
at midnight of ``as_of`` (see ``roomreel.functions.dates.age_years``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.functions.dates import age_years


def student_ages(students: DataFrame, as_of: dt.date) -> DataFrame:
    """Each student's ``age_years`` at midnight of ``as_of``: ``id, room, age_years``."""
    return students.select("id", "room", age_years("birthday", as_of).alias("age_years"))


def _room_stats(students: DataFrame, as_of: dt.date) -> DataFrame:
    ages = students.where(F.col("room").isNotNull()).select(
        "room", "id", "sex", age_years("birthday", as_of).alias("age"))
    return ages.groupBy("room").agg(
        F.count("id").alias("students"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.avg("age").alias("mean_age"),
        F.count_if(F.col("sex") == "M").alias("male"),
        F.count_if(F.col("sex") == "F").alias("female"),
        F.min("sex").alias("min_sex"),
        F.max("sex").alias("max_sex"),
    )


def room_occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Students per room, empty rooms as 0, in room id order: ``id, name, students_count``."""
    counts = students.where(F.col("room").isNotNull()).groupBy("room").agg(F.count("id").alias("students_count"))
    return (
        rooms.select("id", "name")
        .join(counts, rooms["id"] == counts["room"], "left")
        .select("id", "name", F.coalesce("students_count", F.lit(0)).cast("long").alias("students_count"))
        .orderBy("id")
    )


def youngest_rooms(rooms: DataFrame, students: DataFrame, as_of: dt.date, limit: int = 5) -> DataFrame:
    """The ``limit`` rooms with the lowest mean whole-year age; rooms without ages sort last."""
    ages = students.where(F.col("room").isNotNull() & F.col("birthday").isNotNull()).select(
        "room", age_years("birthday", as_of).alias("age"))
    means = ages.groupBy("room").agg(F.avg("age").alias("average_age"))
    return (
        rooms.select("id", "name")
        .join(means, rooms["id"] == means["room"], "left")
        .select("id", "name", F.col("average_age").cast("double").alias("average_age"))
        .orderBy(F.col("average_age").asc_nulls_last(), F.col("id").asc())
        .limit(limit)
    )


def widest_age_gap_rooms(rooms: DataFrame, students: DataFrame, as_of: dt.date, limit: int = 5) -> DataFrame:
    """The ``limit`` occupied rooms with the largest oldest-minus-youngest gap; undated rooms (NULL) first."""
    ages = students.where(F.col("room").isNotNull()).select("room", age_years("birthday", as_of).alias("age"))
    gaps = ages.groupBy("room").agg((F.max("age") - F.min("age")).alias("age_difference"))
    return (
        rooms.select("id", "name")
        .join(gaps, rooms["id"] == gaps["room"], "inner")
        .select("id", "name", F.col("age_difference").cast("long").alias("age_difference"))
        .orderBy(F.col("age_difference").desc_nulls_first(), F.col("id").asc())
        .limit(limit)
    )


def mixed_sex_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms whose students carry at least two distinct non-null ``sex`` values: ``id, name``.

    Two distinct values exist exactly when the smallest and largest differ, which needs no
    distinct aggregation.
    """
    spread = (
        students.where(F.col("room").isNotNull() & F.col("sex").isNotNull())
        .groupBy("room").agg(F.min("sex").alias("lo"), F.max("sex").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
    )
    return rooms.select("id", "name").join(spread, rooms["id"] == spread["room"], "left_semi")


def room_age_profile(rooms: DataFrame, students: DataFrame, as_of: dt.date) -> DataFrame:
    """Per room: ``students`` count, ``min_age``, ``max_age`` and ``mean_age`` over dated students."""
    stats = _room_stats(students, as_of)
    return rooms.select("id", "name").join(stats, rooms["id"] == stats["room"], "left").select(
        "id", "name",
        F.coalesce("students", F.lit(0)).cast("long").alias("students"),
        F.col("min_age").cast("long").alias("min_age"),
        F.col("max_age").cast("long").alias("max_age"),
        F.col("mean_age").cast("double").alias("mean_age"),
    )


def room_sex_breakdown(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Per room: students recorded exactly ``M``, exactly ``F``, and anything else (NULL included)."""
    counts = students.where(F.col("room").isNotNull()).groupBy("room").agg(
        F.count_if(F.col("sex") == "M").alias("male"),
        F.count_if(F.col("sex") == "F").alias("female"),
        F.count(F.lit(1)).alias("all"),
    )
    return rooms.select("id", "name").join(counts, rooms["id"] == counts["room"], "left").select(
        "id", "name",
        F.coalesce("male", F.lit(0)).cast("long").alias("male"),
        F.coalesce("female", F.lit(0)).cast("long").alias("female"),
        F.coalesce(F.col("all") - F.col("male") - F.col("female"), F.lit(0)).cast("long").alias("unknown"),
    )


def room_preview(rooms: DataFrame, rows: int = 5) -> DataFrame:
    """Any ``rows`` rooms, unchanged, as a quick look at the table."""
    return rooms.select("id", "name").limit(rows)


# Expected-result SQL (DuckDB dialect) stating what each report returns, used by the tests.
# ``{as_of}`` is replaced by a DATE literal. The age expression spells out the same rule
# as ``age_years`` in plain SQL.
AGE_YEARS_SQL = """(CASE WHEN {bd} IS NULL THEN NULL
  WHEN {bd} <= CAST({as_of} AS TIMESTAMP) THEN
    (year({as_of}) - year({bd})) - CASE WHEN strftime({bd}, '%m%d%H%M%S%f') > strftime(CAST({as_of} AS TIMESTAMP), '%m%d%H%M%S%f') THEN 1 ELSE 0 END
  ELSE
    (year({as_of}) - year({bd})) + CASE WHEN strftime(CAST({as_of} AS TIMESTAMP), '%m%d%H%M%S%f') > strftime({bd}, '%m%d%H%M%S%f') THEN 1 ELSE 0 END
  END)"""

ROOM_OCCUPANCY_SQL = """
SELECT r.id, r.name, CAST(COUNT(s.id) AS BIGINT) AS students_count
FROM rooms r LEFT JOIN students s ON s.room = r.id
GROUP BY r.id, r.name
ORDER BY r.id
"""

YOUNGEST_ROOMS_SQL = """
SELECT r.id, r.name, CAST(AVG({age}) AS DOUBLE) AS average_age
FROM rooms r LEFT JOIN students s ON s.room = r.id
GROUP BY r.id, r.name
ORDER BY average_age ASC NULLS LAST, r.id
LIMIT 5
""".replace("{age}", AGE_YEARS_SQL.replace("{bd}", "s.birthday"))

WIDEST_AGE_GAP_ROOMS_SQL = """
SELECT r.id, r.name, CAST(MAX({age}) - MIN({age}) AS BIGINT) AS age_difference
FROM rooms r JOIN students s ON s.room = r.id
GROUP BY r.id, r.name
ORDER BY age_difference DESC NULLS FIRST, r.id
LIMIT 5
""".replace("{age}", AGE_YEARS_SQL.replace("{bd}", "s.birthday"))

MIXED_SEX_ROOMS_SQL = """
SELECT r.id, r.name
FROM rooms r JOIN students s ON s.room = r.id
GROUP BY r.id, r.name
HAVING COUNT(DISTINCT s.sex) > 1
"""

STUDENT_AGES_SQL = """
SELECT s.id, s.room, CAST({age} AS BIGINT) AS age_years FROM students s
""".replace("{age}", AGE_YEARS_SQL.replace("{bd}", "s.birthday"))

ROOM_AGE_PROFILE_SQL = """
SELECT r.id, r.name, CAST(COUNT(s.id) AS BIGINT) AS students,
       CAST(MIN({age}) AS BIGINT) AS min_age, CAST(MAX({age}) AS BIGINT) AS max_age,
       CAST(AVG({age}) AS DOUBLE) AS mean_age
FROM rooms r LEFT JOIN students s ON s.room = r.id
GROUP BY r.id, r.name
""".replace("{age}", AGE_YEARS_SQL.replace("{bd}", "s.birthday"))

ROOM_SEX_BREAKDOWN_SQL = """
SELECT r.id, r.name,
       CAST(COUNT(*) FILTER (WHERE s.sex = 'M') AS BIGINT) AS male,
       CAST(COUNT(*) FILTER (WHERE s.sex = 'F') AS BIGINT) AS female,
       CAST(COUNT(s.id) FILTER (WHERE s.sex IS NULL OR s.sex NOT IN ('M', 'F')) AS BIGINT) AS unknown
FROM rooms r LEFT JOIN students s ON s.room = r.id
GROUP BY r.id, r.name
"""
